"""Conform DataFrames whose columns drift between periods to one target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, target: T.StructType, renames: dict[str, str] | None = None, keep_extra: bool = True) -> DataFrame:
    """Rename drifted columns, add missing target columns as typed NULLs and
    cast to the target types; columns outside the target stay at the end
    unless ``keep_extra`` is False. Names match case-insensitively."""
    out = df.withColumnsRenamed({k: v for k, v in (renames or {}).items() if k in df.columns})
    have = {c.lower(): c for c in out.columns}
    cols = []
    for f in target.fields:
        src = have.get(f.name.lower())
        cols.append((F.col(src) if src else F.lit(None)).cast(f.dataType).alias(f.name))
    targets = {f.name.lower() for f in target.fields}
    extra = [F.col(c) for c in out.columns if c.lower() not in targets] if keep_extra else []
    return out.select(*cols, *extra)


def union_conformed(parts: Sequence[DataFrame], target: T.StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Stack drifting DataFrames after conforming each; extra columns a part
    lacks are NULL."""
    conformed = [conform(p, target, renames) for p in parts]
    out = conformed[0]
    for p in conformed[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
