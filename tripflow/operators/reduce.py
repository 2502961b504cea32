"""Merge values per key with a caller's associative function.

This is the DataFrame form of a keyed reduce. It runs in two phases like a
combiner: each input partition first merges its own rows per key
(``mapInPandas``), so at most one partial value per key and partition
crosses the shuffle; the partials are then hash-partitioned by key and each
partition merges its sorted keys as a stream (``mapInPandas`` again). A hot key
therefore costs one row per map partition in the final phase, never its
full row count.

Within a batch the merge is vectorised: rows are grouped by key and merged
pairwise, neighbour with neighbour, in log2(largest group) rounds, each
round one call of the function on whole arrays. The function sees tuples of
NumPy arrays (one per value column, NULL as NaN) and must work elementwise,
which plain arithmetic does unchanged.

Prefer built-in aggregates when the merge is a sum, count, min or max; use
this when the merge is the caller's own function.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Partial results that a task gathers before it sends them on.
MAX_PARTIALS = 500_000

Merge = Callable[[tuple, tuple], tuple]


def merge_pairs(codes: np.ndarray, values: list[np.ndarray], merge: Merge) -> tuple[np.ndarray, list[np.ndarray]]:
    """Reduce rows with equal codes to one row each; returns codes (sorted)
    and the merged value arrays."""
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    values = [v[order] for v in values]
    while len(codes) > 1:
        n = len(codes)
        idx = np.arange(n)
        starts = np.r_[True, codes[1:] != codes[:-1]]
        first = np.maximum.accumulate(np.where(starts, idx, 0))
        rank = idx - first
        has_next = np.r_[codes[1:] == codes[:-1], False]
        left = (rank % 2 == 0) & has_next
        if not left.any():
            break
        li = idx[left]
        merged = merge(tuple(v[li] for v in values), tuple(v[li + 1] for v in values))
        values = [v.copy() for v in values]
        for v, m in zip(values, merged):
            v[li] = m
        keep = rank % 2 == 0
        codes = codes[keep]
        values = [v[keep] for v in values]
    return codes, values


def _reduce_frame(pdf: pd.DataFrame, keys: list[str], values: list[str], merge: Merge) -> pd.DataFrame:
    if pdf.empty:
        return pdf[keys + values]
    codes = pdf.groupby(keys, dropna=False, sort=False).ngroup().to_numpy()
    first_row = pd.Series(np.arange(len(pdf))).groupby(codes).first()
    arrays = [pdf[v].to_numpy(dtype="float64", na_value=np.nan) for v in values]
    out_codes, merged = merge_pairs(codes, arrays, merge)
    out = pdf[keys].iloc[first_row.loc[out_codes].to_numpy()].reset_index(drop=True)
    for name, arr in zip(values, merged):
        out[name] = arr
    return out


def _cast(pdf: pd.DataFrame, schema: T.StructType) -> pd.DataFrame:
    for f in schema.fields:
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            pdf[f.name] = pdf[f.name].astype("Int64")
    return pdf


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    merge: Merge,
    value_names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key with the merged values.

    ``merge(a, b)`` takes and returns tuples of equal-length arrays, one per
    value column, and must be associative. Value columns are numeric and
    travel as float64 (NULL as NaN), so integers stay exact below 2**53.
    NULL key components form their own key. The output columns are the keys
    followed by ``value_names`` (default: the value column names).
    """
    keys, values = list(keys), list(values)
    schema = df.select(*keys, *values).schema

    def before_shuffle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for pdf in batches:
            held.append(_reduce_frame(pdf, keys, values, merge))
            if sum(map(len, held)) > MAX_PARTIALS:
                yield _cast(_reduce_frame(pd.concat(held, ignore_index=True), keys, values, merge), schema)
                held = []
        if held:
            yield _cast(_reduce_frame(pd.concat(held, ignore_index=True), keys, values, merge), schema)

    def after_sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for pdf in batches:
            if len(pdf):
                rows = pdf if last is None else pd.concat([last, pdf], ignore_index=True)
                merged = _reduce_frame(rows, keys, values, merge)
                # The key of the last row can go on in the next batch.
                end = rows[keys].iloc[-1]
                same = ((merged[keys] == end) | (merged[keys].isna() & end.isna())).all(axis=1)
                last = merged[same]
                yield _cast(merged[~same].copy(), schema)
        if last is not None:
            yield _cast(last.copy(), schema)

    partials = df.select(*keys, *values).mapInPandas(before_shuffle, schema)
    out = partials.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(after_sort, schema)
    if value_names:
        out = out.withColumnsRenamed(dict(zip(values, value_names)))
    return out
