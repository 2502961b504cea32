"""Joins of trips to the zone dimension and between reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def known_zones(zones: DataFrame, unknown_borough: str = "Unknown") -> DataFrame:
    """Zones with a known borough."""
    return zones.where(F.col("borough") != unknown_borough)


def with_zones(
    trips: DataFrame,
    zones: DataFrame,
    pickup_col: str = "pickup_locationid",
    dropoff_col: str = "dropoff_locationid",
    how: str = "inner",
    attrs: Sequence[str] = ("borough", "zone"),
) -> DataFrame:
    """Join the zone dimension twice, once as pickup and once as drop-off zone.

    Adds ``pickup_<attr>`` and ``dropoff_<attr>`` for each attribute. With
    ``how='inner'`` trips whose ids match no zone row drop; with 'left' they
    stay with NULL attributes. NULL ids never match.
    """
    dim = zones.select("locationid", *attrs)
    out = trips
    for role, col in (("pickup", pickup_col), ("dropoff", dropoff_col)):
        side = dim.select(
            F.col("locationid").alias(f"__{role}_id"),
            *[F.col(a).alias(f"{role}_{a}") for a in attrs],
        )
        out = out.join(side, out[col] == side[f"__{role}_id"], how).drop(f"__{role}_id")
    return out


def align(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join of two reports on their keys.

    A key present on one side only keeps NULL measures for the other side.
    NULL keys never match. When both inputs are aggregates on the same keys
    they are already hash-partitioned on them and the join adds no shuffle.
    """
    return a.join(b, list(keys), "full_outer")


def orphans(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Rows of child whose non-NULL key has no row in parent."""
    keys = parent.select(F.col(parent_col).alias("__parent_key")).distinct()
    return child.where(F.col(child_col).isNotNull()).join(
        keys, F.col(child_col) == F.col("__parent_key"), "left_anti"
    )
