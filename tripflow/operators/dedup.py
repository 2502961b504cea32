"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """Keep the first row of each key under a total order.

    ``row_number() == 1`` is planned with a partial ``WindowGroupLimit``
    before the shuffle, so a hot key sends at most one row per input
    partition across the network. The order must be total for the result to
    be deterministic; whole-row copies may tie, as any of them is the same row.
    """
    if not order_by:
        raise ValueError("first_per_key needs an order; the survivor would be arbitrary")
    w = Window.partitionBy(*keys).orderBy(*order_by)
    rn = "__row_in_key"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def limit_for_test_run(df: DataFrame, is_test_run: bool = False, rows: int = 100) -> DataFrame:
    """Cap a model at a few rows for a quick development build; no cap by default."""
    return df.limit(rows) if is_test_run else df
