"""Run a caller's own per-value Python function on a column.

Prefer the native expressions in ``tripflow.functions.columns``; this is for
logic that has no built-in equivalent. The function is applied through a
pandas UDF, so values cross to Python in Arrow batches, not one row at a
time, and NULL stays NULL without reaching the function.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.columns import PAYMENT_TYPES


def per_value(fn: Callable, return_type: T.DataType = T.StringType()) -> Callable[[Column], Column]:
    """Wrap ``fn(value) -> value`` as a vectorised column function."""

    @F.pandas_udf(return_type)
    def apply(s: pd.Series) -> pd.Series:
        return s.map(lambda v: None if v is None or (isinstance(v, float) and v != v) else fn(v))

    return apply


def register_sql_macros(spark: SparkSession) -> None:
    """Register reusable expressions as SQL functions of the session, for
    models written in SQL: ``payment_type_description(code)``."""
    cases = " ".join(f"WHEN {k} THEN '{v}'" for k, v in PAYMENT_TYPES.items())
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION payment_type_description(code INT) RETURNS STRING "
        f"RETURN CASE code {cases} END"
    )
