"""Loading a table into a relational database with Spark's JDBC writer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def load_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = 100_000,
    timestamp_columns: Sequence[str] = (),
    properties: dict[str, str] | None = None,
    partitions: int | None = None,
) -> None:
    """Replace a database table with the rows of ``df``.

    Text timestamp columns are parsed first. The table is dropped and
    recreated (``overwrite`` without truncation), then filled by inserts of
    at most ``batch_size`` rows per batch from each writing task; no index
    column is written. ``partitions`` bounds the number of concurrent
    connections.
    """
    out = df
    for c in timestamp_columns:
        if isinstance(df.schema[c].dataType, T.StringType):
            out = out.withColumn(c, F.to_timestamp(c, "yyyy-MM-dd HH:mm:ss"))
    if partitions:
        out = out.repartition(partitions)
    (
        out.write.mode("overwrite")
        .option("truncate", "false")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties or {})
    )


def month_table_name(service: str, period: str) -> str:
    """The per-month table name, e.g. 'yellow_taxi_2025_01'."""
    return f"{service}_taxi_{period.replace('-', '_')}"
