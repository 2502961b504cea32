"""Intermediate tables in the cluster's shared checkpoint folder, and joins with them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: For rows of megabytes: Parquet otherwise first looks at the size of what it
#: gathers after a hundred rows, and a reader takes a group of rows as a whole.
LARGE_ROWS = {"parquet.block.size": str(16 << 20), "parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1"}


def staged(df: DataFrame, options: dict[str, str] | None = None) -> DataFrame:
    """The same rows, written once and read back.

    Like ``checkpoint`` this cuts the lineage and outlives lost executors, but
    the files are columnar and compressed, which suits large tables.
    """
    return written(df, None, options=options)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Each write within removes its shuffled rows from the executors' disks as it ends."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def written(df: DataFrame, path: str | None, *folders: str, options: dict[str, str] | None = None) -> DataFrame:
    """The rows as files under ``path``, else under a new folder of the checkpoint
    folder, with a folder for each value of the columns ``folders``."""
    path = path or f"{df.sparkSession.sparkContext.getCheckpointDir()}/table-{uuid.uuid4().hex}"
    df.write.options(compression="zstd", **options or {}).partitionBy(*folders).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def looked_up(rows: DataFrame, key: str | list[str], table: DataFrame, frequent: Column) -> DataFrame:
    """``rows`` joined to ``table``, whose frequent keys are few and sent to
    every task; only rows with a rare key are shuffled, so no key is hot."""
    sent = F.broadcast(table.where(frequent))
    rare = rows.join(sent, key, "left_anti").join(table.where(~frequent), key)
    return rows.join(sent, key).unionByName(rare)
