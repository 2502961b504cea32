"""Publishing DataFrames as named views and tables, and external tables.

Tables are written as Parquet under the workspace, each build in a new folder,
and then registered in the session catalog with that location. A rebuild
therefore leaves running readers of the last build alone.
Reading the published table back cuts the lineage of everything upstream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripflow import session


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a view: a name over its plan, nothing written."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_table(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    sort_within: Sequence[str] = (),
    files: int | None = None,
    location: str | None = None,
) -> DataFrame:
    """Publish a model as a table, replacing it, and return the table.

    ``files`` spreads the rows over that many writing tasks with a
    round-robin shuffle. Without it, a partitioned table is written after a
    ``rebalance`` on its partition columns: adaptive execution sizes the
    write tasks and splits a partition value that holds a large share of the
    rows instead of sending it all to one task. Rows are sorted within each
    task by the partition columns and then ``sort_within``, so each task
    writes its folders one after another and readers can skip row groups.
    """
    spark = df.sparkSession
    path = location or session.new_build(spark, name)
    out = df
    if files:
        out = out.repartition(files)
    elif partition_by:
        out = out.hint("rebalance", *partition_by)
    if partition_by or sort_within:
        out = out.sortWithinPartitions(*partition_by, *sort_within)
    writer = out.write.mode("overwrite").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return spark.table(name)


def write_report(df: DataFrame, path: str, files: int | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write a report as Parquet with a set number of files and read it back.

    The default refuses an existing target; pass ``mode='overwrite'`` to
    replace it. One file uses ``repartition(1)`` rather than
    ``coalesce(1)``, so the stages before the write keep their parallelism.
    """
    out = df.repartition(files) if files else df
    out.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def external_table(
    spark: SparkSession, name: str, path: str, fmt: str = "parquet", schema=None, **options: str
) -> DataFrame:
    """Register a table over files left in place. The schema comes from the
    files unless one is declared (declare it when partition values such as
    '2025-01' must stay text rather than be inferred as dates)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=fmt, schema=schema, **options)
    return spark.table(name)


def location_of(spark: SparkSession, name: str) -> str | None:
    """The folder that a registered table reads, if there is such a table."""
    if not spark.catalog.tableExists(name):
        return None
    found = spark.sql(f"DESCRIBE FORMATTED {name}").where("col_name = 'Location'").first()
    return found.data_type if found else None


def external_view(spark: SparkSession, name: str, paths: Sequence[str], fmt: str = "csv", **options: str) -> DataFrame:
    """A named view over several file globs, for formats whose table takes one root."""
    df = spark.read.format(fmt).options(**options).load(list(paths))
    return publish_view(df, name)


def sql(spark: SparkSession, text: str, **views: DataFrame) -> DataFrame:
    """Name DataFrames as views and run a SQL query over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
