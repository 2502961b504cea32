"""Readers for CSV folders in a lake or object store.

Use a declared schema for anything that runs regularly: inference reads the
data an extra time and can type the same column differently month to month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv_strings(spark: SparkSession, *paths: str, sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """Headed CSV files with every column as a string."""
    return spark.read.option("header", True).option("sep", sep).option("encoding", encoding).csv(list(paths))


def read_csv(
    spark: SparkSession,
    *paths: str,
    schema: T.StructType,
    sep: str = ",",
    encoding: str = "UTF-8",
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Headed CSV files with a declared schema.

    ``enforceSchema=False`` checks each file's header against the schema's
    names, so a file whose columns are in another order fails instead of
    silently binding values to the wrong columns."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("timestampFormat", timestamp_format)
        .option("mode", mode)
        .csv(list(paths))
    )


def read_csv_inferred(spark: SparkSession, *paths: str, sampling_ratio: float = 1.0, sep: str = ",") -> DataFrame:
    """Headed CSV files with column types inferred from all values or a sample."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("samplingRatio", sampling_ratio)
        .option("sep", sep)
        .csv(list(paths))
    )


def read_csv_locale(
    spark: SparkSession,
    *paths: str,
    schema: T.StructType,
    sep: str = ";",
    encoding: str = "ISO-8859-1",
    decimal_comma_columns: Sequence[str] = (),
) -> DataFrame:
    """Headed CSV files in a locale with another separator, encoding and
    decimal commas: numbers with commas are read as text, the comma is
    swapped for a point and the text is cast, so a malformed number gives
    NULL instead of a silently wrong value."""
    text_schema = T.StructType(
        [T.StructField(f.name, T.StringType() if f.name in decimal_comma_columns else f.dataType) for f in schema.fields]
    )
    raw = read_csv(spark, *paths, schema=text_schema, sep=sep, encoding=encoding)
    return raw.withColumns(
        {
            c: F.replace(F.col(c), F.lit(","), F.lit(".")).try_cast(schema[c].dataType)
            for c in decimal_comma_columns
        }
    )
