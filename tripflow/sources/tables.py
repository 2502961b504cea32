"""Raw trip tables of the lake.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files). The declared schemas below are the
declared shape of each raw table; readers select by name so that Catalyst prunes
every column a job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

YELLOW = "yellow_trips"
GREEN = "green_trips"
FHV = "fhv_trips"
ZONES = "taxi_zones"
RIDE_MESSAGES = "ride_messages"
LANDING = "landing_files"

_MONEY = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]


def _fields(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


YELLOW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampType()),
    ("tpep_dropoff_datetime", T.TimestampType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.IntegerType()),
] + [(m, T.DoubleType()) for m in _MONEY]

GREEN_COLUMNS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.IntegerType()),
    ("lpep_pickup_datetime", T.TimestampType()),
    ("lpep_dropoff_datetime", T.TimestampType()),
    ("store_and_fwd_flag", T.StringType()),
    ("RatecodeID", T.IntegerType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("ehail_fee", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("payment_type", T.IntegerType()),
    ("trip_type", T.IntegerType()),
    ("congestion_surcharge", T.DoubleType()),
]

FHV_COLUMNS: list[tuple[str, T.DataType]] = [
    ("hvfhs_license_num", T.StringType()),
    ("dispatching_base_num", T.StringType()),
    ("pickup_datetime", T.TimestampType()),
    ("dropoff_datetime", T.TimestampType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("SR_Flag", T.StringType()),
    ("Affiliated_base_number", T.StringType()),
]

LINEAGE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("source_file", T.StringType()),
    ("source_line", T.LongType()),
]

ZONE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("locationid", T.IntegerType()),
    ("borough", T.StringType()),
    ("zone", T.StringType()),
    ("service_zone", T.StringType()),
]

MESSAGE_SCHEMA = _fields(
    [
        ("key", T.BinaryType()),
        ("value", T.BinaryType()),
        ("topic", T.StringType()),
        ("partition", T.IntegerType()),
        ("offset", T.LongType()),
        ("timestamp", T.TimestampType()),
    ]
)

# Raw columns of each service's monthly extracts, in the order of the lake tables.
SERVICE_COLUMNS = {"yellow": YELLOW_COLUMNS, "green": GREEN_COLUMNS, "fhv": FHV_COLUMNS}
SERVICE_TABLES = {"yellow": YELLOW, "green": GREEN, "fhv": FHV}
PICKUP_COLUMN = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime", "fhv": "pickup_datetime"}
DROPOFF_COLUMN = {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime", "fhv": "dropoff_datetime"}

SCHEMAS = {
    YELLOW: _fields(YELLOW_COLUMNS + LINEAGE_COLUMNS),
    GREEN: _fields(GREEN_COLUMNS + LINEAGE_COLUMNS),
    FHV: _fields(FHV_COLUMNS + LINEAGE_COLUMNS),
    ZONES: _fields(ZONE_COLUMNS),
    RIDE_MESSAGES: MESSAGE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_glob(spark: SparkSession, *paths: str) -> DataFrame:
    """Read one Parquet folder or several year/month globs as one DataFrame."""
    return spark.read.parquet(*paths)


class Lake:
    """The raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def yellow(self) -> DataFrame:
        return self.table(YELLOW)

    def green(self) -> DataFrame:
        return self.table(GREEN)

    def fhv(self) -> DataFrame:
        return self.table(FHV)

    def zones(self) -> DataFrame:
        return self.table(ZONES)

    def messages(self) -> DataFrame:
        return self.table(RIDE_MESSAGES)

    def landing(self) -> DataFrame:
        return self.table(LANDING)

    def service(self, service: str) -> DataFrame:
        return self.table(SERVICE_TABLES[service])
