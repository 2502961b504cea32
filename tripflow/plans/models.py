"""The trip star schema: staging models, the zone dimension, the two fact
tables and the monthly revenue mart.

Each model is a function from DataFrames to a DataFrame; publishing it as a
view or a table is the caller's choice (see ``tripflow.plans.refresh``).
Composed together they form one Catalyst plan: a dedup shuffle per service,
broadcast zone joins and one aggregation shuffle for the mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.columns import MONEY, money, payment_type_description, trip_key
from tripflow.operators.dedup import first_per_key
from tripflow.operators.joins import known_zones, with_zones

MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
]

STAGED_COLUMNS = [
    "tripid",
    "vendorid",
    "ratecodeid",
    "pickup_locationid",
    "dropoff_locationid",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    *MONEY_COLUMNS,
    "payment_type",
    "payment_type_description",
    "congestion_surcharge",
]

# Source order of the raw rows: the extract file, then the line in it.
SOURCE_ORDER = ("source_file", "source_line")


def _stage_street_hail(raw: DataFrame, prefix: str, trip_type, ehail_fee) -> DataFrame:
    pickup = f"{prefix}_pickup_datetime"
    dropoff = f"{prefix}_dropoff_datetime"
    kept = first_per_key(
        raw.where(F.col("VendorID").isNotNull()),
        ["VendorID", pickup],
        [F.col(c).asc_nulls_last() for c in SOURCE_ORDER],
    )
    return kept.select(
        trip_key("VendorID", pickup).alias("tripid"),
        F.col("VendorID").cast("int").alias("vendorid"),
        F.col("RatecodeID").cast("int").alias("ratecodeid"),
        F.col("PULocationID").cast("int").alias("pickup_locationid"),
        F.col("DOLocationID").cast("int").alias("dropoff_locationid"),
        F.col(pickup).alias("pickup_datetime"),
        F.col(dropoff).alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        money("trip_distance").alias("trip_distance"),
        trip_type.cast("int").alias("trip_type"),
        money("fare_amount").alias("fare_amount"),
        money("extra").alias("extra"),
        money("mta_tax").alias("mta_tax"),
        money("tip_amount").alias("tip_amount"),
        money("tolls_amount").alias("tolls_amount"),
        ehail_fee.cast(MONEY).alias("ehail_fee"),
        money("improvement_surcharge").alias("improvement_surcharge"),
        money("total_amount").alias("total_amount"),
        F.col("payment_type").cast("int").alias("payment_type"),
        payment_type_description(F.col("payment_type").cast("int")).alias("payment_type_description"),
        money("congestion_surcharge").alias("congestion_surcharge"),
    )


def stage_green(raw: DataFrame) -> DataFrame:
    """Staged green trips: vendor required, one row per (vendor, pickup time)
    kept in source order, a trip key, typed columns and decoded payment type."""
    return _stage_street_hail(raw, "lpep", F.col("trip_type"), F.col("ehail_fee"))


def stage_yellow(raw: DataFrame) -> DataFrame:
    """Staged yellow trips in the same 22 columns as green; street hails only
    (trip type 1) and no e-hail fee (0)."""
    return _stage_street_hail(raw, "tpep", F.lit(1), F.lit(0))


def stage_fhv(raw: DataFrame) -> DataFrame:
    """Staged for-hire trips: dispatching base required, no dedup; the base
    stands in for the vendor and, with the pickup time, makes the trip key."""
    return raw.where(F.col("dispatching_base_num").isNotNull()).select(
        trip_key("dispatching_base_num", "pickup_datetime").alias("tripid"),
        F.col("dispatching_base_num").alias("vendorid"),
        F.col("PULocationID").cast("int").alias("pickup_locationid"),
        F.col("DOLocationID").cast("int").alias("dropoff_locationid"),
        F.col("pickup_datetime"),
        F.col("dropoff_datetime"),
        F.col("SR_Flag").alias("sr_flag"),
    )


def dim_zones(zones: DataFrame) -> DataFrame:
    """The zone dimension; the service zone 'Boro' is called 'Green'."""
    return zones.select(
        F.col("locationid").cast("int").alias("locationid"),
        "borough",
        "zone",
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"),
    )


FACT_COLUMNS = [
    "tripid",
    "vendorid",
    "service_type",
    "ratecodeid",
    "pickup_locationid",
    "pickup_borough",
    "pickup_zone",
    "dropoff_locationid",
    "dropoff_borough",
    "dropoff_zone",
    *STAGED_COLUMNS[5:],
]


def union_tagged(parts: dict[str, DataFrame], tag_col: str = "service_type") -> DataFrame:
    """Stack DataFrames with the same columns, tagging each row with its source."""
    out = None
    for tag, df in parts.items():
        tagged = df.withColumn(tag_col, F.lit(tag))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def fact_trips(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Both staged services stacked, with borough and zone at both ends;
    trips whose pickup or drop-off is not a known zone drop."""
    trips = union_tagged({"Green": green, "Yellow": yellow})
    joined = with_zones(trips, known_zones(zones))
    return joined.select(*FACT_COLUMNS)


FACT_FHV_COLUMNS = [
    "tripid",
    "vendorid",
    "pickup_locationid",
    "dropoff_locationid",
    "pickup_datetime",
    "dropoff_datetime",
    "dropoff_borough",
    "dropoff_zone",
    "pickup_borough",
    "pickup_zone",
    "sr_flag",
]


def fact_fhv_trips(fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged for-hire trips with known zones at both ends."""
    return with_zones(fhv, known_zones(zones)).select(*FACT_FHV_COLUMNS)


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Monthly revenue per pickup zone name and service.

    Zone ids that share a name form one group. Sums skip NULLs, and a sum of
    only NULLs stays NULL. Averages are taken as the decimal sum over the
    non-NULL count, as doubles.
    """
    sums = [
        F.sum(c).alias("revenue_monthly_fare" if c == "fare_amount" else f"revenue_monthly_{c}")
        for c in MONEY_COLUMNS + ["congestion_surcharge"]
    ]
    return fact.groupBy(
        F.col("pickup_zone").alias("revenue_zone"),
        F.date_trunc("month", "pickup_datetime").alias("revenue_month"),
        "service_type",
    ).agg(
        *sums,
        F.count("tripid").alias("total_monthly_trips"),
        F.avg("passenger_count").cast(T.DoubleType()).alias("avg_monthly_passenger_count"),
        (F.sum("trip_distance").cast("double") / F.count("trip_distance")).alias("avg_monthly_trip_distance"),
    )
