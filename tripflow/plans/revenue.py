"""Revenue reports straight from the raw trip tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.joins import align
from tripflow.plans.reports import since

PICKUP_RENAMES = {
    "green": {"lpep_pickup_datetime": "pickup_datetime", "lpep_dropoff_datetime": "dropoff_datetime"},
    "yellow": {"tpep_pickup_datetime": "pickup_datetime", "tpep_dropoff_datetime": "dropoff_datetime"},
}


def common_columns(first: DataFrame, second: DataFrame) -> list[str]:
    """Columns the two tables share, in the first table's order."""
    other = set(second.columns)
    return [c for c in first.columns if c in other]


def union_common_columns(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Raw green and yellow trips stacked on their shared columns, with the
    pickup and drop-off columns renamed alike and a lower-case service tag."""
    g = green.withColumnsRenamed(PICKUP_RENAMES["green"])
    y = yellow.withColumnsRenamed(PICKUP_RENAMES["yellow"])
    cols = common_columns(g, y)
    return g.select(*cols, F.lit("green").alias("service_type")).unionByName(
        y.select(*cols, F.lit("yellow").alias("service_type"))
    )


LOCATION_MEASURES = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]


def monthly_location_revenue(trips: DataFrame) -> DataFrame:
    """Monthly revenue per pickup location id and service over stacked raw
    trips: sums of the money columns and two averages; repeats count."""
    sums = [
        F.sum(c).alias("revenue_monthly_fare" if c == "fare_amount" else f"revenue_monthly_{c}")
        for c in LOCATION_MEASURES
    ]
    return trips.groupBy(
        F.col("PULocationID").alias("revenue_zone"),
        F.date_trunc("month", "pickup_datetime").alias("revenue_month"),
        "service_type",
    ).agg(
        *sums,
        F.avg("passenger_count").alias("avg_monthly_passenger_count"),
        F.avg("trip_distance").alias("avg_monthly_trip_distance"),
    )


def hourly_zone_revenue(
    trips: DataFrame, pickup: str, start: str | dt.datetime = "2020-01-01 00:00:00"
) -> DataFrame:
    """Amount and number of records per pickup hour and pickup location for
    trips at or after start."""
    return (
        trips.where(since(pickup, start))
        .groupBy(F.date_trunc("hour", pickup).alias("hour"), F.col("PULocationID").alias("zone"))
        .agg(F.sum("total_amount").alias("amount"), F.count(F.lit(1)).alias("number_records"))
    )


def combine_hourly(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Green and yellow hourly revenue side by side; a side without a row for
    an (hour, zone) stays NULL."""
    g = green.withColumnsRenamed({"amount": "green_amount", "number_records": "green_number_records"})
    y = yellow.withColumnsRenamed({"amount": "yellow_amount", "number_records": "yellow_number_records"})
    return align(g, y, ["hour", "zone"]).select(
        "hour", "zone", "green_amount", "green_number_records", "yellow_amount", "yellow_number_records"
    )


def hourly_with_zones(combined: DataFrame, zones: DataFrame) -> DataFrame:
    """Combined hourly revenue with zone attributes; unmatched zones drop.

    Both the zone id and the zone name are kept."""
    z = zones.select("locationid", "borough", "zone", "service_zone")
    joined = combined.withColumnRenamed("zone", "locationid").join(z, "locationid", "inner")
    return joined.select(
        "hour",
        "locationid",
        "green_amount",
        "green_number_records",
        "yellow_amount",
        "yellow_number_records",
        "borough",
        "zone",
        "service_zone",
    )
