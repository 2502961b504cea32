"""Analytical queries over raw trips, the fact tables and the zone lookup.

Date filters are written as half-open timestamp ranges so they reach the
Parquet scan as pushed filters; tops are ``orderBy(...).limit(k)``, which
Spark plans as a per-partition top-k followed by a small merge.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.columns import duration_seconds, file_period, payment_type_description, route_label


def as_date(value: str | dt.date) -> dt.date:
    """A date from ISO text, or the date itself."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def on_day(ts: str, day: str | dt.date):
    """Predicate: the timestamp falls on the calendar day (pushable range)."""
    d = as_date(day)
    return (F.col(ts) >= F.lit(dt.datetime.combine(d, dt.time()))) & (
        F.col(ts) < F.lit(dt.datetime.combine(d + dt.timedelta(days=1), dt.time()))
    )


def dates_between(ts: str, lo: str | dt.date, hi: str | dt.date):
    """Predicate: the timestamp's date lies in [lo, hi], both ends included."""
    a, b = as_date(lo), as_date(hi)
    return (F.col(ts) >= F.lit(dt.datetime.combine(a, dt.time()))) & (
        F.col(ts) < F.lit(dt.datetime.combine(b + dt.timedelta(days=1), dt.time()))
    )


def since(ts: str, start: str | dt.datetime):
    """Predicate: the timestamp is at or after start; earlier outliers drop."""
    s = start if isinstance(start, dt.datetime) else dt.datetime.fromisoformat(start)
    return F.col(ts) >= F.lit(s)


def trips_on_day(trips: DataFrame, day: str | dt.date, ts: str = "tpep_pickup_datetime") -> DataFrame:
    """Number of trips that started on one calendar day."""
    return trips.where(on_day(ts, day)).agg(F.count(F.lit(1)).alias("trips"))


def largest_tip_day(trips: DataFrame, month: int, ts: str = "tpep_pickup_datetime") -> DataFrame:
    """Pickup date of the largest tip among trips picked up in a month of any
    year; NULL tips rank last and ties go to the earliest pickup."""
    return (
        trips.where(F.month(ts) == month)
        .orderBy(F.col("tip_amount").desc_nulls_last(), F.col(ts).asc())
        .limit(1)
        .select(F.to_date(ts).alias("pickup_date"), "tip_amount")
    )


def _zone_names(zones: DataFrame) -> DataFrame:
    return zones.select("locationid", "zone")


def top_destination(
    trips: DataFrame,
    zones: DataFrame,
    origin_locationid: int,
    day: str | dt.date | None = None,
    pickup_ts: str = "tpep_pickup_datetime",
) -> DataFrame:
    """The most common drop-off zone label for trips from one pickup zone name.

    Every zone id carrying the origin's name counts as the origin. A drop-off
    without a zone row or name is labelled 'Unknown'. Ties go to the label
    first in binary order.
    """
    names = _zone_names(zones)
    origin = names.where(F.col("locationid") == origin_locationid).select(F.col("zone").alias("__origin"))
    origin_ids = names.join(F.broadcast(origin), names["zone"] == origin["__origin"]).select(
        F.col("locationid").alias("__pu")
    )
    picked = trips if day is None else trips.where(on_day(pickup_ts, day))
    picked = picked.join(F.broadcast(origin_ids), F.col("PULocationID") == F.col("__pu"), "left_semi")
    dropoff = names.select(F.col("locationid").alias("__do"), F.col("zone").alias("__do_zone"))
    labelled = picked.join(dropoff, F.col("DOLocationID") == F.col("__do"), "left")
    return (
        labelled.groupBy(F.coalesce(F.col("__do_zone"), F.lit("Unknown")).alias("dropoff_zone"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy(F.col("trips").desc(), F.col("dropoff_zone").asc())
        .limit(1)
    )


def priciest_route(trips: DataFrame, zones: DataFrame, measure: str = "fare_amount") -> DataFrame:
    """The (pickup, drop-off) pair with the highest average of a measure,
    ties to the smallest ids, labelled '<pickup zone> / <drop-off zone>'."""
    best = (
        trips.groupBy(
            F.col("PULocationID").alias("pickup_locationid"), F.col("DOLocationID").alias("dropoff_locationid")
        )
        .agg(F.avg(measure).alias("avg_fare"))
        .orderBy(F.col("avg_fare").desc_nulls_last(), "pickup_locationid", "dropoff_locationid")
        .limit(1)
    )
    names = zones.select("locationid", "zone")
    pu = names.select(F.col("locationid").alias("__pu"), F.col("zone").alias("__pu_zone"))
    do = names.select(F.col("locationid").alias("__do"), F.col("zone").alias("__do_zone"))
    labelled = best.join(pu, best["pickup_locationid"] == pu["__pu"], "left").join(
        do, best["dropoff_locationid"] == do["__do"], "left"
    )
    return labelled.select(
        "pickup_locationid",
        "dropoff_locationid",
        route_label("__pu_zone", "__do_zone").alias("route"),
        "avg_fare",
    )


def top_routes(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per '<pickup zone> / <drop-off zone>' route, most trips first.

    An end whose id is NULL, has no zone row or no name is 'Unknown'; ids
    sharing a name share a route.
    """
    names = _zone_names(zones)
    pu = names.select(F.col("locationid").alias("__pu"), F.col("zone").alias("__pu_zone"))
    do = names.select(F.col("locationid").alias("__do"), F.col("zone").alias("__do_zone"))
    labelled = trips.join(pu, F.col("PULocationID") == F.col("__pu"), "left").join(
        do, F.col("DOLocationID") == F.col("__do"), "left"
    )
    return (
        labelled.groupBy(route_label("__pu_zone", "__do_zone").alias("route"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy(F.col("trips").desc(), F.col("route").asc())
    )


def longest_trip_per_day(
    trips: DataFrame, pickup: str = "pickup_datetime", dropoff: str = "dropoff_datetime"
) -> DataFrame:
    """Each pickup day's longest duration in whole seconds, longest first."""
    return (
        trips.groupBy(F.to_date(pickup).alias("pickup_date"))
        .agg(F.max(duration_seconds(pickup, dropoff)).alias("max_duration_seconds"))
        .orderBy(F.col("max_duration_seconds").desc_nulls_last(), F.col("pickup_date").asc())
    )


def top_dispatch_bases(trips: DataFrame) -> DataFrame:
    """Trips per dispatching base as stored, most trips first."""
    return (
        trips.groupBy("dispatching_base_num")
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy(F.col("trips").desc(), F.col("dispatching_base_num").asc_nulls_last())
    )


def fhv_volume(trips: DataFrame, year: int, ts: str = "pickup_datetime") -> DataFrame:
    """A year's trips and distinct non-NULL dispatching bases."""
    in_year = dates_between(ts, dt.date(year, 1, 1), dt.date(year, 12, 31))
    return trips.where(in_year).agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("dispatching_base_num").alias("distinct_bases")
    )


def approx_fhv_volume(trips: DataFrame, ts: str = "pickup_datetime", log_size: int = 14) -> DataFrame:
    """Monthly trips with a sketch's estimate of distinct bases.

    The sketch is merged map-side, so one hot base or month costs nothing
    extra. It lists what it has seen until that no longer fits, so small
    counts are exact; ``log_size=14`` keeps larger ones within a few percent.
    """
    return trips.groupBy(F.date_format(ts, "yyyy-MM").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.hll_sketch_estimate(F.hll_sketch_agg("dispatching_base_num", log_size)).alias("approx_distinct_bases"),
    )


def trips_for_bases(
    trips: DataFrame, bases: Sequence[str], lo: str | dt.date, hi: str | dt.date, ts: str = "dropoff_datetime"
) -> DataFrame:
    """Trips of the listed bases whose drop-off date lies in [lo, hi]."""
    return trips.where(F.col("dispatching_base_num").isin(list(bases)) & dates_between(ts, lo, hi)).agg(
        F.count(F.lit(1)).alias("trips")
    )


def service_share(fact: DataFrame, year: int | None = None, ts: str = "pickup_datetime") -> DataFrame:
    """Each service's trips and share of all trips in percent, one decimal;
    optionally only trips picked up in one year."""
    if year is not None:
        fact = fact.where(dates_between(ts, dt.date(year, 1, 1), dt.date(year, 12, 31)))
    per = fact.groupBy("service_type").agg(F.count(F.lit(1)).alias("trips"))
    # The total is an uncorrelated scalar subquery over the per-service counts.
    total = per.select(F.sum("trips")).scalar()
    return per.select(
        "service_type", "trips", F.round(F.lit(100.0) * F.col("trips") / total, 1).alias("share_pct")
    )


def busiest_month(fact: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """The calendar month with the most trips; the earliest month on a tie."""
    return (
        fact.groupBy(F.date_trunc("month", ts).alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy(F.col("trips").desc(), F.col("pickup_month").asc())
        .limit(1)
    )


def monthly_zone_trips(fact: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Trips per calendar month of pickup and pickup borough and zone."""
    return fact.groupBy(
        F.date_trunc("month", ts).alias("pickup_month"), "pickup_borough", "pickup_zone"
    ).agg(F.count(F.lit(1)).alias("trips"))


def payment_type_summary(fact: DataFrame) -> DataFrame:
    """Trips and money per service and decoded payment type."""
    return fact.groupBy("service_type", "payment_type").agg(
        payment_type_description(F.col("payment_type")).alias("payment_type_description"),
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("tip_amount").alias("tip_amount"),
    ).select("service_type", "payment_type", "payment_type_description", "trips", "total_amount", "tip_amount")


def out_of_period_trips(services: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Raw trips whose pickup month differs from their file's period.

    ``services`` maps a service name to its raw table and pickup column."""
    parts = []
    for name, (df, pickup) in services.items():
        parts.append(
            df.select(
                F.lit(name).alias("service"),
                file_period("source_file").alias("period"),
                F.date_format(pickup, "yyyy-MM").alias("pickup_month"),
            )
        )
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return (
        stacked.where(F.col("pickup_month") != F.col("period"))
        .groupBy("service", "period", "pickup_month")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def zone_pickup_coverage(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every zone with its pickups, zero when unused, plus pickup ids that
    have no zone row (with NULL borough and zone)."""
    counts = (
        trips.where(F.col("PULocationID").isNotNull())
        .groupBy(F.col("PULocationID").alias("locationid"))
        .agg(F.count(F.lit(1)).alias("__trips"))
    )
    z = zones.select("locationid", "borough", "zone")
    return z.join(counts, "locationid", "full_outer").select(
        "locationid", "borough", "zone", F.coalesce(F.col("__trips"), F.lit(0)).cast("bigint").alias("trips")
    )


def base_id_labels(trips: DataFrame, label) -> DataFrame:
    """One row per distinct dispatching base with its label."""
    bases = trips.select("dispatching_base_num").distinct()
    return bases.select("dispatching_base_num", label(F.col("dispatching_base_num")).alias("base_id"))
