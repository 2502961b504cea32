"""Reports for running the service: charge audits, travel times, fleet sizes
and demand forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.columns import MONEY
from tripflow.plans.models import MONEY_COLUMNS, union_tagged

CHARGE_PARTS = [c for c in MONEY_COLUMNS if c != "total_amount"] + ["congestion_surcharge"]

# Narrower than the modelled amounts, so that adding nine of them keeps every decimal.
_SUMMAND = T.DecimalType(29, 9)


def charge_differences(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Staged trips of both services with their parts, their total and
    ``difference``, the total less the sum of its parts; a NULL part is 0."""
    difference = F.col("total_amount").cast(_SUMMAND)
    for part in CHARGE_PARTS:
        difference = difference - F.coalesce(F.col(part).cast(_SUMMAND), F.lit(0).cast(_SUMMAND))
    return union_tagged({"Green": green, "Yellow": yellow}).select(
        "service_type", "tripid", "vendorid", "pickup_datetime", *CHARGE_PARTS, "total_amount",
        difference.cast(MONEY).alias("difference"),
    )


def audit_charges(trips: DataFrame) -> DataFrame:
    """Trips, wrong trips and the money charged too much and too little per
    service, vendor and pickup month, from ``charge_differences``."""
    difference, none = F.col("difference"), F.lit(0).cast(MONEY)
    return trips.groupBy("service_type", "vendorid", F.date_trunc("month", "pickup_datetime").alias("month")).agg(
        F.count("*").alias("trips"),
        F.count_if(difference != 0).alias("wrong_trips"),
        F.coalesce(F.sum(F.when(difference > 0, difference)), none).alias("overcharged"),
        F.coalesce(F.sum(F.when(difference < 0, -difference)), none).alias("undercharged"),
    )


def route_travel_times(fact: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of the travel time on each route.

    Trips are first counted per route and duration, so a busy route sends
    each duration once per task, and ranks are read off running counts, so no
    route's durations are held in memory. Trips that don't end after they
    start don't count."""
    micros = F.unix_micros("dropoff_datetime") - F.unix_micros("pickup_datetime")
    route = ["pickup_locationid", "dropoff_locationid"]
    counts = fact.select(*route, micros.alias("micros")).where("micros > 0").groupBy(*route, "micros").agg(F.count("*").alias("n"))
    ranked = counts.select(
        *route, "micros", "n",
        F.sum("n").over(Window.partitionBy(*route).orderBy("micros")).alias("up_to"),
        F.sum("n").over(Window.partitionBy(*route)).alias("trips"),
    )
    first_where = lambda reached: F.min(F.when(reached, F.col("micros")))
    middle = first_where(F.expr("2 * up_to >= trips")) + first_where(F.expr("2 * up_to > trips"))
    return ranked.groupBy(*route).agg(
        F.sum("n").alias("trips"),
        (middle / 2_000_000).alias("median_seconds"),
        (first_where(F.expr("10 * up_to >= 9 * trips")) / 1_000_000).alias("p90_seconds"),
    )


def fleet_peaks(trips: DataFrame) -> DataFrame:
    """The most trips that each dispatching base has under way at once, and
    the earliest moment with that many.

    Each trip adds one at its pickup and takes one away at its drop-off.
    Running sums are taken within each hour of a base, then carried from hour
    to hour, so the busiest base is spread over as many tasks as it has hours."""
    blanks = F.lit(" \t\n\v\f\r")
    base = F.upper(F.btrim("dispatching_base_num", blanks)).alias("dispatching_base_num")
    once = trips.where("dropoff_datetime > pickup_datetime").dropDuplicates(["source_file", "source_line"])
    change = lambda moment, by: F.struct(F.col(moment).alias("moment"), F.lit(by).alias("step"))
    steps = once.select(base, F.inline(F.array(change("pickup_datetime", 1), change("dropoff_datetime", -1))))
    steps = steps.where("dispatching_base_num != ''").withColumn("hour", F.date_trunc("hour", "moment"))

    # The default frame takes in all steps of a moment, so a trip that starts as another ends doesn't overlap it.
    in_hour = Window.partitionBy("dispatching_base_num", "hour").orderBy("moment")
    hours = steps.withColumn("under_way", F.sum("step").over(in_hour)).groupBy("dispatching_base_num", "hour").agg(
        F.min(F.struct((-F.col("under_way")).alias("fewer"), "moment")).alias("top"),
        F.sum("step").alias("change"),
        F.count_if(F.col("step") > 0).alias("starts"),
    )
    earlier = Window.partitionBy("dispatching_base_num").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    peaks = hours.select("dispatching_base_num", "starts", F.struct((F.col("top.fewer") - carried).alias("fewer"), "top.moment").alias("top"))
    return peaks.groupBy("dispatching_base_num").agg(F.sum("starts").alias("trips"), F.min("top").alias("top")).select(
        "dispatching_base_num", "trips", (-F.col("top.fewer")).alias("peak_trips"), F.col("top.moment").alias("peak_start")
    )


def forecast_zone_demand(
    trips: DataFrame, zones: DataFrame, month: str, history_days: int = 364, half_life_days: float = 60.0
) -> DataFrame:
    """Forecast and actual pickups per zone and day of a month ('YYYY-MM').

    The forecast is the zone's mean trips per day before the month, recent
    days weighing more, times how busy that weekday is over all zones. Only
    pickups before the month are learned from."""
    start = dt.date.fromisoformat(f"{month}-01")
    end = (start + dt.timedelta(days=31)).replace(day=1)
    known = trips.select("source_file", "source_line", F.col("PULocationID").alias("locationid"), F.to_date("tpep_pickup_datetime").alias("day"))
    known = known.where(F.col("day").between(start - dt.timedelta(days=history_days), end - dt.timedelta(days=1)))
    daily = known.dropDuplicates(["source_file", "source_line"]).groupBy("locationid", "day").agg(F.count("*").alias("trips"))
    daily = daily.join(zones.select("locationid"), "locationid", "left_semi")

    weight = lambda day: F.pow(F.lit(0.5), F.date_diff(F.lit(start), day) / F.lit(half_life_days))
    past = daily.where(F.col("day") < F.lit(start)).withColumn("weighed", F.col("trips") * weight(F.col("day")))
    # Days count from the first with a trip on, so that a short history isn't taken for a quiet one.
    days = past.agg(F.min("day").alias("first")).where("first is not null")
    days = days.select(F.explode(F.sequence("first", F.lit(start - dt.timedelta(days=1)))).alias("day"))
    weekday = F.dayofweek("day").alias("weekday")
    calendar = days.groupBy(weekday).agg(F.sum(weight(F.col("day"))).alias("weight"))
    all_days = Window.partitionBy()  # seven rows, one per weekday
    busy = calendar.join(past.groupBy(weekday).agg(F.sum("weighed").alias("weighed")), "weekday", "left").select(
        "weekday",
        F.sum("weight").over(all_days).alias("weight"),
        (F.coalesce("weighed", F.lit(0.0)) / F.col("weight") / (F.sum("weighed").over(all_days) / F.sum("weight").over(all_days))).alias("factor"),
    )
    levels = past.groupBy("locationid").agg(F.sum("weighed").alias("weighed"))
    month_days = F.explode(F.sequence(F.lit(start), F.lit(end - dt.timedelta(days=1)))).alias("day")
    grid = zones.select("locationid", month_days).withColumn("weekday", F.dayofweek("day"))
    return grid.join(levels, "locationid", "left").join(busy, "weekday", "left").join(daily, ["locationid", "day"], "left").select(
        "locationid", "day", F.coalesce("trips", F.lit(0)).alias("trips"),
        F.coalesce(F.col("weighed") / F.col("weight") * F.col("factor"), F.lit(0.0)).alias("predicted_trips"),
    )
