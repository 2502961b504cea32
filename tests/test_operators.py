import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tripflow.operators.reduce import merge_pairs, reduce_by_key
from tripflow.plans import quality
from tripflow.sources.tables import Lake


def add_pairs(a, b):
    """Sum amounts skipping NULL (NaN), add counts; elementwise on arrays."""
    amount = np.where(np.isnan(a[0]), b[0], np.where(np.isnan(b[0]), a[0], a[0] + b[0]))
    return amount, a[1] + b[1]


def test_merge_pairs_against_a_plain_loop():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 50, 2000)
    vals = [rng.normal(size=2000), np.ones(2000)]
    out_codes, merged = merge_pairs(codes, vals, lambda a, b: (a[0] + b[0], a[1] + b[1]))
    for c, s, n in zip(out_codes, merged[0], merged[1]):
        assert n == (codes == c).sum()
        assert abs(s - vals[0][codes == c].sum()) < 1e-9
    # An order-sensitive but associative merge (keep the leftmost) sees rows in input order.
    first = merge_pairs(codes, [np.arange(2000.0)], lambda a, b: (a[0],))[1][0]
    assert all(first[i] == np.flatnonzero(codes == c)[0] for i, c in enumerate(out_codes))


def test_reduce_by_key_matches_built_in_aggregates(spark, odd):
    green = spark.read.parquet(f"{odd}/green_trips.parquet")
    pairs = green.select(
        F.date_trunc("hour", "lpep_pickup_datetime").alias("hour"),
        F.col("PULocationID").alias("zone"),
        F.col("total_amount").alias("revenue"),
        F.lit(1).cast("long").alias("count"),
    ).repartition(5)
    got = reduce_by_key(pairs, ["hour", "zone"], ["revenue", "count"], add_pairs)
    expected = pairs.groupBy("hour", "zone").agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("count"))
    g = {(r.hour, r.zone): (round(r.revenue, 6) if r.revenue is not None else None, r["count"]) for r in got.collect()}
    e = {(r.hour, r.zone): (round(r.revenue, 6) if r.revenue is not None else None, r["count"]) for r in expected.collect()}
    assert g == e


def test_reduce_by_key_with_null_keys(spark):
    t = dt.datetime(2024, 1, 1, 10)
    df = spark.createDataFrame(
        [(t, None, 1.0, 1), (t, None, None, 1), (None, 3, 2.0, 1), (t, 3, 4.0, 1), (t, 3, 5.0, 1)],
        "hour timestamp, zone int, revenue double, count long",
    )
    got = {(r.hour, r.zone): (r.revenue, r["count"]) for r in reduce_by_key(df, ["hour", "zone"], ["revenue", "count"], add_pairs).collect()}
    assert got == {(t, None): (1.0, 2), (None, 3): (2.0, 1), (t, 3): (9.0, 2)}


def test_quality_counts_planted_violations(spark):
    staged = spark.createDataFrame(
        [("a", 1, 1, 1), ("a", 1, 99, 1), ("b", 2, 1, 7), ("b", None, None, 7), (None, 1, 98, None), ("c", 1, 1, 0)],
        "tripid string, pickup_locationid int, dropoff_locationid int, payment_type int",
    )
    zones = spark.createDataFrame([(1,), (2,)], "locationid int")
    mart = spark.createDataFrame([(1.0,), (None,)], "revenue_monthly_total_amount double")
    models = {"stage_green_trips": staged, "stage_yellow_trips": staged, "monthly_zone_revenue": mart}
    _, checks = quality.trip_suite(staged, staged, zones, mart)
    report = {(r.model, r.column_name, r.test): (r.failures, r.status) for r in quality.run_suite(models, checks).collect()}
    assert report[("stage_green_trips", "tripid", "unique")] == (2, "warn")
    assert report[("stage_green_trips", "tripid", "not_null")] == (1, "warn")
    assert report[("stage_green_trips", "pickup_locationid", "relationships")] == (0, "pass")
    assert report[("stage_green_trips", "dropoff_locationid", "relationships")] == (2, "error")
    assert report[("stage_yellow_trips", "dropoff_locationid", "relationships")] == (2, "warn")
    assert report[("stage_green_trips", "payment_type", "accepted_values")] == (2, "warn")
    assert report[("monthly_zone_revenue", "revenue_monthly_total_amount", "not_null")] == (1, "error")
    assert len(report) == 11


def test_report_filters_reach_the_scan(spark, small):
    from tests.plans import plan_text
    from tripflow.plans import reports

    plan = plan_text(reports.trips_on_day(Lake(spark, small).yellow(), "2024-01-15"))
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan and "LessThan(tpep_pickup_datetime" in plan
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp>" in plan


def test_outer_join_of_aggregates_adds_no_shuffle(spark, small):
    from tests.plans import plan_text
    from tripflow.plans import revenue
    from tripflow.sources.tables import PICKUP_COLUMN

    lake = Lake(spark, small)
    g = revenue.hourly_zone_revenue(lake.green(), PICKUP_COLUMN["green"])
    y = revenue.hourly_zone_revenue(lake.yellow(), PICKUP_COLUMN["yellow"])
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(revenue.combine_hourly(g, y), "simple")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert "FullOuter" in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_sum(total_amount" in plan
