"""Entry points: one job per published model, report, load or stream.

Each job takes a session and the folder of raw tables, runs on Spark, and
returns its result as a DataFrame. Jobs that publish a table or report
write it under the session's workspace (``tripflow.session``) and return
what was written, read back.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow import session
from tripflow.functions.columns import base_id
from tripflow.ml import tips
from tripflow.operators.dedup import limit_for_test_run
from tripflow.operators.reduce import reduce_by_key
from tripflow.operators.scoring import score_batches, stand_in_duration
from tripflow.plans import ingest, layout, models, operations, quality, reports, restate, revenue
from tripflow.plans.refresh import refresh_trip_models
from tripflow.plans.reports import since
from tripflow.sources import catalog, landing
from tripflow.sources.tables import PICKUP_COLUMN, RIDE_MESSAGES, Lake, table_path
from tripflow.streaming import rides


def _lake(spark: SparkSession, data_dir: str) -> Lake:
    session.prepare(spark)
    return Lake(spark, data_dir)


# --- staging, dimension, facts and mart -------------------------------------------------


def stage_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged green trips, published as the view ``stg_green_tripdata``."""
    lake = _lake(spark, data_dir)
    return catalog.publish_view(models.stage_green(lake.green()), "stg_green_tripdata")


def stage_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged yellow trips, published as the view ``stg_yellow_tripdata``."""
    lake = _lake(spark, data_dir)
    return catalog.publish_view(models.stage_yellow(lake.yellow()), "stg_yellow_tripdata")


def stage_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged for-hire trips, published as the view ``stg_fhv_tripdata``."""
    lake = _lake(spark, data_dir)
    return catalog.publish_view(models.stage_fhv(lake.fhv()), "stg_fhv_tripdata")


def staging_test_run_sample(spark: SparkSession, data_dir: str, is_test_run: bool = True) -> DataFrame:
    """The yellow staging model in test mode: at most 100 rows."""
    lake = _lake(spark, data_dir)
    return limit_for_test_run(models.stage_yellow(lake.yellow()), is_test_run)


def build_dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone dimension, published as the table ``dim_zones``."""
    lake = _lake(spark, data_dir)
    return catalog.publish_table(models.dim_zones(lake.zones()), "dim_zones")


def build_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The green and yellow trip fact table, published as ``fact_trips``."""
    lake = _lake(spark, data_dir)
    fact = models.fact_trips(
        models.stage_green(lake.green()), models.stage_yellow(lake.yellow()), models.dim_zones(lake.zones())
    )
    return catalog.publish_table(fact, "fact_trips")


def build_fact_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The for-hire trip fact table, published as ``fact_fhv_trips``."""
    lake = _lake(spark, data_dir)
    fact = models.fact_fhv_trips(models.stage_fhv(lake.fhv()), models.dim_zones(lake.zones()))
    return catalog.publish_table(fact, "fact_fhv_trips")


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per pickup zone and service, published as
    ``dm_monthly_zone_revenue``."""
    lake = _lake(spark, data_dir)
    fact = models.fact_trips(
        models.stage_green(lake.green()), models.stage_yellow(lake.yellow()), models.dim_zones(lake.zones())
    )
    return catalog.publish_table(models.monthly_zone_revenue(fact), "dm_monthly_zone_revenue")


def nightly_trip_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild staging views, zone dimension, fact table, revenue mart and
    quality report; returns the mart."""
    return refresh_trip_models(_lake(spark, data_dir))


def _staged_and_fact(lake: Lake) -> tuple[DataFrame, DataFrame, DataFrame]:
    green = models.stage_green(lake.green())
    yellow = models.stage_yellow(lake.yellow())
    return green, yellow, models.fact_trips(green, yellow, models.dim_zones(lake.zones()))


def model_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each built trip model, repeats included."""
    lake = _lake(spark, data_dir)
    staged = {
        "stage_green_trips": models.stage_green(lake.green()),
        "stage_yellow_trips": models.stage_yellow(lake.yellow()),
        "stage_fhv_trips": models.stage_fhv(lake.fhv()),
    }
    ends = {n: df.select("pickup_locationid", "dropoff_locationid") for n, df in staged.items()}
    return quality.row_counts(models.union_tagged(ends, "model"), lake.zones())


# --- quality -------------------------------------------------------------------------------


def check_unique_tripid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip keys occurring more than once in the staged models and the fact table."""
    lake = _lake(spark, data_dir)
    staged = {"stage_green_trips": models.stage_green(lake.green()), "stage_yellow_trips": models.stage_yellow(lake.yellow())}
    keys = {n: df.select("tripid", "pickup_locationid", "dropoff_locationid") for n, df in staged.items()}
    return quality.repeated_trip_keys(models.union_tagged(keys, "model"), lake.zones())


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the required columns: staged trip keys and the mart total."""
    lake = _lake(spark, data_dir)
    green, yellow, fact = _staged_and_fact(lake)
    mart = models.monthly_zone_revenue(fact)
    parts = [
        df.agg(F.count_if(F.col(c).isNull()).alias("failures")).select(
            F.lit(n).alias("model"), F.lit(c).alias("column_name"), "failures"
        )
        for n, df, c in (
            ("stage_green_trips", green, "tripid"),
            ("stage_yellow_trips", yellow, "tripid"),
            ("monthly_zone_revenue", mart, "revenue_monthly_total_amount"),
        )
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_zone_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips whose pickup or drop-off id has no zone row, per id."""
    lake = _lake(spark, data_dir)
    staged = {"stage_green_trips": models.stage_green(lake.green()), "stage_yellow_trips": models.stage_yellow(lake.yellow())}
    ends = {n: df.select("pickup_locationid", "dropoff_locationid") for n, df in staged.items()}
    # Trips are counted per id first, so only as many rows as there are ids meet the zones.
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("locationid")) for c in ("pickup_locationid", "dropoff_locationid")]))
    counted = models.union_tagged(ends, "model").select("model", each.alias("end")).groupBy("model", "end.column_name", "end.locationid").agg(F.count("*").alias("trips"))
    return quality.check_relationships(counted, "locationid", lake.zones().withColumnRenamed("locationid", "id"), "id")


def check_accepted_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips with a payment type outside 1 to 6, per type."""
    lake = _lake(spark, data_dir)
    parts = [
        quality.check_accepted_values(df, "payment_type", quality.ACCEPTED_PAYMENT_TYPES)
        .groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(F.lit(n).alias("model"), "payment_type", "trips")
        for n, df in (("stage_green_trips", models.stage_green(lake.green())), ("stage_yellow_trips", models.stage_yellow(lake.yellow())))
    ]
    return parts[0].unionByName(parts[1])


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared test suite of the trip models, published as ``trip_quality_report``."""
    lake = _lake(spark, data_dir)
    green, yellow, fact = _staged_and_fact(lake)
    # The staged models feed both the mart and the tests: dedup them once.
    green.persist()
    yellow.persist()
    try:
        suite_models, checks = quality.trip_suite(green, yellow, lake.zones(), models.monthly_zone_revenue(fact))
        return catalog.publish_table(quality.run_suite(suite_models, checks), "trip_quality_report")
    finally:
        green.unpersist()
        yellow.unpersist()


# --- reports -------------------------------------------------------------------------------


def trips_on_day(spark: SparkSession, data_dir: str, day: str = "2024-01-15") -> DataFrame:
    return reports.trips_on_day(_lake(spark, data_dir).yellow(), day)


def largest_tip_day(spark: SparkSession, data_dir: str, month: int = 1) -> DataFrame:
    return reports.largest_tip_day(_lake(spark, data_dir).yellow(), month)


def top_destination(spark: SparkSession, data_dir: str, origin_locationid: int = 161, day: str | None = None) -> DataFrame:
    lake = _lake(spark, data_dir)
    return reports.top_destination(lake.yellow(), lake.zones(), origin_locationid, day)


def priciest_route(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    return reports.priciest_route(lake.yellow(), lake.zones())


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    return reports.top_routes(lake.fhv(), lake.zones())


def longest_trip_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.longest_trip_per_day(_lake(spark, data_dir).fhv())


def top_dispatch_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_dispatch_bases(_lake(spark, data_dir).fhv())


def fhv_volume(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    return reports.fhv_volume(_lake(spark, data_dir).fhv(), year)


def approx_fhv_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_fhv_volume(_lake(spark, data_dir).fhv())


def trips_for_bases(
    spark: SparkSession,
    data_dir: str,
    bases: tuple[str, ...] = ("B03150", "B02577", "B02891"),
    lo: str = "2024-01-01",
    hi: str = "2024-03-31",
) -> DataFrame:
    return reports.trips_for_bases(_lake(spark, data_dir).fhv(), bases, lo, hi)


def day_trips_by_base(spark: SparkSession, data_dir: str, day: str = "2024-03-15") -> DataFrame:
    """One drop-off day's for-hire trips in base order, read from a table
    partitioned by drop-off date and clustered by base (only that day's
    partition is read)."""
    lake = _lake(spark, data_dir)
    raw = lake.fhv()
    table = layout.ensure_partitioned_table(
        raw, lake.path("fhv_trips"), "fhv_trips_by_dropoff_date", "dropoff_datetime", "dropoff_date", ["dispatching_base_num"]
    )
    day_rows = layout.scan_day(table, "dropoff_date", day).select(*raw.columns)
    # The order among equal bases is free; the tie-breakers let the range
    # partitioner split a base that dispatches a large share of the trips.
    return day_rows.orderBy(
        F.col("dispatching_base_num").asc_nulls_first(), "pickup_datetime", "source_file", "source_line"
    )


def service_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.service_share(_staged_and_fact(_lake(spark, data_dir))[2])


def busiest_fhv_month(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    fact = models.fact_fhv_trips(models.stage_fhv(lake.fhv()), models.dim_zones(lake.zones()))
    return reports.busiest_month(fact)


def fhv_monthly_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly for-hire fact trips per pickup borough and zone."""
    lake = _lake(spark, data_dir)
    fact = models.fact_fhv_trips(models.stage_fhv(lake.fhv()), models.dim_zones(lake.zones()))
    return reports.monthly_zone_trips(fact)


def payment_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_type_summary(_staged_and_fact(_lake(spark, data_dir))[2])


def out_of_period_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    return reports.out_of_period_trips(
        {
            "yellow": (lake.yellow(), "tpep_pickup_datetime"),
            "green": (lake.green(), "lpep_pickup_datetime"),
            "fhv": (lake.fhv(), "pickup_datetime"),
        }
    )


def zone_pickup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    return reports.zone_pickup_coverage(lake.yellow(), lake.zones())


def base_id_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.base_id_labels(_lake(spark, data_dir).fhv(), base_id)


# --- revenue from raw trips ------------------------------------------------------------------


def union_common_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    return revenue.union_common_columns(lake.green(), lake.yellow())


def trips_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked raw trips per service, counted in SQL over a named view."""
    lake = _lake(spark, data_dir)
    trips = revenue.union_common_columns(lake.green(), lake.yellow())
    return catalog.sql(
        spark,
        "SELECT service_type, count(*) AS trips FROM stacked GROUP BY ALL",
        stacked=trips,
    )


def monthly_location_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per pickup location from raw trips, written as one file."""
    lake = _lake(spark, data_dir)
    report = revenue.monthly_location_revenue(revenue.union_common_columns(lake.green(), lake.yellow()))
    return catalog.write_report(
        report, session.report_location(spark, "monthly_location_revenue"), files=1, mode="overwrite"
    )


def _hourly(lake: Lake, service: str, start: str) -> DataFrame:
    return revenue.hourly_zone_revenue(lake.service(service), PICKUP_COLUMN[service], start)


def hourly_zone_revenue(spark: SparkSession, data_dir: str, service: str = "green", start: str = "2020-01-01 00:00:00") -> DataFrame:
    """Hourly revenue per pickup zone of one service, written as 20 files."""
    lake = _lake(spark, data_dir)
    return catalog.write_report(
        _hourly(lake, service, start),
        session.report_location(spark, f"hourly_zone_revenue_{service}"),
        files=20,
        mode="overwrite",
    )


def hourly_revenue_combined(spark: SparkSession, data_dir: str, start: str = "2020-01-01 00:00:00") -> DataFrame:
    """Green and yellow hourly revenue side by side, written as a report."""
    lake = _lake(spark, data_dir)
    combined = revenue.combine_hourly(_hourly(lake, "green", start), _hourly(lake, "yellow", start))
    return catalog.write_report(combined, session.report_location(spark, "hourly_revenue_combined"), mode="overwrite")


def hourly_revenue_with_zones(spark: SparkSession, data_dir: str, start: str = "2020-01-01 00:00:00") -> DataFrame:
    """The combined hourly revenue with zone attributes, written as a report."""
    lake = _lake(spark, data_dir)
    combined = revenue.combine_hourly(_hourly(lake, "green", start), _hourly(lake, "yellow", start))
    joined = revenue.hourly_with_zones(combined, lake.zones())
    return catalog.write_report(joined, session.report_location(spark, "hourly_revenue_with_zones"), mode="overwrite")


def add_amount_and_count(a: tuple, b: tuple) -> tuple:
    """Merge (amount, count) pairs elementwise: amounts add with NULL (NaN)
    as nothing, counts add."""
    amount = np.where(np.isnan(a[0]), b[0], np.where(np.isnan(b[0]), a[0], a[0] + b[0]))
    return amount, a[1] + b[1]


def keyed_reduce_hourly_revenue(spark: SparkSession, data_dir: str, start: str = "2020-01-01 00:00:00") -> DataFrame:
    """Hourly revenue per pickup zone by merging (amount, 1) pairs per key
    with a caller-supplied associative function."""
    green = _lake(spark, data_dir).green()
    pairs = green.where(since("lpep_pickup_datetime", start)).select(
        F.date_trunc("hour", "lpep_pickup_datetime").alias("hour"),
        F.col("PULocationID").alias("zone"),
        F.col("total_amount").alias("revenue"),
        F.lit(1).cast("long").alias("count"),
    )
    return reduce_by_key(pairs, ["hour", "zone"], ["revenue", "count"], add_amount_and_count)


# --- layouts -------------------------------------------------------------------------------

PARTITIONED_YELLOW = "yellow_trips_partitioned"


def _partitioned_yellow(spark: SparkSession, data_dir: str, rebuild: bool = False) -> DataFrame:
    """The date-partitioned yellow table, reused while its source is unchanged."""
    lake = _lake(spark, data_dir)
    return layout.ensure_partitioned_table(
        lake.yellow(), lake.path("yellow_trips"), PARTITIONED_YELLOW, "tpep_pickup_datetime", "pickup_date", ["VendorID"], rebuild
    )


def build_partitioned_yellow_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips copied into a table partitioned by pickup date and sorted
    by vendor within each file (always rewritten)."""
    return _partitioned_yellow(spark, data_dir, rebuild=True)


def yellow_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout.partition_stats(_partitioned_yellow(spark, data_dir), PARTITIONED_YELLOW, "pickup_date")


def active_vendors(spark: SparkSession, data_dir: str, lo: str = "2024-06-01", hi: str = "2024-06-30") -> DataFrame:
    """Vendors seen in a pickup-date range, reading only those partitions."""
    table = _partitioned_yellow(spark, data_dir)
    return layout.scan_dates(table, "pickup_date", lo, hi).select("VendorID").distinct()


def vendor_trip_count(
    spark: SparkSession, data_dir: str, vendor: int = 1, lo: str = "2024-06-01", hi: str = "2024-12-31"
) -> DataFrame:
    """One vendor's trips in a pickup-date range on the partitioned, vendor-sorted table."""
    table = _partitioned_yellow(spark, data_dir)
    return (
        layout.scan_dates(table, "pickup_date", lo, hi)
        .where(F.col("VendorID") == vendor)
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def scan_trip_periods(
    spark: SparkSession, data_dir: str, periods: tuple[str, ...] = ("2024-01", "2024-02", "2024-03")
) -> DataFrame:
    """Yellow rows loaded from the files of the listed monthly periods."""
    return layout.scan_periods(_lake(spark, data_dir).yellow(), "yellow", periods)


def register_external_trip_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw trip tables over their files and count them by name."""
    lake = _lake(spark, data_dir)
    parts = []
    for name in ("yellow_trips", "green_trips", "fhv_trips"):
        table = catalog.external_table(spark, name, lake.path(name))
        parts.append(
            spark.table(name)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count", F.lit(len(table.columns)).alias("column_count"))
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- landing folder ----------------------------------------------------------------------


def route_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each landing file to its dataset by name and file the routed
    ones under ``<workspace>/routed/dataset=<name>``; sources stay in place."""
    lake = _lake(spark, data_dir)
    routed = landing.route_files(lake.landing())
    (
        routed.where(F.col("dataset").isNotNull())
        .select("path", "modificationTime", "length", "content", "period", "dataset")
        .write.mode("overwrite")
        .partitionBy("dataset")
        .parquet(f"{session.workspace(spark)}/routed")
    )
    return routed.select("path", "dataset", "period", "length")


def convert_landing_trip_csv(spark: SparkSession, data_dir: str, service: str = "yellow") -> DataFrame:
    """Typed rows of one service's landing extracts, written to the lake under
    their source period; rejected lines go to a quarantine with file and line."""
    lake = _lake(spark, data_dir)
    files = ingest.service_files(lake.landing(), service)
    root = session.workspace(spark)
    # Accepted rows and rejects come from one parse, kept for both writes.
    parsed = ingest.parse_trips(files, service).persist()
    try:
        parsed.rows.write.mode("overwrite").partitionBy("period").parquet(f"{root}/lake/{service}_converted")
        parsed.rejects.write.mode("overwrite").partitionBy("period").parquet(f"{root}/quarantine/{service}_converted")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{root}/lake/{service}_converted").drop("period")


def landing_rejects(spark: SparkSession, data_dir: str, service: str = "yellow") -> DataFrame:
    """Rejected lines of a service's landing extracts per file and reason:
    the load report that goes with the quarantine."""
    lake = _lake(spark, data_dir)
    _, rejects = ingest.convert_trips(ingest.service_files(lake.landing(), service), service)
    return rejects.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("lines"))


def backfill_trip_periods(
    spark: SparkSession,
    data_dir: str,
    service: str = "yellow",
    first: str = "2025-01",
    last: str = "2025-06",
    skip_missing: bool = False,
    files_per_period: int | None = None,
) -> DataFrame:
    """Load a service's monthly extracts for a range of periods into the
    period-partitioned lake table ``<service>_tripdata``; a rerun replaces
    only its periods."""
    lake = _lake(spark, data_dir)
    root = session.workspace(spark)
    target = f"{root}/lake/{service}_tripdata"
    loaded, _ = ingest.backfill(
        lake.landing(), service, first, last, target, f"{root}/quarantine/{service}_tripdata", skip_missing, files_per_period
    )
    table = catalog.external_table(spark, f"{service}_tripdata", target, schema=ingest.lake_schema(service))
    return table.where(F.col("period").isin(loaded))


def scan_lake_periods(
    spark: SparkSession,
    data_dir: str,
    service: str = "yellow",
    periods: tuple[str, ...] = ("2025-01", "2025-02", "2025-03"),
) -> DataFrame:
    """Load the service's extracts for the listed months into the
    period-partitioned lake, then read the lake back by period folder: only
    the listed periods' folders are listed and read, as a year/month glob
    would."""
    root = session.workspace(spark)
    target = f"{root}/lake/{service}_tripdata"
    loaded, _ = ingest.load_periods(_lake(spark, data_dir).landing(), service, periods, target, f"{root}/quarantine/{service}_tripdata", True)
    return layout.read_periods(spark, target, loaded, ingest.lake_schema(service))


def refresh_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the ``taxi_zone_lookup`` table with the landing zone CSV."""
    rows, rejects = ingest.parse_zones(_lake(spark, data_dir).landing())
    rejects.write.mode("overwrite").parquet(f"{session.workspace(spark)}/quarantine/taxi_zone_lookup")
    return catalog.publish_table(rows, "taxi_zone_lookup")


def ingest_accident_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed rows of the yearly accident archives, published as the table
    ``road_accidents`` partitioned by OBJECTID range bucket."""
    rows, rejects = ingest.conform_accidents(_lake(spark, data_dir).landing())
    rejects.write.mode("overwrite").parquet(f"{session.workspace(spark)}/quarantine/road_accidents")
    return layout.range_partitioned_table(rows, "road_accidents", "OBJECTID", "objectid_bucket", 0, 100, 10)


def accident_range_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed accident rows per OBJECTID range bucket."""
    return ingest.accident_buckets(ingest_accident_archives(spark, data_dir))


def infer_landing_csv_schema(spark: SparkSession, data_dir: str, service: str = "yellow") -> DataFrame:
    """Column types inferred from the values of a service's landing CSV extracts."""
    files = landing.select_files(_lake(spark, data_dir).landing(), f"{service}_tripdata_*.csv")
    return ingest.infer_types(files)


def scan_landing_csv_table(spark: SparkSession, data_dir: str, service: str = "yellow") -> DataFrame:
    """A service's landing extracts laid out as CSV, one folder per month, and
    registered as the text table ``<service>_landing_csv`` over all of them."""
    rows = ingest.csv_text_table(_lake(spark, data_dir).landing(), service)
    name = f"{service}_landing_csv"
    folder, plain = session.new_build(spark, name), {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    rows.write.partitionBy("period").options(**plain).csv(folder)
    return catalog.external_table(spark, name, folder, "csv", rows.schema, **plain)


def clean_trip_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each service's raw trips with every source line once, published as
    ``<service>_trips_clean`` by source period; returns rows read and kept."""
    lake, report = _lake(spark, data_dir), []
    for service in ("yellow", "green", "fhv"):
        raw = lake.service(service)
        clean = catalog.publish_table(ingest.once_per_source_line(raw), f"{service}_trips_clean", partition_by=["period"])
        period = F.regexp_extract("source_file", r"_tripdata_(\d{4}-\d{2})", 1).alias("period")
        read = raw.groupBy(period).agg(F.count("*").alias("rows_read"))
        kept = clean.groupBy("period").agg(F.count("*").alias("rows_kept"))
        report.append(read.join(kept, "period").select(F.lit(service).alias("service"), "period", "rows_read", "rows_kept"))
    return report[0].union(report[1]).union(report[2])


def district_accident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road accidents per year and district by severity and kind of road user."""
    rows, _ = ingest.conform_accidents(_lake(spark, data_dir).landing())
    return ingest.district_accidents(rows)


def accident_black_spots(spark: SparkSession, data_dir: str, radius: float = 100.0) -> DataFrame:
    """Every road accident with the number of others within 100 metres."""
    rows, _ = ingest.conform_accidents(_lake(spark, data_dir).landing())
    return ingest.accident_black_spots(rows, radius)


def staged_fhv_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared tests of the for-hire models, published as ``fhv_quality_report``."""
    lake = _lake(spark, data_dir)
    staged = models.stage_fhv(lake.fhv())
    suite = quality.fhv_suite(staged, models.fact_fhv_trips(staged, models.dim_zones(lake.zones())), lake.zones())
    return catalog.publish_table(quality.run_suite(*suite), "fhv_quality_report")


def _landed(lake: Lake, service: str) -> DataFrame:
    """The trips of all landed months, loaded under their source period."""
    files, root = lake.landing(), session.workspace(lake.spark)
    period = F.regexp_extract("name", r"_tripdata_(\d{4}-\d{2})", 1)
    months = sorted(r[0] for r in ingest.service_files(files, service).select(period).distinct().collect())
    target = f"{root}/lake/{service}_landed"
    loaded, _ = ingest.load_periods(files, service, months, target, f"{root}/quarantine/{service}_landed")
    return layout.read_periods(lake.spark, target, loaded, ingest.lake_schema(service)).drop("period")


def _with_landed(lake: Lake, service: str) -> DataFrame:
    """Held trips and those of all landed months."""
    return lake.service(service).unionByName(_landed(lake, service))


def publish_landed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the landed months to the trips already held and republish the fact
    table and the revenue mart over both; returns the mart."""
    lake = _lake(spark, data_dir)
    green, yellow = models.stage_green(_with_landed(lake, "green")), models.stage_yellow(_with_landed(lake, "yellow"))
    fact = catalog.publish_table(models.fact_trips(green, yellow, models.dim_zones(lake.zones())), "fact_trips_landed")
    return catalog.publish_table(models.monthly_zone_revenue(fact), "dm_monthly_zone_revenue_landed")


def restate_trip_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table and the revenue mart of the trips held, bring
    both up to date with the landed months by rewriting only the pickup months
    those touch, and return the revenue rows that changed."""
    lake, services = _lake(spark, data_dir), ("green", "yellow")
    held = {service: lake.service(service) for service in services}
    tables = restate.build_by_month(held, lake.zones(), "fact_trips_current", "dm_monthly_zone_revenue_current")
    landed = {service: _landed(lake, service) for service in services}
    trips = {service: held[service].unionByName(landed[service]) for service in services}
    return restate.restate_months(trips, lake.zones(), restate.pickup_months(landed), *tables)


# --- operations ------------------------------------------------------------------------------


def audit_trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charged totals against the sum of their parts per service, vendor and
    month; the wrong trips are published as ``wrong_trip_totals``."""
    lake = _lake(spark, data_dir)
    trips = operations.charge_differences(models.stage_green(lake.green()), models.stage_yellow(lake.yellow())).persist()
    try:
        catalog.publish_table(trips.where("difference != 0"), "wrong_trip_totals")
        return catalog.publish_table(operations.audit_charges(trips), "trip_total_audit")
    finally:
        trips.unpersist()


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of the travel time between two zones."""
    lake = _lake(spark, data_dir)
    green, yellow = models.stage_green(lake.green()), models.stage_yellow(lake.yellow())
    return operations.route_travel_times(models.fact_trips(green, yellow, models.dim_zones(lake.zones())))


def base_fleet_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most for-hire trips that each dispatching base has under way at once."""
    return operations.fleet_peaks(_lake(spark, data_dir).fhv())


def forecast_zone_demand(spark: SparkSession, data_dir: str, month: str = "2024-12") -> DataFrame:
    """Yellow pickups per zone and day of a month, forecast from the trips before it."""
    lake = _lake(spark, data_dir)
    return operations.forecast_zone_demand(lake.yellow(), lake.zones(), month)


# --- tip model -----------------------------------------------------------------------------


def _feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return tips.feature_table(_lake(spark, data_dir).yellow())


def tip_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tip-model table, published as ``tip_features`` with declared names and types."""
    return catalog.publish_table(_feature_table(spark, data_dir), "tip_features")


def tip_data_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled feature rows with a reproducible train/eval assignment."""
    return tips.split(_feature_table(spark, data_dir))


def _fitted(spark: SparkSession, data_dir: str):
    features = _feature_table(spark, data_dir)
    return tips.train(features), features


def train_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tip regression on every labelled row, save it with its
    preprocessing under ``<workspace>/models/tip_model``, and report the fit."""
    model, features = _fitted(spark, data_dir)
    model.write().overwrite().save(f"{session.workspace(spark)}/models/tip_model")
    return tips.fit_summary(model, features)


def tip_feature_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each model feature over the labelled rows."""
    return tips.feature_info(tips.labelled(_feature_table(spark, data_dir)))


def evaluate_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression error measures of the tip model on the labelled rows."""
    model, features = _fitted(spark, data_dir)
    return tips.evaluate(model, features)


def predict_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row with the tip model's prediction."""
    model, features = _fitted(spark, data_dir)
    return tips.predict(model, features)


def explain_tip_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled row's prediction with its three largest feature attributions."""
    model, features = _fitted(spark, data_dir)
    return tips.explain(model, features, tips.labelled(features))


def monitor_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors, per landed month, of the tip model trained on the trips already held."""
    model, features = _fitted(spark, data_dir)
    rows, _ = ingest.convert_trips(ingest.service_files(_lake(spark, data_dir).landing(), "yellow"), "yellow")
    return tips.monitor(model, features, tips.feature_table(rows, ["period"]))


def tune_tip_model(spark: SparkSession, data_dir: str, trials: int = 5, parallelism: int = 2) -> DataFrame:
    """Random search over the L1 and L2 penalties; saves the best model under
    ``<workspace>/models/tip_model_tuned`` and returns every trial."""
    rows = tips.split(_feature_table(spark, data_dir))
    best, results = tips.tune(rows, trials, parallelism)
    best.write().overwrite().save(f"{session.workspace(spark)}/models/tip_model_tuned")
    return spark.createDataFrame(
        [(r["trial"], r["l1"], r["l2"], r["eval_rmse"], r["is_best"]) for r in results],
        "trial int, l1 double, l2 double, eval_rmse double, is_best boolean",
    )


def batch_predict_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green trips scored in bounded Arrow batches by a caller-supplied model
    (here the stand-in: duration is five times the distance)."""
    green = _lake(spark, data_dir).green()
    needed = green.select("VendorID", "lpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance")
    return score_batches(needed, stand_in_duration, "predicted_duration")


# --- ride streams ---------------------------------------------------------------------------


def _ride_stream(spark: SparkSession, data_dir: str, lateness: str | None = None):
    session.prepare(spark)
    source = table_path(data_dir, RIDE_MESSAGES)
    messages = rides.distinct_messages(rides.read_file_topic(spark, source), lateness=lateness)
    return source, messages


def read_ride_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the rides topic from its earliest offset into typed columns
    beside the envelope; returns what the checkpointed sink has committed."""
    source, messages = _ride_stream(spark, data_dir)
    loc = session.stream_location(spark, "read_ride_stream", source)
    out = rides.decoded(messages)
    rides.run_to_files(out, f"{loc}/output", f"{loc}/checkpoint")
    return rides.read_back(spark, f"{loc}/output", out.schema)


def validate_ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each ride message: valid ones go on to a clean topic, the folder
    ``status=valid``, the rest to a quarantine folder per reason; returns every
    status."""
    source, messages = _ride_stream(spark, data_dir)
    loc = session.stream_location(spark, "validate_ride_messages", source)
    checked = rides.with_status(messages).select("key", "value", "topic", "partition", "offset", "timestamp", "status")
    rides.run_to_files(checked, f"{loc}/messages", f"{loc}/checkpoint", partition_by=("status",))
    return rides.read_back(spark, f"{loc}/messages", checked.schema).select("partition", "offset", "status")


def branch_rides_by_price(spark: SparkSession, data_dir: str, threshold: float = 40.0) -> DataFrame:
    """Forward each valid ride message unchanged to the high- or low-amount
    topic; the sink keeps one folder per output topic."""
    source, messages = _ride_stream(spark, data_dir)
    loc = session.stream_location(spark, "branch_rides_by_price", source)
    out = rides.branch(rides.valid_rides(messages), threshold)
    rides.run_to_files(out, f"{loc}/topics", f"{loc}/checkpoint", partition_by=("out_topic",))
    return rides.read_back(spark, f"{loc}/topics", out.schema).select("partition", "offset", "out_topic", "key", "value")


def _updates_job(spark: SparkSession, name: str, source: str, counts: DataFrame, keys: list[str]) -> DataFrame:
    loc = session.stream_location(spark, name, source)
    rides.run_for_each_batch(counts, rides.replace_batch_folder(f"{loc}/updates"), f"{loc}/checkpoint", mode="update")
    schema = T.StructType(counts.schema.fields + [T.StructField("batch_id", T.LongType())])
    return rides.latest_per_key(rides.read_back(spark, f"{loc}/updates", schema), keys).select(*counts.columns)


def running_vendor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of valid ride messages per payload vendor, without
    expiry; each micro-batch emits the updated counts."""
    source, messages = _ride_stream(spark, data_dir)
    counts = rides.running_count(rides.valid_rides(messages))
    return _updates_job(spark, "running_vendor_count", source, counts, ["vendorId"])


def tumbling_vendor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ride messages per vendor in one-minute tumbling windows of the
    message timestamp, however late a message arrives."""
    source, messages = _ride_stream(spark, data_dir)
    counts = rides.tumbling_count(rides.valid_rides(messages))
    return _updates_job(spark, "tumbling_vendor_count", source, counts, ["vendorId", "window_start"])


def tumbling_count_with_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-minute vendor count with window state forgotten after one
    hour; messages later than that are dropped."""
    source, messages = _ride_stream(spark, data_dir, "1 hour")
    counts = rides.tumbling_count(rides.valid_rides(messages))
    return _updates_job(spark, "tumbling_count_with_expiry", source, counts, ["vendorId", "window_start"])


def vendor_feed_sessions(spark: SparkSession, data_dir: str, silence: str = "10 minutes") -> DataFrame:
    """Each vendor's unbroken runs of valid ride messages. Every micro-batch
    writes all runs as they then stand; the last one's are returned."""
    source, messages = _ride_stream(spark, data_dir)
    loc = session.stream_location(spark, f"vendor_feed_sessions-{silence.replace(' ', '_')}", source)
    runs = rides.vendor_sessions(rides.valid_rides(messages), silence)
    rides.run_for_each_batch(runs, rides.replace_batch_folder(f"{loc}/sessions"), f"{loc}/checkpoint", mode="complete")
    schema = T.StructType(runs.schema.fields + [T.StructField("batch_id", T.LongType())])
    written = rides.read_back(spark, f"{loc}/sessions", schema)
    last = written.agg(F.max("batch_id")).first()[0]
    return written.where(F.col("batch_id") == last).select(*runs.columns)


def archive_ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand each micro-batch of decoded valid ride messages to an output
    action that appends it to the archive table exactly once."""
    source, messages = _ride_stream(spark, data_dir)
    loc = session.stream_location(spark, "archive_ride_messages", source)
    valid = rides.valid_rides(messages).select("partition", "offset", "timestamp", *rides.RIDE_FIELDS)
    rides.run_for_each_batch(valid, rides.replace_batch_folder(f"{loc}/archive"), f"{loc}/checkpoint")
    return rides.read_back(spark, f"{loc}/archive", valid.schema).select(*valid.columns)


def publish_rides_json(spark: SparkSession, data_dir: str, partitions: int = 4) -> DataFrame:
    """Publish yellow trips as keyed JSON ride messages to a file topic
    (replacing an earlier publication) and return the published messages."""
    lake = _lake(spark, data_dir)
    path = f"{session.workspace(spark)}/topics/rides_json"
    messages = rides.ride_messages(lake.yellow())
    out = rides.assign_partitions(messages, partitions)
    out.write.mode("overwrite").partitionBy("topic", "partition").parquet(path)
    return spark.read.parquet(path).select("topic", "key", "value")


def _publish_avro(spark: SparkSession, data_dir: str, partitions: int = 4) -> str:
    lake = _lake(spark, data_dir)
    path = f"{session.workspace(spark)}/topics/rides_avro"
    out = rides.assign_partitions(rides.avro_rides(lake.yellow()), partitions)
    (
        out.write.mode("overwrite")
        .format(rides.AVRO_FORMAT)
        .option("avroSchema", rides.avro_record_schema())
        .partitionBy("topic", "partition")
        .save(path)
    )
    return path


def publish_rides_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish yellow trips as Avro ride messages with declared key and value
    schemas, and return the published messages decoded back."""
    path = _publish_avro(spark, data_dir)
    published = spark.read.format(rides.AVRO_FORMAT).schema(rides.AVRO_TOPIC_SCHEMA).load(path)
    return rides.flatten_avro(published).select("key_vendorId", *rides.RIDE_FIELDS)


def read_rides_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the Avro rides topic, then read it as a checkpointed stream
    into typed columns with topic, partition and offset."""
    path = _publish_avro(spark, data_dir)
    # The checkpoint belongs to this publication's files: a rerun over the
    # same files resumes, a new publication is read from its start.
    files = sorted(spark.read.format(rides.AVRO_FORMAT).schema(rides.AVRO_TOPIC_SCHEMA).load(path).inputFiles())
    loc = session.stream_location(spark, "read_rides_avro", path + "\n" + "\n".join(files))
    stream = spark.readStream.format(rides.AVRO_FORMAT).schema(rides.AVRO_TOPIC_SCHEMA).load(path)
    out = rides.flatten_avro(stream)
    rides.run_to_files(out, f"{loc}/output", f"{loc}/checkpoint")
    return rides.read_back(spark, f"{loc}/output", out.schema)
