"""Jobs compared with their reference SQL, run by DuckDB over the same raw tables."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from tripflow import jobs
from tripflow.ml import tips_sql
from tripflow.plans import model_sql, operations_sql, quality_sql, report_sql, revenue_sql
from tripflow.streaming import rides_sql

TABLES = ["yellow_trips", "green_trips", "fhv_trips", "taxi_zones", "ride_messages", "landing_files"]

CASES = {
    jobs.stage_green_trips: model_sql.STAGED_GREEN_TRIPS_SQL,
    jobs.stage_yellow_trips: model_sql.STAGED_YELLOW_TRIPS_SQL,
    jobs.stage_fhv_trips: model_sql.STAGED_FHV_TRIPS_SQL,
    jobs.build_dim_zones: model_sql.DIM_ZONES_SQL,
    jobs.build_fact_trips: model_sql.FACT_TRIPS_SQL,
    jobs.build_fact_fhv_trips: model_sql.FACT_FHV_TRIPS_SQL,
    jobs.monthly_zone_revenue: model_sql.MONTHLY_ZONE_REVENUE_SQL,
    jobs.nightly_trip_refresh: model_sql.MONTHLY_ZONE_REVENUE_SQL,
    jobs.model_row_counts: model_sql.MODEL_ROW_COUNTS_SQL,
    jobs.check_unique_tripid: quality_sql.DUPLICATE_TRIPIDS_SQL,
    jobs.check_not_null: quality_sql.NULL_COUNTS_SQL,
    jobs.check_zone_relationships: quality_sql.ORPHAN_ZONE_IDS_SQL,
    jobs.check_accepted_payment_types: quality_sql.UNACCEPTED_PAYMENT_TYPES_SQL,
    jobs.trip_quality_report: quality_sql.TRIP_QUALITY_REPORT_SQL,
    jobs.trips_on_day: report_sql.TRIPS_ON_DAY_SQL,
    jobs.largest_tip_day: report_sql.LARGEST_TIP_DAY_SQL,
    jobs.top_destination: report_sql.TOP_DESTINATION_SQL,
    jobs.priciest_route: report_sql.PRICIEST_ROUTE_SQL,
    jobs.top_routes: report_sql.TOP_ROUTES_SQL,
    jobs.longest_trip_per_day: report_sql.LONGEST_TRIP_PER_DAY_SQL,
    jobs.top_dispatch_bases: report_sql.TOP_DISPATCH_BASES_SQL,
    jobs.fhv_volume: report_sql.FHV_VOLUME_SQL,
    jobs.day_trips_by_base: report_sql.DAY_TRIPS_BY_BASE_SQL,
    jobs.trips_for_bases: report_sql.TRIPS_FOR_BASES_SQL,
    jobs.service_share: report_sql.SERVICE_SHARE_SQL,
    jobs.busiest_fhv_month: report_sql.BUSIEST_FHV_MONTH_SQL,
    jobs.fhv_monthly_zone_trips: report_sql.FHV_MONTHLY_ZONE_TRIPS_SQL,
    jobs.payment_type_summary: report_sql.PAYMENT_TYPE_SUMMARY_SQL,
    jobs.out_of_period_trips: report_sql.OUT_OF_PERIOD_TRIPS_SQL,
    jobs.zone_pickup_coverage: report_sql.ZONE_PICKUP_COVERAGE_SQL,
    jobs.base_id_labels: report_sql.BASE_ID_LABELS_SQL,
    jobs.scan_trip_periods: report_sql.SCAN_TRIP_PERIODS_SQL,
    jobs.build_partitioned_yellow_table: report_sql.PARTITIONED_YELLOW_SQL,
    jobs.yellow_partition_stats: report_sql.YELLOW_PARTITION_STATS_SQL,
    jobs.active_vendors: report_sql.ACTIVE_VENDORS_SQL,
    jobs.vendor_trip_count: report_sql.VENDOR_TRIP_COUNT_SQL,
    jobs.register_external_trip_tables: report_sql.REGISTERED_TABLE_COUNTS_SQL,
    jobs.union_common_trip_columns: revenue_sql.UNION_COMMON_TRIP_COLUMNS_SQL,
    jobs.trips_per_service: revenue_sql.TRIPS_PER_SERVICE_SQL,
    jobs.monthly_location_revenue: revenue_sql.MONTHLY_LOCATION_REVENUE_SQL,
    jobs.hourly_zone_revenue: revenue_sql.GREEN_HOURLY_REVENUE_SQL,
    jobs.hourly_revenue_combined: revenue_sql.HOURLY_REVENUE_COMBINED_SQL,
    jobs.hourly_revenue_with_zones: revenue_sql.HOURLY_REVENUE_WITH_ZONES_SQL,
    jobs.keyed_reduce_hourly_revenue: revenue_sql.KEYED_REDUCE_HOURLY_REVENUE_SQL,
    jobs.tip_feature_table: tips_sql.TIP_FEATURE_TABLE_SQL,
    jobs.batch_predict_duration: tips_sql.BATCH_PREDICT_DURATION_SQL,
    jobs.read_ride_stream: rides_sql.READ_RIDE_STREAM_SQL,
    jobs.validate_ride_messages: rides_sql.VALIDATE_RIDE_MESSAGES_SQL,
    jobs.branch_rides_by_price: rides_sql.BRANCH_RIDES_BY_PRICE_SQL,
    jobs.running_vendor_count: rides_sql.RUNNING_VENDOR_COUNT_SQL,
    jobs.tumbling_vendor_count: rides_sql.TUMBLING_VENDOR_COUNT_SQL,
    jobs.vendor_feed_sessions: rides_sql.VENDOR_SESSIONS_SQL,
    jobs.audit_trip_totals: operations_sql.CHARGE_AUDIT_SQL,
    jobs.route_travel_times: operations_sql.ROUTE_TRAVEL_TIMES_SQL,
    jobs.base_fleet_peaks: operations_sql.FLEET_PEAKS_SQL,
    jobs.archive_ride_messages: rides_sql.ARCHIVE_RIDE_MESSAGES_SQL,
    jobs.publish_rides_avro: rides_sql.PUBLISHED_AVRO_RIDES_SQL,
}


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bin", bytes(v))
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", float(f"{v:.9g}"))
    if isinstance(v, decimal.Decimal):
        return ("f", float(f"{float(v):.12g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("o", v)


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def con(small):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM '{small}/{t}.parquet'")
    return c


@pytest.mark.parametrize("job", list(CASES), ids=lambda f: f.__name__)
def test_job_matches_reference_sql(spark, con, small, job):
    got = _rows(job(spark, small).collect())
    expected = _rows(con.execute(CASES[job]).fetchall())
    assert got == expected
