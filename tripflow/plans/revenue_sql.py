"""Reference SQL of the revenue reports over raw trips."""

from __future__ import annotations

UNION_COMMON_TRIP_COLUMNS_SQL = """
    SELECT VendorID, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
      store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance,
      fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
      payment_type, congestion_surcharge, source_file, source_line, 'green' AS service_type
    FROM green_trips
    UNION ALL
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
      store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance,
      fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
      payment_type, congestion_surcharge, source_file, source_line, 'yellow'
    FROM yellow_trips"""

TRIPS_PER_SERVICE_SQL = f"""
    SELECT service_type, count(*) AS trips FROM ({UNION_COMMON_TRIP_COLUMNS_SQL}) GROUP BY 1"""

MONTHLY_LOCATION_REVENUE_SQL = f"""
    SELECT PULocationID AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month, service_type,
      sum(fare_amount) AS revenue_monthly_fare, sum(extra) AS revenue_monthly_extra,
      sum(mta_tax) AS revenue_monthly_mta_tax, sum(tip_amount) AS revenue_monthly_tip_amount,
      sum(tolls_amount) AS revenue_monthly_tolls_amount,
      sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
      sum(total_amount) AS revenue_monthly_total_amount,
      sum(congestion_surcharge) AS revenue_monthly_congestion_surcharge,
      avg(passenger_count) AS avg_monthly_passenger_count, avg(trip_distance) AS avg_monthly_trip_distance
    FROM ({UNION_COMMON_TRIP_COLUMNS_SQL}) GROUP BY 1, 2, 3"""


def _hourly(table: str, pickup: str) -> str:
    return f"""
    SELECT date_trunc('hour', {pickup}) AS hour, PULocationID AS zone,
           sum(total_amount) AS amount, count(*) AS number_records
    FROM {table} WHERE {pickup} >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY 1, 2"""


GREEN_HOURLY_REVENUE_SQL = _hourly("green_trips", "lpep_pickup_datetime")
YELLOW_HOURLY_REVENUE_SQL = _hourly("yellow_trips", "tpep_pickup_datetime")

HOURLY_REVENUE_COMBINED_SQL = f"""
    SELECT coalesce(g.hour, y.hour) AS hour, coalesce(g.zone, y.zone) AS zone,
      g.amount AS green_amount, g.number_records AS green_number_records,
      y.amount AS yellow_amount, y.number_records AS yellow_number_records
    FROM ({GREEN_HOURLY_REVENUE_SQL}) g
    FULL OUTER JOIN ({YELLOW_HOURLY_REVENUE_SQL}) y ON g.hour = y.hour AND g.zone = y.zone"""

HOURLY_REVENUE_WITH_ZONES_SQL = f"""
    SELECT c.hour, z.locationid, c.green_amount, c.green_number_records, c.yellow_amount,
           c.yellow_number_records, z.borough, z.zone, z.service_zone
    FROM ({HOURLY_REVENUE_COMBINED_SQL}) c JOIN taxi_zones z ON c.zone = z.locationid"""

KEYED_REDUCE_HOURLY_REVENUE_SQL = """
    SELECT date_trunc('hour', lpep_pickup_datetime) AS hour, PULocationID AS zone,
           sum(total_amount) AS revenue, count(*) AS count
    FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY 1, 2"""
