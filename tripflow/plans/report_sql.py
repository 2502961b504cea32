"""Reference SQL of the trip reports, over the raw tables registered as
views under their own names. Timestamps are read in UTC."""

from __future__ import annotations

from tripflow.plans.model_sql import FACT_FHV_TRIPS_SQL, FACT_TRIPS_SQL

TRIPS_ON_DAY_SQL = """
    SELECT count(*) AS trips FROM yellow_trips
    WHERE CAST(tpep_pickup_datetime AS DATE) = DATE '2024-01-15'"""

LARGEST_TIP_DAY_SQL = """
    SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, tip_amount FROM yellow_trips
    WHERE month(tpep_pickup_datetime) = 1
    ORDER BY tip_amount DESC NULLS LAST, tpep_pickup_datetime LIMIT 1"""

TOP_DESTINATION_SQL = """
    WITH origin_ids AS (
      SELECT z.locationid FROM taxi_zones z
      JOIN (SELECT zone FROM taxi_zones WHERE locationid = 161) o ON z.zone = o.zone)
    SELECT coalesce(d.zone, 'Unknown') AS dropoff_zone, count(*) AS trips
    FROM yellow_trips t LEFT JOIN taxi_zones d ON t.DOLocationID = d.locationid
    WHERE t.PULocationID IN (SELECT locationid FROM origin_ids)
    GROUP BY 1 ORDER BY trips DESC, dropoff_zone LIMIT 1"""

PRICIEST_ROUTE_SQL = """
    WITH best AS (
      SELECT PULocationID AS pickup_locationid, DOLocationID AS dropoff_locationid,
             avg(fare_amount) AS avg_fare
      FROM yellow_trips GROUP BY 1, 2
      ORDER BY avg_fare DESC NULLS LAST, pickup_locationid, dropoff_locationid LIMIT 1)
    SELECT b.pickup_locationid, b.dropoff_locationid,
           coalesce(p.zone, 'Unknown') || ' / ' || coalesce(d.zone, 'Unknown') AS route, b.avg_fare
    FROM best b
    LEFT JOIN taxi_zones p ON b.pickup_locationid = p.locationid
    LEFT JOIN taxi_zones d ON b.dropoff_locationid = d.locationid"""

TOP_ROUTES_SQL = """
    SELECT coalesce(p.zone, 'Unknown') || ' / ' || coalesce(d.zone, 'Unknown') AS route, count(*) AS trips
    FROM fhv_trips t
    LEFT JOIN taxi_zones p ON t.PULocationID = p.locationid
    LEFT JOIN taxi_zones d ON t.DOLocationID = d.locationid
    GROUP BY 1 ORDER BY trips DESC, route"""

LONGEST_TRIP_PER_DAY_SQL = """
    SELECT CAST(pickup_datetime AS DATE) AS pickup_date,
           max(CAST(floor(epoch(dropoff_datetime)) AS BIGINT)
               - CAST(floor(epoch(pickup_datetime)) AS BIGINT)) AS max_duration_seconds
    FROM fhv_trips GROUP BY 1 ORDER BY max_duration_seconds DESC NULLS LAST, pickup_date"""

TOP_DISPATCH_BASES_SQL = """
    SELECT dispatching_base_num, count(*) AS trips FROM fhv_trips
    GROUP BY 1 ORDER BY trips DESC, dispatching_base_num NULLS LAST"""

FHV_VOLUME_SQL = """
    SELECT count(*) AS trips, count(DISTINCT dispatching_base_num) AS distinct_bases
    FROM fhv_trips WHERE year(pickup_datetime) = 2024"""

DAY_TRIPS_BY_BASE_SQL = """
    SELECT * FROM fhv_trips WHERE CAST(dropoff_datetime AS DATE) = DATE '2024-03-15'
    ORDER BY dispatching_base_num NULLS FIRST"""

TRIPS_FOR_BASES_SQL = """
    SELECT count(*) AS trips FROM fhv_trips
    WHERE dispatching_base_num IN ('B03150', 'B02577', 'B02891')
      AND CAST(dropoff_datetime AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'"""

SERVICE_SHARE_SQL = f"""
    WITH per AS (SELECT service_type, count(*) AS trips FROM ({FACT_TRIPS_SQL}) GROUP BY 1)
    SELECT service_type, trips, round(100.0 * trips / (SELECT sum(trips) FROM per), 1) AS share_pct
    FROM per"""

BUSIEST_FHV_MONTH_SQL = f"""
    SELECT date_trunc('month', pickup_datetime) AS pickup_month, count(*) AS trips
    FROM ({FACT_FHV_TRIPS_SQL}) GROUP BY 1 ORDER BY trips DESC, pickup_month LIMIT 1"""

PAYMENT_TYPE_SUMMARY_SQL = f"""
    SELECT service_type, payment_type,
      CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
        WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END
        AS payment_type_description,
      count(*) AS trips, sum(total_amount) AS total_amount, sum(tip_amount) AS tip_amount
    FROM ({FACT_TRIPS_SQL}) GROUP BY 1, 2"""

OUT_OF_PERIOD_TRIPS_SQL = """
    WITH t AS (
      SELECT 'yellow' AS service, source_file, tpep_pickup_datetime AS pickup FROM yellow_trips
      UNION ALL SELECT 'green', source_file, lpep_pickup_datetime FROM green_trips
      UNION ALL SELECT 'fhv', source_file, pickup_datetime FROM fhv_trips)
    SELECT service, period, pickup_month, count(*) AS trips FROM (
      SELECT service, nullif(regexp_extract(source_file, '_tripdata_(\\d{4}-\\d{2})', 1), '') AS period,
             strftime(pickup, '%Y-%m') AS pickup_month FROM t)
    WHERE pickup_month <> period GROUP BY 1, 2, 3"""

ZONE_PICKUP_COVERAGE_SQL = """
    WITH c AS (SELECT PULocationID AS locationid, count(*) AS trips FROM yellow_trips
               WHERE PULocationID IS NOT NULL GROUP BY 1)
    SELECT coalesce(z.locationid, c.locationid) AS locationid, z.borough, z.zone,
           coalesce(c.trips, 0) AS trips
    FROM taxi_zones z FULL OUTER JOIN c ON z.locationid = c.locationid"""

BASE_ID_LABELS_SQL = """
    WITH b AS (SELECT DISTINCT dispatching_base_num FROM fhv_trips),
    n AS (SELECT dispatching_base_num,
            CASE WHEN regexp_full_match(trim(substr(dispatching_base_num, 2), concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))), '[+-]?[0-9]+')
                 THEN TRY_CAST(trim(substr(dispatching_base_num, 2), concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))) AS BIGINT) END AS n FROM b),
    h AS (SELECT dispatching_base_num, n, lower(hex(abs(n))) AS digits FROM n)
    SELECT dispatching_base_num,
      CASE WHEN n IS NOT NULL THEN
        (CASE WHEN n % 7 = 0 THEN 's/' WHEN n % 3 = 0 THEN 'a/' ELSE 'e/' END)
        || (CASE WHEN n < 0 THEN '-' ELSE '' END)
        || (CASE WHEN length(digits) < (CASE WHEN n < 0 THEN 2 ELSE 3 END)
                 THEN lpad(digits, CASE WHEN n < 0 THEN 2 ELSE 3 END, '0') ELSE digits END)
      END AS base_id
    FROM h"""

SCAN_TRIP_PERIODS_SQL = """
    SELECT * FROM yellow_trips
    WHERE regexp_extract(source_file, '_tripdata_(\\d{4}-\\d{2})', 1) IN ('2024-01', '2024-02', '2024-03')"""

PARTITIONED_YELLOW_SQL = """
    SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM yellow_trips"""

YELLOW_PARTITION_STATS_SQL = """
    SELECT 'yellow_trips_partitioned' AS table_name,
           strftime(CAST(tpep_pickup_datetime AS DATE), '%Y%m%d') AS partition_id, count(*) AS total_rows
    FROM yellow_trips GROUP BY 2 ORDER BY total_rows DESC, partition_id"""

ACTIVE_VENDORS_SQL = """
    SELECT DISTINCT VendorID FROM yellow_trips
    WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'"""

VENDOR_TRIP_COUNT_SQL = """
    SELECT count(*) AS trips FROM yellow_trips
    WHERE VendorID = 1
      AND CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-12-31'"""

REGISTERED_TABLE_COUNTS_SQL = """
    SELECT 'yellow_trips' AS table_name, count(*) AS row_count, 20 AS column_count FROM yellow_trips
    UNION ALL SELECT 'green_trips', count(*), 22 FROM green_trips
    UNION ALL SELECT 'fhv_trips', count(*), 10 FROM fhv_trips"""

FHV_MONTHLY_ZONE_TRIPS_SQL = f"""
    SELECT date_trunc('month', pickup_datetime) AS pickup_month, pickup_borough, pickup_zone, count(*) AS trips
    FROM ({FACT_FHV_TRIPS_SQL}) GROUP BY 1, 2, 3"""
