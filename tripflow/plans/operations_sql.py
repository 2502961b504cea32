"""Reference SQL of the operations reports, over the raw tables under their own names."""

from tripflow.plans.model_sql import FACT_TRIPS_SQL, STAGED_GREEN_TRIPS_SQL, STAGED_YELLOW_TRIPS_SQL

CHARGE_AUDIT_SQL = f"""
    WITH trips AS (
      SELECT 'Green' AS service_type, * FROM ({STAGED_GREEN_TRIPS_SQL})
      UNION ALL SELECT 'Yellow', * FROM ({STAGED_YELLOW_TRIPS_SQL})
    ), audited AS (
      SELECT service_type, vendorid, date_trunc('month', pickup_datetime) AS month,
        total_amount - fare_amount - extra - mta_tax - tip_amount - tolls_amount - coalesce(ehail_fee, 0)
          - improvement_surcharge - coalesce(congestion_surcharge, 0) AS difference
      FROM trips
    )
    SELECT service_type, vendorid, month, count(*) AS trips, count(*) FILTER (difference <> 0) AS wrong_trips,
      sum(greatest(difference, 0)) AS overcharged, sum(greatest(-difference, 0)) AS undercharged
    FROM audited GROUP BY ALL"""

ROUTE_TRAVEL_TIMES_SQL = f"""
    WITH trips AS (
      SELECT pickup_locationid, dropoff_locationid, epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) AS micros
      FROM ({FACT_TRIPS_SQL}) WHERE dropoff_datetime > pickup_datetime
    )
    SELECT pickup_locationid, dropoff_locationid, count(*) AS trips, median(micros) / 1e6 AS median_seconds,
      list_sort(list(micros))[(9 * count(*) + 9) // 10] / 1e6 AS p90_seconds
    FROM trips GROUP BY 1, 2"""

FLEET_PEAKS_SQL = """
    WITH trips AS (
      SELECT DISTINCT upper(trim(dispatching_base_num)) AS base, pickup_datetime AS starts, dropoff_datetime AS ends,
        source_file, source_line
      FROM fhv_trips WHERE trim(dispatching_base_num) <> '' AND dropoff_datetime > pickup_datetime
    ), at_starts AS (
      SELECT a.base, a.starts, count(DISTINCT (b.source_file, b.source_line)) AS under_way
      FROM trips a JOIN trips b ON a.base = b.base AND b.starts <= a.starts AND b.ends > a.starts
      GROUP BY 1, 2
    )
    SELECT base AS dispatching_base_num, (SELECT count(*) FROM trips t WHERE t.base = s.base) AS trips,
      max(under_way) AS peak_trips, arg_min(starts, (-under_way, starts)) AS peak_start
    FROM at_starts s GROUP BY base"""
