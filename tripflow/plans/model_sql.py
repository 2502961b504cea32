"""Reference SQL of the trip models, written independently of the DataFrame
code, over the raw tables registered as views under their own names.

The tests run these statements on a second engine and compare results with
the DataFrame models. Timestamps are assumed to be read in UTC.
"""

from __future__ import annotations


def _money(c: str) -> str:
    return f"CAST({c} AS DECIMAL(38,9)) AS {c}"


def _staged(table: str, prefix: str, trip_type: str, ehail: str) -> str:
    pickup = f"{prefix}_pickup_datetime"
    dropoff = f"{prefix}_dropoff_datetime"
    return f"""
    SELECT
      md5(CAST(VendorID AS VARCHAR) || '-' || strftime({pickup}, '%Y-%m-%d %H:%M:%S')) AS tripid,
      CAST(VendorID AS INTEGER) AS vendorid,
      CAST(RatecodeID AS INTEGER) AS ratecodeid,
      CAST(PULocationID AS INTEGER) AS pickup_locationid,
      CAST(DOLocationID AS INTEGER) AS dropoff_locationid,
      {pickup} AS pickup_datetime,
      {dropoff} AS dropoff_datetime,
      store_and_fwd_flag,
      CAST(passenger_count AS INTEGER) AS passenger_count,
      {_money('trip_distance')},
      CAST({trip_type} AS INTEGER) AS trip_type,
      {_money('fare_amount')}, {_money('extra')}, {_money('mta_tax')}, {_money('tip_amount')},
      {_money('tolls_amount')},
      CAST({ehail} AS DECIMAL(38,9)) AS ehail_fee,
      {_money('improvement_surcharge')}, {_money('total_amount')},
      CAST(payment_type AS INTEGER) AS payment_type,
      CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
        WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END
        AS payment_type_description,
      {_money('congestion_surcharge')}
    FROM (
      SELECT *, row_number() OVER (
        PARTITION BY VendorID, {pickup} ORDER BY source_file, source_line) AS rn
      FROM {table} WHERE VendorID IS NOT NULL
    ) WHERE rn = 1"""


STAGED_GREEN_TRIPS_SQL = _staged("green_trips", "lpep", "trip_type", "ehail_fee")
STAGED_YELLOW_TRIPS_SQL = _staged("yellow_trips", "tpep", "1", "0")

STAGED_FHV_TRIPS_SQL = """
    SELECT
      md5(dispatching_base_num || '-' || strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S')) AS tripid,
      dispatching_base_num AS vendorid,
      CAST(PULocationID AS INTEGER) AS pickup_locationid,
      CAST(DOLocationID AS INTEGER) AS dropoff_locationid,
      pickup_datetime, dropoff_datetime, SR_Flag AS sr_flag
    FROM fhv_trips WHERE dispatching_base_num IS NOT NULL"""

DIM_ZONES_SQL = """
    SELECT CAST(locationid AS INTEGER) AS locationid, borough, zone,
           replace(service_zone, 'Boro', 'Green') AS service_zone
    FROM taxi_zones"""

FACT_TRIPS_SQL = f"""
    WITH trips AS (
      SELECT *, 'Green' AS service_type FROM ({STAGED_GREEN_TRIPS_SQL})
      UNION ALL
      SELECT *, 'Yellow' AS service_type FROM ({STAGED_YELLOW_TRIPS_SQL})
    ), zones AS (
      SELECT * FROM ({DIM_ZONES_SQL}) WHERE borough <> 'Unknown'
    )
    SELECT t.tripid, t.vendorid, t.service_type, t.ratecodeid,
      t.pickup_locationid, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
      t.dropoff_locationid, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
      t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count,
      t.trip_distance, t.trip_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount,
      t.tolls_amount, t.ehail_fee, t.improvement_surcharge, t.total_amount,
      t.payment_type, t.payment_type_description, t.congestion_surcharge
    FROM trips t
    JOIN zones pz ON t.pickup_locationid = pz.locationid
    JOIN zones dz ON t.dropoff_locationid = dz.locationid"""

FACT_FHV_TRIPS_SQL = f"""
    WITH zones AS (SELECT * FROM ({DIM_ZONES_SQL}) WHERE borough <> 'Unknown')
    SELECT f.tripid, f.vendorid, f.pickup_locationid, f.dropoff_locationid,
      f.pickup_datetime, f.dropoff_datetime,
      dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
      pz.borough AS pickup_borough, pz.zone AS pickup_zone, f.sr_flag
    FROM ({STAGED_FHV_TRIPS_SQL}) f
    JOIN zones pz ON f.pickup_locationid = pz.locationid
    JOIN zones dz ON f.dropoff_locationid = dz.locationid"""

MONTHLY_ZONE_REVENUE_SQL = f"""
    SELECT pickup_zone AS revenue_zone,
      date_trunc('month', pickup_datetime) AS revenue_month,
      service_type,
      sum(fare_amount) AS revenue_monthly_fare,
      sum(extra) AS revenue_monthly_extra,
      sum(mta_tax) AS revenue_monthly_mta_tax,
      sum(tip_amount) AS revenue_monthly_tip_amount,
      sum(tolls_amount) AS revenue_monthly_tolls_amount,
      sum(ehail_fee) AS revenue_monthly_ehail_fee,
      sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
      sum(total_amount) AS revenue_monthly_total_amount,
      sum(congestion_surcharge) AS revenue_monthly_congestion_surcharge,
      count(tripid) AS total_monthly_trips,
      CAST(avg(passenger_count) AS DOUBLE) AS avg_monthly_passenger_count,
      CAST(sum(trip_distance) AS DOUBLE) / count(trip_distance) AS avg_monthly_trip_distance
    FROM ({FACT_TRIPS_SQL})
    GROUP BY 1, 2, 3"""

MODEL_ROW_COUNTS_SQL = f"""
    SELECT 'stage_green_trips' AS model, count(*) AS row_count FROM ({STAGED_GREEN_TRIPS_SQL})
    UNION ALL SELECT 'stage_yellow_trips', count(*) FROM ({STAGED_YELLOW_TRIPS_SQL})
    UNION ALL SELECT 'stage_fhv_trips', count(*) FROM ({STAGED_FHV_TRIPS_SQL})
    UNION ALL SELECT 'build_fact_trips', count(*) FROM ({FACT_TRIPS_SQL})
    UNION ALL SELECT 'build_fact_fhv_trips', count(*) FROM ({FACT_FHV_TRIPS_SQL})"""
