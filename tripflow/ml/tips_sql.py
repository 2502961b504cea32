"""Reference SQL of the tip-model inputs and the batch scoring stand-in."""

from __future__ import annotations

TIP_FEATURE_TABLE_SQL = """
    SELECT CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance,
           CAST(PULocationID AS VARCHAR) AS PULocationID, CAST(DOLocationID AS VARCHAR) AS DOLocationID,
           CAST(payment_type AS VARCHAR) AS payment_type, fare_amount, tolls_amount, tip_amount
    FROM yellow_trips WHERE fare_amount <> 0"""

BATCH_PREDICT_DURATION_SQL = """
    SELECT VendorID, lpep_pickup_datetime, PULocationID, DOLocationID, trip_distance,
           trip_distance * 5 AS predicted_duration
    FROM green_trips"""
