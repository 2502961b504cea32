"""Reference SQL of the ride-message jobs, evaluated as batch queries over
the whole topic table ``ride_messages`` (the final result of each stream)."""

from __future__ import annotations

_INT_TYPES = "('UBIGINT', 'BIGINT')"
_NUM_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE')"
_FIELDS = ["vendorId", "passenger_count", "trip_distance", "payment_type", "total_amount"]
_INTS = ["vendorId", "passenger_count", "payment_type"]


def _any(template: str) -> str:
    return " OR ".join(template.format(f=f) for f in _FIELDS)


def _wrong_type() -> str:
    parts = []
    for f in _FIELDS:
        if f in _INTS:
            parts.append(
                f"(json_type(v, '$.{f}') NOT IN {_INT_TYPES}"
                f" OR TRY_CAST(json_extract_string(v, '$.{f}') AS INTEGER) IS NULL)"
            )
        else:
            parts.append(f"json_type(v, '$.{f}') NOT IN {_NUM_TYPES}")
    return " OR ".join(parts)


MESSAGES_SQL = """
    SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp",
           decode(value) AS v, decode(key) AS k
    FROM ride_messages WHERE topic = 'rides_json'"""

MESSAGE_STATUS_SQL = f"""
    SELECT "partition", "offset",
      CASE
        WHEN NOT coalesce(json_valid(v), false) OR json_type(v) <> 'OBJECT' THEN 'malformed'
        WHEN {_any("json_type(v, '$.{f}') IS NULL")} THEN 'missing_field'
        WHEN {_any("json_type(v, '$.{f}') = 'NULL'")} THEN 'null_field'
        WHEN {_wrong_type()} THEN 'wrong_type'
        ELSE 'valid'
      END AS status,
      key, value, "timestamp", v, k
    FROM ({MESSAGES_SQL})"""


def _typed(f: str) -> str:
    if f in _INTS:
        return (
            f"CASE WHEN coalesce(json_valid(v), false) AND json_type(v) = 'OBJECT' "
            f"AND json_type(v, '$.{f}') IN {_INT_TYPES} "
            f"THEN TRY_CAST(json_extract_string(v, '$.{f}') AS INTEGER) END AS {f}"
        )
    return (
        f"CASE WHEN coalesce(json_valid(v), false) AND json_type(v) = 'OBJECT' "
        f"AND json_type(v, '$.{f}') IN {_NUM_TYPES} "
        f"THEN CAST(json_extract_string(v, '$.{f}') AS DOUBLE) END AS {f}"
    )


VALIDATE_RIDE_MESSAGES_SQL = f"""SELECT "partition", "offset", status FROM ({MESSAGE_STATUS_SQL})"""

READ_RIDE_STREAM_SQL = f"""
    SELECT "partition", "offset", "timestamp",
      CASE WHEN coalesce(json_valid(k), false) AND json_type(k, '$.vendorId') IN {_INT_TYPES}
           THEN TRY_CAST(json_extract_string(k, '$.vendorId') AS INTEGER) END AS key_vendor_id,
      {", ".join(_typed(f) for f in _FIELDS)}
    FROM ({MESSAGES_SQL})"""

VALID_RIDES_SQL = f"""
    SELECT "partition", "offset", "timestamp", key, value, {", ".join(_typed(f) for f in _FIELDS)}
    FROM ({MESSAGE_STATUS_SQL}) WHERE status = 'valid'"""

BRANCH_RIDES_BY_PRICE_SQL = f"""
    SELECT "partition", "offset",
      CASE WHEN total_amount >= 40.0 THEN 'rides_high_amount' ELSE 'rides_low_amount' END AS out_topic,
      key, value
    FROM ({VALID_RIDES_SQL})"""

RUNNING_VENDOR_COUNT_SQL = f"""
    SELECT vendorId, count(*) AS trips FROM ({VALID_RIDES_SQL}) GROUP BY 1"""

TUMBLING_VENDOR_COUNT_SQL = f"""
    SELECT vendorId, date_trunc('minute', "timestamp") AS window_start,
           date_trunc('minute', "timestamp") + INTERVAL 1 MINUTE AS window_end, count(*) AS trips
    FROM ({VALID_RIDES_SQL}) GROUP BY 1, 2, 3"""

VENDOR_SESSIONS_SQL = f"""
    WITH marked AS (
      SELECT vendorId, "timestamp" AS sent, "timestamp" - lag("timestamp") OVER w > INTERVAL 10 MINUTE AS after_silence
      FROM ({VALID_RIDES_SQL}) WINDOW w AS (PARTITION BY vendorId ORDER BY "timestamp")
    ), numbered AS (
      SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY vendorId ORDER BY sent) AS run FROM marked
    )
    SELECT vendorId, min(sent) AS session_start, max(sent) AS session_end, count(*) AS messages
    FROM numbered GROUP BY vendorId, run"""

ARCHIVE_RIDE_MESSAGES_SQL = f"""
    SELECT "partition", "offset", "timestamp", {", ".join(_FIELDS)} FROM ({VALID_RIDES_SQL})"""

PUBLISHED_AVRO_RIDES_SQL = """
    SELECT CAST(VendorID AS INTEGER) AS key_vendorId, CAST(VendorID AS INTEGER) AS vendorId,
           CAST(passenger_count AS INTEGER) AS passenger_count, CAST(trip_distance AS FLOAT) AS trip_distance,
           CAST(payment_type AS INTEGER) AS payment_type, CAST(total_amount AS FLOAT) AS total_amount
    FROM yellow_trips
    WHERE VendorID IS NOT NULL AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL
      AND payment_type IS NOT NULL AND total_amount IS NOT NULL"""
