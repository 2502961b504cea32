"""Reference SQL of the trip data tests, over the raw tables registered as
views under their own names."""

from __future__ import annotations

from tripflow.plans.model_sql import (
    FACT_TRIPS_SQL,
    MONTHLY_ZONE_REVENUE_SQL,
    STAGED_GREEN_TRIPS_SQL,
    STAGED_YELLOW_TRIPS_SQL,
)

_STAGED = {"stage_green_trips": STAGED_GREEN_TRIPS_SQL, "stage_yellow_trips": STAGED_YELLOW_TRIPS_SQL}

DUPLICATE_TRIPIDS_SQL = "\n    UNION ALL\n".join(
    f"""    SELECT '{name}' AS model, tripid, count(*) AS occurrences FROM ({sql})
    WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1"""
    for name, sql in {**_STAGED, "build_fact_trips": FACT_TRIPS_SQL}.items()
)

NULL_COUNTS_SQL = f"""
    SELECT 'stage_green_trips' AS model, 'tripid' AS column_name,
           count(*) FILTER (WHERE tripid IS NULL) AS failures FROM ({STAGED_GREEN_TRIPS_SQL})
    UNION ALL SELECT 'stage_yellow_trips', 'tripid', count(*) FILTER (WHERE tripid IS NULL)
      FROM ({STAGED_YELLOW_TRIPS_SQL})
    UNION ALL SELECT 'monthly_zone_revenue', 'revenue_monthly_total_amount',
      count(*) FILTER (WHERE revenue_monthly_total_amount IS NULL) FROM ({MONTHLY_ZONE_REVENUE_SQL})"""

ORPHAN_ZONE_IDS_SQL = "\n    UNION ALL\n".join(
    f"""    SELECT '{name}' AS model, '{col}' AS column_name, {col} AS locationid, count(*) AS trips
    FROM ({sql}) WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT locationid FROM taxi_zones)
    GROUP BY {col}"""
    for name, sql in _STAGED.items()
    for col in ("pickup_locationid", "dropoff_locationid")
)

UNACCEPTED_PAYMENT_TYPES_SQL = "\n    UNION ALL\n".join(
    f"""    SELECT '{name}' AS model, payment_type, count(*) AS trips FROM ({sql})
    WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6) GROUP BY payment_type"""
    for name, sql in _STAGED.items()
)


def _suite_rows() -> str:
    rows = []
    for name, sql in _STAGED.items():
        dropoff_severity = "error" if name == "stage_green_trips" else "warn"
        rows.append(
            f"""SELECT '{name}' AS model, 'tripid' AS column_name, 'unique' AS test, 'warn' AS severity,
              (SELECT count(*) FROM (SELECT tripid FROM ({sql}) WHERE tripid IS NOT NULL
                 GROUP BY tripid HAVING count(*) > 1)) AS failures"""
        )
        rows.append(
            f"""SELECT '{name}', 'tripid', 'not_null', 'warn', (SELECT count(*) FROM ({sql}) WHERE tripid IS NULL)"""
        )
        for col, severity in (("pickup_locationid", "warn"), ("dropoff_locationid", dropoff_severity)):
            rows.append(
                f"""SELECT '{name}', '{col}', 'relationships', '{severity}',
                  (SELECT count(*) FROM ({sql}) WHERE {col} IS NOT NULL
                     AND {col} NOT IN (SELECT locationid FROM taxi_zones))"""
            )
        rows.append(
            f"""SELECT '{name}', 'payment_type', 'accepted_values', 'warn',
              (SELECT count(DISTINCT payment_type) FROM ({sql})
                 WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6))"""
        )
    rows.append(
        f"""SELECT 'monthly_zone_revenue', 'revenue_monthly_total_amount', 'not_null', 'error',
          (SELECT count(*) FROM ({MONTHLY_ZONE_REVENUE_SQL}) WHERE revenue_monthly_total_amount IS NULL)"""
    )
    return "\n    UNION ALL ".join(rows)


TRIP_QUALITY_REPORT_SQL = f"""
    SELECT model, column_name, test, severity, CAST(failures AS BIGINT) AS failures,
           CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
    FROM ({_suite_rows()})"""
