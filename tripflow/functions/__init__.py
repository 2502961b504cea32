"""Column expressions shared by the models and reports.

Every function here returns a ``Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation."""

from tripflow.functions.columns import (
    base_id,
    duration_seconds,
    file_name,
    file_period,
    money,
    payment_type_description,
    range_bucket,
    surrogate_key,
    zone_label,
)
