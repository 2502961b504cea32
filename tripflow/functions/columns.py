"""Reusable column expressions (parameterised SQL expressions, not UDFs)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Decimal type of modelled money and distance columns.
MONEY = T.DecimalType(38, 9)

# Payment type codes of the trip records and their descriptions.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def computed_once(c: Column, use: Callable[[Column], Column]) -> Column:
    """``use(c)``, with ``c`` computed once per row however often ``use`` names it.

    Filters and CASE branches otherwise compute an expression again at each
    place that names it, which is slow for a parser. A lambda's argument is a
    value, so it is not."""
    return F.transform(F.array(c), use)[0]


def money(c: Column | str) -> Column:
    """Cast a raw amount to the modelled decimal type."""
    return _col(c).cast(MONEY)


def payment_type_description(code: Column | str) -> Column:
    """Decode a payment type; codes outside the list and NULL give NULL."""
    code = _col(code)
    expr = None
    for k, label in PAYMENT_TYPES.items():
        expr = (F.when(code == k, F.lit(label))) if expr is None else expr.when(code == k, F.lit(label))
    return expr


def surrogate_key(*cols: Column | str) -> Column:
    """Row key: lowercase hex MD5 of the values as text joined by '-'.

    NULL counts as empty text. Render timestamps with ``timestamp_text``
    first so the key does not depend on fractional seconds.
    """
    texts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("-", *texts))


def timestamp_text(c: Column | str) -> Column:
    return F.date_format(_col(c), TIMESTAMP_TEXT)


def trip_key(vendor: Column | str, pickup: Column | str) -> Column:
    """Trip key of the staged models: MD5 of '<vendor>-<pickup time>'."""
    return surrogate_key(_col(vendor).cast("string"), timestamp_text(pickup))


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole epoch seconds from start to end; negative when end is earlier."""
    return F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))


def zone_label(name: Column | str, default: str = "Unknown") -> Column:
    """A zone name, or the default label when the name is missing."""
    return F.coalesce(_col(name), F.lit(default))


def route_label(pickup_name: Column | str, dropoff_name: Column | str) -> Column:
    """'<pickup zone> / <drop-off zone>', each end 'Unknown' when missing."""
    return F.concat(zone_label(pickup_name), F.lit(" / "), zone_label(dropoff_name))


def file_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def file_period(path: Column | str, pattern: str = r"_tripdata_(\d{4}-\d{2})") -> Column:
    """The period a file name carries, e.g. '2024-03' of 'yellow_tripdata_2024-03-000.csv'.

    NULL when the name carries none."""
    p = F.regexp_extract(_col(path), pattern, 1)
    return F.when(p != "", p)


def range_bucket(value: Column | str, lo: int = 0, hi: int = 100, step: int = 10) -> Column:
    """Index of the integer range a value falls in.

    Boundaries run from lo to hi in steps of step: values below lo are bucket
    0, [lo, lo+step) is bucket 1, and hi and above is the last bucket. NULL
    stays NULL."""
    n = (hi - lo) // step
    return F.width_bucket(_col(value).cast("double"), F.lit(float(lo)), F.lit(float(hi)), F.lit(n)).cast("int")


def range_boundaries(lo: int = 0, hi: int = 100, step: int = 10) -> Column:
    """The evenly spaced boundaries of ``range_bucket`` as an array column."""
    return F.sequence(F.lit(lo), F.lit(hi), F.lit(step))


def base_number(base: Column | str) -> Column:
    """The integer after a base's first letter; NULL when it is not an integer."""
    digits = F.btrim(F.substring(_col(base), 2, 1 << 20), F.lit(" \t\n\v\f\r"))
    return F.when(digits.rlike(r"^[+-]?[0-9]+$"), digits.try_cast("bigint"))


def base_id(base: Column | str) -> Column:
    """Short label of a dispatching base.

    The number n after the first letter gets the prefix 's/' when divisible
    by 7, else 'a/' when divisible by 3, else 'e/', followed by n in
    lower-case hexadecimal padded with zeros to at least three characters.
    """
    n = base_number(base)
    prefix = F.when(n % 7 == 0, F.lit("s/")).when(n % 3 == 0, F.lit("a/")).otherwise(F.lit("e/"))
    sign = F.when(n < 0, F.lit("-")).otherwise(F.lit(""))
    digits = F.lower(F.hex(F.abs(n)))
    width = F.greatest(F.length(digits), F.lit(3) - F.length(sign))
    padded = F.lpad(digits, width, "0")
    return F.when(n.isNotNull(), F.concat(prefix, sign, padded))
