"""Data tests of the trip models.

Each check returns its violating rows (or keys with counts); a check passes
when it returns none. ``run_suite`` evaluates a whole suite and reports the
failure count and status of every check: a failing check is reported, never
raised, so one failure does not hide the others. The row checks of one
model are evaluated together in a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tripflow.operators.joins import known_zones, with_zones


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their occurrences."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose column is NULL."""
    return df.where(F.col(col).isNull())


def check_relationships(df: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Rows whose non-NULL value has no row in the parent; NULL passes."""
    keys = parent.select(F.col(field).alias("__parent")).distinct()
    return df.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("__parent"), "left_anti")


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose non-NULL value is outside the accepted list; NULL passes."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def with_fact_rows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged trips with ``fact_rows``: how many rows of the fact table each one
    has, which is 1 with known zones at both ends and else 0."""
    known = known_zones(zones).groupBy("locationid").agg(F.count("*").alias("matches"))
    joined = with_zones(trips, known, how="left", attrs=("matches",))
    return joined.withColumn("fact_rows", F.coalesce(F.col("pickup_matches") * F.col("dropoff_matches"), F.lit(0)))


#: The fact table that each staged model goes into.
FACT_OF = {"stage_green_trips": "build_fact_trips", "stage_yellow_trips": "build_fact_trips", "stage_fhv_trips": "build_fact_fhv_trips"}


def _per_model(keyed: DataFrame | GroupedData, staged: Sequence[str], value: str) -> DataFrame:
    """Rows of each staged model and of its fact table, from one aggregate over tagged staged trips."""
    facts = dict.fromkeys(FACT_OF[m] for m in staged)
    of_fact = lambda fact: F.col("model").isin([m for m in staged if FACT_OF[m] == fact])
    counts = {m: F.count_if(F.col("model") == m) for m in staged}
    counts |= {f: F.coalesce(F.sum(F.when(of_fact(f), F.col("fact_rows"))), F.lit(0)) for f in facts}
    rows = keyed.agg(F.array(*[F.struct(F.lit(m).alias("model"), n.alias(value)) for m, n in counts.items()]).alias("counts"))
    return rows.select(*[c for c in rows.columns if c != "counts"], F.inline("counts"))


def row_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """``model`` and ``row_count`` of the staged models, whose trips are tagged
    by ``model``, and of their fact tables; each model is staged only once."""
    return _per_model(with_fact_rows(trips, zones), list(FACT_OF), "row_count")


def repeated_trip_keys(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """``model``, ``tripid`` and ``occurrences`` of keys that a staged metered
    model or their fact table holds more than once."""
    keyed = with_fact_rows(trips.where("tripid is not null"), zones).groupBy("tripid")
    counted = _per_model(keyed, ["stage_green_trips", "stage_yellow_trips"], "occurrences")
    return counted.where("occurrences > 1").select("model", "tripid", "occurrences")


@dataclass(frozen=True)
class Check:
    """One declared data test of a model column."""

    model: str
    column: str
    test: str  # unique, not_null, relationships or accepted_values
    severity: str = "error"  # warn or error
    parent: DataFrame | None = None
    field: str | None = None
    values: tuple = ()


def _failures(df: DataFrame, checks: Sequence[Check]) -> list[DataFrame]:
    """``check`` (its number) and ``failures``, all row checks of a model in one scan.

    not_null counts NULL rows, accepted_values distinct non-NULL values outside
    the list, relationships rows whose non-NULL value has no parent. unique
    counts values that occur more than once, which takes an aggregation of its
    own.
    """
    out, counts, flagged = [], [], df
    for i, check in enumerate(checks):
        col = F.col(check.column)
        if check.test == "unique":
            repeated = check_unique(df, check.column).agg(F.count("*").alias("failures"))
            out.append(repeated.select(F.lit(i).alias("check"), "failures"))
            continue
        if check.test == "not_null":
            count = F.count_if(col.isNull())
        elif check.test == "accepted_values":
            count = F.count_distinct(F.when(col.isNotNull() & ~col.isin(list(check.values)), col))
        elif check.test == "relationships":
            parents = check.parent.select(F.col(check.field).alias(f"__parent{i}")).distinct()
            flagged = flagged.join(parents, col == F.col(f"__parent{i}"), "left")
            count = F.count_if(col.isNotNull() & F.col(f"__parent{i}").isNull())
        else:
            raise ValueError(f"unknown test {check.test}")
        counts.append(F.struct(F.lit(i).alias("check"), count.alias("failures")))
    if counts:
        out.append(flagged.agg(F.array(*counts).alias("all")).select(F.inline("all")))
    return out


def run_suite(models: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Evaluate every check and report ``model, column_name, test, severity,
    failures, status``; status is 'pass' with no failures, else the severity.

    The counts are stacked into one plan, so collecting the report runs
    every check even when some fail.
    """
    parts = []
    for model, df in models.items():
        own = [c for c in checks if c.model == model]
        about = F.array(*[F.struct(*[F.lit(getattr(c, k)).alias(n) for k, n in (("model", "model"), ("column", "column_name"), ("test", "test"), ("severity", "severity"))]) for c in own])
        for found in _failures(df, own):
            parts.append(found.select(F.element_at(about, F.col("check") + 1).alias("c"), F.col("failures").cast("bigint").alias("failures")).select("c.*", "failures"))
    return reduce(DataFrame.unionByName, parts).withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity")))


ACCEPTED_PAYMENT_TYPES = (1, 2, 3, 4, 5, 6)


def trip_suite(green: DataFrame, yellow: DataFrame, zones: DataFrame, mart: DataFrame) -> tuple[dict, list[Check]]:
    """The declared tests of the trip models: keys, zone relationships,
    payment types and the mart's monthly total."""
    models = {"stage_green_trips": green, "stage_yellow_trips": yellow, "monthly_zone_revenue": mart}
    checks = []
    for model, dropoff_severity in (("stage_green_trips", "error"), ("stage_yellow_trips", "warn")):
        checks += [
            Check(model, "tripid", "unique", "warn"),
            Check(model, "tripid", "not_null", "warn"),
            Check(model, "pickup_locationid", "relationships", "warn", zones, "locationid"),
            Check(model, "dropoff_locationid", "relationships", dropoff_severity, zones, "locationid"),
            Check(model, "payment_type", "accepted_values", "warn", values=ACCEPTED_PAYMENT_TYPES),
        ]
    checks.append(Check("monthly_zone_revenue", "revenue_monthly_total_amount", "not_null", "error"))
    return models, checks


def fhv_suite(staged: DataFrame, fact: DataFrame, zones: DataFrame) -> tuple[dict, list[Check]]:
    """The declared tests of the for-hire models: trip keys and zone relationships."""
    models = {"stage_fhv_trips": staged, "build_fact_fhv_trips": fact}
    checks = []
    for model in models:
        checks.append(Check(model, "tripid", "unique", "warn"))
        checks += [Check(model, c, "relationships", "warn", zones, "locationid") for c in ("pickup_locationid", "dropoff_locationid")]
    return models, checks
