"""Allow or block pages by fixed URL rules and by the reputation of their host.

A host's share of bad pages is estimated from labelled pages with empirical
Bayes: the share of its public suffix is the prior of its registered domain,
whose estimate is the prior of the host. How strongly a level pulls is fitted
to how much its members differ. A page is blocked when the lower bound of its
host's share exceeds a limit, so a host with few labelled pages or none is
judged by its surroundings and never on thin evidence: the bound also allows
for how uncertain the estimates above the host are.

Defined cases: a NULL URL or one without ``://`` has an empty host and path,
and such pages share one host; labels that are NULL do not count; pages pass whose
public suffix has no labels at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (verdict, rule); a rule is a host, which stands for its subdomains too, and the start of a path.
Rules = Sequence[tuple[str, str]]
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def longest_rule(host: Column, path: Column, rules: Rules) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; NULL if none does."""
    rule = verdict = F.when(F.lit(False), F.lit(""))
    for says, text in sorted(rules, key=lambda r: -len(r[1])):
        domain, slash, start = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        rule, verdict = rule.when(fits, F.lit(text)), verdict.when(fits, F.lit(says))
    return rule, verdict


def _shrunk(level: DataFrame) -> DataFrame:
    """Add ``strength``, how many pages the ``prior`` counts for, to a level's totals.

    It follows from the variance between the level's members beyond what chance
    gives members of their size."""
    p = F.col("prior")
    excess = F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - p, 2)) - F.sum(p * (1 - p))
    fit = level.where("n > 0").agg((F.sum(F.col("n") * p * (1 - p)) / F.greatest(excess, F.lit(1e-9))).alias("fit"))
    strength = F.greatest(F.lit(2.0), F.least(F.lit(1000.0), F.coalesce("fit", F.lit(2.0))))
    return level.join(F.broadcast(fit)).withColumn("strength", strength).drop("fit")


def _posterior(bad: Column, n: Column, prior: Column, doubt: Column, strength: Column) -> tuple[Column, Column]:
    """Mean and variance of a share of bad pages."""
    size = n + strength
    mean = (bad + strength * prior) / size
    return mean, mean * (1 - mean) / (size + 1) + F.pow(strength / size, 2) * doubt


def _below(members: DataFrame, level: DataFrame, key: str) -> DataFrame:
    """Give members the estimate of the level above, without their own pages, as
    ``prior``, and the variance of that estimate as ``doubt``."""
    above = level.select(key, *[F.col(c).alias(f"above_{c}") for c in ("bad", "n", "prior", "doubt", "strength")])
    bad, n = F.col("above_bad") - F.col("bad"), F.col("above_n") - F.col("n")
    prior, doubt = _posterior(bad, n, *[F.col(f"above_{c}") for c in ("prior", "doubt", "strength")])
    return members.join(above, key).select(*members.columns, prior.alias("prior"), doubt.alias("doubt"))


def _last(host: Column, n: Column | int) -> Column:
    """The last ``n`` labels of a host name."""
    parts = F.split(host, r"\.")
    return F.concat_ws(".", F.slice(parts, F.greatest(F.size(parts) - n + 1, F.lit(1)), n))


def suffix_labels(host: Column, public_suffixes: Sequence[str]) -> Column:
    """How many labels the longest of the public suffixes that ends a host has; one if none does."""
    by_size: dict[int, list[str]] = {}
    for suffix in public_suffixes:
        by_size.setdefault(suffix.count(".") + 1, []).append(suffix.lower())
    return F.coalesce(*[F.when(_last(host, n).isin(by_size[n]), n) for n in sorted(by_size, reverse=True)], F.lit(1))


def reputations(outcomes: DataFrame, others: DataFrame | None = None, public_suffixes: Sequence[str] = ()) -> DataFrame:
    """``host``, ``mean`` and ``spread`` of its share of bad pages, from rows of ``host`` and ``bad`` (0 or 1).

    The ``host`` rows of ``others`` are estimated too, whether they have outcomes or not.
    ``public_suffixes`` are those of several labels, such as ``co.uk``; else the last label is the suffix."""
    totals = [F.sum("bad").alias("bad"), F.sum("n").alias("n")]
    rows = outcomes.where("bad is not null").select("host", "bad", F.lit(1).alias("n"))
    if others is not None:
        rows = rows.union(others.select("host", F.lit(0), F.lit(0)))
    host, labels = F.col("host"), suffix_labels(F.col("host"), public_suffixes)
    hosts = rows.groupBy("host").agg(*totals).withColumn("domain", _last(host, labels + 1)).withColumn("suffix", _last(host, labels)).checkpoint()
    share = (F.sum("bad") + 1) / (F.sum("n") + 2)
    whole = hosts.agg(share.alias("prior"), (share * (1 - share) / (F.sum("n") + 3)).alias("doubt"))
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*totals).where("n > 0").join(F.broadcast(whole)))
    domains = _shrunk(_below(hosts.groupBy("domain", "suffix").agg(*totals), suffixes, "suffix")).checkpoint()
    hosts = _shrunk(_below(hosts, domains, "domain"))
    mean, variance = _posterior(*[F.col(c) for c in ("bad", "n", "prior", "doubt", "strength")])
    return hosts.select("host", mean.alias("mean"), F.sqrt(variance).alias("spread"))


def judge(
    pages: DataFrame, outcomes: DataFrame, rules: Rules = (), max_bad: float = 0.3, errors: float = 1.645, url_col: str = "url",
    public_suffixes: Sequence[str] = (),
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, allow or block; columns of these names are replaced.

    ``errors`` is how many standard errors the lower bound lies below the mean.
    """
    pages = pages.withColumn("host", host_of(F.col(url_col))).withColumn("path", path_of(F.col(url_col)))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    own = "bad_host" + "_" * max(map(len, pages.columns))  # longer than any column of the pages
    bad = reputations(outcomes, pages, public_suffixes).select("host", (F.col("mean") - errors * F.col("spread") > max_bad).alias(own))
    by_host = F.when(F.coalesce(own, F.lit(False)), "block").otherwise("allow")
    return pages.join(bad, "host", "left").withColumn("rule", rule).withColumn("verdict", F.coalesce(verdict, by_host)).drop(own)
