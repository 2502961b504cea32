"""Keep or reject documents by a learned, readable list of threshold rules.

Per-text statistics are measured in one pass. From labelled documents a
sequential covering learner grows a conjunction of thresholds, prunes it on
rows it was not grown on, removes what it covers and starts the next one. The
result is an ordered decision list that becomes a Spark CASE expression, so
applying it costs no Python.

Defined cases: a NULL or empty text has statistics of 0. Without labelled
rows of both kinds the list is empty and rejects nothing. Labels that repeat
or contradict each other count as they come.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm import blocks as B

#: What is counted in each text, all BIGINT.
STATS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct_words", "n_upper", "n_punctuation", "n_digits",
)
SYMBOLS = B.byte_class(b"#*$%&|<>")
PUNCTUATION = B.byte_class(b"!\"'(),-./:;?@[\\]^_`{}~+=")
UPPER = B.byte_class(bytes(range(65, 91)))
DIGITS = B.byte_class(bytes(range(48, 58)))
NOT_NEWLINE = B.byte_class(b"\n", inverted=True)
FIRST_BYTE = ~B.byte_class(bytes(range(0x80, 0xC0)))


def _surplus(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For values within one owner: which occur earlier too, and which more than once."""
    order = np.lexsort((hashes, owner))
    o, h = owner[order], hashes[order]
    same = np.zeros(len(h) + 1, bool)
    same[1:-1] = (o[1:] == o[:-1]) & (h[1:] == h[:-1])
    earlier, repeated = np.empty(len(h), bool), np.empty(len(h), bool)
    earlier[order] = same[:-1]
    repeated[order] = same[:-1] | same[1:]
    return earlier, repeated


def _measure(block: B.Block) -> list[np.ndarray]:
    buf = block.buf
    starts, ends = B.spans(buf, B.SPACE_SEPARATED)
    owner = block.owner(starts)
    words = B.span_hashes(buf, starts, ends)

    per_text = lambda table: block.count(block.owner(np.flatnonzero(table[buf])))
    line_starts, line_ends = B.spans(buf, NOT_NEWLINE)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(ends, line_starts, side="right")
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    lines = block.owner(line_starts)
    dup_line, _ = _surplus(lines, B.span_hashes(buf, line_starts, line_ends))

    earlier_word, _ = _surplus(owner, words)
    windows = B.rolling(words, 3)
    inside = np.flatnonzero(owner[: len(windows)] == owner[2:]) if len(windows) else np.zeros(0, np.int64)
    _, repeated = _surplus(owner[inside], windows[inside])
    in_repeat = np.zeros(len(words), bool)
    for k in range(3):
        in_repeat[inside[repeated] + k] = True

    return [
        block.count(owner),
        per_text(B.SPACE_SEPARATED & FIRST_BYTE),
        per_text(SYMBOLS),
        block.count(lines[dup_line]),
        block.count(owner[in_repeat]),
        block.count(lines),
        block.count(owner[~earlier_word]),
        per_text(UPPER),
        per_text(PUNCTUATION),
        per_text(DIGITS),
    ]


def with_stats(docs: DataFrame, text_col: str = "text", name: str = "stats") -> DataFrame:
    """``docs`` and a struct column of the counts named in ``STATS``.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` counts
    lines with a word that equal an earlier line of the text;
    ``n_repeat_words`` the words inside three-word windows that occur twice or
    more in it.
    """
    stats = T.StructType([T.StructField(s, T.LongType()) for s in STATS])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in B.blocks(batches, text_col):
            counts = pa.StructArray.from_arrays([pa.array(c) for c in _measure(block)], names=list(STATS))
            yield pa.RecordBatch.from_arrays([*block.rows.columns, counts], names=[*block.rows.schema.names, name])

    return docs.mapInArrow(measure, T.StructType([*docs.schema.fields, T.StructField(name, stats)]))


def text_stats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and the counts named in ``STATS``."""
    return with_stats(docs.select(id_col, text_col), text_col, "__stats").select(id_col, "__stats.*")


def features(prefix: str = "") -> dict[str, Column]:
    """The measures that rules set thresholds on, from the ``STATS`` columns.

    ``prefix`` names the struct that holds them, with its dot."""
    n = lambda name: F.col(prefix + name)
    words, chars = F.greatest(n("n_words"), F.lit(1)), F.greatest(n("word_chars"), F.lit(1))
    return {
        "words": n("n_words").cast("double"),
        "chars_per_word": n("word_chars") / words,
        "symbols_per_char": n("n_symbols") / chars,
        "repeated_line_share": n("n_dup_lines") / F.greatest(n("n_lines"), F.lit(1)),
        "repeated_word_share": n("n_repeat_words") / words,
        "distinct_word_share": n("n_distinct_words") / words,
        "upper_case_share": n("n_upper") / chars,
        "punctuation_share": n("n_punctuation") / chars,
        "digit_share": n("n_digits") / chars,
    }


@dataclass(frozen=True)
class Rule:
    """A conjunction of ``(feature, "<=" or ">", threshold)`` that rejects."""

    terms: tuple[tuple[str, str, float], ...]
    covered: int = field(default=0, compare=False)
    precision: float = field(default=0.0, compare=False)

    def column(self, measures: dict[str, Column]) -> Column:
        out = F.lit(True)
        for name, sign, cut in self.terms:
            out = out & (measures[name] <= cut if sign == "<=" else measures[name] > cut)
        return out

    def __str__(self) -> str:
        return " and ".join(f"{n} {s} {c:.6g}" for n, s, c in self.terms)


def keep_column(rules: Sequence[Rule], prefix: str = "") -> Column:
    """The decision list as one CASE expression: false at the first rule that fits, else true."""
    measures, out = features(prefix), None
    for rule in rules:
        fits = rule.column(measures)
        out = F.when(fits, F.lit(False)) if out is None else out.when(fits, F.lit(False))
    return F.lit(True) if out is None else out.otherwise(F.lit(True))


def _covers(terms: Sequence[tuple[int, str, float]], x: np.ndarray) -> np.ndarray:
    hit = np.ones(len(x), bool)
    for k, sign, cut in terms:
        hit &= x[:, k] <= cut if sign == "<=" else x[:, k] > cut
    return hit


def _grow(x: np.ndarray, bad: np.ndarray, max_terms: int) -> list[tuple[int, str, float]]:
    """Add the threshold with the largest information gain until only bad rows are covered."""
    terms: list[tuple[int, str, float]] = []
    while len(terms) < max_terms and bad.any() and not bad.all():
        before, best = np.log2(bad.mean()), (0.0, None)
        for k in range(x.shape[1]):
            order = np.argsort(x[:, k], kind="stable")
            values, seen = x[order, k], np.cumsum(bad[order])
            cuts = np.flatnonzero(values[1:] > values[:-1])
            for sign, hits, size in (("<=", seen[cuts], cuts + 1), (">", seen[-1] - seen[cuts], len(values) - cuts - 1)):
                if len(cuts):
                    gain = hits * (np.log2(np.maximum(hits, 1e-9) / size) - before)
                    at = int(np.argmax(gain))
                    if gain[at] > best[0] + 1e-9:
                        best = (gain[at], (k, sign, float((values[cuts[at]] + values[cuts[at] + 1]) / 2)))
        if best[1] is None:
            break
        terms.append(best[1])
        hit = _covers(terms[-1:], x)
        x, bad = x[hit], bad[hit]
    return terms


def learn(
    x: np.ndarray, bad: np.ndarray, names: Sequence[str],
    max_rules: int = 12, max_terms: int = 3, min_precision: float = 0.9, min_covered: int = 5, seed: int = 7,
) -> list[Rule]:
    """Sequential covering of the ``bad`` rows of a feature matrix.

    Each rule is grown on two thirds of the rows still uncovered and pruned,
    last term first, on the rest. Learning stops when a new rule covers fewer
    than ``min_covered`` rows or too few of them are bad.
    """
    rng, rules = np.random.default_rng(seed), []
    while len(rules) < max_rules and bad.any():
        held = rng.random(len(x)) < 1 / 3
        terms = _grow(x[~held], bad[~held], max_terms)
        worth = []
        for n in range(1, len(terms) + 1):
            hit = _covers(terms[:n], x[held])
            good_hits, bad_hits = (hit & ~bad[held]).sum(), (hit & bad[held]).sum()
            worth.append((bad_hits - good_hits) / max(bad_hits + good_hits, 1))
        if not worth:
            break
        terms = terms[: int(np.argmax(worth)) + 1]
        hit = _covers(terms, x)
        if hit.sum() < min_covered or bad[hit].mean() < min_precision:
            break
        rules.append(Rule(tuple((names[k], s, c) for k, s, c in terms), int(hit.sum()), float(bad[hit].mean())))
        x, bad = x[~hit], bad[~hit]
    return rules


def fit_rules(stats: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", max_rows: int = 50_000, **options) -> list[Rule]:
    """Learn the list from documents whose label is 0 (reject) or 1 (keep).

    At most ``max_rows`` labelled documents reach the driver, picked by a hash
    of the id; NULL ids and labels are left out.
    """
    measures = features()
    known = labels.select(F.col(id_col), F.col(label_col).cast("int").alias("__label")).where("__label is not null")
    rows = (
        stats.join(known, id_col)
        .select(F.xxhash64(id_col).alias("__order"), "__label", *[c.alias(n) for n, c in measures.items()])
        .orderBy(*["__order", "__label", *measures]).limit(max_rows).collect()
    )
    if not rows:
        return []
    table = np.array([r[1:] for r in rows], float)
    return learn(table[:, 1:], table[:, 0] == 0, list(measures), **options)
