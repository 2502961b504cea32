"""Find benchmark text in a corpus with a positional inverted index.

``build_index`` stores where each word stands in each segment of the corpus (a
few megabytes of neighbouring documents). ``find_windows`` takes the windows of
the benchmark items, looks up the postings of a window's rarest words in each
segment, shifts them to where the window would start, and keeps the starts at
which the other words' postings agree. With ``misses`` and ``slack`` a window
also counts when some words are missing or displaced, which finds passages
that were edited.

The index serves any number of searches. The benchmark is searched in batches
of bounded size, each small enough to send to every task.

Defined cases: a NULL text has no words; an item without words finds nothing;
an item shorter than a window is one window of all its words; rows of the
corpus stay apart even when they share an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm import blocks as B
from tripflow.llm.staging import LARGE_ROWS, staged

#: Letters of any script but the Latin capitals, and digits.
WORDS = B.byte_class(bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]))
SEGMENT_BYTES = 4 << 20
#: Word positions left free between two documents, more than a window can span.
GAP = 128
#: Words of the benchmark that are searched at a time.
SEARCH_WORDS = 500_000


def _word_hashes(block: B.Block) -> tuple[np.ndarray, np.ndarray]:
    buf = B.lower_ascii(block.buf)
    starts, ends = B.spans(buf, WORDS)
    return block.owner(starts), B.span_hashes(buf, starts, ends)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the postings; one row per segment.

    ``ids`` and ``sizes`` list its documents and their word counts. ``terms``
    holds the distinct word hashes in order, ``counts`` how often each occurs,
    and ``positions`` the places of the first term, then the second, and so on.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        for n, block in enumerate(B.blocks(batches, "text", SEGMENT_BYTES)):
            owner, words = _word_hashes(block)
            place = np.arange(len(words)) + owner * GAP
            words = words.view(np.int64)
            order = np.argsort(words, kind="stable")
            words = words[order]
            first = np.flatnonzero(np.r_[len(words) > 0, words[1:] != words[:-1]])
            yield pa.RecordBatch.from_arrays(
                [pa.array([n]), one(block.rows.column("id")), one(pa.array(block.count(owner))), one(pa.array(words[first])),
                 one(pa.array(np.diff(np.r_[first, len(words)]).astype(np.int32))), one(pa.array(place[order].astype(np.int32)))],
                names=["segment", "ids", "sizes", "terms", "counts", "positions"],
            )

    kind = source.schema["id"].dataType.simpleString()
    rows = source.mapInArrow(post, f"segment long, ids array<{kind}>, sizes array<long>, terms array<long>, counts array<int>, positions array<int>")
    return staged(rows.withColumn("segment", F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("segment")), LARGE_ROWS)


class Windows:
    """The windows of a batch of items, grouped by their number of words."""

    def __init__(self, texts: list[str | None], width: int) -> None:
        rows = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
        found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for block in B.blocks(iter([rows]), "text", 1 << 62):
            owner, words = _word_hashes(block)
            for item, own in enumerate(np.split(words.view(np.int64), np.searchsorted(owner, np.arange(1, len(texts))))):
                if len(own):
                    windows = np.lib.stride_tricks.sliding_window_view(own, min(width, len(own)))
                    found.setdefault(windows.shape[1], []).append((windows, np.full(len(windows), item)))
        groups = [(np.concatenate([w for w, _ in g]), np.concatenate([i for _, i in g])) for g in found.values()]
        self.terms = np.unique(np.concatenate([w.ravel() for w, _ in groups])) if groups else np.zeros(0, np.int64)
        self.groups = [(np.searchsorted(self.terms, w).astype(np.int32), i) for w, i in groups]

    def search(self, terms: np.ndarray, counts: np.ndarray, positions: np.ndarray, misses: int, slack: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Items, start positions and lengths of the windows found in one segment."""
        if not len(terms) or not len(self.terms):
            return
        at = np.minimum(np.searchsorted(terms, self.terms), len(terms) - 1)
        size = np.where(terms[at] == self.terms, counts[at], 0)
        first = (np.cumsum(counts, dtype=np.int64) - counts)[at]
        # The needed postings as one sorted list of (term, position).
        row = np.repeat(np.arange(len(size)), size)
        place = positions[np.arange(len(row)) + np.repeat(first - np.cumsum(size) + size, size)].astype(np.int64)
        postings = np.concatenate([row.astype(np.int64) << 32 | place, [1 << 62]])
        begin = np.cumsum(size) - size
        for windows, items in self.groups:
            width = windows.shape[1]
            allowed = min(misses, width - 1)
            possible = np.flatnonzero((size[windows] == 0).sum(1) <= allowed)
            windows_, items_ = windows[possible], items[possible]
            rarest = np.argsort(size[windows_], axis=1, kind="stable")
            hits = []
            for k in range(allowed + 1):  # one of these words must be there
                column = rarest[:, k]
                term = windows_[np.arange(len(windows_)), column]
                n = size[term]
                w = np.repeat(np.arange(len(term)), n)
                start = place[np.arange(len(w)) + np.repeat(begin[term] - np.cumsum(n) + n, n)] - column[w]
                missed = np.zeros(len(w), np.int64)
                for j in range(width):
                    other = rarest[w, j]
                    want = windows_[w, other].astype(np.int64) << 32 | np.maximum(start + other - slack, 0)
                    missed += postings[np.searchsorted(postings, want)] > want + np.minimum(start + other, slack) + slack
                    left = missed <= allowed
                    w, start, missed = w[left], start[left], missed[left]
                hits.append((w, start))
            w, start = (np.concatenate(x) for x in zip(*hits))
            if len(w):
                yield items_[w], np.maximum(start, 0), width


def find_windows(
    index: DataFrame, items: DataFrame, id_col: str = "item_id", text_col: str = "text", width: int = 10, misses: int = 0, slack: int = 0,
) -> DataFrame:
    """One row per item found in a document: ``segment`` and ``ordinal`` (which
    document of the index), ``item`` and ``spans``, the word ranges
    ``[start, stop)`` that its windows cover there."""
    id_type = items.schema[id_col].dataType.simpleString()

    def search(ids: list, windows: Windows) -> DataFrame:
        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    value = lambda name: batch.column(name)[i].values.to_numpy()
                    sizes = value("sizes")
                    begin = np.cumsum(sizes) - sizes + np.arange(len(sizes)) * GAP
                    out = []
                    for item, start, length in windows.search(value("terms"), value("counts"), value("positions"), misses, slack):
                        doc = np.searchsorted(begin, start + length // 2, side="right") - 1
                        stop = np.minimum(start + length, (begin + sizes)[doc])
                        out.append(np.stack([doc, item, np.maximum(start, begin[doc]) - begin[doc], stop - begin[doc]]))
                    if out:
                        found = np.unique(np.concatenate(out, axis=1), axis=1)
                        found = found[:, found[2] < found[3]]
                        new = np.flatnonzero(np.r_[found.shape[1] > 0, (found[:2, 1:] != found[:2, :-1]).any(0)])
                        spans = pa.StructArray.from_arrays([pa.array(found[2]), pa.array(found[3])], names=["start", "stop"])
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("segment").take(pa.array(np.full(len(new), i))), pa.array(found[0, new]),
                             pa.array([ids[k] for k in found[1, new]], pa.from_numpy_dtype(np.int64) if id_type in ("bigint", "int") else pa.string()),
                             pa.ListArray.from_arrays(pa.array(np.r_[new, found.shape[1]].astype(np.int32)), spans)],
                            names=["segment", "ordinal", "item", "spans"],
                        )

        kind = "long" if id_type in ("bigint", "int") else "string"
        return index.drop("ids").mapInArrow(look, f"segment long, ordinal long, item {kind}, spans array<struct<start:long,stop:long>>")

    parts, ids, texts, held = [], [], [], 0
    for row in items.select(id_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        held += len(row[1]) // 2 + 1
        if held > SEARCH_WORDS:
            parts.append(search(ids, Windows(texts, width)))
            ids, texts, held = [], [], 0
    parts.append(search(ids, Windows(texts, width)))
    return reduce(DataFrame.union, parts)


def overlap_report(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", **options) -> DataFrame:
    """One row per document: ``id_col``, ``n_words``, ``n_hit`` (words inside a
    found window) and ``items`` (ids of the items found, each once)."""
    index = build_index(docs, id_col, text_col)
    found = find_windows(index, items, id_col=item_col, **options).groupBy("segment", "ordinal").agg(
        F.collect_set("item").alias("items"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans")
    )
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("last")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(s["stop"] - F.greatest(s["start"], a["last"]), F.lit(0))).alias("n"), F.greatest(s["stop"], a["last"]).alias("last")
        ),
        lambda a: a["n"],
    )
    all_docs = index.select("segment", F.posexplode(F.arrays_zip("ids", "sizes")).alias("ordinal", "doc"))
    return all_docs.withColumn("ordinal", F.col("ordinal").cast("long")).join(found, ["segment", "ordinal"], "left").select(
        F.col("doc.ids").alias(id_col), F.col("doc.sizes").alias("n_words"),
        F.coalesce(covered, F.lit(0)).alias("n_hit"), F.coalesce("items", F.array()).alias("items"),
    )
