"""Mine phrases whose words occur together more often than apart.

Counting follows the stripes pattern. Each word keys a counter of what follows
it, up to the longest phrase; a task fills such stripes from its texts and
equal stripes are merged entry by entry. The merged stripes hold all that is
asked of phrases: the counts of every extension, as totals those of their
beginnings, and as maxima how often a phrase occurs inside a longer one.

Stripes of very frequent words would grow with the corpus. They are cut into
parts by a hash of the following words, as many as the word's count asks for;
the list of such words is short by definition.

A phrase's score compares its count with those of its two parts, at the cut
where they fit worst: ``1,000,000 * n * n / (left * right)``, rounded down. A
phrase that mostly occurs inside a longer one is dropped.

Defined cases: NULL and empty texts have no phrases; a NULL language is
``und``; repeated rows count each time; ties go to the phrase that comes first
in byte order. Words are told apart by a 64-bit hash of language and spelling.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm import blocks as B
from tripflow.llm.staging import looked_up, staged

#: Phrases don't reach across these bytes.
BREAKS = B.byte_class(b".,;:!?\n\x0b\x0c\r")
_WORD = ~(BREAKS | B.byte_class(b" \t"))
COUNT_BYTES = 4 << 20
#: Occurrences of a word from which its stripe is cut into parts, unless that makes more than MOST_CUT words.
STRIPE, MOST_CUT = 100_000, 100_000
#: The share of all words from which a phrase counts as frequent when looked up.
FREQUENT = 1e-4
#: Parts in which a language's phrases are ranked before its best ones are put together.
RANKED_APART = 32


def _words(block: B.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes, start, end and key of each word, and the number of the piece that it stands in."""
    buf = B.lower_ascii(block.buf)
    starts, ends = B.spans(buf, _WORD)
    group = block.rows.column("lang_key").to_numpy().view(np.uint64)[block.owner(starts)]
    key = B.mix(B.span_hashes(buf, starts, ends) ^ group) | np.uint64(1)  # 0 stands for no word
    return buf, starts, ends, key, np.cumsum(BREAKS[buf], dtype=np.int32)[starts]


def _spellings(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    size = ends - starts
    offsets = np.r_[0, np.cumsum(size)]
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], size)
    return pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(buf[at])])


def _vocabulary(texts: DataFrame) -> DataFrame:
    """``word`` (its key), ``lang``, ``spelling`` and count ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in B.blocks(batches, "text", COUNT_BYTES):
            buf, starts, ends, key, _ = _words(block)
            distinct, at, n = np.unique(key, return_index=True, return_counts=True)
            lang = block.rows.column("lang").take(pa.array(block.owner(starts[at])))
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), lang, _spellings(buf, starts[at], ends[at]), pa.array(n)], names=["word", "lang", "spelling", "n"])

    return texts.mapInArrow(count, "word long, lang string, spelling string, n long").groupBy("word", "lang", "spelling").agg(F.sum("n").alias("n"))


def _starts(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts."""
    new = np.ones(len(sorted_columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in sorted_columns], axis=0)
    return np.flatnonzero(new)


def _binary(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """The values of each run that starts at ``first`` as bytes."""
    offsets = np.r_[first, len(values)].astype(np.int32) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _values(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of bytes end to end, and how many each row has."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(kind) if data else np.zeros(0, kind)
    return values, np.diff(offsets) // np.dtype(kind).itemsize


def _phrase_counts(texts: DataFrame, cut: tuple[np.ndarray, np.ndarray], longest: int, least: int) -> DataFrame:
    """``words`` (keys) and count ``n`` of the phrases of two words and more that occur ``least`` times."""
    table = texts.sparkSession.sparkContext.broadcast(cut)
    following = [f"w{k}" for k in range(1, longest)]

    def parts_of(word: np.ndarray) -> np.ndarray:
        """Into how many parts a word's stripe is cut; 1 for most."""
        words, parts = table.value
        if not len(words):
            return np.ones(len(word), np.uint64)
        at = np.minimum(np.searchsorted(words, word), len(words) - 1)
        return np.where(words[at] == word, parts[at], np.uint64(1))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in B.blocks(batches, "text", COUNT_BYTES):
            *_, key, piece = _words(block)
            if not len(key):
                continue
            run = [key]
            for k in range(1, longest):
                next_ = np.zeros_like(key)
                next_[:-k] = np.where(piece[k:] == piece[:-k], key[k:], np.uint64(0))
                run.append(next_)
            parts, second = parts_of(key), B.mix(run[1])
            rest = second
            for word in run[2:]:
                rest = B.mix(rest * np.uint64(B._BASE) + word)
            # A frequent second word would fill one part, so the words after it decide too.
            part = np.where(parts_of(run[1]) > 1, rest, second) % parts
            stripe = B.mix(key + part * np.uint64(B._BASE))
            by = np.argsort(stripe >> np.uint64(32) << np.uint64(32) | second >> np.uint64(48) << np.uint64(16) | rest >> np.uint64(48))
            stripe, run = stripe[by], [word[by] for word in run]
            first = _starts(stripe, *run)
            n = np.diff(np.r_[first, len(key)]).astype(np.uint32)
            stripe, run = stripe[first], [word[first] for word in run]
            first = _starts(stripe)
            yield pa.RecordBatch.from_arrays(
                [pa.array(stripe[first].view(np.int64)), pa.array(run[0][first].view(np.int64)), _binary(n, first), *(_binary(word, first) for word in run[1:])],
                names=["stripe", "word", "n", *following])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_ = None
        for batch in batches:
            if not batch.num_rows:
                continue
            stripe = batch.column("stripe").to_numpy()
            last = int(np.searchsorted(stripe, stripe[-1]))  # the last stripe may go on in the next batch
            if last:
                yield from totals([b for b in (open_, batch.slice(0, last)) if b is not None])
                open_ = None
            open_ = entries([b for b in (open_, batch.slice(last)) if b is not None])
        if open_ is not None:
            yield from totals([open_])

    def entries(parts: list) -> list[np.ndarray]:
        """The merged entries of some stripes: their words, one array per place, and counts."""
        flat = []
        for part in parts:
            if isinstance(part, pa.RecordBatch):
                n, size = _values(part.column("n"), np.uint32)
                part = [np.repeat(part.column("word").to_numpy().view(np.uint64), size), *(_values(part.column(c), np.uint64)[0] for c in following), n.astype(np.int64)]
            flat.append(part)
        *words, n = (np.concatenate(column) for column in zip(*flat))
        by = np.lexsort(words[::-1])
        words = [word[by] for word in words]
        first = _starts(*words)
        return [*(word[first] for word in words), np.add.reduceat(n[by], first)]

    def totals(parts: list) -> Iterator[pa.RecordBatch]:
        *words, n = entries(parts)
        for size in range(longest, 1, -1):
            # A beginning of several frequent words may have entries in other parts of the stripe.
            kept = n >= least
            if size < longest:
                kept |= (parts_of(words[0]) > 1) & (parts_of(words[1]) > 1)
            kept = np.flatnonzero(kept & (words[size - 1] > 0))
            if len(kept):
                phrases = np.stack([word[kept] for word in words[:size]], axis=1).view(np.int64)
                offsets = np.arange(len(kept) + 1, dtype=np.int32) * size
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), pa.array(phrases.ravel())), pa.array(n[kept])], names=["words", "n"])
            first = _starts(*words[: size - 1])
            words, n = [word[first] for word in words[: size - 1]], np.add.reduceat(n, first)

    stripes = texts.mapInArrow(fill, "stripe long, word long, n binary, " + ", ".join(f"{c} binary" for c in following))
    merged = stripes.repartition("stripe").sortWithinPartitions("stripe").mapInArrow(merge, "words array<long>, n long")
    return merged.groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def collocations(
    docs: DataFrame, longest: int = 3, least: int = 10, best: int = 2000, inside_percent: int = 50, text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """The ``best`` phrases of two to ``longest`` words that occur ``least`` times, per language.

    Columns: ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its count), ``l``
    and ``r`` (those of its parts), ``n`` (all words of the language) and ``score``.
    """
    lang = F.coalesce(F.col(lang_col), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), F.col(text_col).alias("text"))
    words = staged(_vocabulary(texts))
    sizes = words.groupBy("lang").agg(F.sum("n").alias("all"))
    tokens = words.agg(F.sum("n")).first()[0] or 0
    limit = max(STRIPE, tokens // MOST_CUT)
    cut = words.where(F.col("n") > limit).select("word", "n").toPandas()
    keys = cut["word"].to_numpy().view(np.uint64)
    by = np.argsort(keys)
    parts = (cut["n"].to_numpy() // limit + 1).astype(np.uint64)

    phrases = staged(_phrase_counts(texts, (keys[by], parts[by]), longest, least))
    common = words.where(F.col("n") >= least)
    counts = phrases.select("words", "n").union(common.select(F.array("word"), "n"))
    frequent = F.col("count") >= FREQUENT * tokens
    part = lambda name: counts.select(F.col("words").alias(name), F.col("n").alias("count"))

    cuts = phrases.select("words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.withColumn("left", F.expr("slice(words, 1, k)")).withColumn("right", F.expr("slice(words, k + 1, size(words))"))
    cuts = looked_up(cuts, "left", part("left"), frequent).withColumnRenamed("count", "l").drop("left")
    cuts = looked_up(cuts, "right", part("right"), frequent).withColumnRenamed("count", "r").drop("right")
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    score = (exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(38,0)")
    cuts = cuts.withColumn("score", score).withColumn("parts", exact("l") * exact("r")).withColumn("score", F.expr("score div parts"))
    worst = cuts.groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # A longer phrase that holds this one is no more frequent than one that adds a single word at either end.
    shorter = F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)")))
    longer = phrases.where("size(words) > 2").select(shorter.alias("words"), "n").groupBy("words").agg(F.max("n").alias("longer"))
    inside = phrases.join(longer, "words").where(100 * F.col("longer") >= inside_percent * F.col("n"))
    kept = worst.join(inside.select("words"), "words", "left_anti")

    spelled = looked_up(kept.select("words", F.posexplode("words").alias("at", "word")), "word", common.withColumnRenamed("n", "count"), frequent)
    spelled = spelled.groupBy("words").agg(F.min("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "spelling")))["spelling"].alias("phrase"))
    named = kept.join(spelled, "words").select("lang", F.array_join("phrase", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_APART))
    first = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang", some).orderBy(*order))).where(F.col("rank") <= best)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("all").alias("n"), "score")
