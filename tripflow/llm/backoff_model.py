"""Score texts with a Katz backoff language model.

Every run of one word, two words and so on up to the model's order is counted
in the training texts. Low counts are discounted by Good-Turing, for each
order by its own counts. What a history's discounts free goes to the words not
seen after it, in proportion to their probability after the history without
its first word, by a weight that makes each history's probabilities sum to one
exactly. This repeats down to the single word.

All runs that end at a token, and their histories, share the word before it.
So each token goes, with the words before it, to the task of that word, and
finds there all counts that its probability needs but those of single words.
Tokens travel as packed columns of word numbers. The words that make up at
least ``share`` of all tokens, at most ``1 / share`` for any corpus, are
numbered and sent to every task; the others go by their hash, and a join adds
their counts. A very frequent word has several tasks, one for some of the words
before it; each also gets the counts of all pairs that begin with the word.

Counts of longer runs would take more storage than the texts, so the model
keeps the texts instead and counts their runs where they are needed.

Defined cases: a NULL or empty text is one end token; all words that training
lacks are one unknown word; without training texts every token is unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm import blocks as B
from tripflow.llm.staging import shuffles_removed, staged

#: The share of all tokens from which words are sent to every task.
SHARE = 1e-6
#: The most words in a run, the scored word included.
ORDER = 3
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Tokens of training for each task, about.
TASK_TOKENS = 3 << 19
COUNT_BYTES = 4 << 20
#: Words whose counts a task gathers before it passes them on.
COUNTED_WORDS = 2 << 20
#: Words without a number are their hash with this bit; numbers begin after those of no word.
HASHED = np.uint64(1 << 63)
BEGIN, ANY, NUMBERED = np.uint64(1), np.uint64(2), 3


def _tokens(block: B.Block) -> tuple[np.ndarray, np.ndarray]:
    """Owner and hash of each token; a text ends with a token of its own."""
    buf = B.lower_ascii(block.buf)
    starts, ends = B.spans(buf, B.SPACE_SEPARATED)
    texts = np.arange(len(block.first))
    size = np.diff(np.r_[np.searchsorted(starts, block.first), len(starts)])
    owner = np.repeat(texts, size + 1)
    token = np.ones(len(owner), np.uint64)
    token[np.arange(len(starts)) + np.repeat(texts, size)] = B.span_hashes(buf, starts, ends)
    return owner, token | HASHED


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal sorted keys starts, and its length."""
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return first, np.diff(np.r_[first, len(keys)])


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each pair."""
    return B.mix(B.mix(left) * np.uint64(B._BASE) + right)


def _packed(columns: list[np.ndarray]) -> bytes:
    """Columns of words, then two of small numbers; bytes of equal weight side by side."""
    hashed = [c >= HASHED for c in columns]
    small = [np.where(h, 0, c).astype(np.uint32) for c, h in zip(columns, hashed)]
    wide = [(int(c.max()).bit_length() + 7) // 8 for c in small]
    planes = [(c >> np.uint32(8 * byte)).astype(np.uint8) for c, w in zip(small, wide) for byte in range(w)]
    sizes = np.array([len(columns[0]), *wide, *(np.count_nonzero(h) for h in hashed)], np.int64)
    return sizes.tobytes() + pa.compress(b"".join([*planes, *(c[h] for c, h in zip(columns, hashed))]), "zstd", asbytes=True)


def _unpacked(packed: list[bytes], width: int) -> tuple[np.ndarray, list[int]]:
    """The same columns as the rows of one array, and how much of it each piece fills."""
    heads = [np.frombuffer(data, np.int64, 2 * width + 1).tolist() for data in packed]
    sizes, end = [n for n, *_ in heads], 0
    out = np.empty((width, sum(sizes)), np.uint64)
    for data, (n, *more) in zip(packed, heads):
        wide, hashed = more[:width], sum(more[width:])
        small = n * sum(wide)
        body = pa.decompress(memoryview(data)[8 * (2 * width + 1) :], small + 8 * hashed, "zstd", asbytes=True)
        part, at = out[:, end : (end := end + n)], 0
        for column, bytes_used in zip(part, wide):
            value = np.zeros(n, np.uint32)
            for byte in range(bytes_used):
                value |= np.frombuffer(body, np.uint8, n, at).astype(np.uint32) << np.uint32(8 * byte)
                at += n
            column[:] = value
        words = part[: width - 2]
        words[words == 0] = np.frombuffer(body, np.uint64, hashed, small)
    return out, sizes


def discounts(counts_of_counts: dict[int, int]) -> list[float]:
    """Katz's factor for each count up to ``DISCOUNTED``, 1 where the counts
    of counts are too thin to give one between 0 and 1. Entry 0 is unused."""
    n = [counts_of_counts.get(r, 0) for r in range(DISCOUNTED + 2)]
    out = [1.0] * (DISCOUNTED + 1)
    common = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        if n[r] and common < 1:
            factor = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common)
            out[r] = factor if 0 < factor <= 1 else 1.0
    return out


def _discounted(n: np.ndarray, factor: list[float]) -> np.ndarray:
    return n * np.array([*factor, 1.0])[np.minimum(n, DISCOUNTED + 1).astype(np.int64)]


@dataclass
class Model:
    """What scoring needs besides the runs of ``texts``."""

    texts: DataFrame
    #: ``key`` (a hash) and count ``n`` of each word, and whether it is ``sent`` to every task.
    words: DataFrame
    #: For each task and word, the chance of the words not sent that follow it.
    followers: DataFrame
    #: Sorted hashes of the words sent, the number of each, and by number: count, tasks.
    sent: Broadcast
    tokens: int
    kinds: int
    #: An unknown word's probability.
    unknown: float
    #: For each order from one, the factor of each low count.
    factors: list[list[float]]
    order: int
    tasks: int


def _counted(texts: DataFrame) -> DataFrame:
    """Each word's hash ``key`` and count ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged(keys: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
            keys, times = np.concatenate(keys), np.concatenate(times)
            by = np.argsort(keys)
            first, _ = _runs(keys[by])
            return keys[by[first]], np.add.reduceat(times[by], first)

        keys, times = [], []
        for block in B.blocks(batches, "text", COUNT_BYTES):
            token = np.sort(_tokens(block)[1])
            first, n = _runs(token)
            keys.append(token[first])
            times.append(n)
            if sum(map(len, keys)) > COUNTED_WORDS:
                key, n = merged(keys, times)
                keys, times = [], []
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], names=["key", "n"])
        if keys:
            key, n = merged(keys, times)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], names=["key", "n"])

    return texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _dealt(texts: DataFrame, sent: Broadcast, order: int, tasks: int) -> DataFrame:
    """The tokens of ``texts`` packed for each task: the last ``order`` words,
    how often training has them, and the text's place after ``row``, from one.
    Texts with a ``row`` also get a line of their own, without ``data``."""
    kind = texts.schema["keep"].dataType.simpleString()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, numbers, counts, spread = sent.value
        for block in B.blocks(batches, "text", COUNT_BYTES):
            owner, token = _tokens(block)
            at = np.minimum(np.searchsorted(hashes, token), max(len(hashes) - 1, 0))
            word = np.where(hashes[at] == token, numbers[at], token) if len(hashes) else token
            size = block.count(owner)
            place = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size)
            columns = [np.where(place >= back, np.roll(word, back), BEGIN) for back in range(order - 1, 0, -1)] + [word]
            learned = block.rows.column("learned").to_numpy(zero_copy_only=False).astype(np.uint64)[owner]
            row, row_type = block.rows.column("row"), pa.int64()
            scored = row.null_count == 0
            columns += [learned, owner.astype(np.uint64) + np.uint64(1) if scored else np.zeros_like(word)]
            if scored:
                number = np.where(word < HASHED, word, 0)
                by_text = lambda each: pa.array(np.bincount(owner, each[number], minlength=len(size)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row.to_numpy() % tasks).cast(pa.int32()), row, pa.nulls(len(size), pa.binary()), block.rows.column("keep"),
                     pa.array(size), by_text(counts > 0).cast(pa.int64()), by_text(np.log10(counts + 1))], names=names)

            before = columns[order - 2]
            home = B.mix(before)
            task = home % np.uint64(tasks)
            several = spread[np.where(before < HASHED, before, 0)] if order > 2 else np.ones(len(word), np.uint64)
            hot = np.flatnonzero(several > 1)
            if len(hot):
                own = B.mix(columns[order - 3][hot]) % several[hot]
                task[hot] = (home[hot] + own) % np.uint64(tasks)
                hot, own = hot[learned[hot] > 0], own[learned[hot] > 0]
                pairs, copies = _joined(_joined(before[hot], word[hot]), own), []
                by = np.argsort(pairs)
                first, n = _runs(pairs[by])
                hot, own = hot[by[first]], own[by[first]]
                for other in range(int(several.max())):
                    to = (several[hot] > other) & (own != other)
                    pair = hot[to]
                    none = np.full(len(pair), ANY)
                    copies.append([*[none] * (order - 2), before[pair], word[pair], n[to].astype(np.uint64), np.zeros_like(none), (home[pair] + np.uint64(other)) % np.uint64(tasks)])
                *columns, task = [np.concatenate(c) for c in zip([*columns, task], *copies)]
            # Equal words side by side pack best.
            by = np.argsort(task << np.uint64(44) | B.mix(columns[order - 2]) >> np.uint64(40) << np.uint64(20) | B.mix(columns[max(order - 3, 0)]) >> np.uint64(44))
            task, columns = task[by], [c[by] for c in columns]
            first, n = _runs(task)
            data = [_packed([c[f : f + k] for c in columns]) for f, k in zip(first, n)]
            none = [pa.nulls(len(data), t) for t in (block.rows.schema.field("keep").type, pa.int64(), pa.int64(), pa.float64())]
            start = pa.array([row[0].as_py()] * len(data), row_type)
            yield pa.RecordBatch.from_arrays([pa.array(task[first].astype(np.int32)), start, pa.array(data, pa.binary()), *none], names=names)

    names = ["task", "row", "data", "keep", "n_tokens", "known", "base"]
    return texts.mapInArrow(deal, f"task int, row long, data binary, keep {kind}, n_tokens long, known long, base double")


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The place of one of each distinct key, the sum of its ``n``, and which of them each key is."""
    by = np.argsort(keys)
    first, size = _runs(keys[by])
    which = np.empty(len(keys), np.int64)
    which[by] = np.repeat(np.arange(len(first)), size)
    return by[first], np.bincount(which, n, minlength=len(first)), which


def _histories(columns: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """A hash of each token's history, for each order from two."""
    history = columns[order - 2]
    yield history
    for back in range(order - 3, -1, -1):
        history = _joined(history, columns[back])
        yield history


def train(texts: DataFrame, share: float = SHARE, order: int = ORDER, tasks: int | None = None) -> Model:
    """Learn from a table with one ``text`` column, with runs of up to ``order``
    words, two to seven. ``tasks`` is the least number of tasks that share the runs."""
    if not 2 <= order <= 7:
        raise ValueError(f"order must be from 2 to 7, not {order}")
    spark = texts.sparkSession
    with shuffles_removed(spark):
        words = staged(_counted(texts))
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tasks = max(tasks or int(spark.conf.get("spark.sql.shuffle.partitions")), tokens // TASK_TOKENS + 1)
    words = words.withColumn("sent", F.col("n") >= share * tokens)
    common = words.where("sent").toPandas().sort_values(["n", "key"], ascending=[False, True])
    hashes, counts = common["key"].to_numpy(np.int64).view(np.uint64), np.r_[np.zeros(NUMBERED, np.int64), common["n"].to_numpy(np.int64)]
    by = np.argsort(hashes)
    spread = np.minimum(1 + counts * tasks // max(tokens, 1), tasks).astype(np.uint64)
    sent = spark.sparkContext.broadcast((hashes[by], by.astype(np.uint64) + np.uint64(NUMBERED), counts, spread))

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many runs of each order have each low count, and the pairs whose last word was not sent."""
        packed, task = [], 0
        for batch in batches:
            packed += batch.column("data").to_pylist()
            task = batch.column("task")[0].as_py() if batch.num_rows else task
        if not packed:
            return
        columns, _ = _unpacked(packed, order + 2)
        before, word = columns[order - 2], columns[order - 1]
        for length, history in enumerate(_histories(columns, order), 2):
            run = _joined(history, word)
            by = np.argsort(run)
            first, _ = _runs(run[by])
            one, n = by[first], np.add.reduceat(columns[order][by], first)
            if length == 2:
                pair = one[word[one] >= HASHED]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pair), task, np.int32)), *(pa.array(c[pair].view(np.int64)) for c in (before, word)), *[pa.nulls(len(pair), pa.int64())] * 3], names=names)
                # Of the tasks of a frequent word, the first one counts its pairs.
                n = n[B.mix(before[one]) % np.uint64(tasks) == task]
            else:
                n = n[columns[order - length][one] != ANY]
            times = np.bincount(np.minimum(n, DISCOUNTED + 2).astype(np.int64), minlength=DISCOUNTED + 3)
            low = np.arange(1, DISCOUNTED + 2)
            yield pa.RecordBatch.from_arrays([*(pa.nulls(len(low), t) for t in (pa.int32(), pa.int64(), pa.int64())), pa.array(np.full(len(low), length)), pa.array(low), pa.array(times[low])], names=names)

    names = ["task", "word", "key", "length", "n", "times"]
    learned = texts.select("text", F.lit(True).alias("learned"), F.lit(None).cast("long").alias("row"), F.lit(None).cast("int").alias("keep"))
    with shuffles_removed(spark):
        dealt = _dealt(learned, sent, order, tasks).select("task", "data").repartitionById(tasks, "task")
        seen = staged(dealt.mapInArrow(survey, "task int, word long, key long, length long, n long, times long"))
    single = words.where(f"n <= {DISCOUNTED + 1}").groupBy(F.lit(1).cast("long").alias("length"), "n").agg(F.count("*").alias("times"))
    low: list[dict[int, int]] = [{} for _ in range(order)]
    for length, n, times in seen.where("length is not null").groupBy("length", "n").agg(F.sum("times")).union(single).collect():
        low[length - 1][n] = times
    factors = [discounts(each) for each in low]
    freed = sum((1 - factors[0][r]) * r * n for r, n in low[0].items() if r <= DISCOUNTED)
    with shuffles_removed(spark):
        chance = _chance(F.col("n"), factors[0], tokens)
        followers = staged(seen.where("key is not null").select("task", "word", "key").join(words.where("not sent").hint("shuffle_hash"), "key").groupBy("task", "word").agg(F.sum(chance).alias("chance")))
    # One more than all tokens, so that something is left for an unknown word.
    return Model(texts, words, followers, sent, tokens, kinds, (freed + 1) / (tokens + 1), factors, order, tasks)


def _chance(n: Column, factor: list[float], tokens: int) -> Column:
    """A single word's probability."""
    return n * F.element_at(F.array(*map(F.lit, [*factor, 1.0])), F.least(n, F.lit(DISCOUNTED + 1)).cast("int") + 1) / (tokens + 1)


def score(docs: DataFrame, model: Model, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",), learned: Column | None = None) -> DataFrame:
    """One row per text: the columns ``keep``, ``n_tokens``, ``n_known``,
    ``base_score`` (every word by its count plus one) and ``score``, both sums
    of base-10 logarithms.

    Where the model's texts are rows of ``docs``, ``learned`` can say which;
    they are then read and dealt once instead of twice."""
    order, tokens, factors, sent = model.order, model.tokens, model.factors, model.sent

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed, starts, follower, rest = [], [], np.zeros(0, np.uint64), np.zeros(0)
        for batch in batches:
            keep_type = batch.schema.field("keep").type
            texts = batch.filter(batch.column("n_tokens").is_valid())
            yield pa.RecordBatch.from_arrays([*(texts.column(c) for c in names[:5]), *(pa.nulls(texts.num_rows, t) for t in (pa.float64(), pa.int64(), pa.bool_()))], names=names)
            for row, data, followers in zip(*(batch.column(c).to_pylist() if c != "followers" else batch.column(c) for c in ("row", "data", "followers"))):
                if data is not None:
                    packed.append(data)
                    starts.append(row or 0)
                elif followers.is_valid:
                    follower = followers.values.field("word").to_numpy().view(np.uint64)
                    rest = followers.values.field("chance").to_numpy()
        if not packed:
            return
        columns, sizes = _unpacked(packed, order + 2)
        word, n, place = columns[order - 1], columns[order].view(np.int64), columns[order + 1].view(np.int64)
        rare = word >= HASHED
        counts = sent.value[2]
        # A word that was not sent counts as certain here; its own chance follows by a join.
        p = np.where(rare, 1.0, (_discounted(counts, factors[0]) / (tokens + 1))[np.where(rare, 0, word)])
        unseen = np.ones(len(word), bool)
        for length, history in enumerate(_histories(columns, order), 2):
            run, times, which = _summed(_joined(history, word), n)
            one, total, whose = _summed(history[run], times)
            mass, seen = _discounted(times, factors[length - 1]), times > 0
            backed = np.bincount(whose, np.where(seen & ~(rare[run] & (length == 2)), p[run], 0.0), minlength=len(one))
            if length == 2 and len(follower):
                by = np.argsort(follower)
                at = np.minimum(np.searchsorted(follower[by], history[run[one]]), len(by) - 1)
                backed += np.where(follower[by][at] == history[run[one]], rest[by][at], 0.0)
            weight = np.where(total > 0, (1 - np.bincount(whose, mass, minlength=len(one)) / (total + 1)) / (1 - backed), 1.0)
            factor = np.where(seen, mass / (total[whose] + 1), weight[whose])
            known = seen[which]
            p[known] = 1.0
            p *= factor[which]
            unseen &= ~known
            del run, times, which, whose, known
        value, end = np.log10(p, out=p), 0
        texts, sums = [], []
        for start, size in zip(starts, sizes):
            part = slice(end, end := end + size)
            total = np.bincount(place[part], value[part])
            rows = np.flatnonzero(np.bincount(place[part]))
            rows = rows[rows > 0]
            texts.append(start + rows - 1)
            sums.append(total[rows])
        asked = np.flatnonzero(rare & (place > 0))
        row = np.repeat(np.array(starts), sizes)[asked] + place[asked] - 1
        texts = np.concatenate(texts)
        for at, *more in ((texts, pa.array(np.concatenate(sums)), pa.nulls(len(texts), pa.int64()), pa.nulls(len(texts), pa.bool_())),
                          (row, pa.nulls(len(row), pa.float64()), pa.array(word[asked].view(np.int64)), pa.array(unseen[asked]))):
            yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.nulls(len(at), t) for t in (keep_type, pa.int64(), pa.int64(), pa.float64())), *more], names=names)

    names = ["row", "keep", "n_tokens", "known", "base", "score", "key", "unseen"]
    source = docs.select(F.col(text_col).alias("text"), (F.lit(False) if learned is None else F.coalesce(learned, F.lit(False))).alias("learned"), F.monotonically_increasing_id().alias("row"), F.struct(*keep).alias("keep"))
    kind = source.schema["keep"].dataType
    dealt = _dealt(source, sent, order, model.tasks)
    if learned is None:
        dealt = dealt.union(_dealt(model.texts.select("text", F.lit(True).alias("learned"), F.lit(None).cast("long").alias("row"), F.lit(None).cast(kind).alias("keep")), sent, order, model.tasks))
    followers = model.followers.groupBy("task").agg(F.collect_list(F.struct("word", "chance")).alias("followers"))
    with shuffles_removed(docs.sparkSession):
        parts = staged(dealt.unionByName(followers, allowMissingColumns=True).repartitionById(model.tasks, "task").mapInArrow(
            judge, f"row long, keep {kind.simpleString()}, n_tokens long, known long, base double, score double, key long, unseen boolean"))

    n = F.coalesce("n", F.lit(0))
    single = F.coalesce(_chance(F.col("n"), factors[0], tokens), F.lit(model.unknown))
    rare = parts.where("key is not null").select("row", "key", "unseen").join(model.words.where("not sent").hint("shuffle_hash"), "key", "left").select(
        "row", (n > 0).cast("long").alias("known"), F.log10(n + 1).alias("base"), F.when(F.col("unseen"), F.log10(single)).otherwise(0.0).alias("score"))
    sums = parts.where("score is not null").select("row", F.lit(0).cast("long").alias("known"), F.lit(0.0).alias("base"), "score").union(rare).groupBy("row").agg(
        F.sum("known").alias("more_known"), F.sum("base").alias("more_base"), F.sum("score").alias("score"))
    size = float(np.log10(tokens + model.kinds + 1))
    return parts.where("n_tokens is not null").drop("score").join(sums, "row").select(
        "keep.*", "n_tokens", (F.col("known") + F.col("more_known")).alias("n_known"),
        (F.col("base") + F.col("more_base") - F.col("n_tokens") * size).alias("base_score"), "score")
