"""Score texts for quality with pooled word vectors and a small network.

Word vectors come from random indexing: each word has a fixed sparse random
vector, and a word's context vector is the sum of those around it in the whole
corpus. Words are hashed to a fixed number of vectors, so their table has one
size for any corpus. A text is the mean and deviation of its words' vectors. A
network with one hidden layer learns from labelled texts, and a temperature
fitted on rows it did not train on makes its scores probabilities.

Defined cases: a NULL or empty text pools to zeros and is scored like any
other; without labels of both kinds every text scores the share of label 1,
or 0.5 without any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm import blocks as B

WORDS, SIZE = 1 << 14, 32
#: Rows of the vector table that travel together.
SLICE = 256
#: How far a word's context reaches on each side.
REACH = 2


def _words(block: B.Block) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = B.spans(block.buf, B.SPACE_SEPARATED)
    return block.owner(starts), (B.span_hashes(block.buf, starts, ends) % np.uint64(WORDS)).astype(np.int64)


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Context vectors of unit length from a table with a ``text`` column."""
    bits = B.mix(np.arange(WORDS, dtype=np.uint64))
    places = [(bits >> np.uint64(8 * k) & np.uint64(SIZE - 1)).astype(np.int64) for k in range(2)]
    signs = [((bits >> np.uint64(40 + k) & np.uint64(1)).astype(float) * 2 - 1) for k in range(2)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORDS * SIZE)
        for block in B.blocks(batches, "text"):
            owner, word = _words(block)
            for step in range(1, REACH + 1):
                near = np.flatnonzero(owner[step:] == owner[:-step])
                for a, b in ((word[near], word[near + step]), (word[near + step], word[near])):
                    for place, sign in zip(places, signs):
                        total += np.bincount(a * SIZE + place[b], sign[b], minlength=WORDS * SIZE)
        yield from send({k: part for k, part in enumerate(total.reshape(-1, SLICE * SIZE)) if part.any()})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[k] = total.get(k, 0) + np.frombuffer(part)
        yield from send(total)

    def send(parts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()), pa.array([p.tobytes() for p in parts.values()], pa.binary())], names=["slice", "total"])

    schema = "slice int, total binary"
    out = np.zeros((WORDS // SLICE, SLICE * SIZE))
    for k, part in texts.mapInArrow(add, schema).repartition("slice").mapInArrow(merge, schema).collect():
        out[k] = np.frombuffer(part)
    out = out.reshape(WORDS, SIZE)
    return (out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(docs: DataFrame, vectors: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``features``: mean and deviation of the word vectors, and the log of the word count."""
    source = docs.select(F.col(id_col), F.col(text_col).alias("__text"))
    table = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in B.blocks(batches, "__text"):
            owner, word = _words(block)
            n = block.count(owner)
            out = np.zeros((len(n), 2 * SIZE + 1), np.float32)
            some = np.flatnonzero(n)
            if len(some):
                each, first = table.value[word], (np.cumsum(n) - n)[some]
                mean = np.add.reduceat(each, first) / n[some, None]
                square = np.add.reduceat(each * each, first) / n[some, None]
                out[some, :SIZE], out[some, SIZE:-1] = mean, np.sqrt(np.maximum(square - mean * mean, 0))
                out[some, -1] = np.log1p(n[some])
            features = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * out.shape[1]), pa.array(out.ravel()))
            yield pa.RecordBatch.from_arrays([block.rows.column(0), features], names=[id_col, "features"])

    kind = source.schema[id_col].dataType.simpleString()
    return source.mapInArrow(pool, f"`{id_col}` {kind}, features array<float>")


class Network:
    """Standardised inputs, one hidden layer, one output and a temperature."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 7) -> None:
        self.share = float(y.mean()) if len(y) else 0.5
        self.weights = None
        if len(set(y.tolist())) < 2:
            return
        rng = np.random.default_rng(seed)
        held = rng.random(len(x)) < 0.2
        self.middle, self.scale = x.mean(0), x.std(0) + 1e-6
        x = (x - self.middle) / self.scale
        w = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        first, second, step = [np.zeros_like(v) for v in w], [np.zeros_like(v) for v in w], 0
        tx, ty = x[~held], y[~held]
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(tx)), max(len(tx) // 128, 1)):
                step += 1
                h = np.maximum(tx[rows] @ w[0] + w[1], 0)
                error = (_logistic(h @ w[2] + w[3]) - ty[rows]) / max(len(rows), 1)
                back = np.outer(error, w[2]) * (h > 0)
                for v, g, a, b in zip(w, (tx[rows].T @ back + 1e-3 * w[0], back.sum(0), h.T @ error, error.sum(keepdims=True)), first, second):
                    a += 0.1 * (g - a)
                    b += 0.001 * (g * g - b)
                    v -= 0.002 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
        self.weights = w
        raw, target = self._raw(x[held]), y[held]
        losses = {t: np.logaddexp(0, np.where(target == 1, -raw, raw) / t).mean() for t in np.geomspace(0.25, 8, 41)} if held.any() else {1.0: 0.0}
        self.temperature = min(losses, key=losses.get)

    def _raw(self, x: np.ndarray) -> np.ndarray:
        w = self.weights
        return np.maximum(x @ w[0] + w[1], 0) @ w[2] + w[3]

    def score(self, x: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(x), self.share)
        return _logistic(self._raw((x - self.middle) / self.scale) / self.temperature)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit(features: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", max_rows: int = 40_000) -> Network:
    """Train on at most ``max_rows`` labelled texts, picked by a hash of the id."""
    known = labels.select(id_col, F.col(label_col).cast("int").alias("__label")).where("__label is not null")
    rows = features.join(known, id_col).orderBy(F.xxhash64(id_col), "__label").limit(max_rows).select("features", "__label").collect()
    return Network(np.array([r[0] for r in rows], float).reshape(len(rows), 2 * SIZE + 1), np.array([r[1] for r in rows], float))


def scored(features: DataFrame, network: Network, id_col: str = "doc_id") -> DataFrame:
    """``id_col`` and ``score``, the probability of label 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1).astype(float)
                yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(network.score(x))], names=[id_col, "score"])

    kind = features.schema[id_col].dataType.simpleString()
    return features.select(id_col, "features").mapInArrow(run, f"`{id_col}` {kind}, score double")
