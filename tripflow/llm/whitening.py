"""Whiten embeddings with an eigendecomposition that is updated vector by vector.

A task starts from nothing and adds its vectors one at a time. Each addition
changes the scatter matrix (the sum of centred outer products) by one rank, so
the new eigenvalues are the roots of a secular equation and the axes turn by a
matrix that follows from them. Directions that the new vector doesn't touch
are deflated: they stay as they are. The spectra of tasks are combined, some at
a time, by adding each axis of one to the other as such an update.

Thousands of updates leave rounding in the axes. A last pass over the data
therefore projects all vectors on them and solves the small remaining problem
(Rayleigh-Ritz), which gives the axes to double precision.

Defined cases: vectors that are NULL, hold a NULL or non-finite entry, or
differ in length from most others are left out; equal vectors count once in the
fit; directions without variance are no components, so a table of one distinct
vector has none; an empty table gives an empty result; a column that has the
name of an output column is replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.staging import staged

#: States of tasks that are combined at a time.
FAN_IN = 16
#: Relative size below which a difference counts as none.
TINY = 1e-14
#: Relative precision of the roots; the last pass over the data corrects what they leave.
CLOSE = 1e-9


def _roots(poles: np.ndarray, z2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(z2 / (poles - root))``, one above each pole.

    Returns the roots and the matrix ``poles[j] - root[i]``, which is taken from
    the pole nearest to each root, so that small differences are exact.
    """
    k = len(poles)
    upper = np.r_[poles[1:], poles[-1] + z2.sum()]
    half = (upper - poles) / 2
    at_half = 1 + (z2 / (poles - poles[:, None] - half[:, None])).sum(1)
    near = np.where((at_half >= 0) | (np.arange(k) == k - 1), poles, upper)
    shifted = poles - near[:, None]
    left, right = poles - near, upper - near
    low = np.where(near == poles, 0.0, -half)
    high = np.where(near == poles, np.where(np.arange(k) == k - 1, 2 * half, half), 0.0)
    below = np.tri(k)
    step = (low + high) / 2
    for _ in range(100):
        gap = shifted - step[:, None]
        part = z2 / gap
        slope = part / gap
        value, low_slope = 1 + part.sum(1), np.einsum("ij,ij->i", below, slope)
        high_slope = slope.sum(1) - low_slope
        low, high = np.where(value < 0, step, low), np.where(value < 0, high, step)
        # Interpolate by a function with the same two neighbouring poles.
        a, b = left - step, right - step
        c = value - a * low_slope - b * high_slope
        p, q = (a + b) * value - a * b * (low_slope + high_slope), a * b * value
        root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            move = np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
        new = step + move
        new = np.where((new > low) & (new < high), new, (low + high) / 2)
        open_ = np.abs(value) > CLOSE * (1 + np.abs(part).sum(1))
        if not open_.any():
            break
        step = np.where(open_, new, step)
    return near + step, shifted - step[:, None]


def rank_one_update(values: np.ndarray, axes: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, rising, and axes (columns) of a matrix after ``vector vector^T`` is added."""
    z = vector @ axes
    size = float(z @ z)
    if not size:
        return values, axes
    small = TINY * max(values[-1], size)
    # Of equal eigenvalues, only one axis needs to meet the vector: turn the others away.
    for i in np.flatnonzero(np.diff(values) <= small):
        r = np.hypot(z[i], z[i + 1])
        if r and z[i]:
            c, s = z[i + 1] / r, z[i] / r
            axes = axes.copy() if axes.base is None else axes
            axes[:, i], axes[:, i + 1] = c * axes[:, i] - s * axes[:, i + 1], s * axes[:, i] + c * axes[:, i + 1]
            z[i], z[i + 1] = 0.0, r
    met = np.flatnonzero(z * z > TINY * TINY * size)
    poles, z2 = values[met], z[met] ** 2
    if np.any(np.diff(poles) <= 0):
        met = met[np.r_[np.diff(poles) > 0, True]]
        poles, z2 = values[met], z[met] ** 2
    roots, gap = _roots(poles, z2)
    # The vector for which these roots are exact keeps the axes at right angles.
    apart = poles - poles[:, None]
    np.fill_diagonal(apart, 1.0)
    ratio = gap / apart.T
    exact = np.sqrt(np.abs(np.prod(ratio, axis=0))) * np.sign(z[met])
    turn = exact / gap
    turn /= np.sqrt((turn * turn).sum(1))[:, None]
    values, turned = values.copy(), axes.copy()
    values[met], turned[:, met] = roots, axes[:, met] @ turn.T
    order = np.argsort(values, kind="stable")
    return values[order], turned[:, order]


@dataclass
class Spectrum:
    """How many vectors, their exact sums, and the eigenvalues and axes of their scatter matrix."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def add(self, vector: np.ndarray) -> None:
        if self.n:
            off = (vector - self.sums / self.n) * np.sqrt(self.n / (self.n + 1))
            self.values, self.axes = rank_one_update(self.values, self.axes, off)
        self.n, self.sums = self.n + 1, self.sums + vector

    def merge(self, other: Spectrum) -> None:
        if self.n and other.n:
            off = (other.sums / other.n - self.sums / self.n) * np.sqrt(self.n * other.n / (self.n + other.n))
            for vector in [off, *(other.axes * np.sqrt(np.maximum(other.values, 0))).T]:
                self.values, self.axes = rank_one_update(self.values, self.axes, vector)
        elif other.n:
            self.values, self.axes = other.values, other.axes
        self.n, self.sums = self.n + other.n, self.sums + other.sums

    def pack(self) -> bytes:
        return np.int64(self.n).tobytes() + self.sums.tobytes() + self.values.tobytes() + np.ascontiguousarray(self.axes).tobytes()

    @classmethod
    def unpack(cls, packed: bytes, size: int) -> Spectrum:
        numbers = np.frombuffer(packed, np.float64)[1 + size :]
        whole = np.frombuffer(packed, np.int64, 1 + size)
        return cls(int(whole[0]), whole[1:].copy(), numbers[:size].copy(), numbers[size:].reshape(size, size).copy())


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _combined(vectors: DataFrame, state: Callable[[Iterator[np.ndarray]], bytes], merge: Callable[[list[bytes]], bytes], size: int) -> bytes:
    """One state of all ``vectors``: each task makes one, and tasks merge some at a time."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = state(_matrix(b.column(0), size) for b in batches if b.num_rows)
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([made], pa.binary())], names=["part", "state"])

    def join(group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        return pa.table({"part": [group["part"][0].as_py() // FAN_IN], "state": pa.array([merge(group["state"].to_pylist())], pa.binary())})

    states = vectors.mapInArrow(gather, "part long, state binary").checkpoint()
    while states.agg(F.max("part")).first()[0] > 0:
        states = states.groupBy(F.expr(f"part div {FAN_IN}")).applyInArrow(join, "part long, state binary").checkpoint()
    return states.first()["state"]


@dataclass
class Whitening:
    """``n`` distinct vectors with the exact ``sums``; ``axes`` has a column per component."""

    n: int
    sums: np.ndarray
    variances: np.ndarray = field(default_factory=lambda: np.zeros(0))
    axes: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    total_variance: float = 0.0
    identity_error: float = 0.0

    @property
    def scaled(self) -> np.ndarray:
        """What a centred vector is multiplied by."""
        return self.axes / np.sqrt(self.variances)


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """A vector in whole steps of ``1 / scale``; NULL if it is NULL or has a NULL or non-finite entry."""
    usable = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(scale * c.cast("double"))))


def with_steps(rows: DataFrame, vector_col: str = "embedding", steps_col: str = "x") -> DataFrame:
    """``rows`` with a usable vector of the usual length, and its whole numbers."""
    rows = rows.withColumn(steps_col, whole_numbers(F.col(vector_col))).where(F.size(steps_col) > 0)
    sizes = rows.groupBy(F.size(steps_col).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size(steps_col) == (sizes["size"] if sizes else 0))


def fit(vectors: DataFrame, components: int | None = None) -> Whitening:
    """The largest ``components`` of a one-column table of whole-number vectors of one length."""
    distinct = staged(vectors.distinct())
    one = distinct.first()
    if one is None:
        return Whitening(0, np.zeros(0, np.int64))
    size = len(one[0])

    def grown(batches: Iterator[np.ndarray]) -> bytes:
        spectrum = Spectrum.empty(size)
        for batch in batches:
            for vector in batch:
                spectrum.add(vector)
        return spectrum.pack()

    def merged(states: list[bytes]) -> bytes:
        first, *others = (Spectrum.unpack(s, size) for s in states)
        for other in others:
            first.merge(other)
        return first.pack()

    rough = Spectrum.unpack(_combined(distinct, grown, merged, size), size)
    mean, basis = rough.sums / rough.n, np.linalg.qr(rough.axes)[0]
    values, turn = np.linalg.eigh(_covariance(distinct, rough.n, mean, basis))
    values, axes, total = values[::-1], (basis @ turn)[:, ::-1], float(values.sum())
    kept = np.flatnonzero(values > size * TINY * max(values[0], 1e-300))[:components]
    out = Whitening(rough.n, rough.sums, values[kept], axes[:, kept], total)
    if len(kept):
        out.identity_error = float(np.abs(_covariance(distinct, out.n, mean, out.scaled) - np.eye(len(kept))).max())
    return out


def _covariance(vectors: DataFrame, n: int, mean: np.ndarray, onto: np.ndarray) -> np.ndarray:
    """The covariance of the vectors projected on the columns of ``onto``."""
    width = onto.shape[1]

    def products(batches: Iterator[np.ndarray]) -> bytes:
        total = np.zeros((width, width))
        for batch in batches:
            along = (batch - mean) @ onto
            total += along.T @ along
        return total.tobytes()

    add = lambda states: np.sum([np.frombuffer(s) for s in states], axis=0).tobytes()
    return np.frombuffer(_combined(vectors, products, add, len(mean))).reshape(width, width) / n


def whiten(rows: DataFrame, model: Whitening, steps_col: str = "x", out_col: str = "whitened") -> DataFrame:
    """``rows`` with the whitened components of their whole-number vectors as ``out_col``."""
    rows = rows.drop(out_col)
    if not len(model.variances):
        return rows.withColumn(out_col, F.array().cast("array<double>"))
    mean, onto = model.sums / model.n, model.scaled

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            along = (_matrix(batch.column(batch.schema.get_field_index(steps_col)), len(mean)) - mean) @ onto
            ends = np.arange(len(along) + 1, dtype=np.int32) * onto.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(along.ravel()))], names=[*batch.schema.names, out_col])

    return rows.mapInArrow(run, rows.withColumn(out_col, F.lit(None).cast("array<double>")).schema)
