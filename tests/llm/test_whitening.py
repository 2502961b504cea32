"""The incremental eigendecomposition against NumPy's on made-up vectors."""

import numpy as np
import pytest

from tripflow import session
from tripflow.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def scatter(vectors):
    off = vectors - vectors.mean(0)
    return off.T @ off


def grown(vectors):
    spectrum = whitening.Spectrum.empty(vectors.shape[1])
    for vector in vectors:
        spectrum.add(vector)
    return spectrum


@pytest.mark.parametrize("kind", ["full", "flat", "copies", "few"])
def test_updates_follow_the_scatter_matrix(kind):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-300, 300, (120, 9))
    if kind == "flat":
        vectors[:, 3:6] = 7
    elif kind == "copies":
        vectors = np.repeat(vectors[:4], 10, axis=0)
    elif kind == "few":
        vectors = vectors[:2]
    whole, left = grown(vectors), grown(vectors[: len(vectors) // 3])
    left.merge(grown(vectors[len(vectors) // 3 :]))
    for spectrum in (whole, left, whitening.Spectrum.unpack(left.pack(), 9)):
        assert spectrum.n == len(vectors) and (spectrum.sums == vectors.sum(0)).all()
        assert np.allclose(spectrum.axes.T @ spectrum.axes, np.eye(9), atol=1e-12)
        assert np.allclose((spectrum.axes * spectrum.values) @ spectrum.axes.T, scatter(vectors), rtol=1e-6, atol=1e-6 * np.abs(scatter(vectors)).max())


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    good = (rng.normal(size=(400, 6)) * [3, 2, 1, 0.5, 0.2, 0]).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(good)] + [(i, good[0].tolist(), None) for i in range(500, 700)]
    rows += [(900, None, "x"), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (902, [float("nan")] * 6, "x"), (903, [float("-inf")] * 6, "x"), (904, [1.0], "x"), (None, [], "x")]
    return session.prepare(spark).createDataFrame(rows, SCHEMA).repartition(20)


def test_whitening(vectors):
    rows = whitening.with_steps(vectors)
    model = whitening.fit(rows.select("x"), 4)
    out = whitening.whiten(rows, model).toPandas()
    assert len(out) == 600 and out.vec_id.max() == 699
    steps = np.stack(out.x)
    assert (steps == np.floor(256 * np.stack(out.embedding).astype(float))).all()
    distinct = np.unique(steps, axis=0)
    assert model.n == len(distinct) == 400 and (model.sums == distinct.sum(0)).all()
    values, axes = np.linalg.eigh(scatter(distinct) / 400)
    values, axes = values[::-1], axes[:, ::-1]
    assert np.allclose(model.variances, values[:4], rtol=1e-12) and np.isclose(model.total_variance, values.sum())
    assert np.allclose(np.abs(model.axes), np.abs(axes[:, :4]), atol=1e-10) and model.identity_error < 1e-12
    wanted = (steps - distinct.mean(0)) @ axes[:, :4] / np.sqrt(values[:4])
    assert np.allclose(np.abs(np.stack(out.whitened)), np.abs(wanted), atol=1e-9)


def test_tables_without_variance_have_no_components(vectors):
    for rows in (vectors.where("false"), vectors.where("vec_id >= 500 and vec_id < 900"), vectors.where("vec_id = 900")):
        rows = whitening.with_steps(rows)
        out = whitening.whiten(rows, whitening.fit(rows.select("x"))).collect()
        assert all(r.whitened == [] for r in out) and len(out) in (0, 200)
