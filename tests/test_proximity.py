"""Nearby points against a comparison of every pair."""

import numpy as np
import pytest

from tripflow import session
from tripflow.operators.proximity import PARTS, count_nearby


def every_pair(x, y, radius):
    x, y = x.astype(float), y.astype(float)
    apart = (x[:, None] - x) ** 2 + (y[:, None] - y) ** 2
    return (apart <= (radius * PARTS) ** 2).sum(axis=1)


@pytest.mark.parametrize("comparisons", [1 << 16, 40])
def test_counts_equal_a_comparison_of_every_pair(spark, comparisons):
    """With few comparisons allowed, the crowds are cut into ever smaller cells."""
    session.prepare(spark)
    draw = np.random.default_rng(5)
    spread, crowd = draw.uniform(-500, 500, (300, 2)), draw.normal(0, 40, (300, 2))
    x, y = (np.concatenate([spread, crowd, crowd[:50], [[700, 700], [800, 700], [700, 800.000001]]]) * PARTS).round().astype("int64").T
    points = spark.createDataFrame(list(zip(x.tolist(), y.tolist())), "x long, y long")
    got = {(r.x, r.y): r.near for r in count_nearby(points, 100.0, comparisons).collect()}
    assert got == {(a, b): n for a, b, n in zip(x.tolist(), y.tolist(), every_pair(x, y, 100).tolist())}
    assert got[(700 * PARTS, 700 * PARTS)] == 2  # exactly 100 away is near, a little more isn't
