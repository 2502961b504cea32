import random

import numpy as np
import pytest
from tripflow.operators.stats import exact_median

ROWS_SCHEMA = (
    "passenger_count bigint, trip_distance double, PULocationID string, DOLocationID string, "
    "payment_type string, fare_amount double, tolls_amount double, tip_amount double"
)


@pytest.fixture(scope="module")
def planted(spark):
    """Rows whose tip is an exact linear function of the features."""
    rng = random.Random(7)
    pu_effect = {"1": 0.0, "2": 1.5, "3": -0.5}
    pay_effect = {"1": 0.0, "2": -2.0, None: 0.75}
    rows = []
    for _ in range(400):
        pc = rng.choice([1, 2, 3, 4])
        dist = rng.uniform(0.5, 10)
        fare = rng.uniform(3, 60)
        tolls = rng.choice([0.0, 6.25])
        pu = rng.choice(list(pu_effect))
        pay = rng.choice(list(pay_effect))
        tip = 0.3 + 0.2 * pc + 0.1 * dist + 0.15 * fare + 0.5 * tolls + pu_effect[pu] + pay_effect[pay]
        rows.append((pc, dist, pu, "7", pay, fare, tolls, tip))
    return spark.createDataFrame(rows, ROWS_SCHEMA)


def test_exact_median_matches_numpy(spark):
    rng = random.Random(1)
    for n in (1, 2, 7, 1000):
        values = [rng.choice([1.0, 2.0, rng.uniform(0, 100)]) for _ in range(n)] + [None]
        df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
        expected = float(np.median([v for v in values if v is not None]))
        assert exact_median(df, "v") == pytest.approx(expected)
    empty = spark.createDataFrame([(None,)], "v double")
    assert exact_median(empty, "v") is None
