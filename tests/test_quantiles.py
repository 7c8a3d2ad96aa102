"""Exact quantiles against numpy, with ties, nulls and a group that holds most rows."""

import random

import numpy as np
import pytest

from tidecast.operators.quantiles import exact_quantiles


def test_quantiles_of_groups(spark):
    rng = random.Random(4)
    rows = [("big", round(rng.gauss(0, 9), 1)) for _ in range(5000)] + [(None, 4.0), (None, 7.0), ("none", None)]
    rows += [("small", None), ("small", 3.0)]
    points = [0.0, 0.05, 0.5, 0.99, 1.0]
    table = spark.createDataFrame(rows, "k string, v double").repartition(5)
    got = {r.k: (r.n, r.q) for r in exact_quantiles(table, ["k"], "v", points).collect()}
    assert got.pop("none") == (0, [None] * 5)
    for key, (n, q) in got.items():
        values = [v for k, v in rows if k == key and v is not None]
        assert n == len(values) and q == pytest.approx(np.quantile(values, points))
    assert set(got) == {"big", "small", None}
