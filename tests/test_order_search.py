"""Order search from shared sums: regressions by hand, planted orders, and series without a fit."""

import datetime as dt

import numpy as np
import pytest

from tests.frames import duck
from tidecast.plans import co2, passengers


def month(k):
    return dt.date(2000 + k // 12, k % 12 + 1, 1)


def frame(spark, series, train):
    rows = [(k, month(t), float(v), "train" if t < train else "test") for k, y in series.items() for t, v in enumerate(y)]
    return spark.createDataFrame(rows, "k string, t date, y double, role string").repartition(5)


def autoregressive(coefs, n, seed, shocks=()):
    rng = np.random.default_rng(seed)
    e, y = rng.normal(size=n + 50), np.zeros(n + 50)
    for t in range(20, n + 50):
        y[t] = e[t] + sum(c * y[t - lag] for lag, c in coefs.items()) + sum(c * e[t - lag] for lag, c in shocks)
    return y[50:]


def test_every_test_month_of_a_station_has_a_forecast(spark, sf001):
    out = co2.co2_holt_winters_forecast(spark, sf001).toPandas()
    assert (out.groupby("station").size() == 48).all()
    assert out["month"].min() == dt.date(1998, 1, 1) and out["month"].max() == dt.date(2001, 12, 1)
    scored = out.dropna(subset=["co2"])
    error = (scored["yhat"] - scored["co2"]).abs().groupby(scored["station"]).mean()
    assert np.allclose(error, scored.groupby("station")["mae"].first())
    assert set(out["station"]) <= set(duck(sf001, "SELECT DISTINCT station FROM co2_readings")["station"])


def test_the_search_reads_series_that_are_made_once(spark, sf001):
    series = passengers.sarima_series(spark, sf001)
    assert not [f for f in series.inputFiles() if "passenger_months" in f or "co2_readings" in f]
    assert {r.source for r in series.select("source").distinct().collect()} == {"passenger_months", "co2_readings"}
