"""ARIMA kernel: planted coefficients are recovered, closed forms hold, failures are statuses."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidecast.operators import arima, stationarity


def test_recovers_ar_and_ma_coefficients():
    rng = np.random.default_rng(3)
    e = rng.normal(size=2001)
    ar = np.zeros(2000)
    for t in range(1, 2000):
        ar[t] = 0.7 * ar[t - 1] + e[t]
    fit = arima.fit(ar, (1, 0, 0, 0, 0, 0))
    assert fit["theta"][1] == pytest.approx(0.7, abs=0.1)
    ma = e[1:] + 0.5 * e[:-1]
    fit = arima.fit(ma, (0, 0, 1, 0, 0, 0))
    assert fit["theta"][1] == pytest.approx(0.5, abs=0.1)


def test_closed_forms():
    y = np.array([3.0, 5, 4, 8, 9, 12, 11, 15])
    # (0,1,0) with constant: drift equals the mean difference
    fit = arima.fit(y, (0, 1, 0, 0, 0, 0))
    drift = (y[-1] - y[0]) / (len(y) - 1)
    assert arima.forecast(y, fit, 3) == pytest.approx(y[-1] + drift * np.arange(1, 4))
    # (0,0,0)(0,1,0) without constant: seasonal random walk
    s = np.arange(30, dtype=float) % 12 + np.arange(30) / 10
    fit = arima.fit(s, (0, 0, 0, 0, 1, 0), m=12, const=False)
    assert arima.forecast(s, fit, 12) == pytest.approx(s[-12:])


def test_fits_third_difference_and_refuses_short_series():
    assert arima.fit(np.arange(50.0), (0, 3, 0, 0, 0, 0))["status"] == "ok"
    assert arima.fit(np.arange(3.0), (2, 0, 2, 0, 0, 0))["status"] == "too_short"


def test_series_without_noise_get_exact_forecasts():
    line = arima.fit(np.arange(40.0), (0, 1, 0, 0, 0, 0))
    assert line["status"] == "ok"
    assert arima.forecast(np.arange(40.0), line, 3) == pytest.approx([40, 41, 42])


def test_noise_free_series_have_nothing_to_test():
    for y in (np.full(60, 3.0), np.arange(60.0)):
        assert stationarity.adf(y)["stationary"] is False


def plain_residuals(w, c, alpha, beta):
    e = [0.0] * len(w)
    for t in range(len(alpha), len(w)):
        e[t] = w[t] - c - sum(a * w[t - 1 - i] for i, a in enumerate(alpha))
        e[t] -= sum(b * e[t - 1 - i] for i, b in enumerate(beta) if t - 1 - i >= 0)
    return e[len(alpha):]


@pytest.mark.parametrize("order", [(2, 0, 0, 0, 0, 0), (0, 0, 2, 0, 0, 0), (1, 0, 1, 1, 0, 1), (0, 0, 2, 0, 0, 2), (0, 0, 0, 0, 0, 0)])
def test_residuals_match_the_plain_recursion(order):
    w = np.random.default_rng(8).normal(size=60)
    thetas = np.random.default_rng(9).uniform(-0.4, 0.4, size=(3, 1 + order[0] + order[2] + order[3] + order[5]))
    for theta, got in zip(thetas, arima.residuals(w, thetas, order, 12, True)):
        assert got == pytest.approx(plain_residuals(w, *arima.polynomials(theta, order, 12, True)))


def test_aic_prefers_the_planted_order_to_a_seasonal_one():
    rng = np.random.default_rng(3)
    y = np.zeros(120)
    for t in range(1, 120):
        y[t] = 0.7 * y[t - 1] + rng.normal()
    orders = [o for o in arima.order_grid(*[range(2)] * 6)]
    start = max(arima.first_residual(o, 12) for o in orders)
    fits = [arima.fit(y, o, const=False, scored_from=start) for o in orders]
    best = min((f for f in fits if f["status"] == "ok"), key=lambda f: f["aic"])
    assert best["order"][3:] == (0, 0, 0)


def test_fit_orders_per_series_and_candidate(spark):
    rng = np.random.default_rng(5)
    rows = []
    for sid in ("a", "b"):
        x = 0.0
        for t in range(150):
            x = 0.6 * x + rng.normal()
            rows.append((sid, pd.Timestamp("2000-01-01") + pd.DateOffset(months=t), float(x),
                         "train" if t < 130 else "test"))
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["sid", "t", "y", "role"]))
    out = arima.fit_orders(df, ["sid"], [(1, 0, 0, 0, 0, 0), (0, 3, 0, 0, 0, 0)]).toPandas()
    assert len(out) == 4
    assert set(out.status) == {"ok"}
    ok = out[out.status == "ok"]
    assert (ok.n_test == 20).all() and ok.forecast.map(len).eq(20).all()


@pytest.mark.parametrize("order", [(1, 1, 1, 0, 0, 0), (1, 0, 0, 1, 0, 1), (2, 1, 0, 0, 0, 0)])
def test_series_fitted_together_get_what_they_get_alone(order):
    rng = np.random.default_rng(11)
    y = np.cumsum(rng.normal(size=(6, 90)), axis=1) + 50
    y[1], y[2, 40] = 7.0, np.nan
    together = arima.fit_many(y, order)
    assert [f["status"] for f in together].count("failed") == 1 and together[2]["status"] == "failed"
    kept = [k for k, f in enumerate(together) if "theta" in f]
    ahead = arima.forecast_many(y[kept], [together[k] for k in kept], 5)
    for k, steps in zip(kept, ahead):
        alone = arima.fit(y[k], order)
        assert together[k]["aic"] == pytest.approx(alone["aic"])
        assert steps == pytest.approx(arima.forecast(y[k], alone, 5))
