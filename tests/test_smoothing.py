"""Smoothing jobs against plain-Python recursions written from the model definitions."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidecast.operators import smoothing as sm
from tidecast.plans import passengers as P


def regular_series_pandas(data_dir):
    raw = pd.read_parquet(f"{data_dir}/passenger_months.parquet")
    raw["t"] = pd.to_datetime(raw["month"]).dt.to_period("M").dt.to_timestamp()
    out = {}
    for sid, g in raw.groupby("series_id"):
        m = g.groupby("t")["total_passengers"].max()
        idx = pd.date_range(m.index.min(), m.index.max(), freq="MS")
        v = m.reindex(idx).bfill().dropna()
        out[sid] = (list(v.index), [float(x) for x in v.values])
    return out


def ses(y, a):
    lvl = y[0]
    for v in y[1:]:
        lvl = a * v + (1 - a) * lvl
    return lambda h: lvl


def holt(y, a, b):
    lvl, tr = y[0], y[1] - y[0]
    for v in y[1:]:
        new = a * v + (1 - a) * (lvl + tr)
        tr = b * (new - lvl) + (1 - b) * tr
        lvl = new
    return lambda h: lvl + h * tr


def hw(y, a, b, g, mul=False, m=12):
    first, second = sum(y[:m]) / m, sum(y[m:2 * m]) / m
    lvl = first
    tr = (second / first) ** (1 / m) if mul else (second - first) / m
    s = [v / first if mul else v - first for v in y[:m]]
    for t in range(m, len(y)):
        old = s[t % m]
        if mul:
            new = a * y[t] / old + (1 - a) * lvl * tr
            s[t % m] = g * y[t] / (lvl * tr) + (1 - g) * old
            tr = b * new / lvl + (1 - b) * tr
        else:
            new = a * (y[t] - old) + (1 - a) * (lvl + tr)
            s[t % m] = g * (y[t] - lvl - tr) + (1 - g) * old
            tr = b * (new - lvl) + (1 - b) * tr
        lvl = new
    n = len(y)
    if mul:
        return lambda h: lvl * tr**h * s[(n - 1 + h) % m]
    return lambda h: lvl + h * tr + s[(n - 1 + h) % m]


def test_golden_vectors():
    y = np.array([10.0, 12, 11, 15])
    st = sm.fit("ses", y, np.array([[0.5]]))
    assert sm.forecast("ses", st, 3)[0].tolist() == [13.0, 13.0, 13.0]
    st = sm.fit("holt", y, np.array([[0.5, 0.5]]))
    assert st["level"][0] == pytest.approx(14.375) and st["trend"][0] == pytest.approx(1.5625)
    assert sm.forecast("holt", st, 2)[0].tolist() == pytest.approx([15.9375, 17.5])


def test_grid_values_are_exact_decimals():
    assert P.SES_GRID[:, 0].tolist() == [0.01, 0.11, 0.21, 0.31, 0.41, 0.51, 0.61, 0.71, 0.81, 0.91]
    assert len(P.HW_GRID) == 125 and P.HW_GRID[-1].tolist() == [0.9, 0.9, 0.9]


@pytest.mark.parametrize(
    "job,model,params,min_n",
    [
        ("passenger_ses_forecast", ses, (0.11,), 2),
        ("passenger_holt_forecast", holt, (0.01, 0.11), 2),
        ("passenger_hw_add_forecast", hw, (0.3, 0.3, 0.5), 24),
        ("passenger_hw_mul_forecast", lambda y, *p: hw(y, *p, mul=True), (0.3, 0.3, 0.5), 24),
    ],
)
def test_fixed_forecasts(spark, sf001, job, model, params, min_n):
    got = getattr(P, job)(spark, sf001).toPandas()
    series = regular_series_pandas(sf001)
    expected = {}
    for sid, (ts, y) in series.items():
        fit_y = y[:120]
        if len(fit_y) < min_n or ("mul" in job and min(fit_y) <= 0):
            continue
        f = model(fit_y, *params)
        last = ts[min(len(y), 120) - 1]
        for h in range(1, 25):
            expected[(sid, h)] = ((last + pd.DateOffset(months=h)).date(), f(h))
    assert len(got) == len(expected)
    for r in got.itertuples():
        month, yhat = expected[(r.series_id, r.h)]
        assert r.month == month
        assert r.yhat == pytest.approx(yhat, rel=1e-9, abs=1e-9)


def _best(scores):
    best = min(s for s, _ in scores)
    tied = [p for s, p in scores if s <= best + abs(best) * 1e-9]
    return min(tied), best


def test_hw_search_and_refit(spark, sf001):
    got = P.passenger_hw_search(spark, sf001).toPandas().set_index("series_id")
    refit = P.passenger_refit_forecast(spark, sf001).toPandas()
    series = regular_series_pandas(sf001)
    axis = [0.1, 0.3, 0.5, 0.7, 0.9]
    n_expected = 0
    for sid, (ts, y) in series.items():
        if len(y) < 121:
            continue
        n_expected += 1
        train, test = y[:120], y[120:144]
        scores = []
        for a in axis:
            for b in axis:
                for g in axis:
                    f = hw(train, a, b, g)
                    scores.append((sum(abs(f(h + 1) - v) for h, v in enumerate(test)) / len(test), (a, b, g)))
        params, best = _best(scores)
        row = got.loc[sid]
        assert (row.alpha, row.beta, row.gamma) == params
        assert row.mae == pytest.approx(best, rel=1e-9)
        assert row.n_test == len(test)
        f = hw(y, *params)
        mine = refit[refit.series_id == sid].sort_values("h")
        assert mine.yhat.tolist() == pytest.approx([f(h) for h in range(1, 7)], rel=1e-9)
    assert len(got) == n_expected


def test_ses_and_holt_search(spark, sf001):
    ses_got = P.passenger_ses_search(spark, sf001).toPandas().set_index("series_id")
    holt_got = P.passenger_holt_search(spark, sf001).toPandas().set_index("series_id")
    axis = [round(0.01 + 0.1 * i, 2) for i in range(10)]
    for sid, (ts, y) in regular_series_pandas(sf001).items():
        if len(y) < 121:
            assert sid not in ses_got.index
            continue
        train, test = y[:120], y[120:144]

        def mae(f):
            return sum(abs(f(h + 1) - v) for h, v in enumerate(test)) / len(test)

        p, best = _best([(mae(ses(train, a)), (a,)) for a in axis])
        assert (ses_got.loc[sid].alpha,) == p and ses_got.loc[sid].mae == pytest.approx(best)
        p, best = _best([(mae(holt(train, a, b)), (a, b)) for a in axis for b in axis])
        assert (holt_got.loc[sid].alpha, holt_got.loc[sid].beta) == p
        assert holt_got.loc[sid].mae == pytest.approx(best)


def test_model_summary(spark, sf001):
    got = P.smoothing_model_summary(spark, sf001).toPandas()
    series = regular_series_pandas(sf001)
    for sid, g in got.groupby("series_id"):
        terms = dict(zip(g.term, g.value))
        y = series[sid][1][:120]
        assert terms["n_obs"] == len(y)
        assert terms["initial_level"] == pytest.approx(sum(y[:12]) / 12)
        assert terms["initial_trend"] == pytest.approx((sum(y[12:24]) - sum(y[:12])) / 144)
        # one-step errors recomputed with the reference recursion
        a, b, gm = 0.3, 0.3, 0.5
        lvl, tr = sum(y[:12]) / 12, (sum(y[12:24]) - sum(y[:12])) / 144
        s = [v - lvl for v in y[:12]]
        sse = 0.0
        for t in range(12, len(y)):
            old = s[t % 12]
            sse += (y[t] - (lvl + tr + old)) ** 2
            new = a * (y[t] - old) + (1 - a) * (lvl + tr)
            s[t % 12] = gm * (y[t] - lvl - tr) + (1 - gm) * old
            tr = b * (new - lvl) + (1 - b) * tr
            lvl = new
        assert terms["sse"] == pytest.approx(sse, rel=1e-9)
        assert terms["final_level"] == pytest.approx(lvl, rel=1e-9)


def test_holt_winters_wins_on_trend_and_season(spark):
    # made-up planted series: a line plus a zero-sum yearly pattern
    rng = np.random.default_rng(7)
    pattern = np.array([5, 3, 0, -2, -4, -6, -5, -3, 0, 2, 4, 6], dtype=float)
    rows = []
    for sid in range(4):
        for t in range(144):
            y = 100 + 0.8 * t + pattern[t % 12] + rng.normal(0, 0.3)
            rows.append((f"S{sid}", pd.Timestamp("2000-01-01") + pd.DateOffset(months=t), float(y), t + 1))
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["series_id", "t", "y", "pos"]))
    df = df.withColumn("role", F.when(F.col("pos") <= 120, "train").otherwise("test"))
    best = {}
    for model, g in (("ses", P.SES_GRID), ("holt", P.HOLT_GRID), ("hw_add", P.HW_GRID)):
        sc = sm.score_grid(df, ["series_id"], model, g)
        best[model] = sm.pick_winners(sc, ["series_id"], sm.MODELS[model].params).toPandas().set_index("series_id").mae
    assert (best["hw_add"] < best["holt"]).all() and (best["hw_add"] < best["ses"]).all()
    assert (best["hw_add"] < 1.0).all()


@pytest.mark.parametrize("model", list(sm.MODELS))
def test_series_fitted_side_by_side_get_the_states_of_single_fits(model):
    series = 50 + 10 * np.sin(np.arange(3 * 40).reshape(3, 40)) + np.arange(3)[:, None]
    params = sm.grid(*[[0.2, 0.7]] * len(sm.MODELS[model].params))
    together = sm.fit(model, series, params)
    ahead = sm.forecast(model, together, 5)
    for k, y in enumerate(series):
        alone = sm.fit(model, y, params)
        assert together["sse"][k] == pytest.approx(alone["sse"], rel=1e-12)
        assert ahead[k] == pytest.approx(sm.forecast(model, alone, 5), rel=1e-12)
