"""Exponential smoothing fitted to every series of a table at once.

Spark groups the rows of each series into one task; inside, a short NumPy
recursion runs every candidate of a parameter grid side by side, for some series
of the same length at once, with one vector operation per time step. A series is bounded by its number of
periods, so no group grows with the number of series. Choosing winners,
joining them back and laying out forecasts stay in Spark.

Models (``l`` level, ``b`` trend, ``s`` season; primes are previous values,
``m`` the season length):

- ``ses``: ``l = y1``; ``l = a*y + (1-a)*l'``; forecast ``l``.
- ``holt``: ``l = y1, b = y2 - y1``; ``l = a*y + (1-a)(l'+b')``,
  ``b = beta(l-l') + (1-beta)b'``; forecast ``l + h*b``.
- ``hw_add``: ``l`` = mean of the first season, ``b`` = difference of the first
  two season means over ``m``, ``s_i = y_i - l``; from period ``m+1``:
  ``l = a(y-s') + (1-a)(l'+b')``, ``b`` as Holt, ``s = g(y-l'-b') + (1-g)s'``;
  forecast ``l + h*b + s`` of the same phase.
- ``hw_mul``: ``b`` = ratio of the first two season means to the power
  ``1/m``, ``s_i = y_i / l``; ``l = a*y/s' + (1-a)l'b'``,
  ``b = beta*l/l' + (1-beta)b'``, ``s = g*y/(l'b') + (1-g)s'``; forecast
  ``l * b^h * s``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.config import fit_partitions, ship_package
from tidecast.functions import metrics

PERIOD = 12
#: Series of the same length whose candidates are scored side by side.
SERIES_AT_ONCE = 32


@dataclass(frozen=True)
class Model:
    name: str
    params: tuple[str, ...]
    min_obs: int


MODELS = {
    "ses": Model("ses", ("alpha",), 2),
    "holt": Model("holt", ("alpha", "beta"), 2),
    "hw_add": Model("hw_add", ("alpha", "beta", "gamma"), 2 * PERIOD),
    "hw_mul": Model("hw_mul", ("alpha", "beta", "gamma"), 2 * PERIOD),
}


def grid(*axes: Sequence[float]) -> np.ndarray:
    """Cartesian product of parameter axes, first axis slowest, as a (K, P) array."""
    mesh = np.meshgrid(*[np.asarray(a, dtype=float) for a in axes], indexing="ij")
    return np.stack([m.ravel() for m in mesh], axis=1)


def steps(start: int, stop: int, step: int, scale: int = 100) -> list[float]:
    """``start/scale, (start+step)/scale, ...`` below ``stop/scale``, built from integers."""
    return [v / scale for v in range(start, stop, step)]


# ---------------------------------------------------------------- recursions


def fit(model: str, y: np.ndarray, params: np.ndarray, m: int = PERIOD) -> dict:
    """Run ``model`` over ``y`` for every row of ``params`` (shape (K, P)).

    ``y`` is one series, or several of the same length as rows; then every state has a row for each.
    Returns the final state plus ``sse`` (squared one-step errors over the
    updated periods) and the initial level and trend.
    """
    y = np.asarray(y, dtype=float)
    size, zeros = y.shape[-1], np.zeros((*y.shape[:-1], params.shape[0]))
    values = np.moveaxis(y, -1, 0)[..., None]  # by period, each to be set against all parameters
    a = params[:, 0]
    sse = zeros.copy()
    if model == "ses":
        lvl = zeros + values[0]
        init = lvl
        for now in values[1:]:
            sse += (now - lvl) ** 2
            lvl = a * now + (1 - a) * lvl
        return {"level": lvl, "trend": zeros, "sse": sse, "init_level": init, "init_trend": zeros, "n": size}
    beta = params[:, 1]
    if model == "holt":
        lvl, tr = zeros + values[0], zeros + (values[1] - values[0])
        init = (lvl, tr)
        for now in values[1:]:
            sse += (now - (lvl + tr)) ** 2
            new = a * now + (1 - a) * (lvl + tr)
            tr = beta * (new - lvl) + (1 - beta) * tr
            lvl = new
        return {"level": lvl, "trend": tr, "sse": sse, "init_level": init[0], "init_trend": init[1], "n": size}
    g = params[:, 2]
    first, second = (y[..., k:k + m].mean(axis=-1)[..., None] for k in (0, m))
    lvl = zeros + first
    if model == "hw_add":
        tr = zeros + (second - first) / m
        season = [zeros + (now - first) for now in values[:m]]
    elif model == "hw_mul":
        tr = zeros + (second / first) ** (1.0 / m)
        season = [zeros + now / first for now in values[:m]]
    else:
        raise ValueError(f"unknown model {model!r}")
    init = (lvl, tr)
    for t in range(m, size):
        i, now = t % m, values[t]
        s_old = season[i]
        if model == "hw_add":
            sse += (now - (lvl + tr + s_old)) ** 2
            new = a * (now - s_old) + (1 - a) * (lvl + tr)
            season[i] = g * (now - lvl - tr) + (1 - g) * s_old
            tr = beta * (new - lvl) + (1 - beta) * tr
        else:
            sse += (now - (lvl * tr * s_old)) ** 2
            new = a * now / s_old + (1 - a) * lvl * tr
            season[i] = g * now / (lvl * tr) + (1 - g) * s_old
            tr = beta * new / lvl + (1 - beta) * tr
        lvl = new
    return {"level": lvl, "trend": tr, "season": np.stack(season, axis=-1), "sse": sse, "init_level": init[0],
            "init_trend": init[1], "n": size}


def forecast(model: str, state: dict, horizon: int, m: int = PERIOD) -> np.ndarray:
    """Forecasts for steps 1..horizon, shape (K, horizon), or one such table for each series."""
    h = np.arange(1, horizon + 1)
    lvl, tr = state["level"][..., None], state["trend"][..., None]
    if model == "ses":
        return np.repeat(lvl, horizon, axis=-1)
    if model == "holt":
        return lvl + h * tr
    phase = (state["n"] - 1 + h) % m
    s = state["season"][..., phase]
    if model == "hw_add":
        return lvl + h * tr + s
    return lvl * tr ** h * s


def usable(model: str, y: np.ndarray) -> bool:
    """Whether ``model`` can be fitted to ``y``."""
    if len(y) < MODELS[model].min_obs or not np.all(np.isfinite(y)):
        return False
    return model != "hw_mul" or bool(np.all(y > 0))


# ----------------------------------------------------------- Spark wrappers


def _schema(keys: Sequence[tuple[str, str]], cols: Sequence[tuple[str, str]]) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in [*keys, *cols])


def _key_types(df: DataFrame, keys: Sequence[str]) -> list[tuple[str, str]]:
    return [(k, df.schema[k].dataType.simpleString()) for k in keys]


def score_grid(series: DataFrame, keys: Sequence[str], model: str, candidates: np.ndarray,
               measure: Callable[[Column, Column], Column] = metrics.mae, score: str = "mae") -> DataFrame:
    """Holdout error of every candidate of every series.

    ``series`` has ``keys``, ``t`` (orderable), ``y`` (double) and ``role``
    (``train`` or ``test``); test periods must follow the training periods
    without gaps. Returns one row per series and candidate: ``keys``, the
    parameters, ``n_test`` and the column ``score``: what ``measure``, an aggregate of
    actual and forecast values, gives over the test periods.
    """
    spec = MODELS[model]
    key_types = _key_types(series, keys)
    out_cols = [(p, "double") for p in spec.params] + [("actual", "array<double>"), ("yhat", "array<double>")]
    schema = _schema(key_types, out_cols)
    names = [n for n, _ in [*key_types, *out_cols]]
    keys = list(keys)

    def scored(part: pd.DataFrame) -> pd.DataFrame:
        tests = list(part["test"])
        made = forecast(model, fit(model, np.stack(part["train"].to_numpy()), candidates), max(map(len, tests)))
        out = part[keys].loc[part.index.repeat(len(candidates))].reset_index(drop=True)
        for p, column in zip(spec.params, candidates.T):
            out[p] = np.tile(column, len(part))
        out["actual"] = [test for test in tests for _ in candidates]
        out["yhat"] = [ahead[:len(test)] for test, table in zip(tests, made) for ahead in table]
        return out[names]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for role in ("train", "test"):
                batch[role] = [np.asarray(values, dtype=float) for values in batch[role]]
            good = [len(test) > 0 and usable(model, train) for train, test in zip(batch["train"], batch["test"])]
            batch = batch[np.array(good, dtype=bool)]
            for _, same in batch.groupby(batch["train"].map(len)):
                for k in range(0, len(same), SERIES_AT_ONCE):
                    yield scored(same.iloc[k:k + SERIES_AT_ONCE])

    ship_package(series.sparkSession)
    n = fit_partitions(series.sparkSession)
    whole = series.repartition(n, *keys).groupBy(*keys).agg(*[
        F.sort_array(F.collect_list(F.when(F.col("role") == role, F.struct("t", "y")))).getField("y").alias(role)
        for role in ("train", "test")
    ])
    found = whole.mapInPandas(run, schema)
    steps_ahead = found.select(*keys, *spec.params, F.inline(F.arrays_zip("actual", "yhat")))
    return steps_ahead.groupBy(*keys, *spec.params).agg(
        measure(F.col("actual"), F.col("yhat")).alias(score), F.count(F.lit(1)).cast("int").alias("n_test")
    )


def pick_winners(scores: DataFrame, keys: Sequence[str], params: Sequence[str],
                 score: str = "mae", rel_tol: float = 1e-9) -> DataFrame:
    """Lowest score per series; scores within ``rel_tol`` of it are tied and go
    to the lexicographically smallest parameters. Null and NaN scores never win.
    """
    ok = scores.where(F.col(score).isNotNull() & ~F.isnan(score))
    w = Window.partitionBy(*keys)
    best = F.min(score).over(w)
    tied = ok.withColumn("_best", best).where(
        F.col(score) <= F.col("_best") + F.abs(F.col("_best")) * F.lit(rel_tol)
    )
    order = Window.partitionBy(*keys).orderBy(*[F.col(p) for p in params])
    return tied.withColumn("_r", F.row_number().over(order)).where("_r = 1").drop("_r", "_best")


def fit_forecast(series: DataFrame, keys: Sequence[str], model: str, horizon: int,
                 params: Sequence[float] | None = None, param_cols: Sequence[str] | None = None,
                 fit_limit: int | None = None, with_state: bool = False) -> DataFrame:
    """Fit ``model`` per series and forecast ``horizon`` steps past the fitted part.

    ``series`` has ``keys``, ``t`` (a month start date) and ``y``. Parameters are
    fixed (``params``) or read from columns of ``series`` (``param_cols``,
    constant within a series). Only the first ``fit_limit`` periods are fitted
    when given. Returns ``keys, h, month, yhat`` plus the parameters; with
    ``with_state`` instead one row per series with the fitted state.
    """
    spec = MODELS[model]
    keys = list(keys)
    key_types = _key_types(series, keys)
    pcols = list(param_cols or [])
    if with_state:
        cols = [(p, "double") for p in spec.params] + [
            ("initial_level", "double"), ("initial_trend", "double"), ("final_level", "double"),
            ("final_trend", "double"), ("n_obs", "double"), ("sse", "double")]
    else:
        cols = [("h", "int"), ("month", "date"), ("yhat", "double")] + [(p, "double") for p in spec.params]
    schema = _schema(key_types, cols)
    names = [n for n, _ in [*key_types, *cols]]
    fixed = None if params is None else np.asarray([params], dtype=float)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        if fit_limit is not None:
            pdf = pdf.iloc[:fit_limit]
        y = pdf["y"].to_numpy(float)
        if not usable(model, y):
            return pd.DataFrame(columns=names)
        cand = fixed if fixed is not None else pdf[pcols].iloc[:1].to_numpy(float)
        state = fit(model, y, cand)
        base = {k: pdf[k].iloc[0] for k in keys}
        if with_state:
            row = dict(base)
            row.update({p: cand[0, i] for i, p in enumerate(spec.params)})
            row.update(initial_level=state["init_level"][0], initial_trend=state["init_trend"][0],
                       final_level=state["level"][0], final_trend=state["trend"][0],
                       n_obs=float(len(y)), sse=state["sse"][0])
            return pd.DataFrame([row], columns=names)
        yhat = forecast(model, state, horizon)[0]
        last = pd.Timestamp(pdf["t"].iloc[-1])
        months = [(last + pd.DateOffset(months=int(h))).date() for h in range(1, horizon + 1)]
        out = pd.DataFrame({"h": np.arange(1, horizon + 1, dtype="int32"), "month": months, "yhat": yhat})
        for i, p in enumerate(spec.params):
            out[p] = cand[0, i]
        for k in reversed(keys):
            out.insert(0, k, base[k])
        return out[names]

    ship_package(series.sparkSession)
    n = fit_partitions(series.sparkSession)
    rows = series.select(*keys, "t", "y", *pcols).repartition(n, *keys)
    return rows.groupBy(*keys).applyInPandas(run, schema)
