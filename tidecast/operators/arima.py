"""ARIMA and seasonal ARIMA fitted per series and candidate order.

Model: ``phi(B) Phi(B^m) (1-B)^d (1-B^m)^D y_t = c + theta(B) Theta(B^m) e_t``.
Parameters are estimated by conditional least squares: residuals are run
forward with pre-sample values set to zero, and their sum of squares is
minimised by Levenberg-Marquardt (by one linear solve when there are no moving
average terms). AIC is ``-2 loglik + 2k`` with the Gaussian likelihood of the
conditional residuals and the variance counted in ``k``; all orders tried on a series are scored on
the same months, those that the longest order leaves. Forecasts run the same
equation forward on the original scale with future shocks set to zero.

Spark pairs every series with every candidate order (a broadcast grid of
bounded size), so the work spreads over series x candidates. A task fits the
series that share an order and a length together, as one array; a failed fit
returns a status instead of raising.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.config import fit_partitions, ship_package

ORDER_COLS = ("p", "d", "q", "sp", "sd", "sq")
MAX_ITER = 50
#: Series fitted as one array; bounds a task's memory.
TOGETHER = 500


def _product(short: np.ndarray, seasonal: np.ndarray, m: int, sign: float) -> np.ndarray:
    """Coefficients of ``(1 + sign * sum short[i] B^(i+1)) (1 + sign * sum seasonal[j] B^(m (j+1)))``."""
    one = np.ones((*short.shape[:-1], 1))
    a, b = np.concatenate([one, sign * short], axis=-1), np.concatenate([one, sign * seasonal], axis=-1)
    out = np.zeros((*short.shape[:-1], short.shape[-1] + m * seasonal.shape[-1] + 1))
    for j in range(b.shape[-1]):
        out[..., m * j:m * j + a.shape[-1]] += b[..., j:j + 1] * a
    return out


def polynomials(theta: np.ndarray, order: tuple, m: int, const: bool):
    """AR lag weights ``alpha`` (w_t = c + sum alpha_k w_(t-k) + ...) and MA weights ``beta``.

    ``theta`` holds the parameters in its last axis.
    """
    p, _, q, sp, _, sq = order
    c = theta[..., 0] if const else np.zeros(theta.shape[:-1])
    ar, sar, ma, sma = np.split(theta[..., int(const):], np.cumsum([p, sp, q]), axis=-1)
    return c, -_product(ar, sar, m, -1.0)[..., 1:], _product(ma, sma, m, 1.0)[..., 1:]


def difference(y: np.ndarray, d: int, sd: int, m: int) -> np.ndarray:
    w = np.asarray(y, dtype=float)
    for _ in range(d):
        w = w[..., 1:] - w[..., :-1]
    for _ in range(sd):
        w = w[..., m:] - w[..., :-m]
    return w


def residuals(w: np.ndarray, thetas: np.ndarray, order: tuple, m: int, const: bool) -> np.ndarray:
    """Conditional residuals for each row of ``thetas`` (K, npar) -> (K, n - r).

    With one more axis in front of both, each series in ``w`` has its own ``thetas``.
    """
    c, alpha, beta = polynomials(thetas, order, m, const)
    r, s, n = alpha.shape[-1], beta.shape[-1], w.shape[-1]
    values = np.moveaxis(w, -1, 0)[..., None]  # time first: each step is one operation on all series
    e = np.zeros((s + n - r, *c.shape))  # s zeros stand for the shocks before the sample
    e[s:] = values[r:] - c
    for i in range(r):
        if alpha[..., i].any():
            e[s:] -= alpha[..., i] * values[r - 1 - i:n - 1 - i]
    # the factors of the moving average are undone one after the other, the seasonal one a season at a time
    # the factors of the moving average are undone one after the other, the seasonal one a season at a time
    first = thetas.shape[-1] - order[2] - order[5]
    weights = [np.ascontiguousarray(thetas[..., i]) for i in range(first, thetas.shape[-1])]
    short, seasonal = (list(enumerate(part, start=1)) for part in (weights[:order[2]], weights[order[2]:]))
    if short:
        for t in range(s, len(e)):
            for lag, weight in short:
                e[t] -= weight * e[t - lag]
    if seasonal:
        for t in range(s, len(e), m):
            for lag, weight in seasonal:
                e[t:t + m] -= weight * e[t - m * lag:t - m * lag + len(e[t:t + m])]
    return np.moveaxis(e[s:], 0, -1)


def first_residual(order: tuple, m: int) -> int:
    """Number of leading values that an order uses up before its first residual."""
    p, d, _, sp, sd, _ = order
    return p + d + m * (sp + sd)


def _least_squares(w: np.ndarray, p: int, const: bool) -> np.ndarray:
    """Constant and AR coefficients of one series without moving average terms; NaN if there is no solution."""
    columns = ([np.ones(len(w) - p)] if const else []) + [w[p - i:len(w) - i] for i in range(1, p + 1)]
    try:
        return np.linalg.lstsq(np.column_stack(columns), w[p:], rcond=None)[0]
    except np.linalg.LinAlgError:
        return np.full(len(columns), np.nan)


def _solve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Solutions of many small systems; NaN where a system has none."""
    try:
        return np.linalg.solve(a, b[..., None])[..., 0]
    except np.linalg.LinAlgError:
        if len(a) == 1:
            return np.full_like(b, np.nan)
        return np.concatenate([_solve(a[i:i + 1], b[i:i + 1]) for i in range(len(a))])


def _minimise(w: np.ndarray, theta: np.ndarray, order: tuple, m: int, const: bool):
    """Levenberg-Marquardt for all series at once, each with its own damping; a series leaves when it has settled.

    Returns the parameters, residuals, sums of squares and whether each series has settled.
    """
    npar = theta.shape[1]
    theta, e = theta.copy(), residuals(w, theta[:, None], order, m, const)[:, 0].copy()
    sse, scale = (e * e).sum(axis=1), (w * w).sum(axis=1) + 1e-300
    lam, settled = np.full(len(w), 1e-3), np.zeros(len(w), dtype=bool)
    shifts = np.vstack([np.zeros(npar), np.eye(npar)])
    active = np.arange(len(w))
    for _ in range(MAX_ITER):
        h = 1e-6 * np.maximum(1.0, np.abs(theta[active]))
        es = residuals(w[active], theta[active][:, None] + shifts * h[:, None], order, m, const)
        finite = np.isfinite(es).all(axis=(1, 2))
        active, h, es = active[finite], h[finite], es[finite]
        if not len(active):
            break
        jac = (es[:, 1:] - es[:, :1]) / h[..., None]
        g = (jac @ es[:, 0, :, None])[..., 0]
        jtj = jac @ jac.transpose(0, 2, 1)
        damping = np.eye(npar) * (np.einsum("bii->bi", jtj) + 1e-12)[:, None]
        gain, trying = np.full(len(active), -1.0), np.arange(len(active))
        for _ in range(10):
            rows = active[trying]
            step = _solve(jtj[trying] + lam[rows, None, None] * damping[trying], -g[trying])
            sse[rows[np.isnan(step).any(axis=1)]] = np.nan
            cand = theta[rows] + step
            ec = residuals(w[rows], cand[:, None], order, m, const)[:, 0]
            sc = (ec * ec).sum(axis=1)
            better = np.isfinite(sc) & (sc < sse[rows])
            won = rows[better]
            gain[trying[better]] = (sse[won] - sc[better]) / np.maximum(sse[won], 1e-300)
            theta[won], e[won], sse[won] = cand[better], ec[better], sc[better]
            lam[won] = np.maximum(lam[won] / 10, 1e-12)
            lam[rows[~better]] *= 10
            trying = trying[~better]
            if not len(trying):
                break
        done = (gain < 1e-10) | ~(sse[active] > 1e-20 * scale[active])
        settled[active[done]] = True
        active = active[~done]
        if not len(active):
            break
    return theta, e, sse, settled


def fit_many(y: np.ndarray, order: tuple, m: int = 12, const: bool = True, scored_from: int = 0) -> list[dict]:
    """``fit`` for every row of ``y``: series of the same length."""
    p, d, q, sp, sd, sq = order
    w = difference(y, d, sd, m)
    npar = int(const) + p + q + sp + sq
    n = w.shape[1] - max(0, scored_from - first_residual(order, m)) - (p + m * sp)
    if w.shape[1] - (p + m * sp) < npar + 2:
        return [{"status": "too_short"} for _ in w]
    with np.errstate(all="ignore"):
        if npar and q + sq + sp:
            theta = np.zeros((len(w), npar))
            if const:
                theta[:, 0] = w.mean(axis=1)
            theta, e, sse, settled = _minimise(w, theta, order, m, const)
        else:
            theta = np.stack([_least_squares(row, p, const) for row in w]) if npar else np.zeros((len(w), 0))
            e = residuals(w, theta[:, None], order, m, const)[:, 0]
            sse, settled = (e * e).sum(axis=1), np.ones(len(w), dtype=bool)
    out = []
    for k in range(len(w)):
        if not np.isfinite(sse[k]):
            out.append({"status": "failed"})
            continue
        if n < npar + 2:
            out.append({"status": "too_short"})
            continue
        scored = e[k, -n:]
        # A series that the model explains exactly still gets a finite AIC.
        sigma2 = max(float(scored @ scored), 1e-20 * (float(w[k] @ w[k]) + 1e-300), 1e-200) / n
        llf = -n / 2.0 * (math.log(2 * math.pi * sigma2) + 1.0)
        out.append({
            "status": "ok" if settled[k] else "not_converged", "theta": theta[k], "sse": float(sse[k]),
            "aic": -2 * llf + 2 * (npar + 1), "n_obs": n, "resid": e[k], "order": order, "m": m, "const": const,
        })
    return out


def fit(y: np.ndarray, order: tuple, m: int = 12, const: bool = True, scored_from: int = 0) -> dict:
    """Fit one order to ``y``; returns params, sse, aic, n_obs, status and residual state.

    AIC counts the residuals from position ``scored_from`` of ``y`` on. Orders can be compared by it
    only if that position is the same for all and none starts later.
    """
    return fit_many(np.asarray(y, dtype=float)[None], order, m, const, scored_from)[0]


def forecast_many(y: np.ndarray, models: Sequence[dict], horizon: int) -> np.ndarray:
    """Point forecasts 1..horizon on the original scale for every row of ``y``, by its own fit of one order."""
    order, m, const = (models[0][k] for k in ("order", "m", "const"))
    c, alpha, beta = polynomials(np.stack([f["theta"] for f in models]), order, m, const)
    own = np.hstack([np.ones((len(y), 1)), -alpha])
    for step in [1] * order[1] + [m] * order[4]:
        gap = np.zeros((len(y), step))
        own = np.hstack([own, gap]) - np.hstack([gap, own])
    n, resid = y.shape[1], np.stack([f["resid"] for f in models])
    e, ys = np.zeros((len(y), n + horizon)), np.hstack([y, np.zeros((len(y), horizon))])
    e[:, n - resid.shape[1]:n] = resid
    for t in range(n, n + horizon):
        ys[:, t] = c
        for k in range(1, own.shape[1]):
            ys[:, t] -= own[:, k] * ys[:, t - k]
        for k in range(1, beta.shape[1] + 1):
            ys[:, t] += beta[:, k - 1] * e[:, t - k]
    return ys[:, n:]


def forecast(y: np.ndarray, model: dict, horizon: int) -> np.ndarray:
    """Point forecasts 1..horizon on the original scale."""
    return forecast_many(np.asarray(y, dtype=float)[None], [model], horizon)[0]


def order_grid(p=range(4), d=range(4), q=range(4), sp=(0,), sd=(0,), sq=(0,)) -> list[tuple]:
    return list(itertools.product(p, d, q, sp, sd, sq))


def fit_orders(series: DataFrame, keys: Sequence[str], orders, m: int = 12,
               const: bool = True, horizon: int = 0, scored_from: int = 0) -> DataFrame:
    """Fit every order to every series; score on test rows and forecast past them.

    ``series`` has ``keys``, ``t``, ``y`` and ``role`` (``train`` rows are
    fitted, ``test`` rows scored by MAE). Returns per series and order:
    ``status, aic, sse, n_obs, mae, n_test`` and ``forecast``, the array of
    forecasts for the test rows followed by ``horizon`` further steps.
    ``orders`` is a list of order tuples tried on every series, or a DataFrame
    of ``keys, cand_id`` and the order columns naming each series' own orders. In the
    second case AIC counts the periods from ``scored_from`` on.
    """
    spark = series.sparkSession
    ship_package(spark)
    keys = list(keys)
    key_types = [(k, series.schema[k].dataType.simpleString()) for k in keys]
    cols = [("cand_id", "int")] + [(c, "int") for c in ORDER_COLS] + [
        ("status", "string"), ("aic", "double"), ("sse", "double"), ("n_obs", "int"),
        ("mae", "double"), ("n_test", "int"), ("forecast", "array<double>")]
    names = [n for n, _ in [*key_types, *cols]]
    results = names[-7:]
    schema = ", ".join(f"`{n}` {t}" for n, t in [*key_types, *cols])

    if not isinstance(orders, DataFrame):
        scored_from = max(first_residual(o, m) for o in orders)

    def fitted(part: pd.DataFrame, order: tuple) -> pd.DataFrame:
        train, tests = np.stack(part["train"].to_numpy()).astype(float), list(part["test"])
        fits = fit_many(train, order, m, const, scored_from)
        done = [i for i, f in enumerate(fits) if "theta" in f]
        made = {}
        if done:
            with np.errstate(all="ignore"):
                steps = forecast_many(train[done], [fits[i] for i in done], max(map(len, tests)) + horizon)
            made = dict(zip(done, steps))
        rows = []
        for i, (f, test) in enumerate(zip(fits, tests)):
            row = {"status": f["status"], "n_test": len(test)}
            if i in made:
                ahead = made[i][:len(test) + horizon]
                if np.isfinite(ahead).all():
                    row |= {c: f[c] for c in ("aic", "sse", "n_obs")} | {"forecast": ahead.tolist()}
                    row["mae"] = float(np.mean(np.abs(ahead[:len(test)] - test))) if len(test) else None
                else:
                    row["status"] = "unstable"
            rows.append([row.get(c) for c in results])
        found = pd.DataFrame(rows, columns=results, index=part.index, dtype=object)
        return pd.concat([part[names[:-len(results)]], found], axis=1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (*order, _), part in batch.groupby([*ORDER_COLS, batch["train"].map(len).rename("_length")]):
                for start in range(0, len(part), TOGETHER):
                    yield fitted(part.iloc[start:start + TOGETHER], tuple(int(x) for x in order))

    by_role = [
        F.sort_array(F.collect_list(F.when(F.col("role") == role, F.struct("t", "y")))).alias(role) for role in ("train", "test")
    ]
    rows = series.groupBy(*keys).agg(*by_role).select(*keys, F.col("train.y").alias("train"), F.col("test.y").alias("test"))
    if isinstance(orders, DataFrame):
        pairs = rows.join(orders.select(*keys, "cand_id", *ORDER_COLS), keys)
    else:
        # the grid is a short fixed list, so broadcasting it is bounded
        grid = spark.createDataFrame(
            [(i, *o) for i, o in enumerate(orders)], "cand_id int, p int, d int, q int, sp int, sd int, sq int"
        )
        pairs = rows.crossJoin(F.broadcast(grid))
    # ranges of orders, so that a task finds many series for each of its few orders
    pairs = pairs.repartitionByRange(fit_partitions(spark), *ORDER_COLS, F.xxhash64(*keys)).sortWithinPartitions(*ORDER_COLS)
    return pairs.select(*keys, "cand_id", *ORDER_COLS, "train", "test").mapInPandas(run, schema)
