"""Augmented Dickey-Fuller test of every series, one small least-squares task each.

For a series ``y1..yn`` the test regresses ``dy_t`` on a constant, ``y_(t-1)``
and ``k`` lagged differences. ``k`` is chosen by Gaussian AIC among
``0..K``, ``K = min(ceil(12 (n/100)^(1/4)), n div 2 - 2)``, all fitted on the
common sample ``t = K+2..n``; the chosen ``k`` is refitted on ``t = k+2..n`` and
``tau`` is the t-ratio of ``y_(t-1)``. The p-value is MacKinnon's (1994)
approximation for the constant-only case.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tidecast.config import fit_partitions, ship_package

# MacKinnon (1994) normal-approximation coefficients for the constant-only test.
TAU_STAR = -1.61
TAU_MIN, TAU_MAX = -18.83, 2.74
SMALL_P = (2.1659, 1.4412, 0.038269)
LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)
MIN_OBS = 20


def _phi(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def p_value(tau: float) -> float:
    if tau < TAU_MIN:
        return 0.0
    if tau > TAU_MAX:
        return 1.0
    coef = SMALL_P if tau <= TAU_STAR else LARGE_P
    return _phi(sum(c * tau**i for i, c in enumerate(coef)))


def _design(y: np.ndarray, k: int, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows for 0-based times ``start..n-1``: target dy, regressors 1, y(t-1), dy(t-1..t-k)."""
    dy = np.diff(y, prepend=np.nan)
    idx = np.arange(start, len(y))
    cols = [np.ones(len(idx)), y[idx - 1]] + [dy[idx - j] for j in range(1, k + 1)]
    return dy[idx], np.column_stack(cols)


def adf(y: np.ndarray) -> dict | None:
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < MIN_OBS:
        return None
    kmax = min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n // 2 - 2)
    best_k, best_aic = 0, math.inf
    for k in range(kmax + 1):
        target, x = _design(y, k, kmax + 1)
        beta, *_ = np.linalg.lstsq(x, target, rcond=None)
        ssr = float(np.sum((target - x @ beta) ** 2))
        if ssr <= 1e-20 * float(y @ y) or np.linalg.matrix_rank(x) < x.shape[1]:
            # constant, a straight line or otherwise free of noise: there is nothing to test
            return {"n_obs": len(target), "used_lag": k, "tau": None, "p_value": None, "stationary": False}
        nobs = len(target)
        llf = -nobs / 2.0 * (math.log(2 * math.pi) + math.log(ssr / nobs) + 1.0)
        aic = -2.0 * llf + 2.0 * x.shape[1]
        if aic < best_aic:
            best_k, best_aic = k, aic
    target, x = _design(y, best_k, best_k + 1)
    beta, *_ = np.linalg.lstsq(x, target, rcond=None)
    resid = target - x @ beta
    nobs, p = x.shape
    sigma2 = float(resid @ resid) / (nobs - p)
    cov = sigma2 * np.linalg.inv(x.T @ x)
    tau = float(beta[1] / math.sqrt(cov[1, 1]))
    pv = p_value(tau)
    return {"n_obs": nobs, "used_lag": best_k, "tau": tau, "p_value": pv, "stationary": pv < 0.05}


def adf_test(series: DataFrame, keys: Sequence[str], t: str, y: str) -> DataFrame:
    """One row per series with at least 20 values: n_obs, used_lag, tau, p_value, stationary."""
    keys = list(keys)
    key_types = [(k, series.schema[k].dataType.simpleString()) for k in keys]
    cols = [("n_obs", "bigint"), ("used_lag", "int"), ("tau", "double"), ("p_value", "double"),
            ("stationary", "boolean")]
    schema = ", ".join(f"`{n}` {ty}" for n, ty in [*key_types, *cols])
    names = [n for n, _ in [*key_types, *cols]]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(t)
        res = adf(pdf[y].to_numpy(float))
        if res is None:
            return pd.DataFrame(columns=names)
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(res)
        return pd.DataFrame([row], columns=names)

    ship_package(series.sparkSession)
    n = fit_partitions(series.sparkSession)
    return series.select(*keys, t, y).repartition(n, *keys).groupBy(*keys).applyInPandas(run, schema)
