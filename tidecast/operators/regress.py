"""Least squares for many series at once, from sums that Spark aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cross_products(rows: DataFrame, keys: Sequence[str], inputs: Sequence[str]) -> DataFrame:
    """``n`` and ``sums`` for each group of ``keys``: the sums of the products of all pairs of ``inputs``.

    The sums have a fixed size and are added up before the shuffle, so no series is held in one place.
    """
    sums = [F.sum(F.col(a) * F.col(b)) for a, b in combinations_with_replacement(inputs, 2)]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.array(*sums).alias("sums"))


def product_matrices(sums: pd.Series, size: int) -> np.ndarray:
    """``sums`` of ``cross_products`` over ``size`` inputs as one symmetric matrix for each row."""
    out = np.zeros((len(sums), size, size))
    upper = np.triu_indices(size)
    out[:, upper[0], upper[1]] = np.stack(sums.to_numpy())
    out[:, upper[1], upper[0]] = out[:, upper[0], upper[1]]
    return out


def least_squares(products: np.ndarray, target: int, inputs: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients of ``inputs`` for ``target`` and the squared error, for each matrix of ``products``.

    Inputs that say the same share their effect; a series without noise has an error of almost 0.
    """
    yy = products[:, target, target]
    if not len(inputs):
        return np.zeros((len(products), 0)), yy.copy()
    inputs = np.asarray(inputs)
    xx, xy = products[:, inputs[:, None], inputs], products[:, inputs, target]
    size = np.sqrt(np.maximum(np.einsum("kii->ki", xx), 1e-300))
    coefs = (np.linalg.pinv(xx / size[:, :, None] / size[:, None], rcond=1e-11, hermitian=True) @ (xy / size)[:, :, None])[:, :, 0] / size
    return coefs, np.maximum(yy - (coefs * xy).sum(axis=1), 0.0)
