"""Classical seasonal decomposition with windows only.

Trend is the centred moving average of ``m + 1`` rows with half weight at both
ends (``m`` even; ``m`` rows for odd ``m``). The seasonal part is the mean
detrended value per phase, normalised to sum 0 (additive) or to average 1
(multiplicative). Phase means are window aggregates over ``(series, phase)``,
which reuse the series partitioning: no join and no second exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def decompose(df: DataFrame, keys: Sequence[str], t: str, y: str, phase: str,
              model: str = "additive", period: int = 12) -> DataFrame:
    """Add ``trend``, ``seasonal`` and ``resid`` to a gap-free series without nulls."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(t)
    half = period // 2
    v = F.col(y).cast("double")
    if period % 2 == 0:
        inner = F.sum(v).over(w.rowsBetween(-(half - 1), half - 1))
        ends = F.lag(v, half).over(w) + F.lead(v, half).over(w)
        trend = (inner + F.lit(0.5) * ends) / F.lit(float(period))
    else:
        inner = F.sum(v).over(w.rowsBetween(-half, half))
        edge = F.lag(v, half).over(w) + F.lead(v, half).over(w)
        trend = F.when(edge.isNotNull(), inner / F.lit(float(period)))
    out = df.withColumn("trend", trend)
    if model == "additive":
        detr = v - F.col("trend")
    elif model == "multiplicative":
        detr = v / F.col("trend")
    else:
        raise ValueError(f"unknown model {model!r}")
    by_phase = Window.partitionBy(*keys, phase)
    out = out.withColumn("_pm", F.avg(detr).over(by_phase)).withColumn(
        "_pn", F.count(F.lit(1)).over(by_phase)
    )
    whole = Window.partitionBy(*keys)
    # Each phase's rows add up to its mean once: sum(mean / rows of the phase).
    total = F.sum(F.col("_pm") / F.col("_pn")).over(whole)
    phases = F.sum(F.col("_pm").isNotNull().cast("double") / F.col("_pn")).over(whole)
    out = out.withColumn("_avg", total / phases)
    if model == "additive":
        seasonal = F.col("_pm") - F.col("_avg")
        resid = v - F.col("trend") - F.col("seasonal")
    else:
        seasonal = F.col("_pm") / F.col("_avg")
        resid = v / (F.col("trend") * F.col("seasonal"))
    out = out.withColumn("seasonal", seasonal).withColumn("resid", resid)
    return out.drop("_pm", "_pn", "_avg")
