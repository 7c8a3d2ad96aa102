"""Weekly CO2 readings per station: monthly regularisation, diagnostics, smoothing.

Readings are de-duplicated and averaged per UTC calendar month before any
series is assembled, so raw rows are pre-aggregated on the map side and only
monthly points are shuffled by station.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.config import keep_table
from tidecast.functions.calendar import utc_month
from tidecast.operators import smoothing as sm
from tidecast.operators.decompose import decompose
from tidecast.operators.order_search import fit_best_orders
from tidecast.operators.regular import backfill, fill_gaps
from tidecast.operators.stationarity import adf_test
from tidecast.sources.tables import read_table

KEY = ("station",)
TRAIN_END = dt.date(1997, 12, 1)  # last training month
TEST_END = dt.date(2001, 12, 1)  # last test month
TEST_MONTHS = 48

# Search grids: SES 0.80 to 0.99 by 0.01; Holt 0.01 to 0.91 by 0.1; Holt-Winters 0.2 to 0.9 by 0.1.
SES_GRID = sm.grid(sm.steps(80, 100, 1))
HOLT_GRID = sm.grid(sm.steps(1, 100, 10), sm.steps(1, 100, 10))
HW_GRID = sm.grid(*[sm.steps(2, 10, 1, scale=10)] * 3)


def monthly(raw: DataFrame) -> DataFrame:
    """Mean of non-null readings per station and UTC month on a gap-free axis.

    Exact repeats count once. Empty months appear with a null mean and 0 readings.
    """
    dedup = raw.dropDuplicates(["station", "ts", "co2"])
    agg = dedup.groupBy("station", utc_month(F.col("ts")).alias("month")).agg(
        F.avg("co2").alias("co2"), F.count("co2").alias("n_readings")
    )
    return fill_gaps(
        agg, KEY, "month", "month", values=("co2", "n_readings"), observed="_obs",
        fill={"n_readings": F.lit(0)},
    ).drop("_obs")


def monthly_backfilled(raw: DataFrame) -> DataFrame:
    m = monthly(raw)
    filled = backfill(m, KEY, "month", "co2", "_bf")
    return m.select("station", "month", "co2", filled).select(
        "station",
        "month",
        F.coalesce("co2", "_bf").alias("co2"),
        (F.col("co2").isNull() & F.col("_bf").isNotNull()).alias("filled"),
    )


def load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-filled monthly series with trailing empty months removed: station, t, y."""
    b = monthly_backfilled(read_table(spark, data_dir, "co2_readings"))
    return b.where(F.col("co2").isNotNull()).select("station", F.col("month").alias("t"), F.col("co2").alias("y"))


def co2_monthly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CO2 per station and month, empty months shown as missing."""
    return monthly(read_table(spark, data_dir, "co2_readings"))


def co2_monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly CO2 with empty months taken from the next observed month."""
    return monthly_backfilled(read_table(spark, data_dir, "co2_readings"))


def co2_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive trend, seasonal and residual parts of every station's monthly series."""
    s = load_series(spark, data_dir)
    s = s.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*KEY))).where("_n >= 24")
    s = s.withColumn("_phase", F.month("t"))
    out = decompose(s, KEY, "t", "y", "_phase", "additive")
    return out.select("station", F.col("t").alias("month"), F.col("y").alias("co2"), "trend", "seasonal", "resid")


def co2_component_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean seasonal and residual component per station, to 4 decimals."""
    d = co2_decomposition(spark, data_dir)
    return d.groupBy("station").agg(
        F.bround(F.avg("seasonal"), 4).alias("seasonal_mean"),
        F.bround(F.avg("resid"), 4).alias("resid_mean"),
    )


def co2_stationarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test of every station's monthly series."""
    return adf_test(load_series(spark, data_dir), KEY, "t", "y")


def holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_series(spark, data_dir).where(F.col("t") <= F.lit(TEST_END))
    return s.withColumn("role", F.when(F.col("t") <= F.lit(TRAIN_END), "train").otherwise("test"))


def _search(spark, data_dir, model, candidates, job):
    scores = keep_table(sm.score_grid(holdout(spark, data_dir), KEY, model, candidates), job, "scores")
    params = sm.MODELS[model].params
    return sm.pick_winners(scores, KEY, params).select("station", *params, "mae", "n_test")


def co2_ses_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best SES factor per station by 48-month holdout MAE (20 candidates)."""
    return _search(spark, data_dir, "ses", SES_GRID, "co2_ses_search")


def co2_holt_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best Holt pair per station by holdout MAE (100 candidates)."""
    return _search(spark, data_dir, "holt", HOLT_GRID, "co2_holt_search")


def co2_holt_winters_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune additive Holt-Winters (512 candidates) on the holdout; return its forecasts.

    One row per station and test month; ``co2`` is null after a station's last value.
    """
    hold = holdout(spark, data_dir)
    winners = _search(spark, data_dir, "hw_add", HW_GRID, "co2_holt_winters_forecast")
    train = hold.where(F.col("role") == "train").join(winners.select("station", "alpha", "beta", "gamma"), "station")
    fc = sm.fit_forecast(train, KEY, "hw_add", TEST_MONTHS, param_cols=("alpha", "beta", "gamma"))
    test = hold.where(F.col("role") == "test").select("station", F.col("t").alias("month"), F.col("y").alias("co2"))
    out = fc.select("station", "month", "yhat").join(test, ["station", "month"], "left").join(
        winners.select("station", "alpha", "beta", "gamma", "mae"), "station"
    )
    return out.select("station", "month", "co2", "yhat", "alpha", "beta", "gamma", "mae")


def co2_sarima_forecast(spark: SparkSession, data_dir: str, horizon: int = 6) -> DataFrame:
    """Per station: seasonal ARIMA orders chosen by AIC and by holdout MAE, refitted, forecast.

    One row per station, criterion (``aic`` or ``mae``) and step ``h``.
    """
    from tidecast.plans.passengers import ORDERS, SARIMA_GRID, best_order, refit_winners

    hold, out = holdout(spark, data_dir), []
    for criterion in ("aic", "mae"):
        fits = fit_best_orders(hold, KEY, SARIMA_GRID, const=False, score=criterion)
        best = best_order(keep_table(fits, "co2_sarima_forecast", criterion), KEY, criterion)
        fc = refit_winners(hold.drop("role"), best, KEY, horizon)
        out.append(fc.join(best.select("station", "aic", "mae"), "station").withColumn("criterion", F.lit(criterion)))
    res = out[0].unionByName(out[1])
    return res.select("station", "criterion", "h", "month", "yhat", *ORDERS, "aic", "mae", "status")
