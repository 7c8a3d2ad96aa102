"""Monthly passengers per route: regular series, smoothing models and baselines.

A route's regular series takes, per calendar month, the largest reported value;
it runs from the route's first to its last month, an empty month takes the next
month's value, and months after the last value are dropped. Positions count
months from 1. Models are fitted on the first 120 months and scored on the next
24 (at most).
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.config import keep_table
from tidecast.operators import arima
from tidecast.operators import smoothing as sm
from tidecast.operators.order_search import fit_best_orders
from tidecast.operators.regular import backfill, fill_gaps
from tidecast.sources.tables import read_table

KEY = ("series_id",)
TRAIN_MONTHS = 120
TEST_MONTHS = 24

# Tuned factors the fixed-parameter forecasts use.
SES_ALPHA = 0.11
HOLT_PARAMS = (0.01, 0.11)
HW_PARAMS = (0.3, 0.3, 0.5)

# Search grids: 0.01 to 0.91 by 0.1 for SES and Holt; 0.1 to 0.9 by 0.2 for Holt-Winters.
SES_GRID = sm.grid(sm.steps(1, 100, 10))
HOLT_GRID = sm.grid(sm.steps(1, 100, 10), sm.steps(1, 100, 10))
HW_GRID = sm.grid(*[sm.steps(10, 100, 20)] * 3)


def regular_series(raw: DataFrame) -> DataFrame:
    """``series_id, t (month), y (double), total_passengers, pos, n`` per regular month."""
    monthly = (
        raw.select("series_id", F.trunc("month", "month").alias("t"), "total_passengers")
        .repartition(*KEY)
        .groupBy("series_id", "t")
        .agg(F.max("total_passengers").alias("v"))
    )
    spine = fill_gaps(monthly, KEY, "t", "month", values=("v",), observed="_obs")
    filled = spine.select("series_id", "t", backfill(spine, KEY, "t", "v", "total_passengers"))
    kept = filled.where(F.col("total_passengers").isNotNull())
    w = Window.partitionBy(*KEY).orderBy("t")
    return kept.select(
        "series_id",
        "t",
        F.col("total_passengers").cast("double").alias("y"),
        "total_passengers",
        F.row_number().over(w).alias("pos"),
        F.count(F.lit(1)).over(Window.partitionBy(*KEY)).alias("n"),
    )


def load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return regular_series(read_table(spark, data_dir, "passenger_months"))


def holdout_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series with at least 121 months, cut to 120 training and up to 24 test months."""
    s = load_series(spark, data_dir)
    s = s.where((F.col("n") > TRAIN_MONTHS) & (F.col("pos") <= TRAIN_MONTHS + TEST_MONTHS))
    role = F.when(F.col("pos") <= TRAIN_MONTHS, "train").otherwise("test")
    return s.withColumn("role", role)


def passenger_positional_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed months numbered per route; the first 120 train, the rest test."""
    raw = read_table(spark, data_dir, "passenger_months")
    monthly = (
        raw.select("series_id", F.trunc("month", "month").alias("month"), "total_passengers")
        .repartition(*KEY)
        .groupBy("series_id", "month")
        .agg(F.max("total_passengers").alias("total_passengers"))
        .where(F.col("total_passengers").isNotNull())
    )
    w = Window.partitionBy(*KEY).orderBy("month")
    pos = F.row_number().over(w)
    return monthly.select(
        "series_id", "month", "total_passengers", pos.alias("position")
    ).withColumn("split", F.when(F.col("position") <= TRAIN_MONTHS, "train").otherwise("test"))


# ------------------------------------------------------ fixed-parameter models


def _fixed(spark, data_dir, model, params):
    s = load_series(spark, data_dir)
    out = sm.fit_forecast(s, KEY, model, TEST_MONTHS, params=params, fit_limit=TRAIN_MONTHS)
    return out.select("series_id", "h", "month", "yhat")


def passenger_ses_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple exponential smoothing (alpha 0.11), 24 months past the fitted part."""
    return _fixed(spark, data_dir, "ses", (SES_ALPHA,))


def passenger_holt_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holt linear trend (alpha 0.01, beta 0.11), 24 months ahead."""
    return _fixed(spark, data_dir, "holt", HOLT_PARAMS)


def passenger_hw_add_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive Holt-Winters (0.3, 0.3, 0.5), period 12, 24 months ahead."""
    return _fixed(spark, data_dir, "hw_add", HW_PARAMS)


def passenger_hw_mul_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiplicative-trend, multiplicative-season Holt-Winters, 24 months ahead."""
    return _fixed(spark, data_dir, "hw_mul", HW_PARAMS)


# -------------------------------------------------------------------- searches


def search_scores(spark: SparkSession, data_dir: str, model: str, candidates, job: str) -> DataFrame:
    """Every candidate's 24-month holdout MAE per route, written and read back."""
    scores = sm.score_grid(holdout_series(spark, data_dir), KEY, model, candidates)
    return keep_table(scores, job, "scores")


def _search(spark, data_dir, model, candidates, job):
    scores = search_scores(spark, data_dir, model, candidates, job)
    params = sm.MODELS[model].params
    return sm.pick_winners(scores, KEY, params).select("series_id", *params, "mae", "n_test")


def passenger_ses_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best SES factor per route by 24-month holdout MAE (10 candidates)."""
    return _search(spark, data_dir, "ses", SES_GRID, "passenger_ses_search")


def passenger_holt_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best Holt pair per route by holdout MAE (100 candidates)."""
    return _search(spark, data_dir, "holt", HOLT_GRID, "passenger_holt_search")


def passenger_hw_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best additive Holt-Winters triple per route by holdout MAE (125 candidates)."""
    return _search(spark, data_dir, "hw_add", HW_GRID, "passenger_hw_search")


def passenger_refit_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's tuned additive Holt-Winters refitted on all months, 6 months ahead."""
    winners = passenger_hw_search(spark, data_dir).select("series_id", "alpha", "beta", "gamma")
    s = load_series(spark, data_dir).join(winners, "series_id")
    out = sm.fit_forecast(s, KEY, "hw_add", 6, param_cols=("alpha", "beta", "gamma"))
    return out.select("series_id", "h", "month", "yhat", "alpha", "beta", "gamma")


def smoothing_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters, start and end state and in-sample SSE of each route's model, long."""
    s = load_series(spark, data_dir)
    st = sm.fit_forecast(s, KEY, "hw_add", 0, params=HW_PARAMS, fit_limit=TRAIN_MONTHS, with_state=True)
    terms = ["alpha", "beta", "gamma", "initial_level", "initial_trend", "final_level",
             "final_trend", "n_obs", "sse"]
    rows = F.explode(
        F.array(*[F.struct(F.lit(t).alias("term"), F.col(t).cast("double").alias("value")) for t in terms])
    ).alias("r")
    return st.select("series_id", rows).select("series_id", "r.term", "r.value")


def backtest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training, test and winning forecast values per route, with the winner's MAE."""
    winners = passenger_hw_search(spark, data_dir).select("series_id", "alpha", "beta", "gamma", "mae")
    hold = holdout_series(spark, data_dir).join(winners, "series_id")
    fc = sm.fit_forecast(
        hold.where(F.col("role") == "train"), KEY, "hw_add", TEST_MONTHS,
        param_cols=("alpha", "beta", "gamma"),
    ).select("series_id", F.col("month").alias("t"), F.col("yhat").alias("value"))
    actual = hold.select("series_id", "t", "role", "y", "mae")
    fc_rows = actual.where(F.col("role") == "test").join(fc, ["series_id", "t"]).select(
        "series_id", "t", F.lit("forecast").alias("segment"), "value", "mae"
    )
    act_rows = actual.select("series_id", "t", F.col("role").alias("segment"), F.col("y").alias("value"), "mae")
    return act_rows.unionByName(fc_rows).withColumnRenamed("t", "month")


# ------------------------------------------------------- closed-form baselines


def _baseline(hold: DataFrame, yhat) -> DataFrame:
    w = Window.partitionBy(*KEY)
    out = hold.where(F.col("role") == "test").select(
        "series_id", F.col("t").alias("month"), F.col("y").alias("total_passengers"), yhat.alias("yhat")
    )
    return out.withColumn("mae", F.avg(F.abs(F.col("yhat") - F.col("total_passengers"))).over(w))


def drift_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random walk with drift: ``y120 + h * (y120 - y1) / 119`` over the holdout."""
    hold = holdout_series(spark, data_dir)
    w = Window.partitionBy(*KEY)
    y1 = F.max(F.when(F.col("pos") == 1, F.col("y"))).over(w)
    yn = F.max(F.when(F.col("pos") == TRAIN_MONTHS, F.col("y"))).over(w)
    h = F.col("pos") - TRAIN_MONTHS
    hold = hold.withColumn("_f", yn + h * (yn - y1) / F.lit(float(TRAIN_MONTHS - 1)))
    return _baseline(hold, F.col("_f"))


def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal random walk: the same calendar month of the last training year."""
    hold = holdout_series(spark, data_dir)
    w = Window.partitionBy(*KEY).orderBy("pos")
    h = F.col("pos") - TRAIN_MONTHS
    f = F.when(h <= 12, F.lag("y", 12).over(w)).otherwise(F.lag("y", 24).over(w))
    return _baseline(hold.withColumn("_f", f), F.col("_f"))


def ar1_difference_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARIMA(1,1,0) with constant by conditional least squares, over the holdout.

    The regression of ``z_t`` on ``z_(t-1)`` is solved from per-series sums in
    one window, and the forecast recursion ``z = c + phi z'`` has the closed form
    ``phi^h z_120 + c (1 - phi^h) / (1 - phi)``, accumulated by a running sum.
    """
    hold = holdout_series(spark, data_dir)
    w = Window.partitionBy(*KEY).orderBy("pos")
    whole = Window.partitionBy(*KEY)
    z = F.col("y") - F.lag("y", 1).over(w)
    s = hold.withColumn("z", z).withColumn("zp", F.lag("z", 1).over(w))
    fit_rows = (F.col("pos") >= 3) & (F.col("pos") <= TRAIN_MONTHS)
    x, t = F.when(fit_rows, F.col("zp")), F.when(fit_rows, F.col("z"))
    s = s.select(
        "*",
        F.count(x).over(whole).alias("_n"),
        F.sum(x).over(whole).alias("_sx"),
        F.sum(t).over(whole).alias("_sy"),
        F.sum(x * x).over(whole).alias("_sxx"),
        F.sum(x * t).over(whole).alias("_sxy"),
        F.max(F.when(F.col("pos") == TRAIN_MONTHS, F.col("z"))).over(whole).alias("_z0"),
        F.max(F.when(F.col("pos") == TRAIN_MONTHS, F.col("y"))).over(whole).alias("_y0"),
    )
    n, sx, sy, sxx, sxy = (F.col(c) for c in ("_n", "_sx", "_sy", "_sxx", "_sxy"))
    spread = n * sxx - sx * sx  # zero when every difference is the same: then they simply go on
    phi = F.when(spread > 0, F.try_divide(n * sxy - sx * sy, spread)).otherwise(0.0)
    c = (sy - phi * sx) / n
    h = (F.col("pos") - TRAIN_MONTHS).cast("double")
    geo = F.when(F.abs(F.lit(1.0) - F.col("_phi")) < 1e-12, h).otherwise(
        (F.lit(1.0) - F.pow(F.col("_phi"), h)) / (F.lit(1.0) - F.col("_phi"))
    )
    zf = F.pow(F.col("_phi"), h) * F.col("_z0") + F.col("_c") * geo
    s = s.withColumn("_phi", phi).withColumn("_c", c).withColumn("_zf", F.when(F.col("role") == "test", zf))
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = s.withColumn("_f", F.col("_y0") + F.sum("_zf").over(run))
    return _baseline(s, F.col("_f"))


def passenger_decomposition_mul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiplicative trend, seasonal and residual parts of every route's series."""
    from tidecast.operators.decompose import decompose

    s = load_series(spark, data_dir)
    w = Window.partitionBy(*KEY)
    s = s.withColumn("_min", F.min("y").over(w)).where((F.col("n") >= 24) & (F.col("_min") > 0))
    out = decompose(s.withColumn("_phase", F.month("t")), KEY, "t", "y", "_phase", "multiplicative")
    return out.select("series_id", F.col("t").alias("month"), "total_passengers", "trend", "seasonal", "resid")


# ----------------------------------------------------------- ARIMA and SARIMA

ARIMA_ORDER = (1, 1, 1, 0, 0, 0)
SARIMA_ORDER = (1, 1, 1, 1, 1, 1)
ARIMA_GRID = [(p, d, q, 0, 0, 0) for p in range(4) for d in range(4) for q in range(4)]
SARIMA_GRID = list(itertools.product(*[range(2)] * 6))
ORDERS = ("p", "d", "q", "sp", "sd", "sq")


def holdout_forecast_rows(hold: DataFrame, fits: DataFrame, keys=KEY) -> DataFrame:
    """Test rows with the fitted forecast for their step and the series' MAE."""
    keys = list(keys)
    train_end = hold.where(F.col("role") == "train").groupBy(*keys).agg(F.max("t").alias("_end"))
    test = hold.where(F.col("role") == "test").join(train_end, keys)
    h = F.months_between("t", "_end").cast("int")
    out = test.join(fits, keys).select(
        *keys, F.col("t").alias("month"), F.col("y").alias("actual"),
        F.element_at("forecast", h).alias("yhat"), "mae", *ORDERS, "status",
    )
    return out


def arima_forecast(spark: SparkSession, data_dir: str, order=ARIMA_ORDER) -> DataFrame:
    """ARIMA(1,1,1) with a constant per route on 120 months, forecast over the holdout.

    A route whose fit fails keeps its rows, with the status and without forecasts.
    """
    hold = holdout_series(spark, data_dir)
    fits = arima.fit_orders(hold, KEY, [order], const=True)
    return holdout_forecast_rows(hold, fits).withColumnRenamed("actual", "total_passengers")


def sarima_forecast(spark: SparkSession, data_dir: str, order=SARIMA_ORDER) -> DataFrame:
    """Seasonal ARIMA(1,1,1)(1,1,1,12) without constant per route, over the holdout.

    A route whose fit fails keeps its rows, with the status and without forecasts.
    """
    hold = holdout_series(spark, data_dir)
    fits = arima.fit_orders(hold, KEY, [order], const=False)
    return holdout_forecast_rows(hold, fits).withColumnRenamed("actual", "total_passengers")


def best_order(fits: DataFrame, keys, score: str) -> DataFrame:
    """The fit with the lowest ``score`` of every series; nulls for a series without any."""
    keys = list(keys)
    best = sm.pick_winners(fits, keys, (score, "cand_id"), score=score)
    return fits.select(*keys).distinct().join(best, keys, "left")


def arima_search_aic(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 64 orders p, d, q in 0..3 per route; lowest AIC wins.

    Shared sums rank the orders, and the best few are fitted in full. All are scored on the same months, so
    that differenced models compare with the others.
    """
    hold = keep_table(holdout_series(spark, data_dir), "arima_search_aic", "series")
    fits = keep_table(fit_best_orders(hold, KEY, ARIMA_GRID), "arima_search_aic", "fits")
    return best_order(fits, KEY, "aic").select("series_id", "p", "d", "q", "aic", "mae", "n_test", "n_fitted")


def sarima_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger routes (120 + 24 months) and CO2 stations (to 1997-12, then 1998 on)."""
    from tidecast.plans import co2

    p = holdout_series(spark, data_dir).select(
        F.lit("passenger_months").alias("source"), "series_id", "t", "y", "role"
    )
    c = co2.holdout(spark, data_dir).select(
        F.lit("co2_readings").alias("source"), F.col("station").alias("series_id"), "t", "y", "role"
    )
    return keep_table(p.unionByName(c), "sarima_search", "series")


SARIMA_KEY = ("source", "series_id")


def sarima_fits(series: DataFrame, score: str) -> DataFrame:
    fits = fit_best_orders(series, SARIMA_KEY, SARIMA_GRID, const=False, score=score)
    return keep_table(fits, f"sarima_search_{score}", "fits")


def sarima_search_aic(spark: SparkSession, data_dir: str) -> DataFrame:
    """64 seasonal orders (p,d,q)(P,D,Q) in {0,1}, period 12, per series; lowest AIC."""
    best = best_order(sarima_fits(sarima_series(spark, data_dir), "aic"), SARIMA_KEY, "aic")
    return best.select(*SARIMA_KEY, *ORDERS, "aic", "mae", "n_test")


def refit_winners(series: DataFrame, winners: DataFrame, keys, horizon: int) -> DataFrame:
    """Refit each series' winning order on all its rows and forecast ``horizon`` steps.

    A series without an order, or whose fit fails, keeps its rows, with a status and without forecasts.
    """
    keys = list(keys)
    full = series.withColumn("role", F.lit("train"))
    chosen = winners.where("cand_id is not null").select(*keys, "cand_id", *ORDERS)
    fits = arima.fit_orders(full, keys, chosen, const=False, horizon=horizon)
    last = series.groupBy(*keys).agg(F.max("t").alias("_end")).join(fits, keys, "left")
    steps = last.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return steps.select(
        *keys, "h", F.add_months("_end", F.col("h")).alias("month"), F.get("forecast", F.col("h") - 1).alias("yhat"), *ORDERS,
        F.coalesce("status", F.lit("no_order")).alias("status"),
    )


def sarima_search_mae(spark: SparkSession, data_dir: str, horizon: int = 6) -> DataFrame:
    """Same grid, lowest holdout MAE per series; the winner is refitted and forecast ahead."""
    series = sarima_series(spark, data_dir)
    best = best_order(sarima_fits(series, "mae"), SARIMA_KEY, "mae")
    fc = refit_winners(series, best, SARIMA_KEY, horizon)
    return fc.join(best.select(*SARIMA_KEY, "mae"), list(SARIMA_KEY))


def passenger_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: the five model families on 120 training months, scored on the next 24.

    Smoothing families are tuned by holdout MAE over their grids; ARIMA (with
    constant, 64 orders) and seasonal ARIMA (64 orders, period 12) are chosen
    by AIC. One row per route and family with its parameters, holdout MAE,
    rank by MAE and ``is_best``.
    """
    hold = keep_table(holdout_series(spark, data_dir), "passenger_model_comparison", "series")
    parts = []
    for model, cands in (("ses", SES_GRID), ("holt", HOLT_GRID), ("hw_add", HW_GRID)):
        params = sm.MODELS[model].params
        best = sm.pick_winners(sm.score_grid(hold, KEY, model, cands), KEY, params)
        parts.append(best.select("series_id", F.lit(model).alias("family"),
                                 F.to_json(F.struct(*params)).alias("params"), "mae"))
    for family, grid_, const in (("arima", ARIMA_GRID, True), ("sarima", SARIMA_GRID, False)):
        fits = keep_table(fit_best_orders(hold, KEY, grid_, const=const), "passenger_model_comparison", family)
        best = sm.pick_winners(fits, KEY, ("aic", "cand_id"), score="aic")
        parts.append(best.select("series_id", F.lit(family).alias("family"),
                                 F.to_json(F.struct(*ORDERS)).alias("params"), "mae"))
    allf = reduce(DataFrame.unionByName, parts)
    w = Window.partitionBy(*KEY).orderBy(F.col("mae").asc_nulls_last(), "family")
    return allf.withColumn("rank", F.row_number().over(w)).withColumn("is_best", F.col("rank") == 1)
