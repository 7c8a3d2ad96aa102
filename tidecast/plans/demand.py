"""Store-item daily demand: current rows, the forecasting panel and its features.

Deliveries can repeat a row or restate a key later. The current version of a
(store, item, date) key is the one with the latest ``recorded_at``, ties going
to the higher sales with null lowest. Every job below starts from that rule.

The panel is one row per key among current history rows and future rows to be
scored. Panel jobs hash-partition by (store, item) once: version resolution,
gap filling and every feature window then run inside that single exchange, and
no series ever has to fit in one place larger than its own days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from tidecast.functions import metrics
from tidecast.functions.calendar import date_features
from tidecast.functions.noise import gaussian
from tidecast.operators.quantiles import exact_quantiles
from tidecast.operators.regular import fill_gaps
from tidecast.operators.versions import latest_versions
from tidecast.operators.windows import spine_features
from tidecast.sources.tables import read_table

SERIES = ("store", "item")
KEY = ("store", "item", "date")

# Feature settings of the demand model: day lags, triangular windows, EWM factors and lags.
DEMAND_LAGS = (91, 98, 105, 112, 119, 126, 182, 364, 546, 728)
DEMAND_ROLLING = (2, 3, 5)
DEMAND_TRIANGULAR = (365, 546)
DEMAND_EWM_ALPHAS = (0.95, 0.9, 0.8, 0.7, 0.5)
DEMAND_EWM_LAGS = (91, 98, 105, 112, 180, 270, 365, 546, 728)
NOISE_SIGMA = 1.6

TRAIN_END = dt.date(2017, 1, 1)  # first day not in training
VALID_END = dt.date(2017, 3, 31)  # last validation day


def current_demand(history: DataFrame, cluster_by=None) -> DataFrame:
    """Current version of every (store, item, date): sales, recorded_at, n_versions."""
    return latest_versions(
        history, KEY, order_by=("recorded_at", "sales"), cluster_by=cluster_by
    ).select(*KEY, "sales", "recorded_at", "n_versions")


def valid_current(current: DataFrame) -> DataFrame:
    """Current rows whose sales are present and not negative."""
    return current.where(F.col("sales").isNotNull() & (F.col("sales") >= 0))


def load_current(spark: SparkSession, data_dir: str, cluster_by=None) -> DataFrame:
    return current_demand(read_table(spark, data_dir, "demand_history"), cluster_by)


_VERSION = StructType(
    [StructField("recorded_at", TimestampType()), StructField("sales", LongType())]
)


def demand_panel(history: DataFrame, future: DataFrame) -> DataFrame:
    """One row per (store, item, date) among current history rows and future rows.

    Columns: store, item, date, sales (null for future-only keys), id (the future
    row id, null for history-only keys). History and future rows are stacked
    and resolved in one aggregate behind one exchange by (store, item).
    """
    h = history.select(
        *KEY,
        F.struct("recorded_at", "sales").alias("_v"),
        F.lit(None).cast("long").alias("id"),
    )
    f = future.select(*KEY, F.lit(None).cast(_VERSION).alias("_v"), F.col("id"))
    both = h.unionByName(f).repartition(*SERIES)
    return both.groupBy(*KEY).agg(F.max("_v").alias("_v"), F.min("id").alias("id")).select(
        *KEY, F.col("_v.sales").alias("sales"), "id"
    )


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_panel(
        read_table(spark, data_dir, "demand_history"), read_table(spark, data_dir, "demand_future")
    )


def panel_features(panel: DataFrame, **features) -> DataFrame:
    """Features of ``spine_features`` evaluated by calendar day, on panel rows only."""
    spine = fill_gaps(panel, SERIES, "date", "day", values=("sales", "id"), observed="_in_panel")
    out = spine_features(spine, SERIES, "date", "sales", prefix="sales", **features)
    return out.where(F.col("_in_panel")).drop("_in_panel")


# ---------------------------------------------------------------- panel queries


def demand_date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features for every panel row (weekend is Friday to Sunday)."""
    panel = load_panel(spark, data_dir)
    return panel.select(*KEY, "sales", *date_features(F.col("date")))


def demand_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of the same series ``k`` calendar days earlier, for the model's lags."""
    out = panel_features(load_panel(spark, data_dir), lags=DEMAND_LAGS)
    return out.select(*KEY, "sales", *[f"sales_lag_{k}" for k in DEMAND_LAGS])


def noisy_lag_features(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Lag features plus N(0, 1.6) noise that depends only on seed, key and column.

    The noise blurs exact copies of past sales so that a tree model cannot
    memorise them; it is reproducible under any partitioning or retry.
    """
    out = panel_features(load_panel(spark, data_dir), lags=DEMAND_LAGS)
    key = [F.col(c) for c in KEY]
    noisy = [
        (F.col(f"sales_lag_{k}") + gaussian(seed, key, f"sales_lag_{k}", NOISE_SIGMA)).alias(
            f"sales_lag_{k}"
        )
        for k in DEMAND_LAGS
    ]
    return out.select(*KEY, "sales", *noisy)


def demand_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 2, 3 and 5 day means of sales, with and without the current day."""
    out = panel_features(
        load_panel(spark, data_dir), rolling=DEMAND_ROLLING, shifted_rolling=DEMAND_ROLLING
    )
    return out.select(
        *KEY,
        "sales",
        *[f"sales_roll_mean_{n}" for n in DEMAND_ROLLING],
        *[f"sales_shift_roll_mean_{n}" for n in DEMAND_ROLLING],
    )


def demand_triangular_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangular-weighted means of the previous 365 and 546 days of sales."""
    out = panel_features(load_panel(spark, data_dir), triangular=DEMAND_TRIANGULAR)
    return out.select(*KEY, "sales", *[f"sales_roll_mean_{n}" for n in DEMAND_TRIANGULAR])


def ewm_feature_names(prefix: str = "sales") -> list[str]:
    from tidecast.functions.naming import alpha_tag

    return [
        f"{prefix}_ewm_alpha_{alpha_tag(a)}_lag_{k}" for a in DEMAND_EWM_ALPHAS for k in DEMAND_EWM_LAGS
    ]


def demand_ewm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially weighted means of past sales for five factors at nine lags."""
    out = panel_features(
        load_panel(spark, data_dir), ewm_alphas=DEMAND_EWM_ALPHAS, ewm_lags=DEMAND_EWM_LAGS
    )
    return out.select(*KEY, "sales", *ewm_feature_names())


def demand_log_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ln(1 + sales)`` for non-negative sales, and its inverse ``exp(x) - 1``."""
    panel = load_panel(spark, data_dir)
    s = F.col("sales")
    log = F.when(s.isNotNull() & (s >= 0), F.log1p(s.cast("double")))
    return panel.select(*KEY, "sales", log.alias("sales_log")).withColumn(
        "restored", F.expm1("sales_log")
    )


def demand_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """History and future rows stacked, labelled train, validation, later or future."""
    cur = load_current(spark, data_dir)
    d = F.col("date")
    split = (
        F.when(d < F.lit(TRAIN_END), "train")
        .when(d <= F.lit(VALID_END), "validation")
        .otherwise("later")
    )
    hist = cur.select(*KEY, "sales", F.lit(None).cast("long").alias("id"), split.alias("split"))
    fut = read_table(spark, data_dir, "demand_future").select(
        *KEY, F.lit(None).cast("long").alias("sales"), "id", F.lit("future").alias("split")
    )
    return hist.unionByName(fut)


# ---------------------------------------------------------- history summaries


def demand_daily_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day from each series' first to last current date; gaps have null sales."""
    cur = load_current(spark, data_dir, cluster_by=SERIES).select(*KEY, "sales")
    return fill_gaps(cur, SERIES, "date", "day", values=("sales",), observed="observed")


def demand_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest date over history and future rows together."""
    dates = (
        read_table(spark, data_dir, "demand_history")
        .select("date")
        .unionByName(read_table(spark, data_dir, "demand_future").select("date"))
    )
    return dates.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def demand_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stores, items and store-item series.

    Every delivered key has a current row, so versions need not be resolved first.
    """
    series = read_table(spark, data_dir, "demand_history").select("store", "item").distinct()
    return series.agg(
        F.count_distinct("store").alias("n_stores"),
        F.count_distinct("item").alias("n_items"),
        F.count_distinct("store", "item").alias("n_series"),
    )


def store_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: distinct items, current rows, first and last day."""
    cur = load_current(spark, data_dir).where(F.col("store").isNotNull())
    return cur.groupBy("store").agg(
        F.count_distinct("item").alias("n_items"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def _sales_stats(grouped, n_alias: str = "n"):
    s = F.col("sales")
    return grouped.agg(
        F.count(s).alias(n_alias),
        F.sum(s).alias("sales_sum"),
        F.avg(s).alias("sales_mean"),
        F.median(s).alias("sales_median"),
        F.stddev_samp(s).alias("sales_std"),
    )


def series_sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum, mean, median and sample deviation of sales per series."""
    cur = load_current(spark, data_dir, cluster_by=SERIES)
    return _sales_stats(cur.groupBy(*SERIES))


def series_month_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales statistics per series and calendar month of the year."""
    cur = load_current(spark, data_dir, cluster_by=SERIES).withColumn(
        "month", F.month("date")
    )
    return _sales_stats(cur.groupBy(*SERIES, "month"))


def top_series_by_sales(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` series with the highest total sales; ties by store, then item."""
    cur = load_current(spark, data_dir, cluster_by=SERIES)
    totals = cur.groupBy(*SERIES).agg(F.sum("sales").alias("sales_sum"))
    order = [F.col("sales_sum").desc_nulls_last(), F.col("store").asc(), F.col("item").asc()]
    top = totals.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), *SERIES, "sales_sum")


def series_head(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` current rows of every series, numbered by date."""
    cur = load_current(spark, data_dir, cluster_by=SERIES)
    w = Window.partitionBy(*SERIES).orderBy("date")
    return (
        cur.select(*SERIES, "date", "sales", F.row_number().over(w).alias("row_num"))
        .where(F.col("row_num") <= n)
        .select(*SERIES, "row_num", "date", "sales")
    )


def series_spacing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated and missing days per series of the raw history."""
    hist = read_table(spark, data_dir, "demand_history")
    per_day = hist.groupBy(*KEY).agg(F.count(F.lit(1)).alias("c"))
    out = per_day.groupBy(*SERIES).agg(
        F.sum("c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_dates"),
        F.count_if(F.col("c") > 1).alias("n_repeated_dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    missing = (F.datediff("last_date", "first_date") + 1 - F.col("n_dates")).cast("long")
    return out.select(
        *SERIES,
        "n_rows",
        "n_dates",
        "n_repeated_dates",
        "first_date",
        "last_date",
        missing.alias("n_missing_days"),
        ((F.col("n_repeated_dates") == 0) & (missing == 0)).alias("regular"),
    )


def demand_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys delivered more than once, with plain repeats told from restatements."""
    hist = read_table(spark, data_dir, "demand_history")
    # equal rows are counted first, then equal sales, then the key: each step counts what the last one told apart
    same = hist.groupBy(*KEY, "sales", "recorded_at").agg(F.count(F.lit(1)).alias("n_rows"))
    times = [F.min("recorded_at").alias("first_recorded_at"), F.max("recorded_at").alias("last_recorded_at")]
    values = same.groupBy(*KEY, "sales").agg(
        F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"), *times
    )
    out = values.groupBy(*KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_distinct_rows").alias("n_distinct_rows"),
        F.count("sales").alias("n_sales_values"),
        F.coalesce(F.sum(F.when(F.col("sales").isNotNull(), F.col("n_rows"))), F.lit(0)).alias("_n_present"),
        F.min("first_recorded_at").alias("first_recorded_at"),
        F.max("last_recorded_at").alias("last_recorded_at"),
    )
    conflict = (F.col("n_sales_values") > 1) | (
        (F.col("_n_present") > 0) & (F.col("_n_present") < F.col("n_rows"))
    )
    return out.where(F.col("n_rows") > 1).select(
        *KEY,
        "n_rows",
        "n_distinct_rows",
        "n_sales_values",
        conflict.alias("conflict"),
        "first_recorded_at",
        "last_recorded_at",
    )


def late_arrival_report(spark: SparkSession, data_dir: str, late_days: float = 2.0) -> DataFrame:
    """How late rows arrive per store and month: count, late count, max and p99 delay.

    Delay is measured from the end of the sales day (next midnight, UTC).
    """
    hist = read_table(spark, data_dir, "demand_history")
    day_end_us = (F.unix_date(F.col("date")).cast("long") + 1) * F.lit(86_400_000_000)
    delay = (F.unix_micros("recorded_at") - day_end_us).cast("double") / F.lit(86_400_000_000.0)
    rows = hist.select("store", F.trunc("date", "month").alias("month"), delay.alias("d"))
    counts = rows.groupBy("store", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("d") > late_days).alias("n_late"),
        F.max("d").alias("max_delay_days"),
    )
    high = exact_quantiles(rows, ("store", "month"), "d", [0.99]).alias("high")
    same = F.col("high.store").eqNullSafe(counts["store"]) & F.col("high.month").eqNullSafe(counts["month"])
    return counts.join(high, same).select(*[counts[c] for c in counts.columns], F.col("q")[0].alias("p99_delay_days"))


# ------------------------------------------------------ seasonal naive scoring


def seasonal_naive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid actuals of the validation quarter paired with the value 364 days earlier.

    Only the two quarters involved are read: the date filter reaches the Parquet
    scan, and version resolution is exact because the date is part of the key.
    """
    start, end = TRAIN_END, VALID_END
    lo, hi = start - dt.timedelta(days=364), end - dt.timedelta(days=364)
    hist = read_table(spark, data_dir, "demand_history")
    d = F.col("date")
    hist = hist.where(d.between(F.lit(start), F.lit(end)) | d.between(F.lit(lo), F.lit(hi)))
    cur = valid_current(current_demand(hist, cluster_by=SERIES))
    w = Window.partitionBy(*SERIES).orderBy(F.unix_date("date")).rangeBetween(-364, -364)
    paired = cur.select(*KEY, "sales", F.max("sales").over(w).alias("f"))
    return paired.where(d.between(F.lit(start), F.lit(end)) & F.col("f").isNotNull()).select(
        *KEY, F.col("sales").cast("double").alias("a"), F.col("f").cast("double").alias("f")
    )


def seasonal_naive_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: MAE, MSE and SMAPE of the same-weekday-last-year forecast."""
    pairs = seasonal_naive_pairs(spark, data_dir)
    a, f = F.col("a"), F.col("f")
    return pairs.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        metrics.mae(a, f).alias("mae"),
        metrics.mse(a, f).alias("mse"),
        metrics.smape(a, f).alias("smape"),
    )


def forecast_error_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same pairs pooled over all series: each pair weighs the same."""
    pairs = seasonal_naive_pairs(spark, data_dir)
    a, f = F.col("a"), F.col("f")
    return pairs.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_distinct("store", "item").alias("n_series"),
        metrics.mae(a, f).alias("mae"),
        metrics.mse(a, f).alias("mse"),
        metrics.smape(a, f).alias("smape"),
    )


# ------------------------------------------------------------ one-hot encoding


def demand_one_hot_sources() -> dict:
    d = F.col("date")
    return {
        "store": F.col("store"),
        "item": F.col("item"),
        "day_of_week": F.weekday(d),
        "month": F.month(d),
    }


def weekday_counts(keys: DataFrame) -> DataFrame:
    """``n_days`` distinct days of each series by month and weekday; ``date`` is the first such weekday.

    A month of a series is held as one number with a bit for each day, so that no single day is kept.
    """
    day = F.when(F.col("date").isNotNull(), F.expr("shiftleft(1L, dayofmonth(date) - 1)"))
    months = keys.groupBy(*SERIES, F.trunc("date", "month").alias("month")).agg(F.bit_or(day).alias("days"))
    # a series' rows without a date are one row of the panel
    weekdays = F.when(F.col("month").isNotNull(), F.sequence(F.lit(0), F.lit(6))).otherwise(F.array(F.lit(0)))
    each = months.select("*", F.explode(weekdays).alias("k"))
    every_week = sum(1 << d for d in range(0, 31, 7))
    n_days = F.coalesce(F.bit_count(F.expr(f"days & shiftleft({every_week}L, k)")), F.lit(1))
    return each.select(*SERIES, F.date_add("month", F.col("k")).alias("date"), n_days.alias("n_days")).where("n_days > 0")


def demand_one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator columns that one-hot encoding of the panel creates, with row counts.

    Every delivered or future key has one panel row, so the rows are counted over the raw keys.
    """
    from tidecast.operators.encode import level_counts

    keys = [read_table(spark, data_dir, t).select(*KEY) for t in ("demand_history", "demand_future")]
    return level_counts(weekday_counts(keys[0].unionByName(keys[1])), demand_one_hot_sources(), F.col("n_days"))


def demand_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows with store, item, weekday and month replaced by 0/1 indicators.

    Every delivered or future key has a panel row, so the levels are counted over the raw keys
    and the panel is built once; the encoding itself is a projection.
    """
    history, future = (read_table(spark, data_dir, t) for t in ("demand_history", "demand_future"))
    return one_hot_panel(history, future)


def one_hot_panel(history: DataFrame, future: DataFrame) -> DataFrame:
    """The panel of both tables with 0/1 columns for every level of its sources."""
    from tidecast.operators.encode import level_counts, one_hot, vocabulary

    sources = demand_one_hot_sources()
    levels = vocabulary(level_counts(history.select(*KEY).unionByName(future.select(*KEY)), sources))
    return one_hot(demand_panel(history, future), sources, levels, keep=["date", "sales", "id"])


# ----------------------------------------------------------- approximate stats


def approx_series_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of valid daily sales per series."""
    cur = valid_current(load_current(spark, data_dir, cluster_by=SERIES))
    out = cur.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("sales", [0.5, 0.95], accuracy).alias("q"),
    )
    return out.select(
        *SERIES, "n", F.col("q")[0].alias("median_approx"), F.col("q")[1].alias("p95_approx")
    )


def approx_store_item_counts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct items per store from a HyperLogLog++ sketch.

    The sketch has a fixed size per store however many rows the store holds, and
    partial sketches merge on the map side, so a dominant store costs no more
    than the others.
    """
    hist = read_table(spark, data_dir, "demand_history").where(F.col("store").isNotNull())
    return hist.groupBy("store").agg(F.approx_count_distinct("item", rsd).alias("n_items_approx"))
