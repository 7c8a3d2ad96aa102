"""Simple forecasts of store-item demand held against each other, and alarms when demand drifts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.config import keep_table
from tidecast.functions import metrics
from tidecast.operators.choice import Measure, best_forecasts, forecast_errors
from tidecast.operators.series import transform_series
from tidecast.plans import demand
from tidecast.sources.tables import read_table

#: The simple forecasts, in the order in which they win ties.
METHODS = ("year", "quarter", "mean")
MEASURES = {"mae": metrics.mae, "mse": metrics.mse, "smape": metrics.smape}

#: How far sales may drift before it counts, and the sum that raises an alarm, in standard deviations.
ALLOWANCE, THRESHOLD = 0.5, 5.0


def _days_before(days: int):
    return Window.partitionBy(*demand.SERIES).orderBy(F.unix_date("date")).rangeBetween(-days, -days)


def simple_forecasts(history: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Actual sales from ``start`` to ``end`` beside those of 364 days earlier (``year``), of 91 days
    earlier (``quarter``) and the ``mean`` of the 365 days before ``start``."""
    day = F.col("date")
    recent = history.where(day.between(F.lit(start - dt.timedelta(days=365)), F.lit(end)))
    current = demand.valid_current(demand.current_demand(recent, cluster_by=demand.SERIES))
    whole = Window.partitionBy(*demand.SERIES)
    return current.select(
        *demand.KEY, F.col("sales").cast("double").alias("actual"),
        F.max("sales").over(_days_before(364)).cast("double").alias("year"),
        F.max("sales").over(_days_before(91)).cast("double").alias("quarter"),
        F.avg(F.when(day < F.lit(start), F.col("sales"))).over(whole).alias("mean"),
    ).where(day >= F.lit(start))


def choose_methods(history: DataFrame, measures: Mapping[str, Measure] = MEASURES, start: dt.date = demand.TRAIN_END,
                   end: dt.date = demand.VALID_END) -> tuple[DataFrame, DataFrame]:
    """The best simple forecast of every series by each measure, and the errors of all of them."""
    errors = forecast_errors(simple_forecasts(history, start, end), demand.SERIES, METHODS, measures)
    errors = keep_table(errors, "demand_method_choice", "errors")
    return best_forecasts(errors, demand.SERIES), errors


def demand_method_choice(spark: SparkSession, data_dir: str, measures: Mapping[str, Measure] = MEASURES) -> DataFrame:
    """Per series and error measure: the simple forecast that did best in the first quarter of 2017."""
    best, _ = choose_methods(read_table(spark, data_dir, "demand_history"), measures)
    return best.select(*demand.SERIES, "measure", "method", "error", F.col("n").alias("n_days"))


def drift_sums(pieces: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Running sums of what ``x`` exceeds the allowance by, upwards and downwards, and the alarms.

    Both sums start from 0 again after an alarm.
    """
    up = down = 0.0
    for piece in pieces:
        rows = []
        for x in piece["x"]:
            up, down = max(0.0, up + x - ALLOWANCE), max(0.0, down - x - ALLOWANCE)
            alarm = up > THRESHOLD or down > THRESHOLD
            rows.append((up, down, alarm))
            if alarm:
                up = down = 0.0
        yield pd.DataFrame(rows, columns=["up", "down", "alarm"])


def drift_alarms(history: DataFrame, start: dt.date = demand.TRAIN_END) -> DataFrame:
    """Watch the growth of sales over 364 days from ``start`` on, in units of its usual spread before.

    Series whose growth before ``start`` has fewer than two values, or always the same, are left out.
    """
    current = demand.valid_current(demand.current_demand(history, cluster_by=demand.SERIES))
    before = F.max("sales").over(_days_before(364))
    grown = current.select(*demand.KEY, (F.col("sales") - before).cast("double").alias("g")).where("g is not null")
    whole, earlier = Window.partitionBy(*demand.SERIES), F.when(F.col("date") < F.lit(start), F.col("g"))
    grown = grown.select("*", F.avg(earlier).over(whole).alias("m"), F.stddev_samp(earlier).over(whole).alias("s"))
    watched = grown.where((F.col("date") >= F.lit(start)) & (F.col("s") > 0))
    rows = watched.select(*demand.KEY, ((F.col("g") - F.col("m")) / F.col("s")).alias("x"))
    return transform_series(rows, demand.SERIES, "date", drift_sums, "up double, down double, alarm boolean")


def demand_drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms of every series through 2017, as a sign that its forecasts need a new fit."""
    return drift_alarms(read_table(spark, data_dir, "demand_history"))
