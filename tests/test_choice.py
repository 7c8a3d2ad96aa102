"""Error measures supplied by the caller: in forecasts' choice, smoothing searches and boosting."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same
from tidecast.plans import demand_watch
from tidecast.sources.tables import read_table


def worst_miss(actual, forecast):
    return F.max(F.abs(forecast - actual))


def test_a_further_measure_adds_rows_and_changes_none(spark, odd):
    history = read_table(spark, odd, "demand_history")
    three, _ = demand_watch.choose_methods(history)
    four, errors = demand_watch.choose_methods(history, demand_watch.MEASURES | {"worst": worst_miss})
    assert_same(four.where("measure <> 'worst'").toPandas(), three.toPandas())
    assert four.where("measure = 'worst'").count() * 3 == three.count()
    assert errors.count() == 3 * four.count()
