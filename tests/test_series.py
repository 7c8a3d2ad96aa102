"""User functions over ordered series, and drift alarms against a plain loop."""

import datetime as dt
import statistics

import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.frames import duck
from tidecast.operators.series import transform_series
from tidecast.plans import demand_watch


def positions(pieces):
    n, last = 0, None
    for piece in pieces:
        assert piece["t"].is_monotonic_increasing and (last is None or last <= piece["t"].iloc[0])
        last = piece["t"].iloc[-1]
        yield pd.DataFrame({"place": range(n, n + len(piece)), "pieces": 1})
        n += len(piece)


@pytest.fixture
def frame(spark):
    return spark.range(5000).select((F.col("id") % 3).alias("k"), ((F.col("id") * 7919) % 5003).alias("t")).repartition(7)


@pytest.fixture
def small_pieces(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_a_function_sees_its_series_in_order_and_in_pieces(frame, small_pieces):
    got = transform_series(frame, ["k"], "t", positions, "place long, pieces long").toPandas()
    want = frame.toPandas().sort_values(["k", "t"])
    want["place"] = want.groupby("k").cumcount()
    both = got.merge(want, on=["k", "t", "place"])
    assert len(got) == len(both) == 5000


def test_series_are_sorted_once(frame):
    plan = transform_series(frame, ["k"], "t", positions, "place long, pieces long")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1


@pytest.mark.parametrize("change", [lambda p: p.iloc[1:], lambda p: pd.concat([p, p])])
def test_another_number_of_rows_fails(frame, change):
    def changed(pieces):
        for piece in pieces:
            yield change(pd.DataFrame({"place": range(len(piece))}))

    with pytest.raises(PythonException, match="a series function returned"):
        transform_series(frame, ["k"], "t", changed, "place long").collect()


def test_a_function_that_ends_early_fails(frame, small_pieces):
    def first_only(pieces):
        yield pd.DataFrame({"place": range(len(next(pieces)))})

    with pytest.raises(PythonException, match="returned nothing for"):
        transform_series(frame, ["k"], "t", first_only, "place long").collect()


def test_drift_alarms_match_a_plain_loop(spark, odd):
    rows = duck(odd, """
        SELECT store, item, date, sales FROM (SELECT *, row_number() OVER (
            PARTITION BY store, item, date ORDER BY recorded_at DESC, sales DESC NULLS LAST) AS r FROM demand_history)
        WHERE r = 1 AND sales >= 0""")
    want = {}
    for key, part in rows.groupby(["store", "item"], dropna=False):
        a = {d.date(): s for d, s in zip(pd.to_datetime(part["date"]), part["sales"])}
        g = {d: s - a[d - dt.timedelta(364)] for d, s in a.items() if d - dt.timedelta(364) in a}
        before = [v for d, v in g.items() if d.year < 2017]
        if len(before) < 2 or not statistics.stdev(before):
            continue
        m, s, up, down = statistics.mean(before), statistics.stdev(before), 0.0, 0.0
        for d in sorted(d for d in g if d.year >= 2017):
            x = (g[d] - m) / s
            up, down = max(0, up + x - 0.5), max(0, down - x - 0.5)
            alarm = up > 5 or down > 5
            want[(*key, d)] = (x, up, down, alarm)
            if alarm:
                up = down = 0.0
    got = {(r.store, r.item, r.date): (r.x, r.up, r.down, r.alarm) for r in demand_watch.demand_drift_alarms(spark, odd).collect()}
    assert got.keys() == want.keys() and sum(v[3] for v in want.values()) > 0
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-7)
