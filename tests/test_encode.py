"""One-hot columns by value, and loads of the clean demand table."""

import datetime as dt

import pytest
from tidecast.plans import demand, ingest
from tidecast.sources.tables import SCHEMAS


def test_every_level_gets_a_column_and_nulls_get_zeros(spark):
    at = dt.datetime(2017, 1, 2)
    monday, sunday = dt.date(2017, 1, 2), dt.date(2017, 2, 5)
    history = spark.createDataFrame([(monday, 3, 7, 5, at), (monday, 3, 7, 6, at), (sunday, 3, None, 1, at)], SCHEMAS["demand_history"])
    future = spark.createDataFrame([(9, sunday, 10, 7)], SCHEMAS["demand_future"])
    out = demand.one_hot_panel(history, future)
    assert out.columns == ["date", "sales", "id", "store_3", "store_10", "item_7", "day_of_week_0", "day_of_week_6", "month_1", "month_2"]
    assert sorted(map(tuple, out.collect()), key=str) == sorted([
        (monday, 6, None, 1, 0, 1, 1, 0, 1, 0), (sunday, 1, None, 1, 0, 0, 0, 1, 0, 1), (sunday, None, 9, 0, 1, 1, 0, 1, 0, 1)], key=str)


def test_a_loaded_table_refuses_another_first_load(spark, tmp_path):
    rows = spark.createDataFrame([(dt.date(2017, 1, 2), 3, 7, 5, dt.datetime(2017, 1, 3))], SCHEMAS["demand_history"])
    table = ingest.open_table(spark, str(tmp_path / "t"))
    ingest.load(table, rows, "a")
    ingest.load(table, rows.limit(0), "a")
    assert ingest.clean_view(table).count() == 1
    with pytest.raises(ValueError, match="holds other deliveries"):
        ingest.load(table, rows, "b")


def test_level_rows_are_counted_without_keeping_single_days(spark):
    days = [dt.date(2016, 1, 29) + dt.timedelta(days=k) for k in range(40)]
    keys = {(1, 2, d) for d in days} | {(1, None, d) for d in days[::3]} | {(4, 2, None)}
    rows = spark.createDataFrame(sorted(keys, key=str) * 2, "store long, item long, date date")
    months = demand.weekday_counts(rows)
    found = {(r["store"], r["item"], r["date"].month, r["date"].weekday()): r["n_days"] for r in months.where("date is not null").collect()}
    expected = {}
    for store, item, d in keys:
        if d:
            expected[store, item, d.month, d.weekday()] = expected.get((store, item, d.month, d.weekday()), 0) + 1
    assert found == expected
    assert [tuple(r) for r in months.where("date is null").collect()] == [(4, 2, None, 1)]
