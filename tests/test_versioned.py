"""The clean demand table and its stream: replays, empty partitions and lost folders."""

import datetime as dt
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tidecast.plans import ingest
from tidecast.sources.versioned import VersionedTable, month_of
from tidecast.streaming import demand as stream

COLUMNS = "store long, item long, date date, sales long, recorded_at timestamp"


def delivered(spark, *rows):
    """Rows (item, month, sales, day of arrival) of one store, made up for the tests."""
    return spark.createDataFrame(
        [(1, i, m and dt.date(2017, m, 1), s, dt.datetime(2018, 1, d)) for i, m, s, d in rows], COLUMNS
    )


def values(df):
    return sorted((r.item, r.date and r.date.month, r.sales, r.n_versions) for r in df.collect())


def test_stop_between_the_two_commits_loses_nothing(spark):
    out = tempfile.mkdtemp()
    first, second = delivered(spark, (1, 1, 5, 1), (2, 1, 7, 1), (1, 2, 3, 1)), delivered(spark, (1, 1, 9, 2))
    stream.apply_batch(first, "epoch_0", *stream.open_tables(spark, out))
    clean, _ = stream.open_tables(spark, out)
    ingest.upsert(clean, second, "epoch_1")  # the job stops here and repeats the batch
    for _ in range(2):
        stream.apply_batch(second, "epoch_1", *stream.open_tables(spark, out))
    assert values(stream.clean_table(spark, out)) == [(1, 1, 9, 2), (1, 2, 3, 1), (2, 1, 7, 1)]
    totals = {r.date.month: r.sales_sum for r in stream.store_daily_table(spark, out).collect()}
    assert totals == {1: 16, 2: 3}


def test_stream_restarts_after_a_failed_batch(spark, monkeypatch):
    base = tempfile.mkdtemp()
    delivered(spark, (1, 1, 5, 1), (1, 2, 3, 1)).coalesce(1).write.parquet(f"{base}/landing/a")
    args = spark, f"{base}/landing/*", f"{base}/out", f"{base}/checkpoint"
    with monkeypatch.context() as m:
        m.setattr(stream, "store_daily", lambda valid: valid.select(F.raise_error(F.lit("stopped")).alias("date")))
        with pytest.raises(Exception):
            stream.run_until_caught_up(*args)
    stream.run_until_caught_up(*args)
    assert values(stream.clean_table(spark, f"{base}/out")) == [(1, 1, 5, 1), (1, 2, 3, 1)]
    assert stream.store_daily_table(spark, f"{base}/out").count() == 2


def test_rows_without_a_date_are_kept_and_counted(spark):
    table = ingest.open_table(spark, f"{tempfile.mkdtemp()}/t")
    ingest.load(table, delivered(spark, (1, None, 5, 1), (1, 1, 5, 1)))
    ingest.upsert(table, delivered(spark, (1, None, 6, 2)), "more")
    assert values(ingest.quarantine_view(table)) == [(1, None, 6, 2)]


def test_emptied_partition_reads_empty_and_a_lost_one_fails(spark):
    path = f"{tempfile.mkdtemp()}/t"
    table = VersionedTable(spark, path, "month", month_of("date"))
    rows = delivered(spark, (1, 1, 5, 1), (1, 2, 3, 1))
    table.commit(rows)
    table.commit(rows.limit(0), ["2017-01-01"])
    assert [r.date.month for r in table.read().collect()] == [2]
    assert table.read(["2017-01-01"]).count() == 0
    manifest = table.manifests()[0]
    manifest["written"].append("2017-03-01")  # as if this month's folder had been removed
    with pytest.raises(AnalysisException):
        table.read().count()


def test_an_upsert_shuffles_the_table_once(spark):
    """Merged rows already lie by month, so that writing them needs no second shuffle."""
    columns = "store long, item long, date date, sales long, recorded_at timestamp, n_versions long, reason string"
    at = dt.datetime(2017, 1, 9)
    old = spark.createDataFrame([(1, i, dt.date(2017, 1 + i % 3, 1), 5, at, 1, None) for i in range(90)], columns)
    new = spark.createDataFrame([(1, 3, dt.date(2017, 1, 1), 7, at + dt.timedelta(1), 2, None)], columns)
    merged = ingest.merge_states(old, new, pieces=2)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    place = (F.trunc("date", "month").alias("month"), F.pmod(F.xxhash64("store", "item"), F.lit(2)).alias("piece"))
    tasks = merged.select(*place, F.spark_partition_id().alias("task")).distinct()
    assert tasks.count() == tasks.select("month", "piece").distinct().count()
    row = merged.where("item = 3").first()
    assert merged.count() == 90 and (row.sales, row.n_versions) == (7, 3)


def test_daily_totals_shuffle_totals_only(spark):
    rows = spark.sql("SELECT * FROM VALUES (1, 1, DATE '2017-01-01', 5), (1, 2, DATE '2017-01-01', 7), (2, 1, DATE '2017-01-01', 1)"
                     " AS t(store, item, date, sales)")
    totals = stream.store_daily(rows)
    assert sorted((r.store, r.sales_sum, r.n_series) for r in totals.collect()) == [(1, 12, 2), (2, 1, 1)]
    assert totals._jdf.queryExecution().sparkPlan().toString().count("HashAggregate") == 2
