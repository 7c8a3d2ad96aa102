"""Clean demand table: load, upsert late and restated rows, quarantine bad keys.

The table holds one row per (store, item, date) key with its current version
(latest ``recorded_at``, ties to the higher sales, null lowest) and
``n_versions``, the number of delivered rows for the key. A key whose current
version has a missing field or negative sales is kept out of the clean view and
shown in the quarantine view with a reason; it stays in the table so that a
later valid restatement can replace it and the counts stay whole.

The table is partitioned by month of date and written through
``VersionedTable``: a batch rewrites only the months it touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.config import run_dir
from tidecast.sources.tables import files_mark, read_table
from tidecast.sources.versioned import VersionedTable, month_of

KEY = ("store", "item", "date")
COLUMNS = ("store", "item", "date", "sales", "recorded_at", "n_versions")
#: Rows of a month that one task merges and writes as one file, about.
ROWS_TOGETHER = 1_000_000
UPSERT_CUTOFF = dt.datetime(2017, 7, 1)


def invalid_reason() -> Column:
    s = F.col("sales")
    return (
        F.when(F.col("store").isNull(), "null_store")
        .when(F.col("item").isNull(), "null_item")
        .when(F.col("date").isNull(), "null_date")
        .when(s.isNull(), "null_sales")
        .when(s < 0, "negative_sales")
    )


def _finish(versions: DataFrame) -> DataFrame:
    return versions.select(
        *KEY,
        F.col("_v.sales").alias("sales"),
        F.col("_v.recorded_at").alias("recorded_at"),
        "n_versions",
    ).withColumn("reason", invalid_reason())


def key_state(rows: DataFrame) -> DataFrame:
    """Current version, row count and invalid reason (null when valid) per key."""
    v = rows.groupBy(*KEY).agg(
        F.max(F.struct("recorded_at", "sales")).alias("_v"), F.count(F.lit(1)).alias("n_versions")
    )
    return _finish(v)


def merge_states(old: DataFrame, new: DataFrame, pieces: int = 1) -> DataFrame:
    """Combine two key states: the newer version wins and the row counts add.

    Rows are gathered by month, in ``pieces`` groups of series each, so that the result can be written
    by month without another shuffle.
    """
    place = {"_month": month_of("date")(), "_piece": F.pmod(F.xxhash64("store", "item"), F.lit(pieces))}
    both = old.unionByName(new).withColumns(place).repartition(*place).groupBy(*place, *KEY).agg(
        F.max(F.struct("recorded_at", "sales")).alias("_v"), F.sum("n_versions").alias("n_versions")
    )
    return _finish(both)


def open_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, "month", month_of("date"))


def clean_view(table: VersionedTable) -> DataFrame:
    return table.read().where(F.col("reason").isNull()).select(*COLUMNS)


def quarantine_view(table: VersionedTable) -> DataFrame:
    return table.read().where(F.col("reason").isNotNull())


def load(table: VersionedTable, rows: DataFrame, batch_id: str = "initial") -> None:
    """First write of the table from ``rows``; nothing happens when ``batch_id`` was applied before.

    A table that holds other deliveries is never replaced without a word.
    """
    if table.applied(batch_id):
        return
    if table.manifests():
        raise ValueError(f"{table.path} holds other deliveries than {batch_id}; add new ones by upsert")
    table.commit(key_state(rows), None, batch_id)


def upsert(table: VersionedTable, rows: DataFrame, batch_id: str) -> bool:
    """Merge a batch of delivered rows; returns False when the batch was applied before.

    Only the months the batch touches are read, merged and rewritten.
    """
    if table.applied(batch_id):
        return False
    incoming = key_state(rows).persist()
    months = table.partitions_of(incoming)
    old = table.read(months)
    if old is None:
        table.commit(incoming, months, batch_id)
    else:
        pieces = 1 + (old.count() + incoming.count()) // (max(1, len(months)) * ROWS_TOGETHER)
        table.commit(merge_states(old.select(*incoming.columns), incoming, pieces), months, batch_id, gathered=True)
    incoming.unpersist()
    return True


def demand_history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole history into a new clean table and return its clean view."""
    table = open_table(spark, f"{run_dir(spark, 'demand_history_ingest')}/demand_clean")
    delivery = files_mark(spark, data_dir, "demand_history")
    load(table, read_table(spark, data_dir, "demand_history"), delivery)
    load(table, read_table(spark, data_dir, "demand_history"), delivery)  # a rerun changes nothing
    return clean_view(table)


def upsert_batches(rows: DataFrame, start: dt.datetime) -> list[tuple[str, Column]]:
    """Monthly arrival batches of rows recorded at or after ``start``, in order."""
    ts = F.col("recorded_at")
    later = rows.where(ts >= F.lit(start))
    months = sorted(r[0] for r in later.select(F.trunc(ts, "month")).distinct().collect())
    out = []
    for m in months:
        nxt = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        cond = (ts >= F.lit(max(start.date(), m))) & (ts < F.lit(nxt))
        out.append((f"recorded_{m:%Y-%m}", cond))
    return out


def demand_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial load of rows recorded before 2017-07-01, then monthly upserts of the rest.

    The last batch is applied twice to show that a replay changes nothing.
    """
    rows = read_table(spark, data_dir, "demand_history")
    table = open_table(spark, f"{run_dir(spark, 'demand_history_upsert')}/demand_clean")
    load(table, rows.where(F.col("recorded_at") < F.lit(UPSERT_CUTOFF)))
    batches = upsert_batches(rows, UPSERT_CUTOFF)
    for batch_id, cond in batches:
        upsert(table, rows.where(cond), batch_id)
    if batches:
        batch_id, cond = batches[-1]
        upsert(table, rows.where(cond), batch_id)
    return clean_view(table)
