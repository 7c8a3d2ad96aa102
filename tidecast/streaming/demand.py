"""Streaming ingest of demand deliveries into the clean table.

Deliveries are read as an append-only file stream. Each micro-batch is merged into the clean
table, which keeps per (store, item, date) the current version and the number of rows delivered:
a row may arrive any time after its date, and the table itself remembers what came before, so the
stream holds no state. Only the months a batch touches are rewritten.

A second table of daily totals per store is refreshed from the clean table for the same months.
Each table records the batches it has applied. A batch replayed after a failure therefore changes
only the table that had not yet taken it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.plans import ingest
from tidecast.sources.tables import SCHEMAS
from tidecast.sources.versioned import VersionedTable, month_of


def store_daily(valid: DataFrame) -> DataFrame:
    """Daily sales total and series count per store over valid current rows.

    The clean table has one row per store, item and date, so that counting rows counts series, and only
    the totals are shuffled.
    """
    return valid.groupBy("store", "date").agg(F.sum("sales").alias("sales_sum"), F.count("item").alias("n_series"))


def series_latest(valid: DataFrame) -> DataFrame:
    """Latest valid day of every store-item series, with its sales and arrival time."""
    g = valid.groupBy("store", "item").agg(
        F.max(F.struct("date", "sales", "recorded_at")).alias("_l"), F.count(F.lit(1)).alias("n_days")
    )
    return g.select(
        "store", "item", F.col("_l.date").alias("last_date"), F.col("_l.sales").alias("last_sales"),
        F.col("_l.recorded_at").alias("last_recorded_at"), "n_days",
    )


def open_tables(spark: SparkSession, out: str) -> tuple[VersionedTable, VersionedTable]:
    return (
        ingest.open_table(spark, f"{out}/demand_clean"),
        VersionedTable(spark, f"{out}/store_daily", "month", month_of("date")),
    )


def apply_batch(batch: DataFrame, batch_id: str, clean: VersionedTable, daily: VersionedTable) -> None:
    """Merge delivered rows into both tables; each table takes a batch once."""
    ingest.upsert(clean, batch, batch_id)
    if not daily.applied(batch_id):
        months = clean.touched(batch_id)
        valid = clean.read(months).where(F.col("reason").isNull())
        daily.commit(store_daily(valid), months, batch_id)


def start_ingest(spark: SparkSession, landing: str, out: str, checkpoint: str,
                 max_files_per_trigger: int = 1):
    """Start (or resume) the ingest stream; processes what has landed, then stops."""
    rows = (
        spark.readStream.schema(SCHEMAS["demand_history"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )

    def apply(batch: DataFrame, epoch_id: int) -> None:
        apply_batch(batch, f"epoch_{epoch_id}", *open_tables(batch.sparkSession, out))

    return (
        rows.writeStream
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_until_caught_up(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        max_files_per_trigger: int = 1) -> None:
    q = start_ingest(spark, landing, out, checkpoint, max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def clean_table(spark: SparkSession, out: str) -> DataFrame:
    return ingest.clean_view(open_tables(spark, out)[0])


def store_daily_table(spark: SparkSession, out: str) -> DataFrame:
    return open_tables(spark, out)[1].read().select("store", "date", "sales_sum", "n_series")


def series_latest_table(spark: SparkSession, out: str) -> DataFrame:
    return series_latest(clean_table(spark, out))
