"""Declared schemas of the forecasting inputs and a reader that enforces them.

Reading with a declared schema (never inference) keeps types stable across
deliveries and lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


SCHEMAS: dict[str, StructType] = {
    # daily unit sales per store and item, one row per delivery
    "demand_history": _schema(
        ("date", DateType()),
        ("store", LongType()),
        ("item", LongType()),
        ("sales", LongType()),
        ("recorded_at", TimestampType()),
    ),
    # store-item days to forecast
    "demand_future": _schema(
        ("id", LongType()),
        ("date", DateType()),
        ("store", LongType()),
        ("item", LongType()),
    ),
    # raw daily merchant export; the first column is an unnamed row index
    "merchant_payments": _schema(
        ("_c0", LongType()),
        ("transaction_date", StringType()),
        ("merchant_id", LongType()),
        ("Total_Transaction", LongType()),
        ("Total_Paid", DoubleType()),
    ),
    # monthly passengers per route
    "passenger_months": _schema(
        ("series_id", StringType()),
        ("month", DateType()),
        ("total_passengers", LongType()),
    ),
    # weekly CO2 readings per station
    "co2_readings": _schema(
        ("station", StringType()),
        ("ts", TimestampType()),
        ("co2", DoubleType()),
    ),
    # named event days
    "calendar_events": _schema(
        ("event", StringType()),
        ("date", DateType()),
    ),
}

# The tables the profiling jobs describe, in report order.
PROFILED_TABLES = (
    "demand_history",
    "demand_future",
    "merchant_payments",
    "passenger_months",
    "co2_readings",
    "calendar_events",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def files_mark(spark: SparkSession, data_dir: str, name: str) -> str:
    """A text that changes with the files of a table: their paths, sizes and times of change."""
    file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = read_table(spark, data_dir, name).select(F.xxhash64(file).cast("decimal(38,0)").alias("h")).distinct()
    total, count = files.agg(F.sum("h"), F.count("h")).first()
    return f"{name}:{count}:{total}"
