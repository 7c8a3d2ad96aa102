"""Profiles of the input tables: shape, types, nulls, distinct values, quantiles.

Null counts come from one wide aggregate a table (one scan) whose single result
row is then unpivoted to one row per column. Distinct values are counted column by column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, NumericType

from tidecast.operators.quantiles import exact_quantiles
from tidecast.sources.tables import PROFILED_TABLES, read_table

QUANTILES = (0.0, 0.05, 0.5, 0.95, 0.99, 1.0)
QUANTILE_NAMES = ("q000", "q005", "q050", "q095", "q099", "q100")
# Tables whose numeric columns get quantiles (the event calendar has none).
QUANTILE_TABLES = tuple(t for t in PROFILED_TABLES if t != "calendar_events")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _is_null(df: DataFrame, c: str, nan_is_null: bool) -> Column:
    col = F.col(f"`{c}`")
    if nan_is_null and isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def null_counts(df: DataFrame, table: str, nan_is_null: bool = True) -> DataFrame:
    """``table_name, column_name, n_rows, n_null`` for every column of ``df``."""
    wide = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(_is_null(df, c, nan_is_null)).alias(f"_null_{i}") for i, c in enumerate(df.columns)],
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("n_null"))
                for i, c in enumerate(df.columns)
            ]
        )
    ).alias("r")
    return wide.select(F.lit(table).alias("table_name"), F.col("_n").alias("n_rows"), rows).select(
        "table_name", "r.column_name", "n_rows", "r.n_null"
    )


def column_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of every input table; NaN counts as missing."""
    return _union([null_counts(read_table(spark, data_dir, t), t) for t in PROFILED_TABLES])


def column_profile(df: DataFrame, table: str, ordinal: int) -> DataFrame:
    """Type, rows, nulls and distinct values of the column at the 1-based position ``ordinal``, as one row.

    Counting the rows of each value gives all three numbers, from this column's data alone.
    """
    name, data_type = df.dtypes[ordinal - 1]
    values = df.select(F.col(f"`{name}`").alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    counts = values.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        F.count("v").alias("n_distinct"),
    )
    return counts.select(
        F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), F.lit(ordinal).alias("ordinal"),
        F.lit(data_type).alias("data_type"), "n_rows", F.lit(len(df.columns)).alias("n_columns"), "n_null", "n_distinct",
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and column: position, type, rows, columns, nulls and distinct values.

    Each column is counted on its own, so that no task holds the distinct values of several columns.
    """
    tables = [(t, read_table(spark, data_dir, t)) for t in PROFILED_TABLES]
    return _union([column_profile(df, t, i) for t, df in tables for i in range(1, len(df.columns) + 1)])


def numeric_long(df: DataFrame, table: str) -> DataFrame:
    """``table_name, column_name, v`` with one row per numeric cell, as double."""
    numeric = [
        c for c in df.columns
        if isinstance(df.schema[c].dataType, (IntegralType, DoubleType, FloatType))
        and isinstance(df.schema[c].dataType, NumericType)
    ]
    cells = F.explode(
        F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("v")) for c in numeric]
        )
    ).alias("cell")
    return df.select(F.lit(table).alias("table_name"), cells).select("table_name", "cell.column_name", "cell.v")


def _numeric_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([numeric_long(read_table(spark, data_dir, t), t) for t in QUANTILE_TABLES])


def column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quantiles (linear interpolation) of every numeric input column.

    ``approx_column_quantiles`` needs a single pass.
    """
    out = exact_quantiles(_numeric_cells(spark, data_dir), ("table_name", "column_name"), "v", QUANTILES)
    return out.select(
        "table_name", "column_name", "n", *[F.col("q")[i].alias(nm) for i, nm in enumerate(QUANTILE_NAMES)]
    )


def approx_column_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Quantiles of every numeric column from a mergeable sketch, in one pass.

    Rank error is at most ``1/accuracy`` of the count; the extremes are exact.
    """
    cells = _numeric_cells(spark, data_dir)
    inner = list(QUANTILES[1:-1])
    out = cells.groupBy("table_name", "column_name").agg(
        F.count("v").alias("n"),
        F.min("v").alias("q000"),
        F.percentile_approx("v", inner, accuracy).alias("q"),
        F.max("v").alias("q100"),
    )
    return out.select(
        "table_name",
        "column_name",
        "n",
        "q000",
        *[F.col("q")[i].alias(nm) for i, nm in enumerate(QUANTILE_NAMES[1:-1])],
        "q100",
    )
