"""Exact quantiles of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.config import keep_table


def exact_quantiles(rows: DataFrame, keys: Sequence[str], value: str, points: Sequence[float]) -> DataFrame:
    """Per group its number of non-null values ``n`` and the array ``q`` of interpolated quantiles.

    Equal values are counted first. The counts are sorted into ranges, and a running count tells
    which values stand at the wanted ranks, so that no task holds a whole group. Null keys are a
    group; a group without values has null quantiles.
    """
    keys = list(keys)
    counts = rows.groupBy(*keys, F.col(value).alias("_v")).agg(F.count(value).alias("_n"))
    counts = keep_table(
        counts.repartitionByRange(*keys, "_v").withColumn("_range", F.spark_partition_id()), "quantiles", "counts"
    )
    # one row per group and range: few, whatever the number of values
    totals = counts.groupBy(*keys, "_range").agg(F.sum("_n").alias("_size"))
    group = Window.partitionBy(*keys)
    totals = totals.select(
        *[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_range").alias("_key_range"),
        (F.sum("_size").over(group.orderBy("_range")) - F.col("_size")).alias("_before"),
        F.sum("_size").over(group).alias("_total"),
    )
    same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys] + [F.col("_range") == F.col("_key_range")]
    ends = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_range").orderBy("_v"))
    ranked = counts.join(totals, same).withColumn("_end", ends)

    def at(rank):
        return F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_n")), F.col("_v")))

    def place(p):
        return F.lit(float(p)) * (F.col("_total") - 1)

    picks = []
    for i, p in enumerate(points):
        picks += [at(F.floor(place(p))).alias(f"_low_{i}"), at(F.ceil(place(p))).alias(f"_high_{i}")]
    found = ranked.groupBy(*keys).agg(F.max("_total").alias("_total"), *picks)
    between = [
        F.col(f"_low_{i}") + (place(p) - F.floor(place(p))) * (F.col(f"_high_{i}") - F.col(f"_low_{i}"))
        for i, p in enumerate(points)
    ]
    return found.select(*keys, F.col("_total").alias("n"), F.array(*between).alias("q"))
