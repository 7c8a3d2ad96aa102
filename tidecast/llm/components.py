"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.config import keep_table


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node it reaches) of every node that has an edge
    to another one; ``edges`` has the long columns ``a`` and ``b``.

    Alternates two steps until nothing changes: link every larger neighbour of a node to the
    smallest one ("large star"), then every smaller neighbour ("small star"). The number of
    edges never grows, only minima are aggregated, and each round is written to the shared
    folder, so that no node's neighbours meet in one task and no long lineage builds up.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    edges = keep_table(edges.distinct(), "components", "edges")
    before = _state(edges)
    while before[0]:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
        )
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        large = large.distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        small = small.unionByName(least.select("hi", F.col("m").alias("lo"))).distinct()
        edges = keep_table(small, "components", "edges")
        after = _state(edges)
        if after == before:
            break
        before = after
    nodes = edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return nodes.unionByName(edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
