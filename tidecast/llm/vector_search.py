"""Exact top-k search by inner product with a pivot table.

Every vector's distances to a set of pivots are known. By the triangle inequality the largest
difference between a query's and a candidate's distances to the same pivot is a lower bound of
the distance between the two, and so gives an upper bound of their inner product. Candidates are
evaluated in the order of these bounds until the next bound lies below the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.config import fit_partitions, keep_table
from tidecast.llm.text import map_arrow

PIVOTS = 32
#: Queries that are broadcast at once; more take further passes over the candidates.
PASS_QUERIES = 20_000
#: Candidates that are bounded together, and first evaluated together.
BLOCK, FIRST = 8192, 64


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and the vector with components floor(scale * x) as doubles.

    Null ids and vectors, and vectors with a null, infinite or undefined component take no part.
    A vec_id stands for one vector: of repeated rows the smallest vector counts.
    """
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    v = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where("vec_id is not null and v is not null")
    v = v.where(finite).groupBy("vec_id").agg(F.min("v").alias("v"))
    return v.withColumn("v", F.transform("v", lambda x: F.floor(x * scale).cast("double")))


def _matrix(rows: list[np.ndarray], width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    if rows and all(len(r) == width for r in rows):
        return np.array(rows, float).reshape(len(rows), width)
    out = np.zeros((len(rows), width))
    for k, r in enumerate(rows):
        out[k, :len(r)] = r
    return out


def _distances(a: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * a @ pivots.T, 0))


def _products(block: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact integer inner products."""
    if np.abs(block).max(initial=0) * np.abs(query).sum() < 2**53:  # doubles hold every partial sum
        return (block @ query).astype(np.int64)
    return block.astype(np.int64) @ query.astype(np.int64)


def _nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
             pivots: np.ndarray, best: list[tuple[np.ndarray, np.ndarray]], k: int) -> None:
    """Update each query's best (scores, ids) with the candidates of one block."""
    table, asked = _distances(vectors, pivots).T.copy(), _distances(queries, pivots)
    squares = (vectors * vectors).sum(1)
    slack = 1 + 1e-6 * (squares.max(initial=0) + (queries * queries).sum(1).max(initial=0))  # rounding of distances
    for q, query in enumerate(queries):
        apart = np.abs(table - asked[q][:, None]).max(axis=0)
        bound = (squares + query @ query - apart * apart) / 2 + slack
        scores, found = best[q]
        live = np.flatnonzero((bound >= scores[k - 1]) if len(scores) >= k else np.ones(len(ids), bool))
        live = live[np.argsort(-bound[live])]
        start, size = 0, FIRST
        while start < len(live) and (len(scores) < k or bound[live[start]] >= scores[k - 1]):
            part = live[start:start + size]
            part = part[ids[part] != query_ids[q]]
            scores = np.r_[scores, _products(vectors[part], query)]
            found = np.r_[found, ids[part]]
            top = np.lexsort((found, -scores))[:k]
            scores, found = scores[top], found[top]
            start, size = start + size, 2 * size
        best[q] = scores, found


def top_products(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the highest integer inner product for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; the SQL condition ``is_query`` on vec_id picks
    the queries, all other ids are candidates for them. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller vec_id. Vectors of unequal length are
    compared as if the shorter one ended in zeros. A query without candidates has no rows.
    """
    spark = vectors.sparkSession
    whole = keep_table(whole_vectors(vectors), "vector_search", "vectors")
    sample = whole.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).collect()
    queries = whole.where(is_query)
    passes = max(1, -(-queries.count() // PASS_QUERIES))
    width = whole.agg(F.max(F.size("v"))).first()[0] or 0
    pivots = _matrix([np.array(r["v"]) for r in sample], width)
    spread = whole.repartition(fit_partitions(spark), "vec_id")
    found = None
    for n in range(passes):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == n).collect()
        shared = spark.sparkContext.broadcast(
            (np.array([r["vec_id"] for r in rows], np.int64), _matrix([np.array(r["v"]) for r in rows], width), pivots)
        )

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            query_ids, queries, pivots = shared.value
            best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in query_ids]
            for batch in batches:
                for start in range(0, batch.num_rows, BLOCK):
                    part = batch.slice(start, BLOCK)
                    block = _matrix([v.values.to_numpy() for v in part["v"]], queries.shape[1])
                    _nearest(part["vec_id"].to_numpy(), block, query_ids, queries, pivots, best, k)
            many = [len(s) for s, _ in best]
            if sum(many):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, many)), pa.array(np.concatenate([f for _, f in best])),
                     pa.array(np.concatenate([s for s, _ in best]))],
                    ["query_id", "vec_id", "score"],
                )

        part = map_arrow(spread, run, "query_id long, vec_id long, score long")
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
