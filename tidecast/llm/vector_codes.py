"""Short codes for vectors: product quantisation trained by ball k-means.

A vector is cut into equal parts, and each part is replaced by the nearest entry of the codebook of
its position. An entry and the parts assigned to it form a ball. A part can only move to an entry
that lies within twice the part's distance to its own entry, so three things save work:

* only entries within twice a ball's radius are neighbours of its entry;
* parts in the core of a ball, nearer than half way to the next entry, stay without any comparison;
* around the core, the neighbours' half distances form rings, and a part in one of them is compared
  with the neighbours up to that ring only.

All distances are squared and whole numbers, so that skipped comparisons never change the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.config import keep_table
from tidecast.llm.text import map_arrow

SCALE = 256
#: Scaled components beyond this size count as this size, so that squared distances fit in 64 bits.
LARGEST = 1 << 26
#: Vectors that are compared at once.
BLOCK = 4096
FAR = np.iinfo(np.int64).max


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the vector ``v`` with components floor(SCALE * x).

    Null vectors and those with a null, infinite or undefined component are left out.
    """
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v")).where("v is not null")
    scaled = F.transform("v", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x * SCALE))).cast("int"))
    return rows.where(finite).withColumn("v", scaled)


def _parts(column: pa.Array, parts: int, width: int) -> np.ndarray:
    """Vectors as (row, part, component); those that are too short end in zeros."""
    sizes, flat = column.value_lengths().to_numpy(), column.flatten().to_numpy()
    out = np.zeros((len(sizes), parts * width), np.int64)
    if len(flat) == out.size:
        out = flat.astype(np.int64)
    else:
        out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return out.reshape(len(sizes), parts, width)


def neighbours(books: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every entry the other entries of its codebook by distance, and these squared distances.

    ``radii`` (by part and entry) are upper bounds of the balls' radii. Entries beyond twice the
    radius are no neighbours; their distance is FAR.
    """
    entries = books.shape[1]
    apart = ((books[:, :, None] - books[:, None]) ** 2).sum(axis=3)
    near = apart <= 4 * (radii[:, :, None] * (1 + 1e-9) + 1) ** 2
    apart = np.where(near & ~np.eye(entries, dtype=bool), apart, FAR)
    order = np.argsort(apart, axis=2, kind="stable")
    return order, np.take_along_axis(apart, order, axis=2)


def distances(x: np.ndarray, codes: np.ndarray, books: np.ndarray) -> np.ndarray:
    """Squared distance of every part to the entry that its code names."""
    return ((x - books[np.arange(len(books)), codes]) ** 2).sum(axis=2)


def reassigned(x: np.ndarray, codes: np.ndarray, books: np.ndarray, order: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """Codes of the nearest entries (ties to the lower index), given any earlier ``codes``."""
    own = distances(x, codes, books).ravel()
    part = np.tile(np.arange(len(books)), len(x))
    start, flat = codes.ravel(), x.reshape(-1, x.shape[2])
    best, nearest = own.copy(), start.copy()
    live = np.arange(len(own))
    for ring in range(books.shape[1] - 1):
        live = live[apart[part[live], start[live], ring] <= 4 * own[live]]
        if not len(live):
            break
        entry = order[part[live], start[live], ring]
        d = ((flat[live] - books[part[live], entry]) ** 2).sum(axis=1)
        better = (d < best[live]) | ((d == best[live]) & (entry < nearest[live]))
        best[live[better]], nearest[live[better]] = d[better], entry[better]
    return nearest.reshape(codes.shape)


def _assign(rows: DataFrame, books: np.ndarray, radii: np.ndarray) -> DataFrame:
    """``rows`` with the codes and the ``error`` (squared distances summed over parts) under ``books``."""
    parts, _, width = books.shape
    order, apart = neighbours(books, radii)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                some = batch.slice(at, BLOCK)
                x = _parts(some["v"], parts, width)
                codes = np.frombuffer(b"".join(some["codes"].to_pylist()), np.uint8).reshape(-1, parts).astype(np.int64)
                codes = reassigned(x, codes, books, order, apart)
                error = distances(x, codes, books).sum(axis=1)
                binary = pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [some["vec_id"], some["label"], some["v"], binary, pa.array(error)],
                    ["vec_id", "label", "v", "codes", "error"],
                )

    schema = f"vec_id long, label {rows.schema['label'].dataType.simpleString()}, v array<int>, codes binary, error long"
    return keep_table(map_arrow(rows, run, schema), "vector_codes", "rows")


def _balls(rows: DataFrame, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of parts, sum of the parts and largest distance to the entry, by part and entry."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(parts * entries, np.int64)
        total, reach = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                some = batch.slice(at, BLOCK)
                x = _parts(some["v"], parts, width)
                codes = np.frombuffer(b"".join(some["codes"].to_pylist()), np.uint8).reshape(-1, parts).astype(np.int64)
                ball = (codes + entries * np.arange(parts)).ravel()
                count += np.bincount(ball, minlength=len(count))
                np.add.at(total, ball, x.reshape(-1, width))
                np.maximum.at(reach, ball, distances(x, codes, books).ravel())
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a) for a in (used, count[used], reach[used], *total[used].T)],
            ["ball", "n", "reach", *(f"s{k}" for k in range(width))],
        )

    sums = [f"s{k}" for k in range(width)]
    found = map_arrow(rows.select("v", "codes"), run, "ball long, n long, reach long, " + ", ".join(f"{s} long" for s in sums))
    # one row per entry of the codebooks
    found = found.groupBy("ball").agg(F.sum("n").alias("n"), F.max("reach").alias("reach"), *[F.sum(s).alias(s) for s in sums])
    count, reach, total = np.zeros(parts * entries, np.int64), np.zeros(parts * entries), np.zeros((parts * entries, width), np.int64)
    for ball, n, far, *s in found.collect():
        count[ball], reach[ball], total[ball] = n, np.sqrt(far), s
    return count.reshape(parts, entries), total.reshape(parts, entries, width), reach.reshape(parts, entries)


def first_books(rows: DataFrame, parts: int, entries: int, width: int) -> np.ndarray:
    """Codebooks of the parts of the vectors with the smallest ids."""
    # as many ids and vectors as a codebook has entries
    ids = [r[0] for r in rows.where("vec_id is not null").select("vec_id").distinct().orderBy("vec_id").limit(entries).collect()]
    found = rows.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("v").alias("v")).orderBy("vec_id").collect()
    vectors = pa.array([r["v"] for r in found], pa.list_(pa.int32()))
    return _parts(vectors, parts, width).transpose(1, 0, 2).copy()


def encode(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks by part, entry and component.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns vec_id, label, ``codes`` (one byte
    a part, so at most 256 entries) and ``error`` (squared distances to the entries, summed over parts).
    Codebooks start from the vectors with the smallest ids. Each round assigns all parts and moves
    every entry to the mean of its parts, rounded down; unused entries stay. Repeated rows are all coded
    and counted, but give one entry. Vectors of unequal length are taken as if they ended in zeros. A
    table without usable vectors gives no codes and empty codebooks.
    """
    if not 0 < entries <= 256:
        raise ValueError(f"a code of one byte names 1 to 256 entries, not {entries}")
    rows = keep_table(whole_vectors(vectors), "vector_codes", "vectors")
    longest = rows.where("vec_id is not null").agg(F.max(F.size("v"))).first()[0]
    if longest is None:
        return rows.select("vec_id", "label", F.lit(b"").alias("codes"), F.lit(0).cast("long").alias("error")).limit(0), np.zeros((parts, 0, 0), np.int64)
    longest = rows.agg(F.max(F.size("v"))).first()[0]
    books = first_books(rows, parts, entries, max(1, -(-longest // parts)))
    radii = np.full(books.shape[:2], float(LARGEST) * books.shape[2])
    rows = rows.withColumn("codes", F.lit(bytes(parts)))
    for _ in range(rounds):
        rows = _assign(rows, books, radii)
        count, total, radii = _balls(rows, books)
        moved = np.where(count[:, :, None] > 0, total // np.maximum(count, 1)[:, :, None], books)
        radii = radii + np.sqrt(((moved - books) ** 2).sum(axis=2))
        books = moved
    return _assign(rows, books, radii).select("vec_id", "label", "codes", "error"), books
