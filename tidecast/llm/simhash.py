"""Near-duplicate groups of documents by SimHash fingerprints and BK-trees.

A fingerprint is 64 bits long; two documents are linked when their fingerprints differ in at
most ``RADIUS`` bits. Fingerprints are cut into blocks: if at most three bits differ, all but
three blocks are equal, so each choice of equal blocks names a shard in which both meet. A
shard's distinct fingerprints form one BK-tree (a child hangs below its parent by the number of
bits in which they differ), and each fingerprint of the shard descends only the edges that can
still lead to one within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.config import keep_table
from tidecast.llm.components import connected_components
from tidecast.llm.text import id_and_bytes, map_arrow, text_hash, word_slices

SHINGLE = 3
RADIUS = 3
HASH_SEED = 42
#: Equal blocks per shard key, tried in turn: 25, 40 and 52 equal bits. The last leaves 12 free
#: bits, so its shards hold at most 4,096 fingerprints.
EQUAL_BLOCKS = (2, 5, 13)
#: A shard with more distinct fingerprints is cut again by the next longer key.
SHARD_LIMIT = 20_000


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """SimHash of the hashed word shingles: a bit is set when over half of the hashes have it.

    Texts with fewer words than a shingle count as one shingle; texts without words give 0.
    """
    ones, total, last = np.zeros(64, np.int64), 0, []
    for words in word_slices(text):
        words = last + words
        last = words[max(0, len(words) - shingle + 1):] if shingle > 1 else []
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        hashes = np.array([xxhash.xxh64_intdigest(g, HASH_SEED) for g in grams], "<u8")
        if len(hashes):
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += np.add.reduce(bits, axis=0, dtype=np.int32)
            total += len(hashes)
    if not total and last:
        return xxhash.xxh64_intdigest(b" ".join(last), HASH_SEED)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``text_hash`` and the fingerprint as a signed long, one row per row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(marks.view(np.int64))],
                ["doc_id", "text_hash", "fingerprint"],
            )

    texts = id_and_bytes(docs).withColumn("text_hash", text_hash())
    return map_arrow(texts, run, "doc_id long, text_hash long, fingerprint long")


def shard_keys(equal: int, radius: int = RADIUS) -> list[int]:
    """Masks of the bits that must be equal: each leaves out ``radius`` of ``equal + radius`` blocks."""
    cuts = np.linspace(0, 64, equal + radius + 1).round().astype(int)
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(blocks, equal)]


def _differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


class BKForest:
    """BK-trees of many shards side by side; ``shard`` is sorted, fingerprints are distinct in it."""

    def __init__(self, shard: np.ndarray, marks: np.ndarray):
        n = len(marks)
        self.marks = marks
        first = np.r_[True, shard[1:] != shard[:-1]]
        self.root = np.flatnonzero(first)[np.cumsum(first) - 1]
        edge = np.full(n, -1, np.int64)  # 65 * parent + distance to it
        waiting = np.flatnonzero(~first)
        at = self.root[waiting]
        while len(waiting):  # all that share parent and distance hang below the first of them
            key = at * 65 + _differing(marks[waiting], marks[at])
            keys, where, which = np.unique(key, return_index=True, return_inverse=True)
            child = waiting[where]
            edge[child] = keys
            rest = np.ones(len(waiting), bool)
            rest[where] = False
            waiting, at = waiting[rest], child[which][rest]
        self.children = np.argsort(edge, kind="stable")
        self.edges = edge[self.children]

    def within(self, asked: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions (asked, found) whose fingerprints differ in at most ``radius`` bits."""
        query, node = asked, self.root[asked]
        while len(query):
            away = _differing(self.marks[query], self.marks[node])
            near = (away <= radius) & (query != node)
            yield query[near], node[near]
            low = np.searchsorted(self.edges, node * 65 + np.maximum(away - radius, 0))
            high = np.searchsorted(self.edges, node * 65 + np.minimum(away + radius, 64), "right")
            many = high - low
            query = np.repeat(query, many)
            step = np.arange(len(query)) - np.repeat(np.cumsum(many) - many, many)
            node = self.children[np.repeat(low, many) + step]


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` (position of a smaller or equal member) after linking positions ``a`` and ``b``."""
    while True:
        x, y = label[a], label[b]
        if (x == y).all():
            return label
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def _shard_links(shard: np.ndarray, marks: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the position of the first one that it reaches inside its shard."""
    forest, label = BKForest(shard, marks), np.arange(len(marks))
    for start in range(0, len(marks), 4096):
        for a, b in forest.within(np.arange(start, min(start + 4096, len(marks))), radius):
            label = join_labels(label, a, b)
    return label


def _whole_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Rows sorted by shard in runs that end where a shard ends."""
    kept: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        part = tuple(batch[c].to_numpy() for c in ("table", "shard", "fingerprint"))
        new = np.flatnonzero((part[0][1:] != part[0][:-1]) | (part[1][1:] != part[1][:-1]))
        if len(new):
            cut = new[-1] + 1
            kept.append(tuple(c[:cut] for c in part))
            yield tuple(map(np.concatenate, zip(*kept)))
            kept, part = [], tuple(c[cut:] for c in part)
        kept.append(part)
        if len(kept) > 1 and (kept[0][0][-1], kept[0][1][-1]) != (part[0][0], part[1][0]):
            yield tuple(map(np.concatenate, zip(*kept[:-1])))
            kept = [part]
    if kept:
        yield tuple(map(np.concatenate, zip(*kept)))


def near_links(marks: DataFrame, radius: int = RADIUS, limit: int = SHARD_LIMIT) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints within ``radius`` bits of each other.

    ``marks`` has the distinct longs ``fingerprint``. A shard gives at most one edge for each of
    its fingerprints. Shards over ``limit`` are cut by a longer key, so that none grows with the
    corpus; no pair is lost, because both of its fingerprints go on to the longer keys.
    """
    found = None
    for level, equal in enumerate(EQUAL_BLOCKS):
        masks = [m - (1 << 64) if m >> 63 else m for m in shard_keys(equal, radius)]
        most = limit if level + 1 < len(EQUAL_BLOCKS) else None

        def run(batches: Iterator[pa.RecordBatch], most: int | None = most) -> Iterator[pa.RecordBatch]:
            for table, key, raw in _whole_shards(b for b in batches if b.num_rows):
                change = np.r_[True, (table[1:] != table[:-1]) | (key[1:] != key[:-1])]
                shard = np.cumsum(change) - 1
                size = np.bincount(shard)[shard]
                large = size > most if most else np.zeros(len(raw), bool)
                a, b = [raw[large]], [np.zeros(large.sum(), np.int64)]
                small = (size > 1) & ~large
                if small.any():
                    own = raw[small]
                    label = _shard_links(shard[small], own.view(np.uint64), radius)
                    linked = label != np.arange(len(own))
                    a.append(own[linked])
                    b.append(own[label[linked]])
                late = np.repeat([True, False], [len(a[0]), sum(map(len, a[1:]))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(a)), pa.array(np.concatenate(b)), pa.array(late)], ["a", "b", "late"]
                )

        keyed = marks.select(
            F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("table", "shard"),
            "fingerprint",
        )
        keyed = keyed.repartition("table", "shard").sortWithinPartitions("table", "shard")
        out = keep_table(map_arrow(keyed, run, "a long, b long, late boolean"), "simhash", "links")
        links = out.where("not late").select("a", "b")
        found = links if found is None else found.unionByName(links)
        late = out.where("late")
        if late.isEmpty():
            break
        marks = late.select(F.col("a").alias("fingerprint")).distinct()
    return found


def groups(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_hash``, ``fingerprint`` and ``component``, the
    smallest fingerprint that it reaches over links of ``radius`` bits.

    Null and blank texts have fingerprint 0 and are linked like any other.
    """
    marks = keep_table(fingerprints(docs, shingle), "simhash", "fingerprints")
    links = near_links(marks.select("fingerprint").distinct(), radius)
    linked = connected_components(links).select(F.col("node").alias("fingerprint"), "component")
    return marks.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id of its group.

    Rows with a null doc_id are linked too; a group of such rows only has a null component_id.
    """
    marks = groups(docs, shingle, radius)
    first = marks.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return marks.join(first, "component").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, with all columns of ``docs``: the one with the
    smallest doc_id, and of several texts under that doc_id the one with the smallest hash.

    Rows are told apart by doc_id and text, so groups whose rows have no doc_id, or share one, keep
    a row each.
    """
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    first = groups(docs).groupBy("component").agg(F.min(rank).alias("first"))
    first = first.select(F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash"))
    packed = docs.select(F.struct("*").alias("document"), "doc_id", text_hash().alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_hash") == F.col("first_hash"))
    return packed.join(first, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("document.*")
