"""Cutting passages that stand in a corpus more than once, to the byte.

A passage is a string of ``LENGTH`` bytes. Passages are compared by 64-bit hashes, in steps; only
those that may still be repeated go on to the next one:

1. A passage's anchor is the ``ANCHOR`` bytes in it with the smallest hash. Equal passages have
   equal anchors, so a count of the anchors drops most of the corpus.
2. An anchor's surroundings are all that a passage with this anchor can reach to either side. Where
   they are equal too, every passage around the anchor is a repeated one.
3. What is left are the ends of repeated passages. Their surroundings are fetched, and the groups
   of equal passages are told by the hash of the whole ``LENGTH`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.config import keep_table
from tidecast.llm.key_filter import KeyFilter
from tidecast.llm.text import id_and_bytes, map_arrow, mixed

LENGTH = 200
ANCHOR = 50
REACH = LENGTH - ANCHOR
#: Long texts are hashed in parts of this many bytes.
PART = 1 << 20
#: An anchor with more different surroundings than this has them compared by a shuffle.
TASK_CONTEXTS = 20_000

_U = np.uint64
_PLACE_BITS = 21  # for positions in a part and its margins


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each byte value, and the powers of the rolling hash's base and of its inverse."""
    base = 0x9E3779B97F4A7C15
    numbers = np.random.default_rng(0).integers(0, 1 << 63, 256, _U) * _U(2) + _U(1)
    n = PART + 4 * LENGTH
    up, down = np.full(n, base, _U), np.full(n, pow(base, -1, 1 << 64), _U)
    up[0] = down[0] = 1
    return numbers, np.cumprod(up), np.cumprod(down)


def _sums(data: np.ndarray) -> np.ndarray:
    """Running sums along the last axis, from which ``_hash`` reads the hash of any range."""
    numbers, up, _ = _powers()
    out = np.zeros((*data.shape[:-1], data.shape[-1] + 1), _U)
    np.cumsum(numbers[data] * up[:data.shape[-1]], axis=-1, out=out[..., 1:])
    return out


def _hash(low: np.ndarray, high: np.ndarray, start: np.ndarray | slice) -> np.ndarray:
    return mixed((high - low) * _powers()[2][start])


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the anchors of all passages in ``text``, their hashes, and the hashes of the
    anchors' surroundings: up to ``REACH`` bytes on either side."""
    found = [], [], []
    for start in range(0, len(text) - LENGTH + 1, PART):
        first = max(0, start - REACH)
        data = np.frombuffer(text, np.uint8)[first:start + PART + LENGTH + REACH]
        sums = _sums(data)
        at = start - first
        hashes = _hash(sums[at:-ANCHOR], sums[at + ANCHOR:], slice(at, len(data) - ANCHOR + 1))
        hashes = hashes[:PART + REACH]
        # The least hash of each passage; of equal ones the first. Minima from both ends of blocks
        # of one passage's length give those of every range of that length.
        width = REACH + 1
        order = (hashes >> _U(_PLACE_BITS) << _U(_PLACE_BITS)) | np.arange(len(hashes), dtype=_U)
        blocks = np.full(-(-len(order) // width) * width, (1 << 64) - 1, _U)
        blocks[:len(order)] = order
        blocks = blocks.reshape(-1, width)
        left = np.minimum.accumulate(blocks, axis=1).ravel()
        right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(right[:len(order) - REACH], left[REACH:len(order)])
        places = least[np.r_[True, least[1:] != least[:-1]]] & _U((1 << _PLACE_BITS) - 1)
        places = np.unique(places).astype(np.int64)
        own = places + at
        low, high = np.maximum(own - REACH, 0), np.minimum(own + LENGTH, len(data))
        around = _hash(sums[low], sums[high], low) + (own - low).astype(_U)
        for part, x in zip(found, (places + start, hashes[places], mixed(around))):
            part.append(x)
    if not found[0]:
        return np.zeros(0, np.int64), np.zeros(0, _U), np.zeros(0, _U)
    at, which = np.unique(np.concatenate(found[0]), return_index=True)
    return at, np.concatenate(found[1])[which], np.concatenate(found[2])[which]


def _list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [anchors(t.as_py() or b"") for t in batch["text"]]
        row = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
        at, anchor, around = (np.concatenate([np.zeros(0, k), *(f[c] for f in found)]) for c, k in enumerate((np.int64, _U, _U)))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(row), batch["mark"].take(row), pa.array(at),
             pa.array(anchor.view(np.int64)), pa.array(around.view(np.int64))],
            ["doc_id", "mark", "at", "anchor", "around"],
        )


def _surroundings(texts: DataFrame, wanted: KeyFilter) -> DataFrame:
    """``anchor``, ``around``, ``before`` and ``bytes`` where (anchor, around) may be wanted."""
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text.as_py() or b""
                at, anchor, around = anchors(text)
                key = anchor ^ around
                for k in np.flatnonzero(shared.value.may_hold(key)).tolist():
                    if int(key[k]) not in sent:
                        if len(sent) > 1_000_000:
                            sent.clear()
                        sent.add(int(key[k]))
                        low = max(0, int(at[k]) - REACH)
                        rows.append((anchor[k].view(np.int64), around[k].view(np.int64), at[k] - low, text[low:at[k] + LENGTH]))
            if rows:
                a, b, c, d = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(c, pa.int32()), pa.array(d, pa.binary())],
                    ["anchor", "around", "before", "bytes"],
                )

    return map_arrow(texts, run, "anchor long, around long, before int, bytes binary")


def _passages(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each distance between a passage's start and its anchor: the rows that have such a
    passage, and its hash together with the anchor's and the distance, so that a passage which
    holds its anchor twice is not taken for two."""
    size = np.array([len(x.as_buffer()) for x in batch["bytes"]])
    data = np.zeros((len(size), LENGTH + REACH), np.uint8)
    data[np.arange(LENGTH + REACH) < size[:, None]] = np.frombuffer(b"".join(x.as_py() for x in batch["bytes"]), np.uint8)
    sums, before, anchor = _sums(data), batch["before"].to_numpy(), batch["anchor"].to_numpy().view(_U)
    for back in range(REACH + 1):
        start = before - back
        rows = np.flatnonzero((start >= 0) & (start + LENGTH <= size))
        start = start[rows]
        yield back, rows, mixed(_hash(sums[rows, start], sums[rows, start + LENGTH], start) + anchor[rows] + _U(back))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nearest and farthest start of a repeated passage before each anchor; rows come by anchor."""
    for batch in _whole_anchors(batches):
        near, far = np.full(batch.num_rows, REACH + 1), np.full(batch.num_rows, -1)
        for back, rows, passage in _passages(batch):
            order = np.argsort(passage)
            same = passage[order][1:] == passage[order][:-1]
            rows = rows[order[np.r_[False, same] | np.r_[same, False]]] if len(rows) else rows
            near[rows], far[rows] = np.minimum(near[rows], back), back
        found = np.flatnonzero(far >= 0)
        yield pa.RecordBatch.from_arrays(
            [batch["anchor"].take(pa.array(found)), batch["around"].take(pa.array(found)),
             pa.array(near[found].astype(np.int32)), pa.array(far[found].astype(np.int32))],
            ["anchor", "around", "near", "far"],
        )


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches that end where an anchor's rows end."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor = batch["anchor"].to_numpy()
        last = int(np.searchsorted(anchor, anchor[-1]))
        if kept and kept[-1]["anchor"][-1].as_py() != anchor[0]:
            yield pa.concat_batches(kept)
            kept = []
        if last:
            yield pa.concat_batches([*kept, batch.slice(0, last)])
            kept = []
        kept.append(batch.slice(last))
    if kept:
        yield pa.concat_batches(kept)


def _list_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            for back, rows, passage in _passages(part):
                yield pa.RecordBatch.from_arrays(
                    [part["anchor"].take(pa.array(rows)), part["around"].take(pa.array(rows)),
                     pa.array(np.full(len(rows), back, np.int32)), pa.array(passage.view(np.int64))],
                    ["anchor", "around", "back", "passage"],
                )


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``mark`` and ``ranges``: byte ranges covered by repeated passages, which may
    overlap. ``texts`` has ``doc_id``, ``text`` as bytes and ``mark``, a hash of the text."""
    all_anchors = map_arrow(texts, _list_anchors, "doc_id long, mark long, at long, anchor long, around long")
    listed = keep_table(all_anchors, "repeated_passages", "anchors")
    twice = KeyFilter(listed.groupBy("anchor").count().where("count > 1").select("anchor"))
    shared = texts.sparkSession.sparkContext.broadcast(twice)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.may_hold(batch["anchor"].to_numpy())))

    repeated = keep_table(map_arrow(listed, again, listed.schema), "repeated_passages", "repeated")
    kinds = repeated.groupBy("anchor", "around").agg(F.count("*").alias("n"))
    kinds = keep_table(kinds, "repeated_passages", "kinds")
    many = kinds.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")
    varied = keep_table(kinds.join(many, "anchor"), "repeated_passages", "varied")

    # What differs around an anchor is compared passage by passage; each kind is fetched once per task.
    contexts = _surroundings(texts, KeyFilter(varied.select(F.col("anchor").bitwiseXOR(F.col("around")))))
    spans = kinds.where("n > 1").select("anchor", "around", F.lit(0).alias("near"), F.lit(REACH).alias("far"))
    large = varied.where(F.col("variants") > TASK_CONTEXTS).select("anchor").distinct()
    if not large.isEmpty():
        contexts = keep_table(contexts, "repeated_passages", "contexts")
        rows = map_arrow(contexts.join(large, "anchor", "left_semi"), _list_passages,
                         "anchor long, around long, back int, passage long")
        rows = keep_table(rows, "repeated_passages", "passages")
        same = rows.groupBy("passage").count().where("count > 1")
        spans = spans.unionByName(
            rows.join(same, "passage").groupBy("anchor", "around").agg(F.min("back").alias("near"), F.max("back").alias("far"))
        )
        contexts = contexts.join(large, "anchor", "left_anti")
    contexts = contexts.repartition("anchor").sortWithinPartitions("anchor")
    spans = spans.unionByName(map_arrow(contexts, _compare, "anchor long, around long, near int, far int"))
    spans = spans.groupBy("anchor", "around").agg(F.min("near").alias("near"), F.max("far").alias("far"))
    ranges = repeated.join(spans, ["anchor", "around"]).select(
        "doc_id", "mark", F.struct((F.col("at") - F.col("far")).alias("start"), (F.col("at") - F.col("near") + LENGTH).alias("end")).alias("r")
    )
    return ranges.groupBy("doc_id", "mark").agg(F.collect_set("r").alias("ranges"))


def _cut(text: bytes, ranges: list[dict]) -> tuple[int, int, bytes]:
    """Removed bytes, removed runs and what is left of ``text``."""
    kept, done, runs = [], 0, 0
    for start, end in sorted((max(0, r["start"]), min(len(text), r["end"])) for r in ranges):
        if start > done or not runs:
            kept.append(text[done:start])
            runs += 1
        done = max(done, end)
    left = b"".join([*kept, text[done:]])
    return len(text) - len(left), runs, left


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` without the bytes that repeated passages cover: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the remaining bytes.

    All copies of a passage go, the first one too; passages may overlap, and may repeat within one
    text. Null texts are empty; texts under ``LENGTH`` bytes stay as they are. Rows that are equal
    in doc_id and text are copies of each other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = [_cut(t.as_py() or b"", r.as_py() or []) for t, r in zip(batch["text"], batch["ranges"])]
            removed, runs, kept = zip(*cut) if cut else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_removed", "n_spans", "kept"],
            )

    texts = id_and_bytes(docs).withColumn("mark", F.xxhash64("text"))
    ranges = repeated_ranges(texts).withColumnsRenamed({"doc_id": "cut_id", "mark": "cut_mark"}).hint("shuffle_hash")
    found = texts.join(ranges, F.col("doc_id").eqNullSafe(F.col("cut_id")) & (F.col("mark") == F.col("cut_mark")), "left")
    cut = map_arrow(found.select("doc_id", "text", "ranges"), run, "doc_id long, n_removed long, n_spans long, kept binary")
    return cut.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans", "kept")
