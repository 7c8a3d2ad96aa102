"""A word-pair language model in a Bloom filter of logarithmic counts.

Every word pair of the training texts is stored in a Bloom filter together with the levels
1, 2, ... up to the logarithm of its count. To read a count, a worker asks for level after level
until one is missing. The pair estimate is smoothed with the exact word counts:

    P(word | before) = (pair + MU * P(word)) / (count(before) + MU + false hits)

The filter and the word counts are cut into blocks by the word's hash. Blocks are merged in
parallel, and are broadcast in sets of bounded size; each set takes one pass over the texts and
adds the terms of its own words, so that a corpus of any size can be scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.config import keep_table
from tidecast.llm.text import byte_slices, id_and_bytes, map_arrow, mixed, word_slices

BLOCK_BITS = 12
FILTER_BITS = 12  # for each stored level
PROBES = 5
MU = 50_000.0
#: Bytes of blocks that are broadcast at once.
BROADCAST_BYTES = 192 << 20
#: Distinct pairs that a task holds before it hands them on.
HELD_PAIRS = 3_000_000
MOST_WORDS = 300_000

_U = np.uint64
END = xxhash.xxh64_intdigest(b"")


class WordHashes(dict):
    """64-bit hashes of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MOST_WORDS:
            self.clear()
        self[word] = h = xxhash.xxh64_intdigest(word)
        return h

    def of(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all tokens, an end token after each text, and where each text's tokens end."""
        parts, ends, n = [], [], 0
        for text in texts:
            for words in word_slices(text):
                parts.append(np.fromiter(map(self.__getitem__, words), _U, len(words)))
                n += len(words)
            parts.append(np.array([END], _U))
            n += 1
            ends.append(n)
        return np.concatenate(parts), np.array(ends)


def _pairs(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A hash of each word pair that starts with the block bits of the word."""
    block = words >> _U(64 - BLOCK_BITS) << _U(64 - BLOCK_BITS)
    return block | (mixed(before * _U(0x9E3779B97F4A7C15) + words) >> _U(BLOCK_BITS))


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key, kind="stable")
    key, count = key[order], count[order]
    new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
    return key[new], np.add.reduceat(count, new, dtype=count.dtype) if len(new) else count


def _by_block(keys: np.ndarray) -> np.ndarray:
    """Where each block's keys start, and the end."""
    edges = np.arange(1 << BLOCK_BITS, dtype=_U) << _U(64 - BLOCK_BITS)
    return np.r_[np.searchsorted(keys, edges), len(keys)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and word pairs in a task's texts, as packed arrays for each block."""
    hashes, held = WordHashes(), ([], [], [], [])

    def rows() -> pa.RecordBatch:
        (w, n), (p, m) = _merged(*held[:2]), _merged(*held[2:])
        at, to = _by_block(w), _by_block(p)
        full = np.flatnonzero((np.diff(at) > 0) | (np.diff(to) > 0))
        packed = [[a[s[k]:s[k + 1]].tobytes() for k in full] for a, s in ((w, at), (n, at), (p, to), (m, to))]
        for part in held:
            part.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(full.astype(np.int32)), *(pa.array(x, pa.binary()) for x in packed)],
            ["block", "words", "counts", "pairs", "pair_counts"],
        )

    for batch in batches:
        for texts in byte_slices(batch["text"]):
            words, _ = hashes.of(texts)
            for k, keys in ((0, words), (2, _pairs(np.r_[_U(END), words[:-1]], words))):
                key, n = np.unique(keys, return_counts=True)
                held[k].append(key)
                held[k + 1].append(n.astype(np.uint32))
            if sum(map(len, held[2])) > HELD_PAIRS:
                for k in (0, 2):
                    key, n = _merged(held[k], held[k + 1])
                    held[k][:], held[k + 1][:] = [key], [n]
                if len(held[2][0]) > HELD_PAIRS // 2:
                    yield rows()
    if held[0]:
        yield rows()


def _positions(pairs: np.ndarray, level: int, probe: int, bits: np.ndarray | int) -> np.ndarray:
    return mixed(pairs + _U((level * PROBES + probe) * 0x632BE59BD9B4E019 % (1 << 64))) % np.asarray(bits, _U)


def _levels(counts: np.ndarray) -> np.ndarray:
    """1 for a count of one, 2 from two, 3 from four, 4 from eight on, and so forth."""
    return np.frexp(counts.astype(float))[1]


def _build(table: pa.Table) -> pa.Table:
    """A block's merged word counts and its filter."""
    part = {
        name: [np.frombuffer(x.as_py(), kind) for x in table[name]]
        for name, kind in (("words", _U), ("counts", np.uint32), ("pairs", _U), ("pair_counts", np.uint32))
    }
    words, counts = _merged(part["words"], [c.astype(np.int64) for c in part["counts"]])
    pairs, seen = _merged(part["pairs"], [c.astype(np.int64) for c in part["pair_counts"]])
    levels = _levels(seen)
    size = -(-int(levels.sum()) * FILTER_BITS // 8) * 8
    bits = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        stored = pairs[levels >= level]
        for probe in range(PROBES):
            bits[_positions(stored, level, probe, size)] = True
    row = [table["block"][0].as_py(), words.tobytes(), counts.tobytes(), np.packbits(bits, bitorder="little").tobytes()]
    return pa.table(
        {"block": pa.array([row[0]], pa.int32()), "words": [row[1]], "counts": [row[2]], "bits": [row[3]],
         "tokens": [int(counts.sum())], "distinct": [len(words)]}
    )


def count_pairs(docs: DataFrame) -> DataFrame:
    """The model's blocks, learnt from all texts of ``docs`` and written to the shared folder."""
    counted = map_arrow(
        id_and_bytes(docs).select("text"), _count, "block int, words binary, counts binary, pairs binary, pair_counts binary"
    )
    blocks = counted.groupBy("block").applyInArrow(
        _build, "block int, words binary, counts binary, bits binary, tokens long, distinct long"
    )
    return keep_table(blocks, "language_model", "blocks")


class Blocks:
    """Word counts and filters of some blocks, as workers read them."""

    def __init__(self, blocks: DataFrame, sizes: list[tuple[int, int, int]], tokens: int, distinct: int):
        """``sizes``: number, words and filter bytes of each block to load, in order."""
        self.tokens, self.distinct = tokens, distinct
        words, held = (np.r_[0, np.cumsum([s[k] for s in sizes])].astype(np.int64) for k in (1, 2))
        self.words, self.counts = np.zeros(words[-1], _U), np.zeros(words[-1], np.int64)
        self.bits = np.zeros(held[-1], np.uint8)
        self.here = np.zeros(1 << BLOCK_BITS, bool)
        self.size, self.first = np.zeros((2, 1 << BLOCK_BITS), np.int64)
        place = {s[0]: k for k, s in enumerate(sizes)}
        chosen = blocks.where(F.col("block").isin(list(place))).select("block", "words", "counts", "bits")
        for block, *parts in chosen.toLocalIterator():  # one partition at a time
            k = place[block]
            self.words[words[k]:words[k + 1]] = np.frombuffer(parts[0], _U)
            self.counts[words[k]:words[k + 1]] = np.frombuffer(parts[1], np.int64)
            self.bits[held[k]:held[k + 1]] = np.frombuffer(parts[2], np.uint8)
            self.here[block], self.size[block], self.first[block] = True, 8 * sizes[k][2], 8 * held[k]
        filled = np.bitwise_count(self.bits).sum(dtype=np.int64) / max(1, 8 * len(self.bits))
        self.false_hits = float(filled) ** PROBES

    def count(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.counts[at], 0)

    def pair_counts(self, pairs: np.ndarray) -> np.ndarray:
        """Lower ends of the counts' levels, by probing level after level until one is missing."""
        found = np.zeros(len(pairs))
        block = (pairs >> _U(64 - BLOCK_BITS)).astype(np.int64)
        live = np.flatnonzero(self.size[block])
        level = 1
        while len(live):
            for probe in range(PROBES):
                at = block[live]
                bit = _positions(pairs[live], level, probe, self.size[at]).astype(np.int64) + self.first[at]
                live = live[(self.bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1]
            found[live] = 2.0 ** (level - 1)
            level += 1
        return found


def _score(shared, batches: Iterator[pa.RecordBatch], mu: float) -> Iterator[pa.RecordBatch]:
    model, hashes = shared.value, WordHashes()
    smallest = 0.1 / (model.tokens + 0.1 * (model.distinct + 1))
    for batch in batches:
        start = 0
        for texts in byte_slices(batch["text"]):
            words, ends = hashes.of(texts)
            distinct, which = np.unique(words, return_inverse=True)
            here = model.here[(distinct >> _U(64 - BLOCK_BITS)).astype(np.int64)]
            count = model.count(distinct)
            single = (count + 0.1) * 10 * smallest
            before = np.r_[0, which[:-1]]
            before[np.r_[0, ends[:-1]]] = np.searchsorted(distinct, _U(END))
            pair = model.pair_counts(_pairs(distinct[before], words))
            # The terms of a word and of the word before it may belong to different sets of blocks.
            term = np.where(here[which], np.log10(np.minimum(pair, count[which]) + mu * single[which]), 0.0)
            weight = np.log10(count + mu + model.false_hits * model.distinct) * here
            sums = [
                np.add.reduceat(x, np.r_[0, ends[:-1]])
                for x in ((count > 0)[which].astype(np.int64), (np.log10(single) * here)[which], term - weight[before])
            ]
            n = len(texts)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][start:start + n], batch["mark"][start:start + n],
                 pa.array(np.diff(ends, prepend=0).astype(np.int64)), *map(pa.array, sums)],
                ["doc_id", "mark", "n_tokens", "n_known", "base_score", "score"],
            )
            start += n


def _sets(blocks: DataFrame, most: int) -> Iterator[list[tuple[int, int, int]]]:
    """Number, words and filter bytes of blocks, in sets of at most ``most`` bytes, one block at least."""
    chosen, held = [], 0
    for row in blocks.select("block", "distinct", F.octet_length("bits")).orderBy("block").collect():
        size = 16 * row[1] + row[2]
        if chosen and held + size > most:
            yield chosen
            chosen, held = [], 0
        chosen.append(tuple(row))
        held += size
    yield chosen


def score_texts(docs: DataFrame, blocks: DataFrame, mu: float = MU, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of each text.

    A token is a word or the end of a text; a null text has the end alone. ``base_score`` and
    ``score`` are log10 probabilities by word counts and by the pair model. Without training
    texts every token has probability 1 in both.
    """
    spark = docs.sparkSession
    sums = blocks.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    rows = id_and_bytes(docs).withColumn("mark", F.xxhash64("text"))
    passes = []
    for chosen in _sets(blocks, broadcast_bytes):
        shared = spark.sparkContext.broadcast(Blocks(blocks, chosen, *sums))
        passes.append(
            map_arrow(rows, lambda b, shared=shared: _score(shared, b, mu),
                      "doc_id long, mark long, n_tokens long, n_known long, base_score double, score double")
        )
    if len(passes) == 1:
        scored = passes[0]
    else:  # add up each text's terms; equal rows share a group and are dealt out again
        kept = [keep_table(p, "language_model", "pass") for p in passes]
        copies = F.count("*") / len(kept)
        scored = reduce(DataFrame.unionByName, kept).groupBy("doc_id", "mark").agg(
            F.first("n_tokens").alias("n_tokens"), copies.cast("int").alias("copies"),
            (F.sum("n_known") / copies).cast("long").alias("n_known"),
            *((F.sum(c) / copies).alias(c) for c in ("base_score", "score")),
        ).withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(sums[0]).cast("long").alias("train_tokens"), "base_score", "score")
