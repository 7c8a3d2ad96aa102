"""Phrase mining: word sequences that stand together far more often than their parts would suggest.

Phrases are counted in counting quotient filters. A phrase of two to four word ids is packed into one
whole number and shuffled by an invertible permutation. The first bits of the result (the quotient)
name a slot of the filter, and the filter keeps all others (the remainder) with a counter, so that a
count belongs to one phrase and the phrase can be read back. Each task builds filters of its own
texts; filters are sorted, so those of the same range of quotients are merged by one more sort.

Word ids come from a table of frequent words. It is never sent whole to the tasks: a block of text
numbers its own words, and only these are looked up, by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.config import keep_table, ship_package
from tidecast.llm.text import map_arrow

LONGEST = 4
#: Words of a block, whose phrases are counted at once.
BLOCK_WORDS = 2_000_000
#: Counters that one task merges, on average.
MERGED = 3_000_000
SLICE_BYTES = 1 << 22
#: Rows that may share a window when words are numbered and phrases ranked.
BUCKET = 1_000_000

BREAK = b"\xff"  # stands in no UTF-8 text
#: Lower case for A-Z, and a break for each character that ends a piece of text.
_CLEAN = bytes(
    0xFF if chr(b) in ".,;:!?" or 0x0A <= b <= 0x0D else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)
)


def text_words(text: bytes) -> list[bytes]:
    """Words between spaces and tabs in lower case, with BREAK between pieces."""
    return text.translate(_CLEAN).replace(BREAK, b" " + BREAK + b" ").split()


class _Block:
    """Texts of one language as numbers of the block's own words; 0 is a break.

    ``lead`` words come from the block before: phrases may begin in them, but none ends there.
    """

    def __init__(self, lead: list[bytes]):
        self.names, self.lead, self.size = {BREAK: 0}, len(lead), 0
        self.parts: list[np.ndarray] = []
        self.add(lead)
        self.size = 0

    def add(self, words: list[bytes]) -> None:
        names = self.names
        self.parts.append(np.array([names.setdefault(w, len(names)) for w in words], np.uint32))
        self.size += len(words)

    def row(self, number: int, lang: str) -> tuple:
        words, ids = list(self.names), np.concatenate(self.parts)
        counts = np.bincount(ids[self.lead:], minlength=len(words))
        small = ids.astype(np.uint16) if len(words) < 1 << 16 else ids
        return number, lang, self.lead, small.tobytes(), words[1:], counts[1:].tolist()

    def last_words(self) -> list[bytes]:
        words = list(self.names)
        return [words[i] for i in np.concatenate(self.parts[-LONGEST:])[1 - LONGEST:]]


def _cut(text: bytes) -> Iterator[bytes]:
    """A text in slices that end between words."""
    start = 0
    while len(text) - start > SLICE_BYTES:
        end = start + SLICE_BYTES
        gaps = [g for g in (text.find(b" ", end), text.find(b"\n", end)) if g >= 0]
        if not gaps:
            break
        yield text[start:min(gaps)]
        start = min(gaps)
    yield text[start:]


def text_blocks(docs: DataFrame) -> DataFrame:
    """All texts as blocks: ``block``, ``lang``, ``lead``, ``ids``, and the block's ``words`` and ``counts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, blocks = TaskContext.get().partitionId() << 32, 0, {}

        def rows() -> pa.RecordBatch:
            some = [b.row(number + k, lang) for k, (lang, b) in enumerate(blocks.items()) if b.size]
            types = [pa.int64(), pa.string(), pa.int32(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64())]
            columns = list(zip(*some)) or [[]] * len(types)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["block", "lang", "lead", "ids", "words", "counts"]
            )

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                for part in _cut(text.as_py() or b""):
                    block = blocks.get(lang)
                    if block is None:
                        block = blocks[lang] = _Block([])
                    words = text_words(part)
                    block.add(words)
                    held += len(words)
                    if held >= BLOCK_WORDS:
                        yield rows()
                        number += len(blocks)
                        # only the text that goes on may have a phrase across the blocks
                        blocks, held = {lang: _Block(block.last_words())}, 0
                blocks[lang].add([BREAK])
        yield rows()

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    schema = "block long, lang string, lead int, ids binary, words array<binary>, counts array<long>"
    return keep_table(map_arrow(texts, run, schema), "phrases", "blocks")


def frequent_words(blocks: DataFrame, least: int) -> DataFrame:
    """``lang``, ``word``, its count ``f`` and a number ``id`` from 1, for words that occur ``least`` times."""
    pairs = blocks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w"))
    found = pairs.groupBy("lang", F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("f")).where(F.col("f") >= least)
    found = keep_table(found, "phrases", "words")
    buckets = found.count() // BUCKET + 1
    found = found.withColumn("bucket", F.pmod(F.xxhash64("lang", "word"), F.lit(buckets)))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("lang", "word"))
    return keep_table(found.select("lang", "word", "f", ((place - 1) * buckets + F.col("bucket") + 1).alias("id")), "phrases", "word_ids")


def _mixed(x: np.ndarray, turn: int) -> np.ndarray:
    x = (x + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class Packing:
    """Phrases of ``n`` ids of ``bits`` bits each as two whole numbers, permuted and back."""

    def __init__(self, n: int, bits: int):
        self.n, self.bits = n, np.uint64(bits)
        self.high_bits, self.low_bits = bits * ((n + 1) // 2), bits * (n // 2)

    def _turn(self, high: np.ndarray, low: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray]:
        if turn % 2:
            return high ^ (_mixed(low, turn) & np.uint64((1 << self.high_bits) - 1)), low
        return high, low ^ (_mixed(high, turn) & np.uint64((1 << self.low_bits) - 1))

    def permuted(self, ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        half = (self.n + 1) // 2
        high, low = ids[0], ids[half]
        for more in ids[1:half]:
            high = high << self.bits | more
        for more in ids[half + 1:]:
            low = low << self.bits | more
        for turn in range(4):
            high, low = self._turn(high, low, turn)
        return high, low

    def ids(self, high: np.ndarray, low: np.ndarray) -> list[np.ndarray]:
        for turn in reversed(range(4)):
            high, low = self._turn(high, low, turn)
        mask, half = np.uint64((1 << int(self.bits)) - 1), (self.n + 1) // 2
        first = [high >> (self.bits * np.uint64(k)) & mask for k in reversed(range(half))]
        return first + [low >> (self.bits * np.uint64(k)) & mask for k in reversed(range(self.n - half))]


def counted(high: np.ndarray, low: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct pairs and how often each occurs."""
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    first = np.ones(len(high), bool)
    first[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    start = np.flatnonzero(first)
    if counts is None:
        total = np.diff(np.r_[start, len(high)])
    else:
        total = np.add.reduceat(counts[order], start) if len(start) else counts
    return high[start], low[start], total.astype(np.uint64)


def _packed(x: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs; the first byte says how many."""
    width = max(1, -(-int(x.max(initial=0)).bit_length() // 8))
    return bytes([width]) + np.ascontiguousarray(x.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    narrow = np.frombuffer(data, np.uint8, offset=1).reshape(-1, data[0])
    wide = np.zeros((len(narrow), 8), np.uint8)
    wide[:, :data[0]] = narrow
    return wide.view("<u8").ravel()


def write_filter(high: np.ndarray, low: np.ndarray, counts: np.ndarray, free_bits: int) -> tuple[int, bytes, bytes, bytes, bytes]:
    """Sorted entries as a filter with about one slot each; ``high`` has ``free_bits`` bits that vary.

    Returns the remainder's bits in ``high``, the number of entries in every slot, and by entry both
    remainders and the counter.
    """
    rest = max(0, free_bits - max(0, len(high).bit_length() - 1))
    varying = high & np.uint64((1 << free_bits) - 1)
    slots = np.bincount((varying >> np.uint64(rest)).astype(np.int64), minlength=1 << (free_bits - rest))
    return rest, _packed(slots), _packed(varying & np.uint64((1 << rest) - 1)), _packed(low), _packed(counts)


def read_filter(shard: int, free_bits: int, rest: int, slots: bytes, high: bytes, low: bytes, counts: bytes) -> tuple[np.ndarray, ...]:
    """The entries of ``write_filter``."""
    sizes = _unpacked(slots).astype(np.int64)
    quotient = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    whole = np.uint64(shard << free_bits) | quotient << np.uint64(rest) | _unpacked(high)
    return whole, _unpacked(low), _unpacked(counts)


def count_phrases(blocks: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """``ids`` and count ``a`` of all phrases of two to four frequent words that occur ``least`` times."""
    spark = blocks.sparkSession
    bits = int(words.agg(F.max("id")).first()[0] or 1).bit_length()
    total = blocks.agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y))).first()[0] or 0
    shard_bits = min(bits, max(3, int(total // MERGED).bit_length()))
    local = blocks.select("block", "lang", F.posexplode("words").alias("at", "word"))
    known = local.join(words.select("lang", "word", "id"), ["lang", "word"]).groupBy("block").agg(
        F.collect_list("at").alias("at"), F.collect_list("id").alias("id")  # the words of one block
    )
    names = ["n", "shard", "rest", "slots", "high", "low", "counts"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                at, found = batch["at"][k].values.to_numpy(), batch["id"][k].values.to_numpy()
                width, data = batch["wide"][k].as_py(), batch["ids"][k].as_py()
                ids = np.zeros(width + 1, np.uint64)
                ids[at + 1] = found
                text = ids[np.frombuffer(data, np.uint16 if width + 1 < 1 << 16 else np.uint32)]
                lead, fits = batch["lead"][k].as_py(), text > 0
                for n in range(2, LONGEST + 1):
                    fits = fits[:-1] & (text[n - 1:] > 0)
                    start = np.flatnonzero(fits)
                    start = start[start + n > lead]
                    packing = Packing(n, bits)
                    high, low, counts = counted(*packing.permuted([text[start + j] for j in range(n)]))
                    free = packing.high_bits - shard_bits
                    ends = np.searchsorted(high >> np.uint64(free), np.arange((1 << shard_bits) + 1, dtype=np.uint64))
                    rows = [
                        (n, shard, *write_filter(high[a:b], low[a:b], counts[a:b], free))
                        for shard, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if b > a
                    ]
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, shard = (k.as_py() for k in key)
        packing = Packing(n, bits)
        free = packing.high_bits - shard_bits
        parts = [read_filter(shard, free, *row) for b in batches for row in zip(*(b[c].to_pylist() for c in names[2:]))]
        high, low, counts = counted(*(np.concatenate(c) for c in zip(*parts)))
        often = counts >= least
        ids = np.stack(packing.ids(high[often], low[often]), axis=1).astype(np.int64)
        offsets = np.arange(0, ids.size + 1, n, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(offsets, ids.ravel()), pa.array(counts[often].astype(np.int64))], ["ids", "a"]
        )

    texts = blocks.select("block", "lead", "ids", F.size("words").alias("wide")).join(known, "block")
    filters = map_arrow(texts, build, "n long, shard long, rest long, slots binary, high binary, low binary, counts binary")
    ship_package(spark)
    return filters.groupBy("n", "shard").applyInArrow(merge, "ids array<long>, a long")


def phrase_words(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``lang``, the words of each phrase as array ``words`` and its count ``a``."""
    rows = phrases.select("a", *[F.get("ids", F.lit(k)).alias(f"id{k}") for k in range(LONGEST)])
    for k in range(LONGEST):
        text = F.col("word").cast("string").alias(f"w{k}")
        table = words.select(F.col("id").alias(f"id{k}"), text, *([F.col("lang")] if k == 0 else []))
        rows = rows.join(table, f"id{k}", "left")
    return rows.select("lang", F.array_compact(F.array(*[f"w{k}" for k in range(LONGEST)])).alias("words"), "a")


def _text(words: Column) -> Column:
    return F.array_join(words, " ")


def scored(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Candidates with their weakest cut: ``l`` and ``r`` (counts of both sides) and ``score``."""
    size = F.size("words")
    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _text(F.slice("words", 1, F.col("k"))).alias("left"),
        _text(F.slice("words", F.col("k") + 1, size)).alias("right"),
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    score = F.expr("(cast(a as decimal(19,0)) * 2000000BD) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")
    return cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score"
    )


def covered(candidates: DataFrame) -> DataFrame:
    """``lang`` and ``phrase`` of candidates that stand in a longer one in four of five cases or more."""
    inside = F.flatten(F.transform(
        F.sequence(F.lit(2), F.size("words") - 1),
        lambda n: F.transform(F.sequence(F.lit(1), F.size("words") - n + 1), lambda at: _text(F.slice("words", at, n))),
    ))
    longer = candidates.where(F.size("words") > 2).select("lang", "a", F.explode(inside).alias("phrase"))
    most = longer.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    rows = candidates.select("lang", "phrase", "a").join(most, ["lang", "phrase"])
    return rows.where("cast(within as decimal(19,0)) * 5 >= cast(a as decimal(19,0)) * 4").select("lang", "phrase")


def mine_phrases(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of every language, best first.

    ``docs`` has ``text`` and ``lang`` (null: ``und``). A phrase lies within one piece of text; pieces end at
    ``. , ; : ! ?`` and line breaks. Candidates occur ``least`` times. A candidate is cut into two parts of
    whole words where ``a / (l + r)`` is lowest, with its count ``a`` and the counts ``l`` and ``r`` of the parts;
    ``score`` is two million times that, rounded down. Candidates that mostly stand in a longer one are left
    out. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``. Null and empty texts have no words; repeated rows count each time; an empty table has no phrases.
    """
    blocks = text_blocks(docs)
    words = frequent_words(blocks, least)
    found = phrase_words(count_phrases(blocks, words, least), words).withColumn("phrase", _text(F.col("words")))
    candidates = keep_table(found, "phrases", "candidates")
    counts = candidates.select("lang", "phrase", F.col("a").alias("f")).unionByName(
        words.select("lang", F.col("word").cast("string").alias("phrase"), "f")
    )
    kept = scored(candidates, counts).join(covered(candidates), ["lang", "phrase"], "left_anti")
    totals = blocks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y)).alias("n"))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # the best of each part first, so that no task sorts all phrases of one language
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    kept = kept.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("place") <= top)
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    return kept.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
