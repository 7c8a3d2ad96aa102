"""Finding benchmark passages in training texts by spaced seeds.

A seed mask names some of the next few words and ignores the others. Two passages that agree
under a mask are compared word by word around it: they overlap if a window of ``WINDOW`` words
differs in no more than a fifth of them. Wherever the differing words stand in such a window,
one of the masks fits between them, so no overlap is missed. Items that are shorter than the window
are looked for as a whole, by shorter masks; items of a few words only as whole lines or texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.language_model import WordHashes
from tidecast.llm.text import byte_slices, id_and_bytes, keep_rows, map_arrow, mixed

WINDOW = 13
SIMILARITY = 0.8
#: Compared words, from the first one on. Found by trying all masks of six words.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 4, 5, 6, 7))
#: Shorter items stand in many texts by chance and count only as whole lines or texts.
LEAST_WORDS = 5
#: Words of items that are looked for in one pass over the texts.
PASS_WORDS = 1_000_000
#: Pairs of places that are compared at once.
PAIRS = 1 << 16

_U = np.uint64
_TABLE_BITS = 22


def agreeing(window: int) -> int:
    """Words of a window that must be the same."""
    return math.ceil(round(SIMILARITY * window, 6))


@cache
def masks_for(window: int, most: int = 3) -> tuple[tuple[int, ...], ...]:
    """At most ``most`` masks of as many words as possible, one of which fits between any differing words."""
    patterns = [set(p) for p in combinations(range(window), window - agreeing(window))]
    for size in range(agreeing(window), 0, -1):
        masks = [(0, *rest) for rest in combinations(range(1, window), size - 1)]
        places = {m: [{o + shift for o in m} for shift in range(window - m[-1])] for m in masks}
        left, chosen = patterns, []
        while left and len(chosen) < most:
            chosen.append(min(masks, key=lambda m: sum(all(p & at for at in places[m]) for p in left)))
            left = [p for p in left if all(p & at for at in places[chosen[-1]])]
        if not left:
            return tuple(chosen)
    raise AssertionError("a mask of one word fits everywhere")


def _seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """Hash of the masked words from each position on where the mask fits."""
    n = max(0, len(words) - mask[-1])
    total = np.zeros(n, _U)
    for k, offset in enumerate(mask):
        total += words[offset:offset + n] * _U((2 * k + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return mixed(total)


class Items:
    """Seeds of benchmark items, to be looked up in texts."""

    def __init__(self, rows: list[tuple[int | None, bytes]]):
        hashes, pad = WordHashes(), np.zeros(WINDOW, _U)
        words = [hashes.of([text])[0][:-1] for _, text in rows]
        self.ids = pa.array([i for i, _ in rows], pa.int64())
        self.words = np.concatenate([pad, *(x for w in words for x in (w, pad))])
        self.item = np.repeat(np.arange(len(rows)), [len(w) + WINDOW for w in words])
        self.item = np.r_[np.zeros(WINDOW, np.int64), self.item]
        first = WINDOW + np.r_[0, np.cumsum([len(w) + WINDOW for w in words])[:-1]].astype(np.int64)
        length = np.array([len(w) for w in words])
        self.looks = []  # mask, window, words that must agree, sorted seeds, their positions, quick table
        for n in sorted({min(n, WINDOW) for n in length.tolist() if n >= LEAST_WORDS}):
            some = length >= n if n == WINDOW else length == n
            for mask in MASKS if n == WINDOW else masks_for(n):
                self._add(mask, n, agreeing(n), [np.arange(f, f + m - mask[-1]) for f, m in zip(first[some], length[some])])
        self.lines: dict[bytes, list[int]] = {}
        for k, (_, text) in enumerate(rows):
            if 0 < length[k] < LEAST_WORDS:
                self.lines.setdefault(_one_line(text), []).append(k)

    def _add(self, mask: tuple[int, ...], window: int, agree: int, starts: list[np.ndarray]) -> None:
        if starts:
            at = np.concatenate(starts)
            seeds = _seeds(self.words, mask)[at]
            order = np.argsort(seeds, kind="stable")
            table = np.zeros(1 << _TABLE_BITS, bool)
            table[seeds >> _U(64 - _TABLE_BITS)] = True
            self.looks.append((mask, window, agree, seeds[order], at[order], table))

    def overlaps(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Positions in ``words``, positions in the items, and most words that agree in a window."""
        padded = np.r_[np.ones(WINDOW, _U), words, np.ones(WINDOW, _U)]
        for mask, window, agree, seeds, at, table in self.looks:
            found = _seeds(words, mask)
            where = np.flatnonzero(table[found >> _U(64 - _TABLE_BITS)])
            low = np.searchsorted(seeds, found[where])
            ends = np.cumsum(np.searchsorted(seeds, found[where], "right") - low)
            around = np.arange(mask[-1] + 1 - window, window)
            for start in range(0, int(ends[-1]) if len(ends) else 0, PAIRS):
                pair = np.arange(start, min(start + PAIRS, ends[-1]))
                k = np.searchsorted(ends, pair, "right")
                text_at, item_at = where[k], at[low[k] + pair - np.r_[0, ends][k]]
                same = padded[text_at[:, None] + around + WINDOW] == self.words[item_at[:, None] + around]
                sums = np.cumsum(np.c_[np.zeros(len(same), np.int64), same], axis=1)
                best = (sums[:, window:] - sums[:, :-window]).max(axis=1, initial=0)
                good = best >= agree
                yield text_at[good], item_at[good], best[good]

    def found(self, texts: list[bytes | None], hashes: WordHashes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Places of texts in ``texts``, places of items that they hold, and words that agree."""
        words, ends = hashes.of(texts)
        for text_at, item_at, same in self.overlaps(words):
            yield np.searchsorted(ends, text_at, "right"), self.item[item_at], same
        if self.lines:
            longest = max(map(len, self.lines))
            for k, text in enumerate(texts):
                lines = {_one_line(line) for line in (text or b"").split(b"\n")}
                if len(text or b"") <= 2 * longest:
                    lines.add(_one_line(text or b""))
                for line in lines & self.lines.keys():
                    items = np.array(self.lines[line])
                    yield np.full(len(items), k), items, np.full(len(items), line.count(b" ") + 1)


def _one_line(text: bytes) -> bytes:
    return b" ".join(text.lower().split())


def _item_sets(benchmark: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """The items in sets of about ``PASS_WORDS`` words."""
    items = benchmark.where("text is not null").select("item_id", F.col("text").cast("binary"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sets = math.ceil(total / (6 * PASS_WORDS))
    for k in range(sets):
        yield [(i, bytes(t)) for i, t in items.where(F.pmod(F.xxhash64("text"), F.lit(sets)) == k).collect()]


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: ``doc_id``, ``item_id`` and
    ``matched_words``, the most equal words in a window of both.

    Case is ignored for A-Z. Of items with 5 to 12 words a fifth may differ, too. Items of 1 to 4 words must
    be a whole line or text; empty and null ones take no part. A word that is missing at an end of the text
    counts as a differing one. A text that stands in ``docs`` twice is reported twice.
    """
    found = [_pairs(docs, Items(rows)) for rows in _item_sets(benchmark) if rows]
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, matched_words int")
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _pairs(docs: DataFrame, items: Items) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, hashes = shared.value, WordHashes()
        for batch in batches:
            start = 0
            for texts in byte_slices(batch["text"]):
                best: dict[tuple[int, int], int] = {}
                for doc, item, same in items.found(texts, hashes):
                    for pair, n in zip(zip(doc.tolist(), item.tolist()), same.tolist()):
                        best[pair] = max(n, best.get(pair, 0))
                if best:
                    doc, item = (np.array(x) for x in zip(*best))
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(pa.array(doc + start)), items.ids.take(pa.array(item)),
                         pa.array(list(best.values()), pa.int32())],
                        ["doc_id", "item_id", "matched_words"],
                    )
                start += len(texts)

    return map_arrow(id_and_bytes(docs), run, "doc_id long, item_id long, matched_words int")


def without_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    for rows in _item_sets(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(Items(rows))

        def clean(texts: pa.Array, shared=shared) -> np.ndarray:
            items, hashes, keep, start = shared.value, WordHashes(), np.ones(len(texts), bool), 0
            for part in byte_slices(texts):
                for text, _, _ in items.found(part, hashes):
                    keep[start + text] = False
                start += len(part)
            return keep

        docs = keep_rows(docs, clean)
    return docs
