"""Token counts of texts by finite-state transducers compiled from a byte-pair vocabulary.

Byte-pair merging is a left-to-right process in disguise: the tokens of a prefix followed by one
more token are the tokens of the longer prefix exactly when merging the last two tokens by
themselves gives the same two again. So the state after some bytes of a piece is small: the
unfinished ends of it that may still grow into a token, and for each the token before it. The
transitions carry the change in the number of tokens, and are compiled when first needed.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.text import map_arrow

#: How byte-level vocabularies of this family cut a text into pieces before merging.
PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: White space and the word after it. A piece never holds white space after another character,
#: so every segment starts in the start state, whatever came before.
SEGMENT = re.compile(r"\s*\S+|\s+")

CHUNK_CHARS = 1 << 20
#: A task forgets its compiled states or counted segments when it holds this many.
MOST_STATES = 350_000
MOST_SEGMENTS = 700_000


def byte_names() -> list[str]:
    """The character that stands for each byte in the vocabulary: printable Latin-1 characters
    stand for themselves, the others follow from U+0100 in order."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class _State(dict):
    """Transitions by character: (next state, change in the number of tokens)."""

    __slots__ = ("machine", "ends")

    def __init__(self, machine: Transducer, ends: tuple):
        super().__init__()
        self.machine, self.ends = machine, ends

    def __missing__(self, char: str) -> tuple[_State, int]:
        self[char] = made = self.machine.transition(self.ends, char)
        return made


class Transducer:
    """Counts the tokens of one piece; ``merges`` are the vocabulary's pairs, first merged first."""

    def __init__(self, merges: Iterable[tuple[str, str]]):
        self.rank = {tuple(pair): k for k, pair in enumerate(merges)}
        self.tokens = {a + b for a, b in self.rank}
        self.growing = {t[:k] for t in self.tokens for k in range(1, len(t))}
        self._clear()

    def _clear(self) -> None:
        self.known: dict[tuple, _State] = {}
        self.stays: dict[tuple, bool] = {}
        self.start = self._state((("", "", 0),))

    def _state(self, ends: tuple) -> _State:
        if ends not in self.known:
            self.known[ends] = _State(self, ends)
        return self.known[ends]

    def merge(self, text: str) -> list[str]:
        """Byte-pair merging as defined: always the first pair of lowest rank."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.rank.get(pair, len(self.rank)) for pair in zip(parts, parts[1:])]
            least = min(ranks)
            if least == len(self.rank):
                break
            k = ranks.index(least)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def follows(self, before: str, token: str) -> bool:
        """True if ``token`` can stand after ``before`` (empty: at the start of a piece)."""
        pair = (before, token)
        if pair not in self.stays:
            self.stays[pair] = self.merge(before + token) == [t for t in pair if t]
        return self.stays[pair]

    def transition(self, ends: tuple, char: str) -> tuple[_State, int]:
        """``ends``: each unfinished end, the token before it, and the tokens up to there less
        those of the whole prefix."""
        grown = [(end + char, before, n) for end, before, n in ends]
        token, more = next(
            (end, n + 1)
            for end, before, n in grown
            if (end in self.tokens or len(end) == 1) and self.follows(before, end)
        )
        left = [(end, before, n - more) for end, before, n in grown if end in self.growing]
        return self._state((*left, ("", token, 0))), more

    def count(self, piece: str) -> int:
        """Tokens of ``piece``, written in the vocabulary's characters."""
        if len(self.known) > MOST_STATES or len(self.stays) > 2 * MOST_STATES:
            self._clear()
        state, total = self.start, 0
        for char in piece:
            state, more = state[char]
            total += more
        return total


class TokenCounter(dict):
    """Token counts of segments; counts whole texts as the vocabulary's own library does."""

    def __init__(self, vocabulary: str):
        super().__init__()
        spec = json.loads(vocabulary)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.machine = Transducer(map(tuple, merges))
        self.names = {b: name for b, name in enumerate(byte_names())}
        special = [t["content"] for t in spec.get("added_tokens") or []]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None

    def __missing__(self, segment: str) -> int:
        if len(self) >= MOST_SEGMENTS:
            self.clear()
        pieces = PIECE.findall(segment)
        self[segment] = n = sum(
            self.machine.count(p.encode().decode("latin-1").translate(self.names)) for p in pieces
        )
        return n

    def _count(self, segments: Iterable[str]) -> int:
        return sum(map(self.__getitem__, segments))

    def chunk_map(self, chunk: str) -> tuple[str, int, str | None]:
        """What a chunk does to any state that it is entered in: text up to its first certain
        start state, tokens from there to its last one, and text after it (None: it has none)."""
        first, *rest = SEGMENT.findall(chunk) or [""]
        return (first, self._count(rest[:-1]), rest[-1]) if rest else (first, 0, None)

    def compose(self, a: tuple, b: tuple) -> tuple[str, int, str | None]:
        """The map of two neighbouring chunks; associative, so any order of folding will do."""
        if a[2] is None:
            head, n, tail = self.chunk_map(a[0] + b[0])
            if b[2] is None:
                return head, n, tail
            return head, n + b[1] + (self._count([tail]) if tail is not None else 0), b[2]
        joined = SEGMENT.findall(a[2] + b[0]) or [""]
        if b[2] is None:
            return a[0], a[1] + self._count(joined[:-1]), joined[-1]
        return a[0], a[1] + self._count(joined) + b[1], b[2]

    def count(self, text: str) -> int:
        """Tokens of ``text``; special strings in it are one token each."""
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(map(self.count, parts))
        if len(text) <= CHUNK_CHARS:
            return self._count(SEGMENT.findall(text))
        chunks = (self.chunk_map(text[k:k + CHUNK_CHARS]) for k in range(0, len(text), CHUNK_CHARS))
        head, n, tail = functools.reduce(self.compose, chunks)
        return n + self._count(SEGMENT.findall(head)) + self._count([tail] if tail else [])


@functools.lru_cache(maxsize=1)
def _counter(vocabulary: str) -> TokenCounter:
    """One counter for all tasks of a worker process, so that later tasks find it compiled."""
    return TokenCounter(vocabulary)


def token_counts(docs: DataFrame, vocabulary_file: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of each row of ``docs``.

    ``vocabulary_file``: a byte-level byte-pair tokenizer as JSON, read where the job is started.
    A null text counts as empty: no bytes, no tokens.
    """
    with open(os.path.expandvars(vocabulary_file), encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary.value)
        for batch in batches:
            counts = [counter.count(t.as_py() or "") for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    rows = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = map_arrow(rows, run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
