"""Token ids as Parquet files that can be read in part.

One row per document in ascending doc_id order, one file per range of ids. The ids are a list
column with dictionary encoding: a page holds bit-packed positions in a dictionary of the
tokens that occur. Row groups and pages have fixed sizes, and the writer adds page indexes, so
that a reader fetches only the pages of the documents it asks for, and the number columns alone
when it needs no ids.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.llm.text import byte_slices, id_and_bytes, map_arrow
from tidecast.llm.token_count import byte_names

END_ID = 1
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
#: A task forgets the ids of its words when it holds this many.
MOST_WORDS = 700_000

_LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
_OTHER = r"!-&(-@\[-`{-~"
#: Between a Latin letter and an ASCII sign other than the apostrophe, no token continues.
_CUT = re.compile(f"(?<=[{_LETTER}])(?=[{_OTHER}])|(?<=[{_OTHER}])(?=[{_LETTER}])")
_LETTERS = re.compile(f"[{_LETTER}]+")


class _PieceIds(dict):
    """Token ids of the pieces between cuts, as little-endian 32-bit integers."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.merges, self.names = tokenizer, tokenizer.model, dict(enumerate(byte_names()))

    def __missing__(self, piece: str) -> bytes:
        if _LETTERS.fullmatch(piece):  # nothing to normalise or to split: merge its bytes at once
            text = piece.lower().encode().decode("latin-1").translate(self.names)
            ids = [t.id for t in self.merges.tokenize(text)]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        self[piece] = packed = array("I", ids).tobytes()
        return packed


class WordIds(dict):
    """Token ids of words.

    For vocabularies that ignore case and white space and never join letters to other signs: a
    text's ids are then those of its words in turn, and a word's those of its pieces.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
        tokenizer = Tokenizer.from_str(vocabulary)
        special = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(map(re.escape, special)) or b"(?!)", re.IGNORECASE)
        self.pieces = _PieceIds(tokenizer)

    def __missing__(self, word: bytes) -> bytes:
        self[word] = ids = b"".join(map(self.pieces.__getitem__, _CUT.split(word.decode())))
        return ids

    def encode(self, text: bytes | None) -> bytes:
        if len(self) + len(self.pieces) > MOST_WORDS:
            self.clear()
            self.pieces.clear()
        if self.special.search(text or b""):
            return array("I", self.pieces.tokenizer.encode(text.decode(), add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, (text or b"").lower().split()))


_encoders: dict[str, WordIds] = {}


def _encoder(vocabulary: str) -> WordIds:
    """One encoder for all tasks of a worker process."""
    if vocabulary not in _encoders:
        _encoders.clear()
        _encoders[vocabulary] = WordIds(vocabulary)
    return _encoders[vocabulary]


def write_tokens(docs: DataFrame, path: str, vocabulary_file: str, end_id: int = END_ID) -> None:
    """Encode whole texts, end each with ``end_id`` and write them under the new folder ``path``.

    Columns: ``doc_id``, ``part`` and ``place`` (number of the file's range, and ids before the
    document in it), ``n_tokens`` and ``tokens``. Null texts are empty: they hold the end id
    alone. Null doc_ids come first; rows with equal doc_ids follow each other by text.
    """
    with open(os.path.expandvars(vocabulary_file), encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, place = _encoder(vocabulary.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            b = 0
            for texts in byte_slices(batch["text"]):
                a, b = b, b + len(texts)
                ids = [encoder.encode(t) + end for t in texts]
                lengths = np.array([len(x) // 4 for x in ids], np.int64)
                offsets = np.r_[0, np.cumsum(lengths)]
                tokens = pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4"))
                )
                columns = [
                    batch["doc_id"][a:b], pa.array(np.full(b - a, part, np.int32)),
                    pa.array(place + offsets[:-1]), pa.array(lengths), tokens,
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "place", "n_tokens", "tokens"])
                place += int(offsets[-1])

    rows = id_and_bytes(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encoded = map_arrow(rows, run, "doc_id long, part int, place long, n_tokens long, tokens array<int>")
    encoded.write.options(
        **{
            "compression": "zstd",
            "parquet.enable.dictionary": "true",
            "parquet.dictionary.page.size": str(1 << 20),
            "parquet.block.size": str(ROW_GROUP_BYTES),
            "parquet.page.size": str(PAGE_BYTES),
        }
    ).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``tokens``.

    The starts come from the number columns; ``tokens`` is only read if it is used.
    """
    files = spark.read.parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("held"))  # one row per file range
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    return files.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "tokens"
    )


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``: the CRC-32 of the ids as
    little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["tokens"]
            ids, ends = lists.values.to_numpy(zero_copy_only=False).astype("<i4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return map_arrow(tokens, run, "doc_id long, start long, n_tokens long, ids_crc32 long")
