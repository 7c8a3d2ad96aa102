"""Shared pieces of the corpus operators: reading tables, words of a text, Arrow tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidecast.config import ship_package

#: One word: a run without space, tab, line feed, vertical tab, form feed or return.
WORD = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def id_and_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the text as UTF-8 bytes (null stays null), whatever else ``docs`` holds."""
    return docs.select("doc_id", F.col("text").cast("binary").alias("text"))


def text_hash() -> Column:
    """Hash of a row's text. Together with the doc_id it names a row where ids are null or repeated."""
    return F.xxhash64(F.col("text").cast("binary"))


def word_slices(text: bytes | None, size: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The words of ``text`` with A-Z lower-cased, a bounded slice of the text at a time."""
    start, n = 0, len(text or b"")
    while start < n:
        end = min(start + size, n)
        if end < n:
            gap = _SPACE.search(text, end)
            end = gap.start() if gap else n
        yield text[start:end].lower().split()
        start = end


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers so that every bit of the result depends on every bit given."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def byte_slices(texts: pa.Array, most: int = 4 << 20) -> Iterator[list[bytes | None]]:
    """The texts in turn, in lists of about ``most`` bytes, one text at least."""
    part, held = [], 0
    for text in texts:
        text = text.as_py()
        if part and held + len(text or b"") > most:
            yield part
            part, held = [], 0
        part.append(text)
        held += len(text or b"")
    if part:
        yield part


def map_arrow(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """``mapInArrow`` with this package importable in the tasks."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def keep_rows(docs: DataFrame, test: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` whose text passes ``test``, with all their columns and without a join.

    ``test`` gets a batch of texts as UTF-8 bytes and returns a boolean for each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(test(batch["text"].cast(pa.binary())), pa.bool_()))

    return map_arrow(docs, run, docs.schema)
