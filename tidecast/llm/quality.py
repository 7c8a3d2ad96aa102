"""Text quality by compression: which of two dictionaries packs a text better.

One Zstandard dictionary is built from texts labelled good, one from texts labelled bad. Text
that resembles the good ones packs smaller with the good dictionary. The normalised difference
of the two sizes, together with how far the text packs at all (endless repetition packs to
almost nothing with either), is turned into a probability by a logistic curve that is fitted on
labelled texts which neither dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.config import keep_table
from tidecast.llm.text import id_and_bytes, keep_rows, map_arrow

#: Texts are packed in pieces of this many bytes, so that the dictionary counts in all of a text.
PIECE_BYTES = 2048
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
#: Bounds of the labelled sample: texts of each label for the dictionaries, one piece of each;
#: and texts of either label for the curve.
DICTIONARY_TEXTS = 2000
CURVE_TEXTS = 6000
THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    """``dictionaries``: bad, good; or a ``prior`` alone if there was nothing to tell apart."""

    prior: float
    dictionaries: tuple[bytes, bytes] | None = None
    weights: tuple[float, ...] = ()


@lru_cache(maxsize=2)
def _packers(dictionaries: tuple[bytes, bytes]) -> list[zstandard.ZstdCompressor]:
    packers = []
    for data in dictionaries:
        loaded = zstandard.ZstdCompressionDict(data)
        loaded.precompute_compress(level=LEVEL)
        packers.append(
            zstandard.ZstdCompressor(
                dict_data=loaded, write_content_size=False, write_checksum=False, write_dict_id=False
            )
        )
    return packers


def features(text: bytes | None, dictionaries: tuple[bytes, bytes]) -> tuple[float, float, float]:
    """Normalised size difference, logarithm of the packed share, and 1 over the packed size."""
    text, sizes = text or b"", []
    for packer in _packers(dictionaries):
        pieces = range(0, max(1, len(text)), PIECE_BYTES)
        sizes.append(sum(len(packer.compress(text[k:k + PIECE_BYTES])) for k in pieces))
    bad, good = sizes
    return (bad - good) / (bad + good), float(np.log((bad + good) / (2 * len(text) + 16))), 16 / (bad + good)


def _dictionary(pieces: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: use it as it is
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression with an intercept, by Newton's method."""
    x = np.c_[x, np.ones(len(x))]
    w, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    penalty[-1, -1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w = w + step
        if np.abs(step).max() < 1e-8:
            break
    return w


def _expand(f: np.ndarray) -> np.ndarray:
    return np.c_[f * [20, 1, 1], f[:, :1] * 20 * f[:, 2:3]]


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``label`` 0 or 1) of texts in ``docs``.

    The labelled rows are drawn by a hash of their doc_id, at most ``2 * DICTIONARY_TEXTS +
    CURVE_TEXTS`` of them, which bounds what the driver gathers. Null labels are left out.
    Without texts of both labels, the model gives every text the share of label 1 (0.5 if
    there are no labels at all).
    """
    drawn = labels.where("doc_id is not null and label is not null").select(
        "doc_id", F.col("label").cast("int").alias("label"), F.xxhash64("doc_id").alias("draw")
    )
    for_curve = F.pmod("draw", F.lit(2)) == 0
    parts = [
        drawn.where(~for_curve & (F.col("label") == k)).orderBy("draw").limit(DICTIONARY_TEXTS) for k in (0, 1)
    ] + [drawn.where(for_curve).orderBy("draw").limit(CURVE_TEXTS)]
    sample = parts[0].unionByName(parts[1]).unionByName(parts[2]).withColumn("for_curve", for_curve)
    texts = id_and_bytes(docs).where("text is not null")
    sample = keep_table(texts.join(F.broadcast(sample), "doc_id"), "quality", "sample")
    length = F.greatest(F.octet_length("text") - PIECE_BYTES, F.lit(0)) + 1
    piece = F.substring("text", F.pmod("draw", length).cast("int") + 1, F.lit(PIECE_BYTES))
    pieces: dict[int, list[bytes]] = {0: [], 1: []}
    for label, data in sample.where("not for_curve").select("label", piece).orderBy("draw", "doc_id").collect():
        pieces[label].append(bytes(data))
    shares = sample.agg(F.count("*"), F.sum("label")).first()
    prior = ((shares[1] or 0) + 1) / (shares[0] + 2)
    if not all(map(any, pieces.values())):
        return QualityModel(prior)
    dictionaries = (_dictionary(pieces[0]), _dictionary(pieces[1]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            f = [features(t.as_py(), dictionaries) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(f, pa.list_(pa.float64()))], ["label", "f"])

    rows = map_arrow(sample.where("for_curve").select("label", "text"), run, "label int, f array<double>").collect()
    y = np.array([r[0] for r in rows], float)
    if not 0 < y.sum() < len(y):
        return QualityModel(prior)
    weights = fit_curve(_expand(np.array([r[1] for r in rows])), y)
    return QualityModel(prior, dictionaries, tuple(map(float, weights)))


def score(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Probabilities of label 1. Null texts count as empty ones."""
    if not model.dictionaries or not len(texts):
        return np.full(len(texts), model.prior)
    z = _expand(np.array([features(t.as_py(), model.dictionaries) for t in texts]))
    return 1 / (1 + np.exp(-np.clip(z @ model.weights[:-1] + model.weights[-1], -30, 30)))


def scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, the probability of label 1) of each whole text.

    Null and empty texts get the score that the curve gives to nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(score(batch["text"], shared.value))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found], ["doc_id", "score"])

    return map_arrow(id_and_bytes(docs), run, "doc_id long, score double")


def accepted(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return keep_rows(docs, lambda texts: score(texts, shared.value) >= threshold)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the share of documents that no model learns from, by CRC-32 of the doc_id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))
