"""Named jobs over the corpus tables: each takes the session and the folder of the tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.config import run_dir
from tidecast.llm import (
    decontamination,
    language_model,
    mixing,
    phrases,
    quality,
    repeated_lines,
    repeated_passages,
    simhash,
    token_count,
    token_files,
    vector_codes,
    vector_search,
    warc,
)
from tidecast.llm.text import read_documents


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_documents(spark, data_dir))


def quality_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> quality.QualityModel:
    """The quality model of the labelled texts that are not held out."""
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.train(docs, labels.where(~quality.held_out(F.col("doc_id"))))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with the held-out ones marked."""
    docs = read_documents(spark, data_dir)
    scored = quality.scores(docs, quality_model(spark, data_dir, docs))
    return scored.select(
        "doc_id",
        quality.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it passes 512 tokens."""
    return token_count.token_counts(read_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents and return each one's place and checksum as read back."""
    path = f"{run_dir(spark, 'token_files')}/tokens"
    token_files.write_tokens(read_documents(spark, data_dir), path, tokenizer_file("word_bpe_49k.json"))
    return token_files.token_checksums(token_files.read_tokens(spark, path))


def repeated_passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What cutting all passages of 200 bytes that stand in the corpus twice leaves of every document."""
    cut = repeated_passages.cut_repeats(read_documents(spark, data_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_line_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing later copies of line runs leaves of every document."""
    cut = repeated_lines.without_repeated_lines(read_documents(spark, data_dir))
    return cut.select("doc_id", "n_lines", "n_removed", "n_runs", F.sha2("text", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all sources by weight takes of every document."""
    return mixing.mixture(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a word-pair model of nine tenths of them."""
    docs = read_documents(spark, data_dir)
    held_out = quality.held_out(F.col("doc_id"), 10)
    scored = language_model.score_texts(docs, language_model.count_pairs(docs.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return vector_search.top_products(_table(spark, data_dir, "embeddings"), "vec_id % 50 = 0")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items."""
    return decontamination.overlaps(read_documents(spark, data_dir), _table(spark, data_dir, "benchmark"))


def vector_codes_and_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's code in hex digits, its error, and the error of all vectors with its label."""
    codes, books = vector_codes.encode(_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of every language."""
    return phrases.mine_phrases(read_documents(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, one gzip member a record, and return what the archives hold."""
    folder = run_dir(spark, "warc")
    warc.write_archives(_table(spark, data_dir, "pages"), f"{folder}/streams")
    index = warc.normalise(spark, f"{folder}/streams", f"{folder}/records")
    return warc.read_records(index, f"{folder}/records", payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
