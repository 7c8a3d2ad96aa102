"""From raw documents to training tokens, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the folder of the
input tables; its result is written as Parquet and read again for the next one. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.config import keep_table, run_dir
from tidecast.llm import decontamination, mixing, quality, simhash, token_files
from tidecast.llm.queries import quality_model, tokenizer_file
from tidecast.llm.text import read_documents


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.accepted(docs, quality_model(spark, sf_dir, docs))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return decontamination.without_overlaps(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    return mixing.mix(docs)


def token_table(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, as written in the library's token files."""
    path = f"{run_dir(spark, 'token_files')}/tokens"
    token_files.write_tokens(docs, path, tokenizer_file("word_bpe_49k.json"))
    return token_files.read_tokens(spark, path)


STAGES = [
    ("quality classifier", good_texts),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", no_benchmarks),
    ("source mixing", weighted_sources),
    ("token files", token_table),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each one's result written to the shared folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = keep_table(stage(spark, docs, sf_dir), "corpus_pipeline", name.replace(" ", "_"))
    return docs
