"""Prepares a corpus for training in five stages, each written to Parquet before the next reads it.

Toxic documents go, one document of each group of near-duplicates stays, documents
that hold benchmark questions go, personal data is masked, and what is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.llm import byte_bpe, decontamination, pii, simhash, toxicity
from cardstream.llm.storage import saved
from cardstream.sources.feed import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones gives less than even odds of being toxic."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", "toxic")
    model = toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id"))
    scored = toxicity.score(docs, model, score_column="toxicity score")
    return scored.filter(F.col("toxicity score") < 0.5).select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id from each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark questions."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    found = decontamination.find_leaks(docs, benchmark, leaks_column="benchmark leaks")
    return found.filter(F.size("benchmark leaks") == 0).select(*[F.col(f"`{c}`") for c in docs.columns])


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii.redact(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids (binary, little-endian 32-bit) in ``ids``."""
    return byte_bpe.encode(docs, byte_bpe.vocabulary_file())


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("mask_personal_data", mask_personal_data),
    ("encode_texts", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
