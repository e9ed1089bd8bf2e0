"""The corpus pipeline: quality rules, deduplication, secret redaction and packing, in this order.

Each stage is ``(spark, docs, folder) -> DataFrame`` and works on what the one
before it wrote. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from callsift.llm import packing, quality_rules, repeated_text, secret_scans, simhash_dedup
from callsift.session import scratch_path, stored
from callsift.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the current quality policy keeps."""
    ledger = quality_rules.rule_ledger(docs, into="_ledger")
    return ledger.where(quality_rules.passes(F.col("_ledger.failed"))).drop("_ledger")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash_dedup.keep_one_of_each(docs, shingle=3, max_distance=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document without the passages that it shares with others or repeats itself."""
    return _recounted(repeated_text.cut_repeats(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with a mark in place of each secret."""
    return _recounted(secret_scans.redact_secrets(docs, scratch_path(spark, "secret-ledger")))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of documents that make up each training sequence, with their token ids."""
    return packing.pack(docs, packing.default_tokenizer())


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality_rules", keep_quality),
    ("simhash_dedup", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secret_redaction", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder, each result stored before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
