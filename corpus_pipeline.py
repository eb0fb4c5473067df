"""Corpus pipeline: filter, deduplicate (documents, then passages), resample and tokenize.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from rankloom.llm.mixing import resample_documents
from rankloom.llm.near_duplicates import drop_near_duplicates
from rankloom.llm.quality import drop_low_quality
from rankloom.llm.queries import (
    BALANCED_MIXTURE,
    fit_language_domain_classifier,
    load_multilingual_tokenizer,
    read,
)
from rankloom.llm.repeated_spans import deduplicate_substrings
from rankloom.llm.support import Workspace, store
from rankloom.tasks import repartition_small_scan


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text or that fail the base rules or rules learned from `labels`."""
    return drop_low_quality(repartition_small_scan(docs), read(spark, sf_dir, "labels"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Drop rows with a null id."""
    return drop_near_duplicates(repartition_small_scan(docs))


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and recompute `n_chars`. Drop documents that lose all words."""
    return deduplicate_substrings(repartition_small_scan(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def balance(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to balance languages and sources. Upsampled copies keep their `doc_id`."""
    docs = repartition_small_scan(docs)
    return resample_documents(
        docs,
        fit_language_domain_classifier(docs, read(spark, sf_dir, "labels")),
        BALANCED_MIXTURE,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and hash the decoded text so the round trip can be verified."""
    tokenizer = load_multilingual_tokenizer(spark)
    return tokenizer.round_trip(repartition_small_scan(docs)).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("mix_to_target_weights", balance),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet in the shared folder."""
    docs = read(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with Workspace(spark, "corpus") as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return store(last_stage(spark, docs, sf_dir), last_name)
