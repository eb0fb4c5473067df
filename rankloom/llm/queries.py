"""Jobs that run the corpus operators with standard settings on the tables in a data directory.

Each job takes `(spark, data_dir)`. The input tables are `documents` (doc_id, text, lang, source,
n_chars), `labels` (doc_id, quality), `pages` (page_id, url, html) and `embeddings` (vec_id,
embedding).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    col,
    crc32,
    expr,
    length,
    map_keys,
    map_values,
    sha2,
    size,
)

from rankloom.llm.byte_bpe import ByteTokenizer
from rankloom.llm.domains import DomainClassifier
from rankloom.llm.html_extraction import extract_main_text
from rankloom.llm.language_id import LanguageIdentifier
from rankloom.llm.licenses import scan_licenses
from rankloom.llm.mixing import MixtureConfig, plan_mixture, temperature_weights
from rankloom.llm.near_duplicates import find_near_duplicate_groups
from rankloom.llm.neighbours import find_nearest_neighbours
from rankloom.llm.quality import evaluate_quality
from rankloom.llm.repeated_spans import remove_repeated_spans
from rankloom.tasks import repartition_small_scan

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Weight by the square root of the token count to downweight dominant languages and sources.
BALANCED_MIXTURE = MixtureConfig(
    domains=temperature_weights(0.5), sources=temperature_weights(0.5)
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read(spark, data_dir, "documents"))


def load_multilingual_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> ByteTokenizer:
    """Load the tokenizer from `RANK_FILE` in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return ByteTokenizer(
        spark, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def fit_language_domain_classifier(
    docs: DataFrame, labels: DataFrame
) -> DomainClassifier:
    """Fit a domain classifier using the languages of high-quality documents as domain labels."""
    high_quality_ids = labels.where("quality = 1").select("doc_id")
    domain_labels = docs.selectExpr("doc_id", "lang AS domain").join(
        high_quality_ids, "doc_id"
    )
    return DomainClassifier.fit(docs, domain_labels)


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by Jaccard similarity >= 0.75 on 5-word shingles, keeping the smallest ID."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, using the consensus DOM paths for its host."""
    extracted = extract_main_text(
        repartition_small_scan(read(spark, data_dir, "pages"))
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of any 100-byte substring, and report how much is removed per document."""
    return remove_repeated_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def tokenize_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, returning checksums for verifying the round trip."""
    tokenizer = load_multilingual_tokenizer(spark)
    return tokenizer.round_trip(_read_documents(spark, data_dir), packed=True).select(
        "doc_id",
        expr("length(token_ids) div 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose ID is a multiple of 100."""
    vectors = read(spark, data_dir, "embeddings")
    neighbours = find_nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
    return neighbours.withColumnRenamed("distance", "score")


def balance_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampling rate and copy count to balance languages and sources."""
    docs = _read_documents(spark, data_dir)
    plan = plan_mixture(
        docs,
        fit_language_domain_classifier(docs, read(spark, data_dir, "labels")),
        BALANCED_MIXTURE,
    )
    posteriors = map_values("posteriors")
    domains = map_keys("posteriors")
    top_domain = array_max(
        arrays_zip(posteriors.alias("posterior"), domains.alias("domain"))
    )
    return plan.withColumn("top", top_domain).select(
        "doc_id",
        "source",
        "top.domain",
        "top.posterior",
        "n_tokens",
        "rate",
        "n_copies",
    )


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics and evaluate each document against the base and learned rules."""
    return evaluate_quality(
        _read_documents(spark, data_dir), read(spark, data_dir, "labels")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_by",
    )


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document and report the most restrictive category."""
    return scan_licenses(_read_documents(spark, data_dir))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents and run it on all of them."""
    docs = _read_documents(spark, data_dir)
    identifier = LanguageIdentifier.fit(docs.where(~_is_held_out()))
    return identifier.predict(docs).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("closest").alias("lang_pred"),
        "score",
        "cross_entropy",
        "rejected",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2
