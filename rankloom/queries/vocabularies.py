"""Jobs that fit, merge and apply vocabularies."""

from __future__ import annotations

from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from rankloom.features.encoder import Encoder
from rankloom.features.spec import SPLIT_COLUMN, SPLITS
from rankloom.operators.fusion import EmbeddingFusion
from rankloom.operators.lookup import SideTable
from rankloom.operators.vocabulary import count_tokens, sweep_min_counts
from rankloom.queries.tables import (
    CATEGORICAL_COLUMNS,
    CATEGORICALS,
    RECENT_HISTORY_OPTIONS,
    VECTOR_DIM,
    pretrained_source_config,
    build_sample_spec,
    table,
)
from rankloom.sources.stores import VocabularyStore
from rankloom.storage import create_scratch_folder


def _fit_and_save_encoder(samples: DataFrame, *columns: dict[str, Any]) -> Encoder:
    state_dir = create_scratch_folder(samples.sparkSession, "state")
    return Encoder.fit(samples, build_sample_spec(*columns)).save(state_dir)


def fit_category_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save vocabularies for all categorical features, dropping tokens seen only once."""
    samples = table(spark, data_dir, "task_samples")
    encoder = _fit_and_save_encoder(
        samples, {**CATEGORICAL_COLUMNS, "min_categr_count": 2}
    )
    return encoder.vocabulary.table.drop("origin")


def fit_top_tokens_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lowercase vocabulary of the 200 most frequent search terms."""
    options = {
        "splitter": " ",
        "lower": True,
        "max_features": 200,
        "min_categr_count": 2,
    }
    spec = build_sample_spec(
        {"name": "search_terms", **RECENT_HISTORY_OPTIONS, **options}
    )
    encoder = Encoder.fit(table(spark, data_dir, "seq_samples"), spec)
    return encoder.vocabulary.table.select("idx", "token", "cnt")


def fit_shared_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each history's tokens into its target's vocabulary, so both share one embedding."""
    encoder = _fit_and_save_encoder(
        table(spark, data_dir, "seq_samples"),
        {"name": ["item_id", "cate_id"], "type": "categorical"},
        {
            "name": "click_history",
            **RECENT_HISTORY_OPTIONS,
            "share_embedding": "item_id",
        },
        {
            "name": "cate_history",
            **RECENT_HISTORY_OPTIONS,
            "share_embedding": "cate_id",
        },
    )
    origin_expr = "CASE origin WHEN 'train' THEN 'owner' WHEN 'shared' THEN 'history' ELSE origin END"
    return encoder.vocabulary.table.selectExpr(
        "feature", "idx", "token", f"{origin_expr} AS origin"
    )


def merge_new_tokens_into_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each split into the vocabulary store as its own batch, preserving existing ids."""
    samples = table(spark, data_dir, "task_samples")
    features = build_sample_spec(CATEGORICAL_COLUMNS).features
    store = VocabularyStore(create_scratch_folder(spark, "vocabulary"), CATEGORICALS)
    for batch_id, split in enumerate(SPLITS, 1):
        counts = count_tokens(samples.where(f"{SPLIT_COLUMN} = '{split}'"), features)
        store.merge(batch_id, counts.where("token != ''"))
    return store.current().table.select("feature", "idx", "token", "added_in")


def min_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the vocabulary size and out-of-vocabulary row counts for each minimum token count."""
    features = build_sample_spec(CATEGORICAL_COLUMNS).features
    return sweep_min_counts(
        table(spark, data_dir, "task_samples"), features, [1, 2, 5, 10]
    )


def encode_sequences_inferred_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode click histories as id arrays, right-padded to the longest training sequence."""
    samples = table(spark, data_dir, "seq_samples")
    spec = build_sample_spec(
        {"name": "click_history", "type": "sequence", "min_categr_count": 2}
    )
    encoded_df = Encoder.fit(samples, spec).transform(samples.drop(SPLIT_COLUMN))
    return encoded_df.withColumnRenamed("click_history", "history_ids")


def encode_identity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode integer category tokens by using their values as ids, without remapping."""
    samples = table(spark, data_dir, "seq_samples")
    spec = build_sample_spec(
        {"name": "cate_id", "type": "categorical", "remap": False},
        {"name": "cate_history", "type": "sequence", "remap": False, "max_len": 50},
    )
    encoded_df = Encoder.fit(samples, spec).transform(samples.drop(SPLIT_COLUMN))
    return encoded_df.toDF("sample_id", "cate_idx", "history_ids")


def encode_group_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign user ids for grouped metrics, including users first seen in the holdout splits."""
    samples = table(spark, data_dir, "seq_samples")
    encoder = _fit_and_save_encoder(samples, {"name": "user_id", "type": "meta"})
    return encoder.transform(samples).withColumnRenamed("user_id", "group_idx")


def _fit_pretrained_item_encoder(samples: DataFrame, data_dir: str) -> Encoder:
    options = {
        "pretrained_emb": pretrained_source_config(data_dir, "item_id"),
        "pretrain_dim": VECTOR_DIM,
    }
    return _fit_and_save_encoder(
        samples, {"name": "item_id", "type": "categorical", **options}
    )


def expand_vocab_with_pretrained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add pretrained keys missing from the training data, so later samples can use their vectors."""
    encoder = _fit_pretrained_item_encoder(
        table(spark, data_dir, "seq_samples"), data_dir
    )
    return encoder.vocabulary.table.select("idx", "token", "origin")


def pretrained_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a frozen embedding table from the pretrained item vectors, indexed by vocabulary id."""
    encoder = _fit_pretrained_item_encoder(
        table(spark, data_dir, "seq_samples"), data_dir
    )
    return encoder.pretrained["item_id"].matrix(encoder.vocabulary.table)


def pretrained_lookup_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each sample's pretrained item vector, both frozen and masked for fine-tuning."""
    samples = table(spark, data_dir, "seq_samples")
    encoder = _fit_pretrained_item_encoder(samples, data_dir)
    pretrained = encoder.pretrained["item_id"]
    vocab_extent = encoder.vocabulary.extents["item_id"]
    embeddings_df = pretrained.matrix(encoder.vocabulary.table).select(
        "idx", "embedding"
    )
    ids_df = encoder.transform(samples).selectExpr("sample_id", "item_id AS idx")
    return (
        SideTable(embeddings_df, ["idx"], vocab_extent.size * (16 + 4 * pretrained.dim))
        .join(ids_df)
        .selectExpr(
            "sample_id",
            "idx",
            "embedding AS frozen_vector",
            f"{pretrained.trainable('embedding', 'idx', vocab_extent.unknown_id)} AS trainable_vector",
        )
    )


def fuse_pretrained_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse each sample's frozen item vector with a stored 10-dimensional id embedding by
    projection, sum and concatenation. Item vectors and hash planes stand in for learned weights.
    """
    samples = table(spark, data_dir, "seq_samples")
    dim = 10
    encoder = _fit_pretrained_item_encoder(samples, data_dir)
    pretrained = encoder.pretrained["item_id"]
    vocab_extent = encoder.vocabulary.extents["item_id"]
    planes = sorted(table(spark, data_dir, "hash_planes").collect())
    weights = np.array([row.plane[:dim] for row in planes])
    input_dims = {
        "init": pretrained.dim,
        "sum": pretrained.dim,
        "concat": pretrained.dim + dim,
    }
    fusions = [
        EmbeddingFusion(usage, pretrained.dim, dim, weights[:n])
        for usage, n in input_dims.items()
    ]

    items_df = table(spark, data_dir, "item_info").where(
        f"item_index <= {vocab_extent.unknown_id}"
    )
    id_embeddings_df = items_df.selectExpr(
        "item_index AS idx", f"slice(item_vector, 1, {dim}) AS learnt"
    )
    joined_df = pretrained.matrix(encoder.vocabulary.table).join(
        id_embeddings_df, "idx", "left"
    )
    id_embedding_expr = f"coalesce(learnt, array_repeat(0.0F, {dim}))"
    fused_df = joined_df.selectExpr(
        "idx",
        *(
            f"{f.vector('embedding', id_embedding_expr)} AS {f.usage}_vector"
            for f in fusions
        ),
    )
    ids_df = encoder.transform(samples).selectExpr("sample_id", "item_id AS idx")
    lookup_table = SideTable(fused_df, ["idx"], vocab_extent.size * 8 * (4 + 3 * dim))
    return lookup_table.join(ids_df).select("sample_id", *fused_df.columns)
