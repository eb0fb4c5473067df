"""Streaming jobs that process a table's Parquet files in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankloom.features.encoder import Encoder
from rankloom.models.settings import ModelSettings
from rankloom.queries.metrics import SPLIT_KEYS
from rankloom.queries.scoring import load_checkpoint
from rankloom.queries.tables import (
    CATEGORICAL_COLUMNS,
    CATEGORICALS,
    NUMERICAL_COLUMNS,
    NUMERICALS,
    RECENT_HISTORY_OPTIONS,
    build_sample_spec,
    get_table_schema,
    table,
    table_path,
)
from rankloom.storage import create_scratch_folder
from rankloom.streaming.blocks import BlockStream
from rankloom.streaming.features import (
    assign_group_ids,
    count_train_tokens,
    encode_blocks,
)
from rankloom.streaming.predictions import evaluate_blocks, score_blocks
from rankloom.streaming.training import train_on_blocks


def _blocks(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> BlockStream:
    """Stream the given columns of a table, reading one file per core in each micro-batch."""
    schema = get_table_schema(table_name, *columns)
    cores = spark.sparkContext.defaultParallelism
    return BlockStream(
        spark, table_path(data_dir, table_name), schema, files_per_batch=cores
    )


def stream_encode_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each micro-batch of samples using pre-fitted vocabularies."""
    spec = build_sample_spec(
        {"name": ["item_id", "cate_id"], "type": "categorical"},
        {"name": "click_history", **RECENT_HISTORY_OPTIONS},
        label="label",
    )
    output_dir = create_scratch_folder(spark, "encoded")
    encoder = Encoder.fit(table(spark, data_dir, "seq_samples"), spec).save(
        output_dir / "state"
    )
    columns = ["sample_id", "split", "label", "item_id", "cate_id", "click_history"]
    stream = _blocks(spark, data_dir, "seq_samples", *columns)
    return encode_blocks(stream, encoder, output_dir).select(*columns)


def stream_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update training token counts incrementally, so refits don't have to rescan old data."""
    spec = build_sample_spec(
        {"name": ["user_id", "item_id", "cate_id", "brand"], "type": "categorical"},
        {"name": ["click_history", "cate_history"], "type": "sequence"},
    )
    stream = _blocks(
        spark, data_dir, "seq_samples", "split", *(f.name for f in spec.features)
    )
    return count_train_tokens(
        stream, spec.features, create_scratch_folder(spark, "counts")
    )


def stream_score_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict clicks for each micro-batch using the factorization machine checkpoint."""
    checkpoint = load_checkpoint(spark, data_dir)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        scored_df = checkpoint.factorization_machine(batch_df, ["sample_id"])
        return scored_df.select("sample_id", "logit", "y_pred")

    stream = _blocks(
        spark, data_dir, "task_samples", "sample_id", *CATEGORICALS, *NUMERICALS
    )
    return score_blocks(stream, score_batch, create_scratch_folder(spark, "scored"))


def stream_evaluate_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate predictions incrementally. The final metrics match a batch evaluation."""
    stream = _blocks(spark, data_dir, "predictions", *SPLIT_KEYS, "click", "click_pred")
    output_dir = create_scratch_folder(spark, "evaluation")
    metrics_df = evaluate_blocks(stream, "click", "click_pred", SPLIT_KEYS, output_dir)
    return metrics_df.select(*SPLIT_KEYS, "n_rows", "positives", "logloss", "auc")


def number_users(stream: BlockStream) -> DataFrame:
    """Build a user-to-group-id mapping incrementally and encode each micro-batch with it."""
    output_dir = create_scratch_folder(stream.spark, "groups")
    return assign_group_ids(stream, "user_id", ["sample_id", "user_id"], output_dir)


def learn_clicks(stream: BlockStream, samples: DataFrame) -> DataFrame:
    """Train a logistic regression in one pass over streamed task samples, then score `samples`."""
    spec = build_sample_spec(
        CATEGORICAL_COLUMNS
        | {"category_processor": "hash_bucket", "num_buckets": 2**30},
        NUMERICAL_COLUMNS | {"preprocess": "finite_signed_log"},
        label="click",
    )
    settings = ModelSettings("LR", net_regularizer=1e-3)
    model = train_on_blocks(
        stream, spec, settings, create_scratch_folder(stream.spark, "online")
    )
    scored_df = model.predict(samples, ["sample_id", "split", "click"])
    return scored_df.withColumnRenamed("click_pred", "y_pred")
