"""Schemas of the standard tables and column definitions shared across jobs."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rankloom.features.spec import SPLIT_COLUMN, Hook, TableSpec
from rankloom.functions import sql
from rankloom.session import tune_for_wide_rows
from rankloom.storage import create_scratch_folder

CATEGORICALS = [f"categorical_{i}" for i in range(1, 17)]
NUMERICALS = [f"numerical_{i}" for i in range(1, 64)]
TASK_LABELS = ["click", "conversion"]
# Dimension of the item, user and pretrained vectors.
VECTOR_DIM = 16
SEED = 2019

_SAMPLE_COLUMN_TYPES = {"sample_id": "bigint", "split": "string"}
# Column types by table. The schema of the raw `impressions` log is inferred on read.
TABLE_SCHEMAS = {
    # Samples with text tokens, '^'-delimited histories, a click label and a rating.
    "seq_samples": {
        **_SAMPLE_COLUMN_TYPES,
        "shown_at": "timestamp",
        **dict.fromkeys(
            ["user_id", "item_id", "cate_id", "brand", "search_terms"], "string"
        ),
        **dict.fromkeys(["click_history", "cate_history"], "string"),
        "tag_ids": "array<bigint>",
        **dict.fromkeys(["price", "label", "rating"], "double"),
    },
    # Multi-task samples with click and conversion labels.
    "task_samples": {
        **_SAMPLE_COLUMN_TYPES,
        **dict.fromkeys(CATEGORICALS, "string"),
        **dict.fromkeys(NUMERICALS + TASK_LABELS, "double"),
    },
    # Additional multi-task samples as raw lines of CSV files, with one folder per split.
    "csv_lines": {"file_name": "string", "line_no": "bigint", "line": "string"},
    # Encoded samples. Histories are stored in `user_info` and item attributes in `item_info`.
    "long_samples": {
        **_SAMPLE_COLUMN_TYPES,
        **dict.fromkeys(["user_index", "item_index", "sample_ms"], "bigint"),
        **dict.fromkeys(["seq_len", "scene_id", "hour_id"], "int"),
        "label": "double",
    },
    "user_info": {
        "user_index": "bigint",
        **dict.fromkeys(
            ["full_item_seq", "full_time_seq", "neg_item_seq"], "array<bigint>"
        ),
        "user_vector": "array<float>",
    },
    "item_info": {
        **dict.fromkeys(["item_index", "cate_id", "brand_id"], "bigint"),
        "tag_ids": "array<bigint>",
        "item_vector": "array<float>",
    },
    # Holdout predictions from previous experiments.
    "predictions": {
        **_SAMPLE_COLUMN_TYPES,
        "exp_id": "string",
        "group_id": "bigint",
        **dict.fromkeys([*TASK_LABELS, "click_pred", "conversion_pred"], "double"),
    },
    # A saved model checkpoint for the `task_samples` features, followed by its MLP layers.
    "model_weights": {
        "feature": "string",
        "token": "string",
        "weight": "float",
        "factors": "array<float>",
    },
    "mlp_weights": {
        "layer_no": "bigint",
        "unit_no": "bigint",
        "bias": "float",
        "weights": "array<float>",
    },
    # Random hyperplanes for locality-sensitive hashing.
    "hash_planes": {"bit_no": "bigint", "plane": "array<float>"},
}

CATEGORICAL_COLUMNS = {"name": CATEGORICALS, "type": "categorical"}
NUMERICAL_COLUMNS = {"name": NUMERICALS, "type": "numeric"}
RECENT_HISTORY_OPTIONS = {"type": "sequence", "max_len": 50, "padding": "pre"}
# Pre-encoded columns of `long_samples`.
CONTEXT_COLUMNS = [
    {"name": "scene_id", "type": "categorical", "vocab_size": 14},
    {"name": "hour_id", "type": "categorical", "vocab_size": 26},
]
# Pack each feature group into an array column, for results that include every feature.
PACKED_FEATURE_EXPRS = (
    f"{sql.array(CATEGORICALS)} AS categoricals",
    f"{sql.array(NUMERICALS)} AS numericals",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def get_table_schema(name: str, *columns: str) -> str:
    """Return a table's schema as a DDL string, optionally restricted to `columns`."""
    return ", ".join(
        f"{column} {TABLE_SCHEMAS[name][column]}"
        for column in columns or TABLE_SCHEMAS[name]
    )


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = tune_for_wide_rows(spark).read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(get_table_schema(name))
    return reader.parquet(table_path(data_dir, name))


def build_sample_spec(
    *columns: dict[str, Any],
    label: str | None = None,
    hooks: dict[str, Hook] | None = None,
) -> TableSpec:
    """Build a `TableSpec` for the given feature columns, keyed by `sample_id`."""
    labels = [{"name": label}] if label else []
    config = {"feature_cols": columns, "row_key": "sample_id", "label_col": labels}
    return TableSpec.from_config(config, hooks)


def sample_dataset_config(
    spark: SparkSession, data_dir: str, name: str, **settings: Any
) -> dict[str, Any]:
    """Return the config for a new dataset built from a sample table that contains all splits."""
    return {
        "dataset_id": name,
        "data_root": str(create_scratch_folder(spark, "datasets")),
        "data_format": "parquet",
        "train_data": table_path(data_dir, name),
        "split_col": SPLIT_COLUMN,
        "row_key": "sample_id",
        **settings,
    }


def pretrained_source_config(data_dir: str, feature: str) -> dict[str, str]:
    """Return the source config for a feature's pretrained embeddings."""
    return {
        "path": table_path(data_dir, "pretrained_vectors"),
        "where": f"feature = {sql.literal(feature)}",
        "key": "emb_key",
        "value": "emb_value",
        "order": "row_id",
    }
