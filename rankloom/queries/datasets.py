"""Jobs that read, split, build and write datasets."""

from __future__ import annotations

import math

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rankloom.features.encoder import Encoder
from rankloom.features.spec import SPLIT_COLUMN, SPLITS
from rankloom.functions import sql
from rankloom.operators.splits import split_holdout, shuffle_epochs
from rankloom.operators.vocabulary import count_stacked_tokens
from rankloom.plans.dataset import DatasetBuilder, build_dataset
from rankloom.queries.tables import (
    CATEGORICAL_COLUMNS,
    CATEGORICALS,
    TABLE_SCHEMAS,
    CONTEXT_COLUMNS,
    NUMERICAL_COLUMNS,
    NUMERICALS,
    PACKED_FEATURE_EXPRS,
    RECENT_HISTORY_OPTIONS,
    SEED,
    TASK_LABELS,
    sample_dataset_config,
    build_sample_spec,
    table,
    table_path,
)
from rankloom.sources.csv import CsvLayout
from rankloom.sources.parquet import (
    compute_block_stats,
    read_parquet,
    read_splits,
    write_blocks,
    write_splits,
)
from rankloom.sources.vocabulary_files import read_vocabularies, write_vocabularies
from rankloom.storage import create_scratch_folder
from rankloom.tasks import create_local_df

BATCH_SIZE = 10_000
# Schema of a two-label CSV record, in field order.
CSV_FIELDS = {
    c: TABLE_SCHEMAS["task_samples"][c]
    for c in (*CATEGORICALS, *NUMERICALS, *TASK_LABELS)
}


def build_dataset_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the CSV files in `csv_lines` (one directory per split), quarantining bad lines."""
    lines_df = table(spark, data_dir, "csv_lines")
    dir_names_df = lines_df.selectExpr("substring_index(file_name, '/', 1) AS name")
    available_splits = (
        dir_names_df.where(sql.is_in("name", SPLITS)).distinct().collect()
    )
    config = {
        "dataset_id": "csv_samples",
        "data_root": str(create_scratch_folder(spark, "datasets")),
        "data_format": "csv",
        "lines_table": table_path(data_dir, "csv_lines"),
        **{f"{split}_data": split for (split,) in available_splits},
        "sep": ",",
        "csv_columns": list(CSV_FIELDS),
        "row_key": ["file_name", "line_no"],
        "feature_cols": [CATEGORICAL_COLUMNS, NUMERICAL_COLUMNS],
        "label_col": {"name": TASK_LABELS},
    }
    encoded_df = build_dataset(spark, config).rows
    return encoded_df.selectExpr(
        "file_name", "line_no", SPLIT_COLUMN, *TASK_LABELS, *PACKED_FEATURE_EXPRS
    )


def read_rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first 100 data lines of each CSV file into typed rows for a trial build."""
    lines_df = read_parquet(spark, table_path(data_dir, "csv_lines"))
    valid_df = CsvLayout(CSV_FIELDS).parse(lines_df, n_rows=100).good
    return valid_df.selectExpr(
        "file_name", "line_no", *PACKED_FEATURE_EXPRS, *TASK_LABELS
    )


def _sequence_dataset_config(spark: SparkSession, data_dir: str) -> dict[str, Any]:
    return sample_dataset_config(
        spark,
        data_dir,
        "seq_samples",
        label_col={"name": "label"},
        feature_cols=[
            {"name": ["user_id", "item_id", "cate_id", "brand"], "type": "categorical"},
            {"name": "price", "type": "numeric", "normalizer": "StandardScaler"},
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
        ],
    )


def build_sequence_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode categoricals, standardise price and encode histories with shared vocabularies."""
    feature_cols = [
        "user_id",
        "item_id",
        "cate_id",
        "brand",
        "price",
        "click_history",
        "cate_history",
    ]
    dataset = build_dataset(spark, _sequence_dataset_config(spark, data_dir))
    return dataset.rows.select("sample_id", SPLIT_COLUMN, "label", *feature_cols)


def export_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sequence dataset's saved vocabularies as JSON Lines and read them back."""
    encoder = DatasetBuilder(spark, _sequence_dataset_config(spark, data_dir)).encoder
    output_dir = create_scratch_folder(spark, "vocabularies")
    write_vocabularies(encoder, output_dir)
    return read_vocabularies(output_dir)


def npz_dataset_config(spark: SparkSession, data_dir: str) -> dict[str, Any]:
    """Write the feature map for `npz_blocks` to a scratch directory and return a dataset config."""
    data_root = create_scratch_folder(spark, "datasets")
    feature_map_path = data_root / "feature_map.json"
    feature_map_path.write_bytes(
        table(spark, data_dir, "npz_feature_map").first().map_json.encode()
    )
    return {
        "dataset_id": "encoded_clicks",
        "data_root": str(data_root),
        "data_format": "npz",
        "feature_map": str(feature_map_path),
        "archive_table": table_path(data_dir, "npz_blocks"),
        **{f"{split}_data": split for split in SPLITS},
        "row_key": ["block_id", "row_index"],
    }


def register_npz_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read NumPy archives into one table typed by their feature map, quarantining bad archives."""
    dataset = build_dataset(spark, npz_dataset_config(spark, data_dir))
    feature_cols = ["user_id", "item_id", "cate_id", "brand", "price", "item_vector"]
    history_cols = ["click_history", "cate_history"]
    return dataset.rows.selectExpr(
        "block_id",
        "row_index AS row_no",
        SPLIT_COLUMN,
        "label",
        *feature_cols,
        *history_cols,
    )


def split_and_build_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split a table sequentially (80/10/10), fit on the train split and encode all three splits."""
    config = sample_dataset_config(
        spark,
        data_dir,
        "task_samples",
        split_col=None,
        valid_size=0.1,
        test_size=0.1,
        feature_cols=[CATEGORICAL_COLUMNS, NUMERICAL_COLUMNS],
        label_col={"name": TASK_LABELS},
    )
    encoded_df = build_dataset(spark, config).rows
    return encoded_df.selectExpr(
        "sample_id", f"{SPLIT_COLUMN} AS new_split", *TASK_LABELS, *PACKED_FEATURE_EXPRS
    )


def resume_dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the train split, resume the build in a second run and reuse it in a third."""
    config = sample_dataset_config(
        spark,
        data_dir,
        "task_samples",
        feature_cols=[CATEGORICAL_COLUMNS],
        label_col={"name": TASK_LABELS},
    )
    DatasetBuilder(spark, config).write(["train"])
    build_dataset(spark, config)
    return build_dataset(spark, config).rows.select(
        "sample_id", SPLIT_COLUMN, *TASK_LABELS, *CATEGORICALS
    )


def register_encoded_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register pre-encoded samples using their declared vocabulary sizes and count rows per ID."""
    config = sample_dataset_config(
        spark,
        data_dir,
        "long_samples",
        rebuild_dataset=False,
        feature_cols=CONTEXT_COLUMNS,
    )
    dataset = build_dataset(spark, config)
    feature_names = [feature.name for feature in dataset.feature_map.features]
    token_counts_df = count_stacked_tokens(
        sql.stack(dataset.rows, feature_names, "token"), feature_names
    )
    id_counts_df = token_counts_df.selectExpr(
        "feature", "token AS idx", "cnt AS n_rows"
    )
    vocab_counts_df = dataset.encoder.vocabulary.table.join(
        id_counts_df, ["feature", "idx"], "left"
    )
    return vocab_counts_df.selectExpr(
        "feature", "idx", "token", "coalesce(n_rows, 0) AS n_rows"
    )


def encode_with_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an encoder on the train split, then reload it to encode valid and test."""
    samples_df = table(spark, data_dir, "seq_samples")
    spec = build_sample_spec(
        {"name": ["item_id", "brand"], "type": "categorical"},
        {"name": "price", "type": "numeric", "normalizer": "MinMaxScaler"},
        {"name": "click_history", "type": "sequence", "max_len": 50},
    )
    output_dir = create_scratch_folder(spark, "encoded")
    Encoder.fit(samples_df, spec, "seq_samples").save(output_dir / "state")

    encoder = Encoder.load(output_dir / "state", "seq_samples")
    split_paths = {split: output_dir / split for split in ("valid", "test")}
    encoded_df = encoder.transform(
        samples_df.where(sql.is_in(SPLIT_COLUMN, split_paths))
    )
    write_splits(encoded_df, output_dir, split_paths)
    return read_splits(split_paths, encoded_df.drop(SPLIT_COLUMN).schema).select(
        *encoded_df.columns
    )


def feature_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the feature map; return vocabulary sizes, sequence lengths and totals."""
    spec = build_sample_spec(
        {"name": "user_id", "type": "meta", "remap": False},
        {"name": ["item_id", "cate_id", "brand"], "type": "categorical"},
        {"name": "price", "type": "numeric"},
        {
            "name": "click_history",
            **RECENT_HISTORY_OPTIONS,
            "share_embedding": "item_id",
        },
        {"name": "cate_history", "type": "sequence"},
    )
    feature_map = Encoder.fit(
        table(spark, data_dir, "seq_samples"), spec, "seq_samples"
    ).feature_map
    (create_scratch_folder(spark, "catalogue") / "feature_map.json").write_json(
        feature_map.to_json()
    )
    totals = (
        feature_map.num_fields,
        feature_map.total_features,
        feature_map.input_length,
    )
    return create_local_df(
        spark,
        [
            (
                f.name,
                f.type,
                f.vocab_size,
                f.max_len if f.type == "sequence" else None,
                *totals,
            )
            for f in feature_map.features
        ],
        "feature string, feature_type string, vocab_size bigint, max_len int,"
        " num_fields int, total_features bigint, input_length int",
    )


def write_row_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each split in blocks of 1/40 of the total row count and return per-block statistics."""
    samples_df = table(spark, data_dir, "task_samples")
    split_sizes = dict(samples_df.groupBy(SPLIT_COLUMN).count().collect())
    block_size = max(1, math.ceil(sum(split_sizes.values()) / 40))
    output_dir = create_scratch_folder(spark, "blocks")
    split_paths = {split: output_dir / split for split in SPLITS}
    write_blocks(
        samples_df, output_dir, split_paths, ["sample_id"], block_size, split_sizes
    )
    blocks_df = read_splits(
        split_paths, samples_df.drop(SPLIT_COLUMN).schema.add("block", "string")
    )
    return compute_block_stats(blocks_df, "sample_id", BATCH_SIZE)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly hold out exactly 10% each for validation and test, using a fixed seed."""
    samples_df = table(spark, data_dir, "task_samples").select("sample_id")
    split_df = split_holdout(samples_df, ["sample_id"], 0.1, 0.1, "random", SEED)
    return split_df.withColumnRenamed(SPLIT_COLUMN, "new_split")


def shuffle_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the training rows deterministically for each of two epochs and assign batches."""
    train_df = (
        table(spark, data_dir, "task_samples")
        .where(f"{SPLIT_COLUMN} = 'train'")
        .select("sample_id")
    )
    return shuffle_epochs(train_df, ["sample_id"], 2, BATCH_SIZE, SEED)
