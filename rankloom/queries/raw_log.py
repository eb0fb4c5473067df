"""Jobs over `impressions`, the raw wide log."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rankloom.functions import sql
from rankloom.operators import paired_lists, raw_profile
from rankloom.operators.vocabulary import Vocabulary, vocabulary_from_counts
from rankloom.plans.dataset import build_dataset
from rankloom.plans.raw_log import prepare_raw_log
from rankloom.queries.tables import table, table_path
from rankloom.sources.raw_layout import IMPRESSION_LOG_LAYOUT, RawLayout
from rankloom.storage import create_scratch_folder

# Maps each history column to the item column whose ID space it shares.
ITEM_HISTORY_TARGETS = {
    "domain_c_seq_47": "item_id",
    "domain_c_seq_28": "item_int_feats_5",
    "domain_c_seq_30": "item_int_feats_6",
}
PAIRED_DENSE_COLUMNS = [
    dense_col for _, dense_col in IMPRESSION_LOG_LAYOUT.pairs.values()
]
# Example user-defined log layout: it has no row key and excludes one ID list column.
CUSTOM_LAYOUT = {
    "time": "timestamp",
    "label_type": "label_type",
    "positive_type": 2,
    "entities": ["user_id", "item_id"],
    "scalars": IMPRESSION_LOG_LAYOUT.scalars,
    "id_lists": [
        name for name in IMPRESSION_LOG_LAYOUT.id_lists if name != "domain_a_seq_39"
    ],
    "dense_lists": list(IMPRESSION_LOG_LAYOUT.dense_lists.values()),
    "paired_with": {
        dense_col: id_col for id_col, dense_col in IMPRESSION_LOG_LAYOUT.pairs.values()
    },
}


def wide_dataset_config(spark: SparkSession, data_dir: str) -> dict[str, Any]:
    """Return the dataset config for the raw log. Item histories share their target columns'
    vocabularies, and unpaired dense lists are disabled."""
    unpaired_cols = [
        name
        for name in IMPRESSION_LOG_LAYOUT.dense_lists.values()
        if name not in PAIRED_DENSE_COLUMNS
    ]
    return {
        "dataset_id": "impressions",
        "data_root": str(create_scratch_folder(spark, "datasets")),
        "raw_log": table_path(data_dir, "impressions"),
        "column_overrides": [
            {"name": unpaired_cols, "active": False},
            *(
                {"name": name, "share_embedding": target}
                for name, target in ITEM_HISTORY_TARGETS.items()
            ),
        ],
    }


def _load_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "impressions")


def _pack_feature_columns(
    df: DataFrame, dense_lists: Iterable[str], key_col: str = "row_id"
) -> DataFrame:
    column_groups = {
        "scalars": IMPRESSION_LOG_LAYOUT.scalars,
        "id_lists": IMPRESSION_LOG_LAYOUT.id_lists,
        "dense_lists": dense_lists,
    }
    existing_cols = set(df.columns)
    array_exprs = [
        f"{sql.array(name for name in names if name in existing_cols)} AS {group}"
        for group, names in column_groups.items()
    ]
    label_expr = "float(label) AS label"
    return df.selectExpr(
        key_col, "split", label_expr, *IMPRESSION_LOG_LAYOUT.entities, *array_exprs
    )


def prepare_raw_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the log into flat tables, split 80/10/10 by time, and return the written rows."""
    output_dir = str(create_scratch_folder(spark, "prepared"))
    prepared = prepare_raw_log(spark, table_path(data_dir, "impressions"), output_dir)
    return _pack_feature_columns(
        prepared.rows, IMPRESSION_LOG_LAYOUT.dense_lists.values()
    )


def prepare_own_log(spark: SparkSession, source_path: str) -> DataFrame:
    """Clean and split the `CUSTOM_LAYOUT` log at `source_path` and return its timestamped rows."""
    output_dir = str(create_scratch_folder(spark, "prepared"))
    prepared = prepare_raw_log(
        spark, source_path, output_dir, RawLayout.from_config(CUSTOM_LAYOUT)
    )
    return _pack_feature_columns(
        prepared.timed, CUSTOM_LAYOUT["dense_lists"], "log_time"
    )


def build_wide_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the log, fit all ID column vocabularies on the train split, and encode each split."""
    return _pack_feature_columns(
        build_dataset(spark, wide_dataset_config(spark, data_dir)).rows,
        PAIRED_DENSE_COLUMNS,
    )


def fit_wide_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit vocabularies for all ID columns on the entire log, as in a final fit on all data."""
    id_cols = raw_profile.get_id_columns(IMPRESSION_LOG_LAYOUT)
    token_counts = raw_profile.count_raw_tokens(
        _load_impressions(spark, data_dir), IMPRESSION_LOG_LAYOUT
    )
    vocab_dir = create_scratch_folder(spark, "vocabulary")
    vocabulary_from_counts(token_counts, id_cols).save(vocab_dir, by_feature=True)
    return Vocabulary.load(vocab_dir).table.drop("origin")


def approx_vocab_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ID column's vocabulary size, to size embedding tables before a build."""
    return raw_profile.estimate_vocabulary_sizes(
        _load_impressions(spark, data_dir), IMPRESSION_LOG_LAYOUT
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions by label type."""
    return raw_profile.count_labels(
        _load_impressions(spark, data_dir), IMPRESSION_LOG_LAYOUT
    )


def dense_list_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each dense column as empty, fixed-length, a paired sequence or variable-length."""
    return raw_profile.profile_dense_lists(
        _load_impressions(spark, data_dir), IMPRESSION_LOG_LAYOUT
    )


def audit_paired_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find impressions where a field's ID list and weight list differ in length."""
    return paired_lists.find_misaligned_pairs(
        _load_impressions(spark, data_dir), IMPRESSION_LOG_LAYOUT
    )


def inspect_user_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check paired list alignment in the first record of the user with the most impressions."""
    impressions_df = _load_impressions(spark, data_dir)
    user_counts_df = (
        impressions_df.where("user_id IS NOT NULL").groupBy("user_id").count()
    )
    top_user = user_counts_df.orderBy(
        ["count", "user_id"], ascending=[False, True]
    ).first()
    return paired_lists.inspect_first_record_pairs(
        impressions_df, IMPRESSION_LOG_LAYOUT, top_user and str(top_user.user_id)
    )


def paired_id_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each paired ID list and its dense list into (id, weight) rows."""
    return paired_lists.explode_id_weights(
        _load_impressions(spark, data_dir), IMPRESSION_LOG_LAYOUT
    )


def dense_list_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paired dense list's signed-log mean and last value, and its log length."""
    return paired_lists.summarize_pairs(
        _load_impressions(spark, data_dir), IMPRESSION_LOG_LAYOUT
    )


def pad_paired_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad the paired lists to common widths and add padding masks."""
    return paired_lists.pad_pairs(
        _load_impressions(spark, data_dir), IMPRESSION_LOG_LAYOUT
    )


def k_max_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the three largest values of each dense list, in their original order."""
    return paired_lists.k_max_pool(
        _load_impressions(spark, data_dir), IMPRESSION_LOG_LAYOUT, k=3
    )
