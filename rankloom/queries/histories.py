"""Jobs over behaviour histories and item vectors: assembly, pooling, search and recommendation."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rankloom.functions import lists
from rankloom.operators import histories, history_search, pooling, two_tower
from rankloom.operators.history_search import HashPlanes
from rankloom.operators.paired_lists import align_pairs
from rankloom.operators.vector_lists import VectorLists
from rankloom.plans.side_tables import SideTables
from rankloom.queries.tables import (
    VECTOR_DIM,
    pretrained_source_config,
    table,
    table_path,
)
from rankloom.sources.pretrained import PretrainedVectors
from rankloom.sources.raw_layout import IMPRESSION_LOG_LAYOUT
from rankloom.storage import report, create_scratch_folder
from rankloom.tasks import run_concurrently, repartition_small_scan

KEY_COLUMNS = ["sample_id"]
# Maximum lengths of the recent history a model takes as input and the long history it searches.
SHORT_HISTORY_LEN = 50
LONG_HISTORY_LEN = 1000
DAY_MS = 86_400_000


def _load_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the sample, user and item tables, in that order."""
    return [
        table(spark, data_dir, name)
        for name in ("long_samples", "user_info", "item_info")
    ]


def _load_histories(spark: SparkSession, data_dir: str, max_len: int) -> VectorLists:
    return VectorLists.of_histories(
        *_load_tables(spark, data_dir), KEY_COLUMNS, max_len, VECTOR_DIM
    )


def _load_hash_planes(spark: SparkSession, data_dir: str) -> HashPlanes:
    return HashPlanes.of(table(spark, data_dir, "hash_planes"))


def _pretrained(spark: SparkSession, data_dir: str, feature: str) -> DataFrame:
    vectors = PretrainedVectors.read(
        spark, pretrained_source_config(data_dir, feature), VECTOR_DIM
    )
    return vectors.latest().withColumnRenamed("token", "key")


def assemble_long_history_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each sample's point-in-time history and target item, with their item attributes."""
    samples_df, users_df, items_df = _load_tables(spark, data_dir)
    attributes = {"cate_seq": "cate_id", "brand_seq": "brand_id", "tag_seq": "tag_ids"}
    projected_df = samples_df.selectExpr(
        *KEY_COLUMNS,
        "split",
        "coalesce(label, 0D) AS label",
        "user_index",
        "item_index",
        "seq_len",
    )

    def report_unmatched() -> None:
        unmatched_df = histories.find_unmatched_samples(
            samples_df, users_df, items_df, KEY_COLUMNS
        )
        report_dir = create_scratch_folder(spark, "unmatched")
        report(
            unmatched_df,
            report_dir,
            f"samples lack their user or target; see {report_dir}",
        )

    def assemble() -> DataFrame:
        return histories.assemble_inputs(
            projected_df, users_df, items_df, SHORT_HISTORY_LEN, attributes
        )

    assembled_df, _ = run_concurrently(spark, [assemble, report_unmatched])
    return assembled_df.select(
        *KEY_COLUMNS, "split", "label", "item_seq", "history_mask", *attributes
    )


def assemble_declared_history_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble histories from a config: truncated and post-padded, with only declared columns."""
    config = {
        **{name: table_path(data_dir, name) for name in ("user_info", "item_info")},
        "max_len": SHORT_HISTORY_LEN,
        "padding": "post",
        "sample_cols": ["label", "scene_id"],
        "item_cols": [
            {"name": "cate_id"},
            {"name": "item_vector", "embedding_dim": VECTOR_DIM},
        ],
    }
    sample_exprs = [f"coalesce({name}, 0) AS {name}" for name in config["sample_cols"]]
    samples_df = table(spark, data_dir, "long_samples").selectExpr(
        *KEY_COLUMNS, "split", *sample_exprs, "user_index", "item_index", "seq_len"
    )
    sequence_exprs = (
        "item_seq",
        "history_mask",
        "cate_id_seq AS cate_seq",
        "item_vector_seq AS vector_seq",
    )
    assembled_df = SideTables.from_config(spark, config).assemble(samples_df)
    return assembled_df.selectExpr(
        *KEY_COLUMNS, "split", *config["sample_cols"], *sequence_exprs
    )


def time_window_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask actions from the last 24 hours to reduce the model's recency bias."""
    samples_df, users_df = (
        table(spark, data_dir, name) for name in ("long_samples", "user_info")
    )
    return histories.mask_recent_actions(
        samples_df, users_df, KEY_COLUMNS, SHORT_HISTORY_LEN, DAY_MS
    )


def next_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build auxiliary examples from training histories, pairing each next item with a negative."""
    samples_df, users_df = (
        table(spark, data_dir, name) for name in ("long_samples", "user_info")
    )
    return histories.build_next_item_examples(
        samples_df.where("split = 'train'"), users_df, KEY_COLUMNS, SHORT_HISTORY_LEN
    )


def history_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the masked sum and mean of the item vectors in each recent history."""
    return pooling.pool_sum_and_mean(
        _load_histories(spark, data_dir, SHORT_HISTORY_LEN)
    )


def last_and_max_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history's most recent item vector and the element-wise maximum of its vectors."""
    return pooling.pool_last_and_max(
        _load_histories(spark, data_dir, SHORT_HISTORY_LEN)
    )


def short_term_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool with target attention over a window of 50, whose last position holds the target."""
    return pooling.target_attention(
        _load_histories(spark, data_dir, SHORT_HISTORY_LEN - 1)
    )


def top_k_attention_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply attention pooling to the 50 items in each long history most similar to the target."""
    return pooling.target_attention(
        _load_histories(spark, data_dir, LONG_HISTORY_LEN), top_k=SHORT_HISTORY_LEN
    )


def pretrained_history_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-pool the frozen pretrained vectors of each `^`-delimited click history."""
    samples_df = repartition_small_scan(
        table(spark, data_dir, "seq_samples").select(*KEY_COLUMNS, "click_history")
    )
    tokens_df = samples_df.selectExpr(
        *KEY_COLUMNS, f"{lists.split_tokens('click_history', '^')} AS tokens"
    )
    entries_df = tokens_df.selectExpr(
        *KEY_COLUMNS, f"{lists.last_n('tokens', SHORT_HISTORY_LEN)} AS entries"
    )
    vectors_df = _pretrained(spark, data_dir, "item_id")
    pooled_df = pooling.pool_sum_and_mean(
        VectorLists(entries_df, KEY_COLUMNS, SHORT_HISTORY_LEN, vectors_df, VECTOR_DIM)
    )
    return pooled_df.selectExpr(*KEY_COLUMNS, "n_items AS n_found", "mean_vector")


def weighted_sequence_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the pretrained vectors for the IDs in field 62, weighted by its paired dense list."""
    layout = replace(
        IMPRESSION_LOG_LAYOUT, paired_ids={62: IMPRESSION_LOG_LAYOUT.paired_ids[62]}
    )
    pairs_df = align_pairs(table(spark, data_dir, "impressions"), layout)
    entries_df = pairs_df.selectExpr(
        "row_id", "cast(ids AS array<string>) AS entries", "dense"
    )
    vectors_df = _pretrained(spark, data_dir, layout.paired_ids[62])
    vector_lists = VectorLists(
        entries_df, ["row_id"], layout.max_len, vectors_df, VECTOR_DIM
    )
    return pooling.pool_weighted_sum(vector_lists, "dense").withColumnRenamed(
        "n_items", "n_found"
    )


def soft_search_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the 50 items in each long history that score highest against the target."""
    return history_search.soft_search(
        _load_histories(spark, data_dir, LONG_HISTORY_LEN), SHORT_HISTORY_LEN
    )


def lsh_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a locality-sensitive hashing (LSH) signature for each item vector."""
    items_df = table(spark, data_dir, "item_info").select("item_index", "item_vector")
    return history_search.with_signature(
        items_df, "item_vector", _load_hash_planes(spark, data_dir)
    )


def lsh_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the 50 items in each long history with LSH signatures nearest to the target's."""
    long_histories = _load_histories(spark, data_dir, LONG_HISTORY_LEN)
    return history_search.hashed_search(
        long_histories, _load_hash_planes(spark, data_dir), SHORT_HISTORY_LEN
    )


def hash_collision_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool the history items in the target's hash bucket, averaged over two 4-bit hashes."""
    long_histories = _load_histories(spark, data_dir, LONG_HISTORY_LEN)
    planes = _load_hash_planes(spark, data_dir)
    return history_search.collision_pooling(
        long_histories, planes, n_hashes=2, bits_per_hash=4
    )


def multi_interest_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve four items by hash distance for each interest: target, short-term and overall."""
    recent_histories = _load_histories(spark, data_dir, SHORT_HISTORY_LEN)
    planes = _load_hash_planes(spark, data_dir)
    return history_search.multi_interest_search(
        recent_histories, planes, k=4, short_len=16
    )


def lsh_search_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the recall of LSH search against exact search with 8-, 16- and 32-bit signatures."""
    long_histories = _load_histories(spark, data_dir, LONG_HISTORY_LEN)
    planes = _load_hash_planes(spark, data_dir)
    return history_search.compute_hashed_recall(
        long_histories, planes, SHORT_HISTORY_LEN, [8, 16, 32]
    )


def two_tower_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sample using the stored vectors of its user and target item."""
    return two_tower.score_pairs(*_load_tables(spark, data_dir)).select(
        *KEY_COLUMNS, "logit", "y_pred"
    )


def two_tower_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the exact top 10 items per user from the full catalogue."""
    users_df, items_df = (
        table(spark, data_dir, name) for name in ("user_info", "item_info")
    )
    return two_tower.top_items(users_df, items_df, k=10)


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the approximate top 10 items per user, scoring far fewer user-item pairs."""
    users_df, items_df = (
        table(spark, data_dir, name) for name in ("user_info", "item_info")
    )
    return two_tower.top_items(users_df, items_df, k=10, exact=False)
