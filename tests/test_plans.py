"""Check physical plans for column pruning, predicate pushdown, shuffles and join strategies."""

import re

import pytest

from rankloom.queries import columns, histories, metrics, raw_log, scoring
from tests.support import get_physical_plan


def get_scanned_columns(df) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct(<.*)", get_physical_plan(df, "formatted"))
    return {name for schema in schemas for name in re.findall(r"[<,](\w+):", schema)}


@pytest.mark.parametrize(
    ("job", "needed"),
    [
        (raw_log.label_distribution, {"label_type"}),
        (columns.custom_preprocess_hook, {"sample_id", "shown_at", "click_history"}),
        (metrics.auc_per_group, {"exp_id", "split", "group_id", "click", "click_pred"}),
    ],
)
def test_scans_prune_unused_columns(spark, small_tables, job, needed):
    assert get_scanned_columns(job(spark, small_tables)) == needed


def test_train_filter_is_pushed_down(spark, small_tables):
    plan = get_physical_plan(
        histories.next_item_pairs(spark, small_tables), "formatted"
    )
    assert "EqualTo(split,train)" in plan


@pytest.mark.parametrize(
    "job", [scoring.score_fm, columns.standard_scale, raw_log.k_max_pooling]
)
def test_jobs_without_large_joins_do_not_shuffle(spark, small_tables, job):
    assert "Exchange" not in get_physical_plan(job(spark, small_tables))


@pytest.mark.parametrize(
    "job",
    [
        histories.soft_search_top_k,
        histories.two_tower_scores,
        histories.two_tower_top_items,
        metrics.evaluate_predictions,
        scoring.score_fm,
    ],
)
def test_large_tables_avoid_broadcast_cross_join_and_single_partition(
    spark, small_tables, as_if_large, job
):
    plan = get_physical_plan(job(spark, small_tables))
    assert not re.search("Broadcast|CartesianProduct|SinglePartition", plan)
