import math
import random
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest

from rankloom.operators.custom_metrics import (
    ArrayMetric,
    MergedMetric,
    evaluate_custom_metrics,
)
from rankloom.operators.metrics import Scores, evaluate_tasks
from rankloom.operators.monitor import MetricMonitor
from rankloom.queries.metrics import top_hit
from rankloom.tasks import create_local_df
from tests.support import collect_sorted_tuples, session_settings

SCHEMA = "id int, user int, y double, p double"


@pytest.fixture(scope="module")
def scored():
    """Generate rows with many tied scores and some invalid values. One user has half the rows."""
    rng = random.Random(3)
    users = [0] * 40 + [None, *range(1, 40)]
    scores = [None, math.nan, math.inf, 0.0, 1.0, *(rng.random() for _ in range(30))]
    labels = [0.0] * 6 + [1.0] * 3 + [None]
    return [(i, *map(rng.choice, (users, labels, scores))) for i in range(600)]


def make_scores(spark, rows):
    return Scores.of(
        create_local_df(spark, rows, SCHEMA), "y", "p", group="user", tie_break="id"
    )


def pairwise_auc(rows):
    positives, negatives = ([p for *_, y, p in rows if y == label] for label in (1, 0))
    concordance = [(a > b) + (a == b) / 2 for a in positives for b in negatives]
    return fmean(concordance) if concordance else None


def dcg(labels, k):
    return sum((2**y - 1) / math.log2(rank + 1) for rank, y in enumerate(labels[:k], 1))


def test_metrics_match_reference_implementations(spark, scored, either_plan):
    valid_rows = [
        row for row in scored if None not in row[2:] and math.isfinite(row[3])
    ]
    groups = defaultdict(list)
    for row in sorted(valid_rows, key=lambda row: (-row[3], row[0])):
        if row[1] is not None:
            groups[row[1]].append(row)
    two_class_groups = [
        group for group in groups.values() if pairwise_auc(group) is not None
    ]
    rankings = [[y for *_, y, _ in group] for group in groups.values()]
    likelihoods = [
        np.clip(p if y else 1 - p, 1e-7, 1 - 1e-7) for *_, y, p in valid_rows
    ]

    expected = {
        "logloss": -fmean(np.log(likelihoods)),
        "AUC": pairwise_auc(valid_rows),
        "RMSE": math.sqrt(fmean((y - p) ** 2 for *_, y, p in valid_rows)),
        "gAUC": np.average(
            [pairwise_auc(g) for g in two_class_groups],
            weights=[len(g) for g in two_class_groups],
        ),
        "avgAUC": fmean(map(pairwise_auc, two_class_groups)),
        "MRR": fmean(
            sum(y / r for r, y in enumerate(ys, 1)) / (sum(ys) or 1) for ys in rankings
        ),
        "NDCG(k=3)": fmean(
            dcg(ys, 3) / (dcg(sorted(ys)[::-1], 3) or 1) for ys in rankings
        ),
    }
    [actual] = make_scores(spark, scored).evaluate(list(expected)).collect()
    assert actual.asDict() == pytest.approx({"n_rows": len(valid_rows), **expected})


def test_ndcg_supports_graded_labels(spark):
    scores = make_scores(spark, [(1, 0, 1.0, 0.9), (2, 0, 3.0, 0.5), (3, 0, 2.0, 0.1)])
    [result] = scores.group_ranking([2]).collect()
    assert result.ndcg_2 == pytest.approx(dcg([1, 3], 2) / dcg([3, 2], 2))


def test_undefined_metrics_are_null(spark):
    scores = make_scores(spark, [(1, None, 0.0, 0.5)])
    assert collect_sorted_tuples(scores.evaluate(["AUC", "gAUC", "MRR"])) == [
        (1, None, None, None)
    ]


def test_mean_over_tasks_is_null_if_any_task_metric_is_null(spark):
    df = create_local_df(
        spark, [(0, 0.25, None), (1, 0.75, None)], "a int, p double, b int"
    )
    metrics_df = evaluate_tasks(df, {"a": "p", "b": "p"}, ["AUC"])
    assert collect_sorted_tuples(metrics_df) == [
        ("a", 1.0),
        ("b", None),
        ("mean", None),
    ]


@pytest.mark.parametrize(
    ("metric", "complaint"),
    [
        ("F1", "unknown metric"),
        ("NDCG", "unknown metric"),
        ("MRR", "needs a group column"),
    ],
)
def test_invalid_metric_names_are_rejected(spark, metric, complaint):
    with pytest.raises(ValueError, match=complaint):
        Scores.of(create_local_df(spark, [], SCHEMA), "y", "p").evaluate([metric])


def test_auc_estimate_stays_within_error_bound_for_clustered_scores(spark):
    clustered_rows = [(i, 0, float(i >= 50), 0.5 + i * 1e-12) for i in range(100)]
    assert collect_sorted_tuples(make_scores(spark, clustered_rows).estimate_auc()) == [
        (50, 50, 1.0)
    ]


def test_array_metric_matches_equivalent_aggregate_metric(spark, scored):
    metrics = {
        "aggregates": top_hit,
        "arrays": ArrayMetric(lambda y, p: y[p == p.max()].mean()),
        "weighted": ArrayMetric(lambda y, p: (y.mean(), len(y))),
    }
    scores = make_scores(spark, scored)
    aggregates, arrays, weighted = collect_sorted_tuples(
        evaluate_custom_metrics(scores, metrics)
    )
    assert arrays[1:] == pytest.approx(aggregates[1:])
    assert weighted[1:] == pytest.approx(
        scores.grouped.selectExpr("avg(y)", "count(*)").first()
    )


def test_merged_metric_processes_skewed_group_in_batches(spark, scored):
    def summarise(labels, _):
        return labels.sum(), len(labels), len(labels)

    def merge(left, right):
        return left[0] + right[0], left[1] + right[1], max(left[2], right[2])

    metrics = {
        "click_rate": MergedMetric(summarise, merge, lambda s: (s[0] / s[1], s[1])),
        "saw_many": MergedMetric(summarise, merge, lambda s: (s[2] > 20, s[1] > 100)),
    }
    scores = make_scores(spark, scored)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        click_rate, oversized_batch_rate = collect_sorted_tuples(
            evaluate_custom_metrics(scores, metrics)
        )
    assert click_rate[1:] == pytest.approx(
        scores.grouped.selectExpr("avg(y)", "count(*)").first()
    )
    assert oversized_batch_rate[1] == 0 and oversized_batch_rate[2] >= 1


def test_array_metric_rejects_oversized_group_instead_of_truncating(spark, scored):
    with pytest.raises(ValueError, match="too large"):
        evaluate_custom_metrics(
            make_scores(spark, scored), {"m": ArrayMetric(np.dot, max_group_rows=100)}
        )


@pytest.mark.parametrize(
    ("mode", "improved", "best"), [("max", ["a", "c"], "c"), ("min", ["a", "d"], "d")]
)
def test_monitor_requires_improvement_above_min_delta(spark, mode, improved, best):
    runs = [("a", 0.5), ("b", 0.5 + 6e-7), ("c", 0.5 + 12e-7), ("d", None)]
    results_df = create_local_df(spark, runs, "run string, AUC double")
    evaluated_runs = (
        MetricMonitor({"AUC": 1}, mode)
        .judge(results_df, "run")
        .orderBy("run")
        .collect()
    )
    assert [row.run for row in evaluated_runs if row.improved] == improved
    assert [row.run for row in evaluated_runs if row.is_best] == [best]
