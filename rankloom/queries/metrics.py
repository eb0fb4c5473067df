"""Jobs that evaluate the scored samples in `predictions`, per experiment and split."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import max_by

from rankloom.operators.custom_metrics import (
    GroupScores,
    MergedMetric,
    evaluate_custom_metrics,
)
from rankloom.operators.metrics import Scores, evaluate_tasks
from rankloom.operators.monitor import MetricMonitor
from rankloom.queries.tables import TASK_LABELS, table
from rankloom.sources.results import ResultTable, metrics_to_results
from rankloom.storage import create_scratch_folder

SPLIT_KEYS = ["exp_id", "split"]


def _load_click_scores(spark: SparkSession, data_dir: str) -> Scores:
    predictions_df = table(spark, data_dir, "predictions")
    return Scores.of(
        predictions_df, "click", "click_pred", SPLIT_KEYS, "group_id", "sample_id"
    )


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full metric set: log loss, AUC, group AUCs, MRR and NDCG."""
    metrics = ["logloss", "AUC", "gAUC", "avgAUC", "MRR", "NDCG(k=5)"]
    columns = ["logloss", "auc", "gauc", "avg_auc", "mrr", "ndcg_5"]
    return (
        _load_click_scores(spark, data_dir)
        .evaluate(metrics)
        .toDF(*SPLIT_KEYS, "n_rows", *columns)
    )


def auc_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's AUC and its weight in the group AUC."""
    return _load_click_scores(spark, data_dir).group_auc()


def ranking_metrics_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's reciprocal rank and NDCG at 1, 5 and 10."""
    return _load_click_scores(spark, data_dir).group_ranking([1, 5, 10])


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUC to within 0.001 from a histogram, for frequent checks during tuning."""
    return _load_click_scores(spark, data_dir).estimate_auc(tolerance=0.001)


def multitask_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss, AUC and group AUC for click and conversion, plus the cross-task means."""
    metrics_df = evaluate_tasks(
        table(spark, data_dir, "predictions"),
        {label: f"{label}_pred" for label in TASK_LABELS},
        ["logloss", "AUC", "gAUC"],
        SPLIT_KEYS,
        "group_id",
    )
    return metrics_df.toDF(*SPLIT_KEYS, "task", "logloss", "auc", "gauc")


def best_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best experiment by validation AUC minus log loss."""
    validation_df = table(spark, data_dir, "predictions").where("split = 'valid'")
    metrics_df = Scores.of(validation_df, "click", "click_pred", ["exp_id"]).evaluate(
        ["logloss", "AUC"]
    )
    monitored_df = MetricMonitor({"AUC": 1, "logloss": -1}, "max").judge(
        metrics_df.drop("n_rows"), "exp_id"
    )
    return monitored_df.withColumnRenamed("AUC", "auc")


def top_hit(group: GroupScores) -> Column:
    """Return the mean label of the rows with the group's highest score."""
    return max_by(group.label_sum / group.n_rows, group.score)


def _compute_class_totals(labels: np.ndarray, scores: np.ndarray) -> tuple[float, ...]:
    totals = labels.sum(), labels @ scores, (1 - labels).sum(), (1 - labels) @ scores
    return tuple(map(float, totals))


def _compute_score_gap(totals: tuple[float, ...]) -> tuple[float, float]:
    n_pos, pos_score_sum, n_neg, neg_score_sum = totals
    if not (n_pos and n_neg):
        return 0, 0
    return pos_score_sum / n_pos - neg_score_sum / n_neg, n_pos + n_neg


# Mean positive score minus mean negative score, weighted by the group's row count.
score_gap = MergedMetric(_compute_class_totals, np.add, _compute_score_gap)


def custom_group_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate two user-defined group metrics: one a Spark aggregate, the other plain Python."""
    scores = _load_click_scores(spark, data_dir)
    return evaluate_custom_metrics(scores, {"top_hit": top_hit, "score_gap": score_gap})


def append_experiment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each experiment's validation and test metrics to a result table and read it back."""
    experiments_df = table(spark, data_dir, "predictions").select("exp_id").distinct()
    metrics_df = _load_click_scores(spark, data_dir).evaluate(["logloss", "AUC"])
    # Include experiments with no usable rows so they are still recorded.
    combined_df = metrics_df.unionByName(experiments_df, allowMissingColumns=True)
    result_table = ResultTable(create_scratch_folder(spark, "results"))
    for result in sorted(
        metrics_to_results(combined_df, "predictions", ["logloss", "AUC"]).collect()
    ):
        result_table.record(result.exp_id, result.dataset_id, result.valid, result.test)
    return result_table.read().selectExpr(
        "exp_id",
        "dataset_id",
        *(
            f"{s}['{m}'] AS {s}_{m.lower()}"
            for s in ("valid", "test")
            for m in ("logloss", "AUC")
        ),
    )
