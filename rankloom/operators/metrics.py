"""Ranking metrics for scored rows: log loss, AUC, group AUCs, reciprocal rank and NDCG.

All are exact. Sorts are range-partitioned, and heavily repeated scores are aggregated before
sorting, so no single task has to process an entire split or its largest group.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame

from rankloom.functions import numbers, sql
from rankloom.operators.ordering import (
    RangePartitioning,
    top_k_per_group,
    with_row_number,
    partition_by_clause,
)
from rankloom.storage import materialize
from rankloom.tasks import run_concurrently

LOG_LOSS_NAMES = ("logloss", "binary_crossentropy")
ERROR_METRICS = {
    "MSE": "avg(pow(y - p, 2))",
    "RMSE": "sqrt(avg(pow(y - p, 2)))",
    "MAE": "avg(abs(y - p))",
}
GROUP_AUC_METRICS = {
    "gAUC": "try_divide(sum(auc * weight), sum(weight))",
    "avgAUC": "avg(auc)",
}
EPSILON_SQL = sql.literal(numbers.EPSILON)


def parse_ndcg_cutoff(metric: str) -> int | None:
    """Parse k from a metric name such as 'NDCG(k=5)' or 'NDCG(5)', or return None."""
    match = re.fullmatch(r"NDCG\(\s*(?:k\s*=\s*)?([1-9]\d*)\s*\)", metric)
    return int(match[1]) if match else None


def validate_metrics(metrics: Sequence[str], has_groups: bool) -> None:
    for metric in metrics:
        needs_group = metric in (*GROUP_AUC_METRICS, "MRR") or parse_ndcg_cutoff(metric)
        if not needs_group and metric not in ("AUC", *LOG_LOSS_NAMES, *ERROR_METRICS):
            raise ValueError(f"unknown metric {metric!r}")
        if needs_group and not has_groups:
            raise ValueError(f"metric {metric!r} needs a group column")


@dataclass(frozen=True)
class Scores:
    """The valid rows of a scored table: label `y`, score `p`, and optionally `grp` and `tie`.

    Metrics are grouped by the `by` columns, such as experiment and split. Providing `n_rows`
    avoids a count when sizing the range partitions.
    """

    rows: DataFrame
    by: Sequence[str]
    group: str | None
    n_rows: int | None = None

    @classmethod
    def of(
        cls,
        scored_df: DataFrame,
        label_col: str,
        score_col: str,
        by: Sequence[str] = (),
        group: str | None = None,
        tie_break: str | None = None,
    ) -> Scores:
        """Build from the rows with a non-null label and a finite score.

        Tied scores are ranked by the `tie_break` column if given, otherwise lowest label first.
        """
        df = scored_df.selectExpr(
            *map(sql.quote, by),
            f"double({sql.quote(label_col)}) AS y",
            f"double({sql.quote(score_col)}) AS p",
            f"{sql.quote(tie_break or label_col)} AS tie",
            *([f"{sql.quote(group)} AS grp"] if group else []),
        )
        return cls(
            df.where(f"y IS NOT NULL AND {numbers.is_finite('p')}"), list(by), group
        )

    @property
    def grouped(self) -> DataFrame:
        """The rows with a non-null group key."""
        if self.group is None:
            raise ValueError("grouped metrics need a group column")
        return self.rows.where("grp IS NOT NULL")

    def overall(self, from_logits: bool = False) -> DataFrame:
        """Compute n_rows, positives, negatives, logloss and auc.

        Logits are ranked directly, preserving order where probabilities would saturate at 0 or 1.
        """
        partitioning = RangePartitioning.balanced(
            self.rows, self.by, ["p"], self.n_rows
        )
        probability = numbers.sigmoid("p") if from_logits else "p"
        return compute_logloss_and_auc(
            aggregate_by_score(self.rows, self.by), partitioning, probability
        )

    def group_auc(self) -> DataFrame:
        """Compute each group's n_rows, positives, auc, and weight in the group AUC."""
        keys = [*self.by, "grp"]
        partitioning = RangePartitioning.balanced(
            self.grouped, keys, ["p"], self.n_rows
        )
        # Pre-aggregate only for hot keys: it costs a shuffle, and scores rarely repeat in a group.
        if partitioning.has_hot_key:
            score_counts = aggregate_by_score(self.grouped, keys)
        else:
            score_counts = self.grouped.selectExpr(
                *map(sql.quote, keys), "p", "1L AS n", "y AS hits"
            )
        return compute_logloss_and_auc(score_counts, partitioning).selectExpr(
            *self._named_keys,
            "n_rows",
            "positives",
            "auc",
            "if(auc IS NULL, 0L, n_rows) AS weight",
        )

    def group_ranking(self, cutoffs: Sequence[int]) -> DataFrame:
        """Compute each group's n_rows, mrr over all its positives, and ndcg_K for each cutoff."""
        keys = [*self.by, "grp"]
        ranked_df = with_row_number(
            self.grouped, keys, ["-p", "tie"], "rank", self.n_rows
        )
        ranks_df = ranked_df.selectExpr(
            *map(sql.quote, keys), "y", "rank", "false AS ideal"
        )
        if cutoffs:
            relevant_df = self.grouped.where("y > 0").select(*keys, "y")
            ideal_df = top_k_per_group(relevant_df, keys, ["-y"], max(cutoffs), "rank")
            ranks_df = ranks_df.unionByName(ideal_df.selectExpr("*", "true AS ideal"))

        def dcg_expr(k: int, condition: str) -> str:
            return f"sum(if({condition} AND rank <= {k}, (pow(2, y) - 1) / log2(rank + 1), 0D))"

        def ndcg_expr(k: int) -> str:
            return f"{dcg_expr(k, 'NOT ideal')} / ({dcg_expr(k, 'ideal')} + {EPSILON_SQL}) AS ndcg_{k}"

        metrics_df = sql.aggregate(
            ranks_df,
            keys,
            "count_if(NOT ideal) AS n_rows",
            f"sum(if(ideal, 0D, y / rank)) / (sum(if(ideal, 0D, y)) + {EPSILON_SQL}) AS mrr",
            *map(ndcg_expr, cutoffs),
        )
        return metrics_df.withColumnRenamed("grp", self.group)

    @property
    def _named_keys(self) -> list[str]:
        return [*map(sql.quote, self.by), f"grp AS {sql.quote(self.group)}"]

    def evaluate(self, metrics: Sequence[str]) -> DataFrame:
        """Return n_rows and one column per metric. Undefined metrics are null."""
        validate_metrics(metrics, self.group is not None)
        overall_aggs = {m: "max(logloss)" for m in metrics if m in LOG_LOSS_NAMES}
        overall_aggs |= {m: "max(auc)" for m in metrics if m == "AUC"}
        error_aggs = {m: ERROR_METRICS[m] for m in metrics if m in ERROR_METRICS}
        group_auc_aggs = {
            m: GROUP_AUC_METRICS[m] for m in metrics if m in GROUP_AUC_METRICS
        }
        cutoffs = {m: k for m in metrics if (k := parse_ndcg_cutoff(m))}
        ranking_aggs = {m: f"avg(ndcg_{k})" for m, k in cutoffs.items()}
        ranking_aggs |= {m: "avg(mrr)" for m in metrics if m == "MRR"}
        if overall_aggs:
            overall_aggs["n_rows"] = "max(n_rows)"
        else:
            error_aggs["n_rows"] = "count(*)"

        scores = (
            replace(self, n_rows=self.rows.count())
            if group_auc_aggs or ranking_aggs
            else self
        )
        metric_families = [
            (overall_aggs, scores.overall),
            (error_aggs, lambda: self.rows),
            (group_auc_aggs, scores.group_auc),
            (ranking_aggs, lambda: scores.group_ranking(sorted(set(cutoffs.values())))),
        ]
        requested = [family for family in metric_families if family[0]]
        tables = run_concurrently(
            self.rows.sparkSession, [build_table for _, build_table in requested]
        )
        metric_dfs = [
            sql.aggregate(
                table, self.by, *(f"{v} AS {sql.quote(m)}" for m, v in aggs.items())
            )
            for (aggs, _), table in zip(requested, tables)
        ]
        output_cols = [sql.quote(name) for name in ("n_rows", *metrics)]
        if len(metric_dfs) == 1:
            return metric_dfs[0].selectExpr(*map(sql.quote, self.by), *output_cols)
        union_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), metric_dfs
        )
        return sql.aggregate(
            union_df, self.by, *(f"max({name}) AS {name}" for name in output_cols)
        )

    def estimate_auc(self, tolerance: float = 0.001) -> DataFrame:
        """Return positives, negatives and auc within `tolerance`, usually from one histogram pass.

        Pairs in the same bin count as ties, so the error is at most half their share of all pairs.
        Falls back to the exact computation if scores fall into too few bins to meet the tolerance.
        """
        # Use equal-width bins in log-odds space, where click model scores are well spread.
        # Clipping bounds the number of bins regardless of the row count.
        clipped = numbers.clip("p", 1e-15, 1 - 1e-15)
        score_bin = f"floor(ln({clipped} / (1 - {clipped})) / {sql.literal(tolerance)})"
        binned_df = sql.with_columns(
            self.rows, {"score": "p", "p": f"double({score_bin})"}
        )
        aggs = ("count(*) AS n", "sum(y) AS hits", "min(score) < max(score) AS mixed")
        histogram = materialize(sql.aggregate(binned_df, [*self.by, "p"], *aggs))

        error_bound = "sum(if(mixed, hits * (n - hits), 0D)) / 2"
        allowed_error = f"{sql.literal(tolerance)} * sum(hits) * sum(n - hits)"
        violations = sql.aggregate(
            histogram, self.by, f"{error_bound} > {allowed_error} AS loose"
        ).where("loose")
        if violations.isEmpty():
            summary = compute_logloss_and_auc(
                histogram, RangePartitioning(self.by, ["p"], [])
            )
        else:
            summary = self.overall()
        return summary.select(*self.by, "positives", "negatives", "auc")


def aggregate_by_score(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count `n` and label sum `hits` per score. Partial results are additive."""
    return sql.aggregate(df, [*keys, "p"], "count(*) AS n", "sum(y) AS hits")


def compute_logloss_and_auc(
    score_counts: DataFrame, partitioning: RangePartitioning, probability: str = "p"
) -> DataFrame:
    """Compute log loss and AUC per group of `partitioning`. `score_counts` may repeat a score.

    AUC is derived from `lead`: concordant minus discordant positive-negative pairs. Tied pairs
    count as both and cancel out. `lead` is computed within each range partition first, and then
    across partitions using only their totals.
    """
    keys = list(partitioning.groups)

    def merge_partials(
        df: DataFrame, group_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        window = f"OVER ({partition_by_clause(group_cols)} ORDER BY {order_col})"
        gain = f"hits * sum(misses) {window} - misses * sum(hits) {window} AS gain"
        totals = [f"sum({name}) AS {name}" for name in ("n", "hits", "misses", "loss")]
        gain_df = df.selectExpr("*", gain)
        return sql.aggregate(gain_df, group_cols, "sum(lead + gain) AS lead", *totals)

    partials_df = partitioning.assign(score_counts).selectExpr(
        "*",
        "n - hits AS misses",
        "0D AS lead",
        f"{numbers.log_loss_sum('hits', '(n - hits)', probability)} AS loss",
    )
    if partitioning.cuts:
        totals_df = merge_partials(
            merge_partials(partials_df, [*keys, "_slice"], "p"), keys, "_slice"
        )
    else:
        totals_df = merge_partials(partials_df, keys, "p")
    return totals_df.selectExpr(
        *map(sql.quote, keys),
        "n AS n_rows",
        "bigint(hits) AS positives",
        "bigint(misses) AS negatives",
        "loss / n AS logloss",
        "try_divide(hits * misses + lead, 2 * hits * misses) AS auc",
    )


def evaluate_tasks(
    scored_df: DataFrame,
    tasks: Mapping[str, str],
    metrics: Sequence[str],
    by: Sequence[str] = (),
    group: str | None = None,
    tie_break: str | None = None,
) -> DataFrame:
    """Compute metrics per `task`, plus a 'mean' row. `tasks` maps label columns to score columns.

    Tasks are unpivoted and evaluated together. A mean is null unless every task has a value.
    """
    task_structs = [
        sql.struct(
            task=sql.literal(label_col),
            _label=f"double({sql.quote(label_col)})",
            _score=f"double({sql.quote(score_col)})",
        )
        for label_col, score_col in tasks.items()
    ]
    long_df = scored_df.selectExpr("*", f"inline({sql.array(task_structs)})")
    keys = [*by, "task"]
    metrics_df = Scores.of(
        long_df, "_label", "_score", keys, group, tie_break
    ).evaluate(metrics)
    # Keep an output row for tasks that have no valid input rows.
    all_tasks_df = metrics_df.unionByName(
        long_df.select(*keys).distinct(), allowMissingColumns=True
    )
    # Emit each row twice: for its own task, and for the mean, which requires all tasks.
    stack_expr = f"stack(2, _task, 1, 'mean', {len(tasks)}) AS (task, _needed)"
    duplicated_df = all_tasks_df.withColumnRenamed("task", "_task").selectExpr(
        "*", stack_expr
    )
    metric_cols = [sql.quote(metric) for metric in metrics]
    return sql.aggregate(
        duplicated_df,
        keys,
        *(f"if(count({m}) = max(_needed), avg({m}), NULL) AS {m}" for m in metric_cols),
    )
