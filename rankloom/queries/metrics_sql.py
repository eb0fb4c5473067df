"""DuckDB reference SQL for the jobs in `metrics`."""

from rankloom.queries.shared_sql import AUC, LOG_LOSS, mid_rank_expr

_GROUP_KEYS = "exp_id, split, group_id"


def _valid_predictions_query(label: str = "click") -> str:
    return f"""(SELECT {_GROUP_KEYS}, sample_id, {label} AS y, {label}_pred AS p FROM predictions
        WHERE {label} IS NOT NULL AND isfinite({label}_pred))"""


def _split_metrics_query(label: str = "click") -> str:
    return f"""
    SELECT exp_id, split, count(*) AS n_rows, sum(y)::BIGINT AS positives,
        {LOG_LOSS} AS logloss, {AUC} AS auc
    FROM (SELECT *, {mid_rank_expr("exp_id, split")} FROM {_valid_predictions_query(label)}) GROUP BY exp_id, split"""


def _group_aucs_query(label: str = "click") -> str:
    return f"""
    SELECT {_GROUP_KEYS}, count(*) AS n_rows, sum(y)::BIGINT AS positives, {AUC} AS auc,
        CASE WHEN auc IS NULL THEN 0 ELSE n_rows END AS weight
    FROM (SELECT *, {mid_rank_expr(_GROUP_KEYS)} FROM {_valid_predictions_query(label)} WHERE group_id IS NOT NULL)
    GROUP BY {_GROUP_KEYS}"""


def _mean_group_aucs_query(label: str = "click") -> str:
    return f"""
    SELECT exp_id, split, sum(auc * weight) / nullif(sum(weight), 0) AS gauc, avg(auc) AS avg_auc
    FROM ({_group_aucs_query(label)}) GROUP BY exp_id, split"""


def _ndcg_expr(k: int) -> str:
    return f"""sum(CASE WHEN place <= {k} THEN (2 ** y - 1) / log2(place + 1) ELSE 0 END)
        / (sum(CASE WHEN ideal <= {k} THEN (2 ** y - 1) / log2(ideal + 1) ELSE 0 END) + 1e-12)
            AS ndcg_{k}"""


SPLIT_METRICS = _split_metrics_query()
GROUP_AUCS = _group_aucs_query()

GROUP_RANKING_METRICS = f"""
SELECT {_GROUP_KEYS}, count(*) AS n_rows, sum(y / place) / (sum(y) + 1e-12) AS mrr,
    {_ndcg_expr(1)}, {_ndcg_expr(5)}, {_ndcg_expr(10)}
FROM (SELECT *, row_number() OVER (PARTITION BY {_GROUP_KEYS} ORDER BY p DESC, sample_id) AS place,
        row_number() OVER (PARTITION BY {_GROUP_KEYS} ORDER BY y DESC) AS ideal
      FROM {_valid_predictions_query()} WHERE group_id IS NOT NULL)
GROUP BY {_GROUP_KEYS}"""

FULL_METRIC_SET = f"""
SELECT exp_id, split, n_rows, logloss, auc, gauc, avg_auc, mrr, ndcg_5
FROM ({SPLIT_METRICS}) LEFT JOIN ({_mean_group_aucs_query()}) USING (exp_id, split)
LEFT JOIN (SELECT exp_id, split, avg(mrr) AS mrr, avg(ndcg_5) AS ndcg_5
           FROM ({GROUP_RANKING_METRICS}) GROUP BY exp_id, split) USING (exp_id, split)"""

_TASK_METRICS = " UNION ALL ".join(
    f"""SELECT exp_id, split, '{label}' AS task, logloss, auc, gauc
        FROM (SELECT DISTINCT exp_id, split FROM predictions)
        LEFT JOIN ({_split_metrics_query(label)}) USING (exp_id, split)
        LEFT JOIN ({_mean_group_aucs_query(label)}) USING (exp_id, split)"""
    for label in ("click", "conversion")
)

MULTITASK_METRICS = f"""
WITH tasks AS ({_TASK_METRICS})
FROM tasks UNION ALL
SELECT exp_id, split, 'mean', (a.logloss + b.logloss) / 2, (a.auc + b.auc) / 2,
    (a.gauc + b.gauc) / 2
FROM tasks a JOIN tasks b USING (exp_id, split) WHERE a.task = 'click' AND b.task = 'conversion'"""

BEST_EXPERIMENT = f"""
WITH RECURSIVE runs AS MATERIALIZED (
    SELECT exp_id, logloss, auc, coalesce(auc, 0) - logloss AS monitor,
        row_number() OVER (ORDER BY exp_id) AS run_no FROM ({SPLIT_METRICS}) WHERE split = 'valid'),
walk(run_no, best, improved) AS (
    SELECT run_no, monitor, true FROM runs WHERE run_no = 1
    UNION ALL
    SELECT runs.run_no, CASE WHEN monitor - best >= 1e-6 THEN monitor ELSE best END,
        monitor - best >= 1e-6
    FROM walk JOIN runs ON runs.run_no = walk.run_no + 1)
SELECT exp_id, logloss, auc, monitor, improved,
    run_no = max(run_no) FILTER (improved) OVER () AS is_best
FROM runs JOIN walk USING (run_no)"""

TOP_HIT_AND_SCORE_GAP = f"""
WITH per_group AS (
    SELECT {_GROUP_KEYS}, count(*) AS n, avg(y) FILTER (p = top) AS hit,
        avg(p) FILTER (y = 1) - avg(p) FILTER (y = 0) AS gap
    FROM (SELECT *, max(p) OVER (PARTITION BY {_GROUP_KEYS}) AS top FROM {_valid_predictions_query()}
        WHERE group_id IS NOT NULL)
    GROUP BY {_GROUP_KEYS})
SELECT exp_id, split, 'top_hit' AS metric, avg(hit) AS metric_value,
    count(*)::DOUBLE AS total_weight
FROM per_group GROUP BY exp_id, split
UNION ALL
SELECT exp_id, split, 'score_gap', sum(gap * n) / sum(n) FILTER (gap IS NOT NULL),
    coalesce(sum(n) FILTER (gap IS NOT NULL), 0)::DOUBLE
FROM per_group GROUP BY exp_id, split"""

EXPERIMENT_RESULTS = f"""
SELECT exp_id, 'predictions' AS dataset_id,
    max(logloss) FILTER (split = 'valid') AS valid_logloss,
        max(auc) FILTER (split = 'valid') AS valid_auc,
    max(logloss) FILTER (split = 'test') AS test_logloss,
        max(auc) FILTER (split = 'test') AS test_auc
FROM (SELECT DISTINCT exp_id FROM predictions) LEFT JOIN ({SPLIT_METRICS}) USING (exp_id)
GROUP BY exp_id"""
