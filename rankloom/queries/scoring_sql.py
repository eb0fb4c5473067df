"""DuckDB reference SQL for the jobs in `scoring`."""

from rankloom.queries.shared_sql import (
    AUC,
    LOG_LOSS,
    NUMERICAL_CELLS,
    categorical_cells_query,
    finite_or_zero,
    list_expr,
    mid_rank_expr,
    repeat_expr,
)

_ZERO_VECTOR = repeat_expr("0::FLOAT", 10)

# `fields` holds each sample's 79 weights `w` and factor vectors `v`; `terms` aggregates them.
_FM_TERMS_CTE = f"""
WITH fields AS MATERIALIZED (
    SELECT sample_id, n, coalesce(own.weight, other.weight, 0)::DOUBLE AS w,
        coalesce(own.factors, other.factors, {_ZERO_VECTOR})::DOUBLE[] AS v
    FROM ({categorical_cells_query("task_samples", "sample_id")}) c
    LEFT JOIN (FROM model_weights WHERE token <> '') own
        ON own.feature = c.feature AND own.token = c.token
    LEFT JOIN (FROM model_weights WHERE token = '__OOV__') other ON other.feature = c.feature
    UNION ALL
    SELECT sample_id, 16 + n, coalesce(weight, 0) * {finite_or_zero("x")},
        [f * {finite_or_zero("x")} FOR f IN coalesce(factors, {_ZERO_VECTOR})]
    FROM ({NUMERICAL_CELLS}) LEFT JOIN (FROM model_weights WHERE token = '') USING (feature)),
terms AS (
    SELECT sample_id,
        sum(w) + coalesce((SELECT weight FROM model_weights WHERE feature = 'bias' AND token = ''),
            0) AS linear_term,
        {list_expr("(sum(v[{0}]) ** 2 - sum(v[{0}] ** 2)) / 2", range(1, 11))} AS interaction,
        list_sum(interaction) AS pair_term
    FROM fields GROUP BY sample_id)"""

LINEAR_SCORES = f"""{_FM_TERMS_CTE}
SELECT sample_id, linear_term AS logit, 1 / (1 + exp(-logit)) AS y_pred FROM terms"""

FM_SCORES = f"""{_FM_TERMS_CTE}
SELECT sample_id, linear_term, pair_term, linear_term + pair_term AS logit,
    1 / (1 + exp(-logit)) AS y_pred
FROM terms"""

BI_INTERACTIONS = f"{_FM_TERMS_CTE} SELECT sample_id, interaction, pair_term AS interaction_sum FROM terms"

FIELD_PAIR_PRODUCTS = f"""{_FM_TERMS_CTE}
SELECT sample_id, list(list_dot_product(a.v, b.v) ORDER BY a.n, b.n) AS products
FROM (FROM fields WHERE n <= 16) a JOIN (FROM fields WHERE n <= 16) b USING (sample_id)
WHERE a.n < b.n GROUP BY sample_id"""


def _mlp_layer_query(layer_no: int, input_table: str, lower_bound: str) -> str:
    return f"""
    SELECT sample_id, list(greatest({lower_bound},
        bias + list_dot_product(weights::DOUBLE[], x)) ORDER BY unit_no) AS x
    FROM {input_table} JOIN mlp_weights ON layer_no = {layer_no} GROUP BY sample_id"""


DEEP_FM_SCORES = f"""{_FM_TERMS_CTE},
inputs AS (SELECT sample_id, flatten(list(v ORDER BY n)) AS x FROM fields GROUP BY sample_id),
layer_1 AS ({_mlp_layer_query(1, "inputs", "0")}),
layer_2 AS ({_mlp_layer_query(2, "layer_1", "0")}),
layer_3 AS ({_mlp_layer_query(3, "layer_2", "'-inf'::DOUBLE")})
SELECT sample_id, linear_term + pair_term AS fm_term, x[1] AS deep_term,
    1 / (1 + exp(-(fm_term + deep_term))) AS y_pred
FROM terms JOIN layer_3 USING (sample_id)"""

CHECKPOINT_METRICS = f"""{_FM_TERMS_CTE},
scored AS (
    SELECT split, coalesce(click, 0) AS y, unnest(['lr', 'fm']) AS model,
        unnest([linear_term, linear_term + pair_term]) AS logit
    FROM terms JOIN task_samples USING (sample_id))
SELECT model, split, count(*) AS n_rows, {LOG_LOSS} AS logloss, {AUC} AS auc
FROM (SELECT *, 1 / (1 + exp(-logit)) AS p, {mid_rank_expr("model, split", "logit")} FROM scored)
GROUP BY model, split"""
