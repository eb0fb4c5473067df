"""DuckDB reference queries for the final results of the jobs in `streams`."""

from rankloom.queries.scoring_sql import FM_SCORES
from rankloom.queries.shared_sql import (
    encoded_cells_query,
    feature_ids_expr,
    left_pad_expr,
    ranked_tokens_query,
    sequence_cells_query,
)

ENCODED_BLOCKS = f"""
WITH cells AS ({sequence_cells_query(["item_id", "cate_id"], ["click_history"])}),
vocab AS ({ranked_tokens_query("FROM cells WHERE split = 'train'")}),
encoded AS MATERIALIZED ({encoded_cells_query("sample_id")})
SELECT sample_id, split, coalesce(label, 0) AS label, {feature_ids_expr("item_id")}[1] AS item_id,
    {feature_ids_expr("cate_id")}[1] AS cate_id, {left_pad_expr(feature_ids_expr("click_history"), 50)} AS click_history
FROM seq_samples s"""

_CATEGORICAL_FEATURES = ["user_id", "item_id", "cate_id", "brand"]

TRAIN_TOKEN_COUNTS = f"""
SELECT feature, token, count(*) AS cnt
FROM ({sequence_cells_query(_CATEGORICAL_FEATURES, ["click_history", "cate_history"])})
WHERE split = 'train' AND token <> '' GROUP BY feature, token"""

SCORED_BLOCKS = f"SELECT sample_id, logit, y_pred FROM ({FM_SCORES})"
