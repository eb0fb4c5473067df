"""DuckDB reference queries for the results of the jobs in `vocabularies`."""

from rankloom.queries.shared_sql import (
    categorical_cells_query,
    encoded_cells_query,
    feature_ids_expr,
    list_expr,
    ranked_tokens_query,
    repeat_expr,
    sequence_cells_query,
    shared_tokens_query,
    with_reserved_entries,
)
from rankloom.queries.tables import CATEGORICALS

_CATEGORICAL_CELLS = categorical_cells_query("task_samples", "split")
_HISTORY_OWNERS = {"click_history": "item_id", "cate_history": "cate_id"}
_SPLIT_ORDER_EXPR = "list_position(['train', 'valid', 'test'], split)"

CATEGORY_VOCABULARIES = f"""
WITH vocab AS ({ranked_tokens_query(f"{_CATEGORICAL_CELLS} WHERE split = 'train'", min_count=2)})
{with_reserved_entries("vocab", str(CATEGORICALS), "0")}"""

TOP_SEARCH_WORDS = f"""
WITH top AS (
    SELECT token, count(*) AS cnt
    FROM (SELECT unnest(string_split(lower(coalesce(search_terms, '')), ' ')) AS token
          FROM seq_samples WHERE split = 'train')
    GROUP BY token ORDER BY cnt DESC, token LIMIT 200),
vocab AS (
    SELECT 'words' AS feature, row_number() OVER (ORDER BY cnt DESC, token) AS idx, token, cnt
    FROM top WHERE token <> '' AND cnt >= 2)
SELECT idx, token, cnt FROM ({with_reserved_entries("vocab", "['words']", "0")})"""

SHARED_VOCABULARIES = f"""
WITH cells AS ({sequence_cells_query(["item_id", "cate_id"], _HISTORY_OWNERS)}),
own AS ({ranked_tokens_query("FROM cells WHERE split = 'train'")}),
vocab AS ({shared_tokens_query("own", _HISTORY_OWNERS)})
{with_reserved_entries("vocab", "['item_id', 'cate_id']", "'reserved'")}"""


def _rank_tokens_by_batch(cells_query: str) -> str:
    return f"""
    SELECT feature,
        row_number() OVER (PARTITION BY feature ORDER BY added_in, cnt DESC, token) AS idx,
        token, added_in
    FROM (SELECT feature, token, {_SPLIT_ORDER_EXPR} AS added_in, count(*) AS cnt
          FROM ({cells_query}) WHERE token <> '' GROUP BY feature, token, split
          QUALIFY row_number() OVER (PARTITION BY feature, token ORDER BY added_in) = 1)"""


MERGED_VOCABULARIES = f"""
WITH vocab AS ({_rank_tokens_by_batch(_CATEGORICAL_CELLS)}) {with_reserved_entries("vocab", str(CATEGORICALS), "0")}"""

GROUP_IDS = f"""
WITH vocab AS ({_rank_tokens_by_batch(sequence_cells_query(["user_id"], []))})
SELECT sample_id, split, coalesce(idx, (SELECT count(*) + 1 FROM vocab)) AS group_idx
FROM seq_samples LEFT JOIN vocab ON token = user_id"""

MIN_COUNT_SWEEP = f"""
WITH judged AS (
    SELECT *, unnest([1, 2, 5, 10]) AS min_count
    FROM (SELECT *, count(*) FILTER (split = 'train' AND token <> '')
            OVER (PARTITION BY feature, token) AS in_train FROM ({_CATEGORICAL_CELLS})))
SELECT feature, min_count, count(DISTINCT token) FILTER (in_train >= min_count) + 2 AS vocab_size,
    count(*) FILTER (in_train < min_count AND split = 'train') AS train_unknown,
    count(*) FILTER (in_train < min_count AND split = 'valid') AS valid_unknown,
    count(*) FILTER (in_train < min_count AND split = 'test') AS test_unknown
FROM judged GROUP BY feature, min_count"""

FULL_LENGTH_HISTORY_IDS = f"""
WITH cells AS ({sequence_cells_query([], ["click_history"])}),
vocab AS ({ranked_tokens_query("FROM cells WHERE split = 'train'", min_count=2)})
SELECT sample_id,
    list_resize(ids, (SELECT coalesce(max(pos), 0) FROM cells WHERE split = 'train'), 0)
        AS history_ids
FROM ({encoded_cells_query("sample_id")})"""

IDENTITY_IDS = f"""
WITH cells AS ({sequence_cells_query(["cate_id"], ["cate_history"])}),
vocab AS (
    SELECT DISTINCT feature, try_cast(token AS BIGINT) AS idx, token FROM cells
    WHERE split = 'train' AND regexp_full_match(token, '[0-9]{{1,18}}')),
encoded AS MATERIALIZED ({encoded_cells_query("sample_id")})
SELECT sample_id, {feature_ids_expr("cate_id")}[1] AS cate_idx,
    list_resize({feature_ids_expr("cate_history")}, 50, 0) AS history_ids
FROM seq_samples s"""

_TRAIN_ITEMS = (
    "SELECT 'item' AS feature, item_id AS token FROM seq_samples WHERE split = 'train'"
)
_EXPANDED_VOCABULARY_CTE = f"""
WITH trained AS (
    {ranked_tokens_query(_TRAIN_ITEMS)}),
vectors AS (
    SELECT emb_key AS token, min(row_id) AS first_row, arg_max(emb_value, row_id) AS vector
    FROM pretrained_vectors WHERE feature = 'item_id' AND emb_key <> '' AND len(emb_value) = 16
    GROUP BY emb_key),
unknown AS (SELECT count(*) + 1 AS idx FROM trained),
expanded AS (
    SELECT idx, token, 'train' AS origin, vector FROM trained LEFT JOIN vectors USING (token)
    UNION ALL SELECT 0, '__PAD__', 'reserved', NULL
    UNION ALL SELECT idx, '__OOV__', 'reserved', NULL FROM unknown
    UNION ALL SELECT (FROM unknown) + row_number() OVER (ORDER BY first_row), token, 'pretrained',
        vector
    FROM vectors ANTI JOIN trained USING (token))"""
_ZERO_VECTOR = repeat_expr("0::FLOAT", 16)

EXPANDED_VOCABULARY = (
    f"{_EXPANDED_VOCABULARY_CTE} SELECT idx, token, origin FROM expanded"
)

PRETRAINED_MATRIX = f"""{_EXPANDED_VOCABULARY_CTE}
SELECT idx, token, coalesce(vector, {_ZERO_VECTOR}) AS embedding, vector IS NOT NULL AS has_vector
FROM expanded"""

PRETRAINED_LOOKUP = f"""{_EXPANDED_VOCABULARY_CTE}
SELECT sample_id, coalesce(idx, (FROM unknown)) AS idx, coalesce(vector, {_ZERO_VECTOR}) AS frozen_vector,
    CASE WHEN origin = 'pretrained' THEN {_ZERO_VECTOR} ELSE frozen_vector END AS trainable_vector
FROM seq_samples LEFT JOIN (FROM expanded WHERE origin <> 'reserved') ON token = item_id"""


_OUTPUT_DIMS = range(1, 11)
FUSED_EMBEDDINGS = f"""
WITH looked_up AS ({PRETRAINED_LOOKUP}),
planes AS (SELECT list(plane::DOUBLE[] ORDER BY bit_no) AS w FROM hash_planes),
inputs AS (
    SELECT sample_id, idx, frozen_vector::DOUBLE[] AS frozen, w,
        coalesce(item_vector[1:10], {repeat_expr("0", 10)})::DOUBLE[] AS learnt
    FROM planes, looked_up LEFT JOIN (FROM item_info WHERE item_index <= (
        SELECT count(DISTINCT token) + 1 FROM ({_TRAIN_ITEMS}) WHERE token <> ''))
        ON item_index = idx)
SELECT sample_id, idx,
    {list_expr("list_dot_product(frozen, [p[{0}] FOR p IN w[1:16]])", _OUTPUT_DIMS)} AS init_vector,
    {list_expr("list_dot_product(frozen, [p[{0}] FOR p IN w[1:16]]) + learnt[{0}]", _OUTPUT_DIMS)}
        AS sum_vector,
    {list_expr("list_dot_product(frozen || learnt, [p[{0}] FOR p IN w[1:26]])", _OUTPUT_DIMS)}
        AS concat_vector
FROM inputs"""
