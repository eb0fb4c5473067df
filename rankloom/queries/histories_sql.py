"""DuckDB reference SQL for the jobs in `histories`."""

from rankloom.queries.shared_sql import (
    finite_or_zero,
    last,
    left_pad_expr,
    list_expr,
    repeat_expr,
)

_DIMS = range(1, 17)
_ZERO_VECTOR = repeat_expr("0::DOUBLE", 16)


def _weighted_sum_expr(weight: str = "1") -> str:
    """Build the weighted sum of the vectors `v` in a group, or a zero vector if there are none."""
    return list_expr(f"coalesce(sum(({weight}) * v[{{0}}]), 0)", _DIMS)


def _signature_expr(vector: str) -> str:
    return f"""(SELECT sum(CASE WHEN list_dot_product({vector}, plane::DOUBLE[]) > 0
        THEN 1::BIGINT << bit_no ELSE 0 END)::BIGINT FROM hash_planes)"""


def _known(max_len: int) -> str:
    """Join samples to user sequences, adding each sample's `history` and its `positions` there."""
    return f"""
    SELECT *, least(seq_len, coalesce(len(full_item_seq), 0)) AS n_known,
        range(greatest(1, n_known - {max_len} + 1), n_known + 1) AS positions,
        [coalesce(i, 0) FOR i IN {last("full_item_seq[1:n_known]", max_len)}] AS history
    FROM long_samples LEFT JOIN user_info USING (user_index)"""


def _history_entries_cte(max_len: int) -> str:
    """Build the history CTEs: `entries` has one row per history item that has a vector `v`, and
    `padded` adds a null row for each sample with no entries."""
    return f"""
    WITH items AS MATERIALIZED (
        SELECT item_index AS item, item_vector::DOUBLE[] AS v,
            {_signature_expr("item_vector::DOUBLE[]")} AS bits
        FROM item_info WHERE item_vector IS NOT NULL),
    places AS (
        SELECT sample_id, item_index, n_known, unnest(positions)::INT AS pos,
            unnest(history) AS item
        FROM ({_known(max_len)})),
    entries AS MATERIALIZED (
        SELECT sample_id, n_known, pos, e.item, e.v, e.bits, t.v IS NOT NULL AS has_target,
            list_dot_product(e.v, coalesce(t.v, {_ZERO_VECTOR})) AS score,
            xor(e.bits, coalesce(t.bits, 0)) AS differing
        FROM places p JOIN items e ON e.item = p.item AND p.item <> 0
        LEFT JOIN items t ON t.item = p.item_index),
    padded AS (SELECT sample_id, e.* EXCLUDE (sample_id) FROM long_samples LEFT JOIN entries e
        USING (sample_id))"""


def _ordered_list_expr(value: str, order_by: str) -> str:
    return f"coalesce(list({value} ORDER BY {order_by}) FILTER (pos IS NOT NULL), [])"


def _attention_query(max_len: int, top_k: int) -> str:
    return f"""{_history_entries_cte(max_len)},
    chosen AS (
        FROM padded
        QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY score DESC, pos) <= {top_k})
    SELECT sample_id, count(pos)::INT AS n_items, {_weighted_sum_expr("weight")} AS interest
    FROM (SELECT *, exp(score / 4) / sum(exp(score / 4)) OVER (PARTITION BY sample_id) AS weight
        FROM chosen)
    GROUP BY sample_id"""


def _pretrained(feature: str) -> str:
    return f"""
    SELECT emb_key AS token, arg_max(emb_value, row_id)::DOUBLE[] AS v FROM pretrained_vectors
    WHERE feature = '{feature}' AND emb_key <> '' AND len(emb_value) = 16 GROUP BY emb_key"""


LONG_HISTORY_INPUTS = f"""
WITH padded AS (
    SELECT sample_id, split, coalesce(label, 0) AS label, item_index,
        {left_pad_expr("history", "(SELECT least(50, max(seq_len)) FROM long_samples)")} AS ids
    FROM ({_known(50)})),
described AS (
    SELECT sample_id, list(coalesce(cate_id, 0) ORDER BY pos) AS cate_seq,
        list(coalesce(brand_id, 0) ORDER BY pos) AS brand_seq,
        list(coalesce(tag_ids, []) ORDER BY pos) AS tag_seq
    FROM (SELECT sample_id, unnest(ids || [item_index]) AS item, unnest(range(len(ids) + 1)) AS pos
        FROM padded)
    LEFT JOIN (FROM item_info WHERE item_index <> 0) ON item_index = item GROUP BY sample_id)
SELECT sample_id, split, label, ids || [item_index] AS item_seq,
    [i > 0 FOR i IN ids] AS history_mask,
    cate_seq, brand_seq, tag_seq
FROM padded JOIN described USING (sample_id)"""

TIME_WINDOW_MASKS = f"""
WITH judged AS (
    SELECT sample_id, history, CASE WHEN len([i FOR i IN history IF i <> 0]) = 0 THEN [true]
        ELSE [coalesce(full_item_seq[p] <> 0 AND sample_ms - full_time_seq[p] >= 86400000, false)
              FOR p IN positions] END AS kept FROM ({_known(50)}))
SELECT sample_id, {left_pad_expr("history", 50)} AS item_seq,
    {left_pad_expr("kept", 50, "false")} AS keep_mask,
    len([k FOR k IN kept IF k])::INT AS n_kept
FROM judged"""

NEXT_ITEM_PAIRS = f"""
WITH steps AS (
    SELECT sample_id, pos::INT AS pos, full_item_seq[pos] AS item_index,
        full_item_seq[pos + 1] AS positive, neg_item_seq[pos + 1] AS negative
    FROM (SELECT sample_id, full_item_seq, neg_item_seq, n_known, unnest(positions) AS pos
          FROM ({_known(50)}) WHERE split = 'train')
    WHERE pos < n_known AND item_index <> 0 AND positive <> 0)
SELECT sample_id, pos, 1 AS label, item_index, positive AS next_item FROM steps
UNION ALL SELECT sample_id, pos, 0, item_index, negative FROM steps WHERE negative <> 0"""

HISTORY_SUMS_AND_MEANS = f"""{_history_entries_cte(50)}
SELECT *, [x / (n_items + 1e-12) FOR x IN sum_vector] AS mean_vector
FROM (SELECT sample_id, count(pos)::INT AS n_items, {_weighted_sum_expr()} AS sum_vector FROM padded
    GROUP BY sample_id)"""

LAST_AND_MAX_VECTORS = f"""{_history_entries_cte(50)}
SELECT sample_id, coalesce(arg_max(v, pos), {_ZERO_VECTOR})::FLOAT[] AS last_vector,
    {list_expr("coalesce(max(v[{0}]), 0)::FLOAT", _DIMS)} AS max_vector
FROM padded GROUP BY sample_id"""

SHORT_TERM_INTERESTS = _attention_query(49, 49)
TOP_K_INTERESTS = _attention_query(1000, 50)

PRETRAINED_HISTORY_MEANS = f"""
SELECT sample_id, count(v)::INT AS n_found,
    {list_expr("coalesce(avg(v[{0}]), 0)", _DIMS)} AS mean_vector
FROM (SELECT sample_id,
    unnest({last("string_split(coalesce(click_history, ''), '^')", 50)}) AS token
      FROM seq_samples)
LEFT JOIN ({_pretrained("item_id")}) USING (token) GROUP BY sample_id"""

WEIGHTED_VECTOR_SUMS = f"""
WITH pairs AS (
    SELECT row_id, unnest({last("user_int_feats_62", 50)})::VARCHAR AS token,
        unnest({last("user_dense_feats_62", 50)})::DOUBLE AS x
    FROM impressions WHERE len(user_int_feats_62) = len(user_dense_feats_62))
SELECT row_id, count(v)::INT AS n_found, {_weighted_sum_expr(finite_or_zero("x"))} AS pooled
FROM impressions LEFT JOIN pairs USING (row_id)
LEFT JOIN ({_pretrained("user_int_feats_62")}) USING (token) GROUP BY row_id"""

SOFT_SEARCH_RESULTS = f"""{_history_entries_cte(1000)}
SELECT sample_id, {_ordered_list_expr("pos", "score DESC, pos")}[1:50] AS positions,
    {_ordered_list_expr("item", "score DESC, pos")}[1:50] AS top_items,
    {_ordered_list_expr("score", "score DESC, pos")}[1:50] AS scores, {_weighted_sum_expr("score")} AS pooled
FROM padded GROUP BY sample_id"""

ITEM_SIGNATURES = f"""
SELECT item_index, {_signature_expr("item_vector::DOUBLE[]")} AS signature
FROM item_info WHERE item_vector IS NOT NULL"""

HASHED_SEARCH_RESULTS = f"""{_history_entries_cte(1000)}
SELECT sample_id, {_ordered_list_expr("pos", "distance, pos")}[1:50] AS positions,
    {_ordered_list_expr("item", "distance, pos")}[1:50] AS top_items,
    {_ordered_list_expr("distance", "distance, pos")}[1:50] AS distances
FROM (SELECT *, bit_count(differing)::INT AS distance FROM padded) GROUP BY sample_id"""

COLLISION_POOLS = f"""{_history_entries_cte(1000)},
sums AS (
    SELECT sample_id, [count(*) FILTER (in_a = 1), count(*) FILTER (in_b = 1)]::INT[] AS collisions,
        {_weighted_sum_expr("in_a")} AS a, {_weighted_sum_expr("in_b")} AS b
    FROM (SELECT *, (differing & 15 = 0)::INT AS in_a, (differing & 240 = 0)::INT AS in_b
        FROM padded)
    GROUP BY sample_id)
SELECT sample_id, collisions, [(a[d] + b[d]) / 2 FOR d IN range(1, 17)] AS pooled,
    [(a[d] / coalesce(nullif(sqrt(list_dot_product(a, a)), 0), 1)
        + b[d] / coalesce(nullif(sqrt(list_dot_product(b, b)), 0), 1)) / 2 FOR d IN range(1, 17)]
            AS pooled_unit
FROM sums"""

MULTI_INTEREST_RESULTS = f"""{_history_entries_cte(50)},
queries AS (
    SELECT sample_id, 'target' AS interest, coalesce(v, {_ZERO_VECTOR}) AS q
    FROM long_samples LEFT JOIN items ON item = item_index
    UNION ALL SELECT sample_id, 'global', {_weighted_sum_expr()} FROM padded GROUP BY sample_id
    UNION ALL SELECT sample_id, 'short', {_weighted_sum_expr("(pos > n_known - 16)::INT")} FROM padded
    GROUP BY sample_id),
nearest AS (
    SELECT sample_id, interest, pos, item, bit_count(xor(bits, query_bits))::INT AS distance
    FROM (SELECT *, {_signature_expr("q")} AS query_bits FROM queries) JOIN padded USING (sample_id)
    QUALIFY row_number() OVER (PARTITION BY sample_id, interest ORDER BY distance, pos) <= 4)
SELECT sample_id, interest, {_ordered_list_expr("pos", "pos")} AS positions,
    {_ordered_list_expr("item", "pos")} AS top_items,
    {_ordered_list_expr("distance", "pos")} AS distances
FROM nearest GROUP BY sample_id, interest"""

HASHED_SEARCH_RECALL = f"""{_history_entries_cte(1000)},
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY sample_id, hash_bits ORDER BY score DESC, pos) AS exact,
        row_number() OVER (PARTITION BY sample_id, hash_bits
            ORDER BY bit_count(differing % (1::BIGINT << hash_bits)), pos) AS hashed
    FROM (SELECT sample_id, pos, score, differing, unnest([8, 16, 32]) AS hash_bits
          FROM entries WHERE has_target)),
shares AS (
    SELECT hash_bits, count(*) FILTER (exact <= 50 AND hashed <= 50) / 50 AS share
    FROM ranked GROUP BY sample_id, hash_bits HAVING count(*) > 50)
SELECT hash_bits, count(share) AS n_samples, avg(share) AS recall
FROM unnest([8, 16, 32]) sizes(hash_bits) LEFT JOIN shares USING (hash_bits) GROUP BY hash_bits"""

_LOGIT_EXPR = (
    "list_sum([user_vector[d]::DOUBLE * item_vector[d] FOR d IN range(1, 17)])"
)

TWO_TOWER_SCORES = f"""
SELECT sample_id, {_LOGIT_EXPR} AS logit, 1 / (1 + exp(-logit)) AS y_pred
FROM long_samples LEFT JOIN user_info USING (user_index) LEFT JOIN item_info USING (item_index)"""

TOP_ITEMS = f"""
SELECT user_index, item_rank::INT AS item_rank, item_index, logit, 1 / (1 + exp(-logit)) AS y_pred
FROM (SELECT user_index, item_index, {_LOGIT_EXPR} AS logit,
        row_number() OVER (PARTITION BY user_index ORDER BY logit DESC, item_index) AS item_rank
      FROM user_info JOIN item_info ON item_index <> 0
      WHERE user_vector IS NOT NULL AND item_vector IS NOT NULL)
WHERE item_rank <= 10"""

HISTORY_STARTS_WITH_VECTORS = f"""
WITH cut AS (
    SELECT *, (SELECT least(50, max(seq_len)) FROM long_samples) AS width,
        coalesce(full_item_seq[1:least(50, seq_len)], []) AS known
    FROM long_samples LEFT JOIN user_info USING (user_index)),
padded AS (
    SELECT *, [coalesce(known[i], 0) FOR i IN range(1, width + 1)] AS history FROM cut),
entries AS (
    SELECT sample_id, unnest(history || [item_index]) AS item_index, unnest(range(width + 1)) AS i
    FROM padded),
along AS (
    SELECT sample_id, list(item_index ORDER BY i) AS item_seq,
        list(coalesce(cate_id, 0) ORDER BY i) AS cate_seq,
        list(coalesce(item_vector, {repeat_expr("0::FLOAT", 16)}) ORDER BY i) AS vector_seq
    FROM entries LEFT JOIN (FROM item_info WHERE item_index <> 0) USING (item_index)
    GROUP BY sample_id)
SELECT sample_id, split, coalesce(label, 0) AS label, coalesce(scene_id, 0) AS scene_id, item_seq,
    [i > 0 FOR i IN history] AS history_mask, cate_seq, vector_seq
FROM padded JOIN along USING (sample_id)"""
