"""DuckDB reference SQL for the jobs in `raw_log`."""

from rankloom.queries.raw_log import ITEM_HISTORY_TARGETS, PAIRED_DENSE_COLUMNS
from rankloom.queries.shared_sql import (
    encoded_cells_query,
    finite_or_zero,
    last,
    left_pad_expr,
    list_expr,
    ranked_tokens_query,
    repeat_expr,
    shared_tokens_query,
    with_reserved_entries,
)
from rankloom.sources.raw_layout import IMPRESSION_LOG_LAYOUT as LOG

_CODE_TEMPLATE = (
    "CASE WHEN isfinite({0}::DOUBLE) THEN trunc({0})::HUGEINT::VARCHAR ELSE '0' END"
)
_JOINED_IDS_TEMPLATE = (
    f"coalesce(array_to_string([coalesce(i, 0) FOR i IN {last('{0}', 50)}], '^'), '')"
)
_ID_COLUMNS = [*LOG.entities, *LOG.scalars, *LOG.id_lists]


def _dense_list_expr(name: str) -> str:
    def sanitize(array: str) -> str:
        return f"[({finite_or_zero('x')})::FLOAT FOR x IN {array}]"

    if name in PAIRED_DENSE_COLUMNS:
        return sanitize(last(name, 50))
    return f"""CASE WHEN {name}_dim IS NULL THEN {sanitize(last(name, 50))}
        WHEN len({name}) > 0 THEN {sanitize(name)} ELSE {repeat_expr("0::FLOAT", f"{name}_dim")} END"""


_FIXED_DIMS = ", ".join(
    f"""(SELECT max(len({name})) FROM impressions WHERE len({name}) > 0
         HAVING count(DISTINCT len({name})) = 1) AS {name}_dim"""
    for name in LOG.dense_lists.values()
    if name not in PAIRED_DENSE_COLUMNS
)

PREPARED_IMPRESSIONS = f"""
SELECT row_id,
    CASE WHEN place <= n * 8 // 10 THEN 'train' WHEN place <= n * 9 // 10 THEN 'valid'
         ELSE 'test' END AS split,
    (CASE WHEN label_type = 2 THEN 1 ELSE 0 END)::FLOAT AS label,
    {_CODE_TEMPLATE.format("user_id")} AS user_id, {_CODE_TEMPLATE.format("item_id")} AS item_id,
    {list_expr(_CODE_TEMPLATE, LOG.scalars)} AS scalars, {list_expr(_JOINED_IDS_TEMPLATE, LOG.id_lists)} AS id_lists,
    [{", ".join(map(_dense_list_expr, LOG.dense_lists.values()))}] AS dense_lists
FROM (SELECT *, row_number() OVER (ORDER BY coalesce(event_time, 0), row_id) AS place,
        count(*) OVER () AS n, {_FIXED_DIMS} FROM impressions)"""

_PAIRED_POSITIONS = [
    i
    for i, name in enumerate(LOG.dense_lists.values(), 1)
    if name in PAIRED_DENSE_COLUMNS
]

WIDE_DATASET = f"""
WITH prepared AS MATERIALIZED ({PREPARED_IMPRESSIONS}),
texts AS (
    SELECT row_id, split, unnest({_ID_COLUMNS}) AS feature,
        string_split(unnest([user_id, item_id] || scalars || id_lists), '^') AS tokens
        FROM prepared),
cells AS MATERIALIZED (
    SELECT row_id, split, feature, true AS in_list, unnest(tokens) AS token,
        generate_subscripts(tokens, 1) AS pos FROM texts),
own AS ({ranked_tokens_query("FROM cells WHERE split = 'train'")}),
vocab AS ({shared_tokens_query("own", ITEM_HISTORY_TARGETS)}),
encoded AS (
    SELECT row_id, list(ids ORDER BY list_position({_ID_COLUMNS}, feature)) AS all_ids
    FROM ({encoded_cells_query("row_id", ITEM_HISTORY_TARGETS)}) GROUP BY row_id)
SELECT row_id, split, label, all_ids[1][1] AS user_id, all_ids[2][1] AS item_id,
    flatten(all_ids[3:50]) AS scalars,
        [{left_pad_expr("ids", 50)} FOR ids IN all_ids[51:]] AS id_lists,
    list_select(dense_lists, {_PAIRED_POSITIONS}) AS dense_lists
FROM prepared JOIN encoded USING (row_id)"""

_ALL_TEXTS_EXPR = f"{list_expr(_CODE_TEMPLATE, [*LOG.entities, *LOG.scalars])} || {list_expr(_JOINED_IDS_TEMPLATE, LOG.id_lists)}"

WIDE_VOCABULARY = f"""
WITH texts
    AS (SELECT unnest({_ID_COLUMNS}) AS feature, unnest({_ALL_TEXTS_EXPR}) AS text FROM impressions),
vocab AS MATERIALIZED (
    {ranked_tokens_query("SELECT feature, unnest(string_split(text, '^')) AS token FROM texts")})
{with_reserved_entries("vocab", str(_ID_COLUMNS), "0")}"""

LABEL_DISTRIBUTION = """
SELECT label_type, (label_type = 2)::DOUBLE AS label, count(*) AS n_rows
FROM impressions WHERE label_type IS NOT NULL GROUP BY label_type"""

_DENSE_LISTS = " UNION ALL ".join(
    f"SELECT row_id, {fid} AS fid, {name} AS dense FROM impressions"
    for fid, name in LOG.dense_lists.items()
)
_PAIRS = " UNION ALL ".join(
    f"""SELECT row_id, user_id, {fid} AS fid, coalesce({id_col}, []) AS ids,
        coalesce({dense_col}, []) AS dense FROM impressions"""
    for fid, (id_col, dense_col) in LOG.pairs.items()
)

DENSE_LIST_PROFILE = f"""
SELECT 'user_dense_feats_' || fid AS column_name,
    count(*) FILTER (len(dense) > 0) AS valid_rows, count(*) - valid_rows AS null_rows,
    coalesce(list_sort(list(DISTINCT len(dense)::INT) FILTER (len(dense) > 0)), []) AS lengths,
    coalesce(max(len(dense)), 0)::INT AS max_dim,
    CASE WHEN valid_rows = 0 THEN 'empty' WHEN fid IN {tuple(LOG.pairs)} THEN 'paired_seq'
         WHEN len(lengths) = 1 THEN 'fixed' ELSE 'variable' END AS kind,
    CASE WHEN kind = 'fixed' THEN 'embedding' ELSE 'dense_seq' END AS feature_type,
    CASE WHEN kind = 'paired_seq' THEN 'user_int_feats_' || fid END AS paired_with
FROM ({_DENSE_LISTS}) GROUP BY fid"""

MISALIGNED_PAIRS = f"""
SELECT row_id, fid, len(ids)::INT AS id_len, len(dense)::INT AS dense_len,
    ids[1:10] AS first_ids, dense[1:10] AS first_values
FROM ({_PAIRS}) WHERE len(ids) <> len(dense)"""

BUSIEST_USER_RECORD = f"""
WITH busiest AS (
    SELECT count(*) AS matched_rows, min(row_id) AS row_id FROM impressions
    WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY matched_rows DESC, user_id LIMIT 1)
SELECT fid, user_id, matched_rows, row_id, len(ids)::INT AS id_len, len(dense)::INT AS dense_len,
    id_len = dense_len AS is_aligned, ids[1:least(5, id_len, dense_len)] AS first_ids,
    dense[1:least(5, id_len, dense_len)] AS first_values
FROM ({_PAIRS}) JOIN busiest USING (row_id)"""

PAIRED_ID_WEIGHTS = f"""
SELECT row_id, fid, pos::INT AS pos, coalesce(id, 0) AS token_id,
    ({finite_or_zero("x")})::FLOAT AS weight
FROM (SELECT row_id, fid, generate_subscripts({last("ids", 50)}, 1) AS pos,
        unnest({last("ids", 50)}) AS id, unnest({last("dense", 50)}) AS x
      FROM ({_PAIRS}) WHERE len(ids) = len(dense))"""

DENSE_LIST_STATS = f"""
SELECT row_id, fid, coalesce(list_avg(logs), 0) AS mean_value, coalesce(logs[-1], 0) AS last_value,
    ln(1 + list_count(logs)) AS log_len
FROM (SELECT row_id, fid, [CASE WHEN isfinite(x) THEN sign(x) * ln(1 + abs(x::DOUBLE)) END
        FOR x IN {last("dense", 50)}] AS logs FROM ({_PAIRS}))"""

PADDED_PAIRS = f"""
WITH kept AS (
    SELECT row_id, fid, [coalesce(i, 0) FOR i IN {last("ids", 50)}] AS kept_ids,
        [coalesce(x, 'nan'::FLOAT) FOR x IN {last("dense", 50)}] AS kept_values,
        len([i FOR i IN kept_ids IF i <> 0])::INT AS valid_len FROM ({_PAIRS})),
widths AS (
    SELECT fid, greatest(1, max(valid_len)) AS id_width,
        greatest(1, max(len(kept_values))) AS value_width
    FROM kept GROUP BY fid)
SELECT row_id, fid, valid_len, {left_pad_expr("kept_ids", "id_width")} AS padded_ids,
    [i <> 0 FOR i IN padded_ids] AS id_mask,
    {left_pad_expr("kept_values", "value_width", "'nan'::FLOAT")} AS padded_values,
    [NOT isnan(x) FOR x IN padded_values] AS value_mask
FROM kept JOIN widths USING (fid)"""

K_MAX_VALUES = f"""
SELECT row_id, fid, list(pos::INT ORDER BY pos) AS positions, list(v ORDER BY pos) AS top_values
FROM (SELECT row_id, fid, pos, ({finite_or_zero("x")})::FLOAT AS v
      FROM (SELECT row_id, fid, unnest(dense) AS x, generate_subscripts(dense, 1) AS pos
            FROM ({_DENSE_LISTS}))
      QUALIFY row_number() OVER (PARTITION BY row_id, fid ORDER BY v DESC, pos) <= 3)
GROUP BY row_id, fid"""
