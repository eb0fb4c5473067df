"""DuckDB reference queries for the jobs in `datasets`."""

from rankloom.queries.shared_sql import (
    categorical_cells_query,
    encoded_cells_query,
    feature_ids_expr,
    left_pad_expr,
    list_expr,
    ranked_tokens_query,
    sequence_cells_query,
    shared_tokens_query,
)
from rankloom.queries.tables import CATEGORICALS, NUMERICALS

_CSV_FIELD_PATTERN = """("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),"""
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_QUOTED_FIELD_PATTERN = """^"((?:[^"]|"")*)"(.*)$"""


def _valid_lines_query(lines_query: str) -> str:
    return f"""
    SELECT file_name, line_no, [nullif(f, '') FOR f IN fields[1:16]] AS categoricals,
        [try_cast(f AS DOUBLE) FOR f IN fields[17:79]] AS numericals,
        try_cast(fields[80] AS DOUBLE) AS click, try_cast(fields[81] AS DOUBLE) AS conversion
    FROM (SELECT *,
        [CASE WHEN f LIKE '"%' THEN replace(regexp_extract(f, '{_QUOTED_FIELD_PATTERN}', 1), '""', '"')
                || regexp_extract(f, '{_QUOTED_FIELD_PATTERN}', 2) ELSE f END
            FOR f IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN}', 1)] AS fields
          FROM ({lines_query}) WHERE regexp_full_match(line || ',', '(?:{_CSV_FIELD_PATTERN})*'))
    WHERE len(fields) = 81 AND list_bool_and([f = '' OR (regexp_full_match(f, '{_NUMBER_PATTERN}')
        AND coalesce(isfinite(try_cast(f AS DOUBLE)), false)) FOR f IN fields[17:81]])"""


def _encoded_categoricals_query(cells_query: str, key_cols: str) -> str:
    """Build a query that encodes long-format categoricals into one ID list per key and split."""
    return f"""
    WITH cells AS ({cells_query}), vocab AS ({ranked_tokens_query("FROM cells WHERE split = 'train'")})
    SELECT {key_cols}, split, list(coalesce(idx, n_tokens + 1, 1) ORDER BY n) AS ids
    FROM cells LEFT JOIN vocab USING (feature, token)
    LEFT JOIN (SELECT feature, count(*) AS n_tokens FROM vocab GROUP BY 1) USING (feature)
    GROUP BY ALL"""


ROWS_PER_FILE = _valid_lines_query("""
    FROM csv_lines WHERE line_no <> 1
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) <= 100""")

_CSV_CELLS = """
SELECT file_name, line_no, split_part(file_name, '/', 1) AS split, unnest(range(16)) AS n,
    unnest(range(16)) AS feature, unnest(categoricals) AS token FROM good"""
_LABEL_EXPRS = "coalesce(click, 0) AS click, coalesce(conversion, 0) AS conversion"

CSV_DATASET = f"""
WITH good AS MATERIALIZED ({_valid_lines_query("FROM csv_lines WHERE line_no <> 1")})
SELECT file_name, line_no, split, {_LABEL_EXPRS}, ids AS categoricals,
    [coalesce(x, 0) FOR x IN numericals] AS numericals
FROM good JOIN ({_encoded_categoricals_query(_CSV_CELLS, "file_name, line_no")})
    USING (file_name, line_no)"""

SEQUENTIALLY_SPLIT_DATASET = f"""
WITH shares AS (
    SELECT * REPLACE (CASE WHEN from_end <= n // 10 THEN 'test'
        WHEN from_end <= 2 * (n // 10) THEN 'valid' ELSE 'train' END AS split)
    FROM (SELECT *, row_number() OVER (ORDER BY sample_id DESC) AS from_end, count(*) OVER () AS n
          FROM task_samples))
SELECT sample_id, split AS new_split, {_LABEL_EXPRS}, ids AS categoricals,
    {list_expr("coalesce({0}, 0)", NUMERICALS)} AS numericals
FROM shares
JOIN ({_encoded_categoricals_query(categorical_cells_query("shares", "sample_id, split"), "sample_id")})
USING (sample_id, split)"""

ENCODED_CATEGORICALS = f"""
SELECT sample_id, split, {_LABEL_EXPRS},
    {", ".join(f"ids[{i}] AS {name}" for i, name in enumerate(CATEGORICALS, 1))}
FROM task_samples
JOIN ({_encoded_categoricals_query(categorical_cells_query("task_samples", "sample_id, split"), "sample_id")})
USING (sample_id, split)"""

_HISTORY_OWNERS = {"click_history": "item_id", "cate_history": "cate_id"}
_CATEGORICAL_FEATURES = ["user_id", "item_id", "cate_id", "brand"]
_TRAIN_PRICE_STATS = """
SELECT min(x) AS low, max(x) AS high, avg(x) AS mean, stddev_pop(x) AS deviation
FROM (SELECT coalesce(price, 0) AS x FROM seq_samples WHERE split = 'train') WHERE isfinite(x)"""

SEQUENCE_DATASET = f"""
WITH cells AS ({sequence_cells_query(_CATEGORICAL_FEATURES, _HISTORY_OWNERS)}),
own AS ({ranked_tokens_query("FROM cells WHERE split = 'train'")}),
vocab AS ({shared_tokens_query("own", _HISTORY_OWNERS)}),
encoded AS MATERIALIZED ({encoded_cells_query("sample_id", _HISTORY_OWNERS)}),
prices AS ({_TRAIN_PRICE_STATS})
SELECT sample_id, split, coalesce(label, 0) AS label,
    {", ".join(f"{feature_ids_expr(name)}[1] AS {name}" for name in _CATEGORICAL_FEATURES)},
    (coalesce(price, 0) - (SELECT coalesce(mean, 0) FROM prices))
        / (SELECT CASE WHEN low < high THEN deviation ELSE 1 END FROM prices) AS price,
    {", ".join(f"{left_pad_expr(feature_ids_expr(name), 50)} AS {name}" for name in _HISTORY_OWNERS)}
FROM seq_samples s"""

ENCODED_HELD_OUT_ROWS = f"""
WITH cells AS ({sequence_cells_query(["item_id", "brand"], ["click_history"])}),
vocab AS ({ranked_tokens_query("FROM cells WHERE split = 'train'")}),
encoded AS MATERIALIZED ({encoded_cells_query("sample_id")}),
prices AS ({_TRAIN_PRICE_STATS})
SELECT sample_id, split, {feature_ids_expr("item_id")}[1] AS item_id, {feature_ids_expr("brand")}[1] AS brand,
    (coalesce(price, 0) - (SELECT coalesce(low, 0) FROM prices))
        / (SELECT CASE WHEN low < high THEN high - low ELSE 1 END FROM prices) AS price,
    list_resize({feature_ids_expr("click_history")}, 50, 0) AS click_history
FROM seq_samples s WHERE split <> 'train'"""

DECLARED_ID_USAGE = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, idx,
        CASE WHEN idx = {vocab_size - 1} THEN '__OOV__' ELSE idx::VARCHAR END AS token,
        count(used) AS n_rows
    FROM range({vocab_size}) ids(idx) LEFT JOIN (
        SELECT CASE WHEN {name} IS NULL THEN 0 WHEN {name} BETWEEN 0 AND {vocab_size - 2} THEN {name}
            ELSE {vocab_size - 1} END AS used FROM long_samples) ON used = idx
    GROUP BY idx""" for name, vocab_size in (("scene_id", 14), ("hour_id", 26)))

FEATURE_CATALOGUE = f"""
WITH cells AS (
    FROM ({sequence_cells_query(_CATEGORICAL_FEATURES, _HISTORY_OWNERS)}) WHERE split = 'train'),
features(feature, feature_type, counted) AS (VALUES
    ('user_id', 'meta', []), ('price', 'numeric', []),
    ('item_id', 'categorical', ['item_id', 'click_history']),
    ('cate_id', 'categorical', ['cate_id']), ('brand', 'categorical', ['brand']),
    ('click_history', 'sequence', ['item_id', 'click_history']),
    ('cate_history', 'sequence', ['cate_history'])),
sized AS (
    SELECT feature, feature_type,
        CASE WHEN len(counted) > 0 THEN (SELECT count(DISTINCT token) + 2 FROM cells c
            WHERE token <> '' AND list_contains(counted, c.feature)) END AS vocab_size,
        (CASE feature WHEN 'click_history' THEN 50 WHEN 'cate_history' THEN
            (SELECT coalesce(max(pos), 0) FROM cells WHERE feature = 'cate_history') END)::INT
                AS max_len
    FROM features)
SELECT *, 6 AS num_fields,
    (1 + sum(vocab_size) FILTER (feature <> 'click_history') OVER ())::BIGINT AS total_features,
    (5 + sum(max_len) OVER ())::INT AS input_length
FROM sized"""

ROW_BLOCKS = """
WITH placed AS (
    SELECT split, sample_id, (row_number() OVER (PARTITION BY split ORDER BY sample_id) - 1)
        // ((count(*) OVER () + 39) // 40) AS block FROM task_samples)
SELECT split, block::INT AS block_no, count(*) AS n_rows, min(sample_id) AS first_sample_id,
    max(sample_id) AS last_sample_id,
        (sum(count(*)) OVER (PARTITION BY split))::BIGINT AS split_rows,
    count(*) OVER (PARTITION BY split) AS split_blocks,
        (split_rows + 9999) // 10000 AS split_batches
FROM placed GROUP BY split, block"""
