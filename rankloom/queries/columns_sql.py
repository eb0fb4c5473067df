"""DuckDB reference queries for the jobs in `columns`."""

from rankloom.queries.shared_sql import NUMERICAL_CELLS

FILLED_AND_DERIVED_COLUMNS = """
SELECT sample_id, coalesce(label, 0) AS label,
    coalesce(array_to_string([coalesce(t::VARCHAR, '') FOR t IN tag_ids], '^'), '') AS tag_ids,
    CASE WHEN regexp_full_match(cate_id, '[+-]?[0-9]{1,18}') THEN cate_id::BIGINT ELSE 0 END
        AS cate_number,
    coalesce(item_id, '') AS item_copy, coalesce(price, 0) AS price,
        coalesce(brand, 'unknown') AS brand
FROM seq_samples"""

ITEM_AND_USER_FEATURES = (
    "SELECT sample_id, cate_id, item_id, click_history, label FROM seq_samples"
)

TIME_AND_LAST_CLICK = """
SELECT sample_id, coalesce(hour(make_timestamp(epoch_us(shown_at))), 0) AS hour_of_day,
    coalesce(isodow(make_timestamp(epoch_us(shown_at)))::VARCHAR, '') AS day_of_week,
    coalesce([t FOR t IN string_split(click_history, '^') IF t <> ''][-1], '') AS last_click
FROM seq_samples"""

SIGNED_LOGARITHMS = f"""
SELECT sample_id,
    list(CASE WHEN isnan(x) THEN 0 ELSE sign(x) * ln(1 + abs(x)) END ORDER BY n) AS scaled
FROM ({NUMERICAL_CELLS}) GROUP BY sample_id"""


def _scaling_query(offset_expr: str, scale_expr: str) -> str:
    return f"""
    WITH cells AS ({NUMERICAL_CELLS}),
    fitted AS (
        SELECT n, CASE WHEN min(x) = max(x) THEN min(x) ELSE {offset_expr} END AS shift,
            CASE WHEN min(x) = max(x) THEN 1 ELSE {scale_expr} END AS unit
        FROM cells WHERE split = 'train' AND isfinite(x) GROUP BY n)
    SELECT sample_id, list(coalesce((x - shift) / unit, x) ORDER BY n) AS scaled
    FROM cells LEFT JOIN fitted USING (n) GROUP BY sample_id"""


STANDARD_SCALED = _scaling_query("avg(x)", "stddev_pop(x)")
MIN_MAX_SCALED = _scaling_query("min(x)", "max(x) - min(x)")

DECILE_BUCKETS = f"""
WITH cells AS ({NUMERICAL_CELLS}),
sorted AS (SELECT n, list(x ORDER BY x) AS xs FROM cells WHERE split = 'train' AND isfinite(x)
    GROUP BY n),
fitted AS (
    SELECT n, [xs[t // 10 + 1] + (xs[(t + 9) // 10 + 1] - xs[t // 10 + 1]) * (t % 10) / 10
        FOR t IN [k * (len(xs) - 1) FOR k IN range(1, 10)]] AS boundaries FROM sorted)
SELECT sample_id,
    list(CASE WHEN NOT isnan(x) THEN len([b FOR b IN boundaries IF b <= x])::INT END ORDER BY n)
        AS buckets
FROM cells LEFT JOIN fitted USING (n) GROUP BY sample_id"""
