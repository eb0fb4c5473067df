"""Data profiling for the raw log: label distribution, dense list shapes and token counts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame

from rankloom.functions import lists, numbers, sql
from rankloom.operators.vocabulary import count_stacked_tokens
from rankloom.sources.raw_layout import RawLayout
from rankloom.tasks import create_local_df

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14


def label_expr(layout: RawLayout) -> str:
    return f"if({sql.quote(layout.label_type)} = {layout.positive_type}, 1.0F, 0.0F)"


def code_text_expr(value_expr: str, value_type: str) -> str:
    """Return SQL that formats a code as an integer string, or '0' if it is not a finite number."""
    if value_type in INTEGER_TYPES:
        return f"string(coalesce({value_expr}, 0))"
    if value_type == "string":
        return f"coalesce(string({numbers.parse_integer(value_expr)}), {numbers.to_integer_string(value_expr)})"
    return numbers.to_integer_string(value_expr)


def code_list_expr(array_expr: str, array_type: str) -> str:
    """Return SQL that normalizes an id list's elements to integers, integer strings or nulls."""
    element_type = _get_element_type(array_type)
    if element_type in INTEGER_TYPES:
        return array_expr
    return f"transform({array_expr}, c -> {code_text_expr('c', element_type)})"


def count_labels(log_df: DataFrame, layout: RawLayout) -> DataFrame:
    """Count impressions per non-null label type, along with the binary label each type maps to."""
    labeled_df = log_df.where(f"{sql.quote(layout.label_type)} IS NOT NULL")
    counts_df = sql.aggregate(labeled_df, [layout.label_type], "count(*) AS n_rows")
    return counts_df.selectExpr(
        layout.label_type, f"double({label_expr(layout)}) AS label", "n_rows"
    )


def profile_dense_lists(log_df: DataFrame, layout: RawLayout) -> DataFrame:
    """Profile each dense column's list lengths in one pass, and infer its kind and feature type."""
    columns = list(layout.dense_lists.values())
    lengths_df = sql.stack(
        log_df, (lists.length(sql.quote(name)) for name in columns), "n"
    )
    # Placeholder rows keep every column in the output even if the log is empty.
    placeholders_df = log_df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id)", "int(NULL)"
    )
    profiles_df = sql.aggregate(
        lengths_df.union(placeholders_df),
        ["slot"],
        "count_if(n > 0) AS valid_rows",
        "count_if(n = 0) AS null_rows",
        "sort_array(collect_set(nullif(n, 0))) AS lengths",
    )
    paired_cols = [layout.paired_ids.get(fid) for fid in layout.dense_lists]
    paired_col_expr = f"string({sql.literal(paired_cols)}[slot])"
    kind_expr = f"""CASE WHEN valid_rows = 0 THEN 'empty' WHEN {paired_col_expr} IS NOT NULL THEN 'paired_seq'
                    WHEN size(lengths) = 1 THEN 'fixed' ELSE 'variable' END"""
    return profiles_df.selectExpr(
        f"string({sql.literal(columns)}[slot]) AS column_name",
        "* EXCEPT (slot)",
        "coalesce(array_max(lengths), 0) AS max_dim",
        f"{kind_expr} AS kind",
        f"if({kind_expr} = 'fixed', 'embedding', 'dense_seq') AS feature_type",
        f"if({kind_expr} = 'paired_seq', {paired_col_expr}, NULL) AS paired_with",
    )


def get_id_columns(layout: RawLayout) -> list[str]:
    return [*layout.entities, *layout.scalars, *layout.id_lists]


def _tokens(
    log_df: DataFrame, layout: RawLayout
) -> Iterator[tuple[list[str], DataFrame]]:
    """Group the id columns by data type and yield each group's names and (slot, token) rows.

    Integer tokens are not cast to strings, since integers are much cheaper to aggregate.
    """
    dtypes, columns_by_type = dict(log_df.dtypes), {}
    for name in get_id_columns(layout):
        columns_by_type.setdefault(dtypes[name], []).append(name)
    for dtype, columns in columns_by_type.items():
        codes_df = sql.stack(log_df, map(sql.quote, columns), "code")
        if dtype != _get_element_type(dtype):
            truncated = lists.last_n("code", layout.max_len)
            codes_df = codes_df.selectExpr("slot", f"explode({truncated}) AS code")
            dtype = _get_element_type(dtype)
        token_expr = (
            "coalesce(bigint(code), 0L)"
            if dtype in INTEGER_TYPES
            else code_text_expr("code", dtype)
        )
        yield columns, codes_df.selectExpr("slot", f"{token_expr} AS token")


def count_raw_tokens(log_df: DataFrame, layout: RawLayout) -> DataFrame:
    """Return (feature, token, cnt) for every id column, counting the tokens preprocessing keeps."""
    count_dfs = [
        count_stacked_tokens(tokens_df, columns).selectExpr(
            "feature", "string(token) AS token", "cnt"
        )
        for columns, tokens_df in _tokens(log_df, layout)
    ]
    return reduce(DataFrame.union, count_dfs)


def estimate_vocabulary_sizes(log_df: DataFrame, layout: RawLayout) -> DataFrame:
    """Return exact token counts and approximate vocabulary sizes, shuffling only HLL sketches."""
    reserved_counts = [(name, 0, 2) for name in get_id_columns(layout)]
    sizes_df = create_local_df(
        log_df.sparkSession, reserved_counts, "feature string, n bigint, ids bigint"
    )
    approx_distinct = (
        f"hll_sketch_estimate(hll_sketch_agg(token, {SKETCH_BITS})) AS ids"
    )
    for columns, tokens_df in _tokens(log_df, layout):
        estimates_df = sql.aggregate(
            tokens_df, ["slot"], "count(*) AS n", approx_distinct
        )
        sizes_df = sizes_df.union(
            estimates_df.selectExpr(f"{sql.literal(columns)}[slot]", "n", "ids")
        )
    return sql.aggregate(
        sizes_df, ["feature"], "sum(n) AS n_tokens", "sum(ids) AS vocab_size"
    )


def _get_element_type(column_type: str) -> str:
    return column_type.removeprefix("array<").removesuffix(">")
