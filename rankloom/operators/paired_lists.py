"""Operators for the raw log's dense list columns and their paired id list columns."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from rankloom.functions import lists, numbers, sql
from rankloom.operators.raw_profile import INTEGER_TYPES
from rankloom.sources.raw_layout import RawLayout

logger = logging.getLogger(__name__)


def stack_pairs(log_df: DataFrame, layout: RawLayout) -> DataFrame:
    """Unpivot the log to one (key, fid, ids, dense) row per impression and paired field.

    Fields missing either column are skipped. Lists may be stored as arrays or delimited strings;
    null and blank values become empty arrays.
    """
    dtypes = dict(log_df.dtypes)

    def to_array_expr(col_name: str, element_type: str) -> str:
        if dtypes[col_name] == "string":
            return lists.parse_list(sql.quote(col_name), layout.splitter, element_type)
        return lists.or_empty(
            f"try_cast({sql.quote(col_name)} AS array<{element_type}>)"
        )

    structs = [
        sql.struct(
            fid=str(fid),
            ids=to_array_expr(ids_col, "bigint"),
            dense=to_array_expr(dense_col, "float"),
        )
        for fid, (ids_col, dense_col) in layout.pairs.items()
        if ids_col in dtypes and dense_col in dtypes
    ]
    empty_array = "cast(array() AS array<struct<fid: int, ids: array<bigint>, dense: array<float>>>)"
    return log_df.selectExpr(
        layout.key, f"inline({sql.array(structs) if structs else empty_array})"
    )


def find_misaligned_pairs(
    log_df: DataFrame, layout: RawLayout, preview_len: int = 10
) -> DataFrame:
    """Return the pairs whose id and dense lists differ in length, with a preview of each list."""
    return (
        stack_pairs(log_df, layout)
        .where("size(ids) != size(dense)")
        .selectExpr(
            layout.key,
            "fid",
            "size(ids) AS id_len",
            "size(dense) AS dense_len",
            f"slice(ids, 1, {preview_len}) AS first_ids",
            f"slice(dense, 1, {preview_len}) AS first_values",
        )
    )


def inspect_first_record_pairs(
    log_df: DataFrame,
    layout: RawLayout,
    user_id: str | None,
    user_col: str = "user_id",
    preview_len: int = 5,
) -> DataFrame:
    """Report pair alignment for a user's first impression. Returns no rows for an unknown user."""
    user_type = dict(log_df.dtypes)[user_col]
    user_expr = sql.literal(user_id)
    if user_type in INTEGER_TYPES:
        user_expr = f"try_cast({user_expr} AS {user_type})"
    user_df = log_df.where(f"{sql.quote(user_col)} = {user_expr}")
    n_rows, first_key = user_df.selectExpr("count(*)", f"min({layout.key})").collect()[
        0
    ]
    if not n_rows:
        logger.warning("no impression has %s %r", user_col, user_id)
    common_len = f"least({preview_len}, size(ids), size(dense))"
    return stack_pairs(
        user_df.where(f"{layout.key} = {sql.literal(first_key)}"), layout
    ).selectExpr(
        "fid",
        f"cast({user_expr} AS {user_type}) AS {sql.quote(user_col)}",
        f"{n_rows}L AS matched_rows",
        layout.key,
        "size(ids) AS id_len",
        "size(dense) AS dense_len",
        "size(ids) = size(dense) AS is_aligned",
        f"slice(ids, 1, {common_len}) AS first_ids",
        f"slice(dense, 1, {common_len}) AS first_values",
    )


def _truncate_pairs(pairs_df: DataFrame, layout: RawLayout) -> DataFrame:
    return sql.with_columns(
        pairs_df, {c: lists.last_n(c, layout.max_len) for c in ("ids", "dense")}
    )


def align_pairs(log_df: DataFrame, layout: RawLayout) -> DataFrame:
    """Keep the last `max_len` ids and values of each pair. Lists of unequal length become empty."""
    length_limit = f"if(size(ids) = size(dense), {layout.max_len}, 0)"
    truncated_exprs = {
        name: lists.last_n(name, length_limit) for name in ("ids", "dense")
    }
    return sql.with_columns(stack_pairs(log_df, layout), truncated_exprs)


def explode_id_weights(log_df: DataFrame, layout: RawLayout) -> DataFrame:
    """Explode the aligned pairs into one (pos, token_id, weight) row per element."""
    exploded_df = align_pairs(log_df, layout).selectExpr(
        layout.key, "fid", "posexplode(arrays_zip(ids, dense)) AS (i, pair)"
    )
    return exploded_df.selectExpr(
        layout.key,
        "fid",
        "i + 1 AS pos",
        "coalesce(pair.ids, 0L) AS token_id",
        f"float({numbers.finite_or_zero('pair.dense')}) AS weight",
    )


def summarize_pairs(log_df: DataFrame, layout: RawLayout) -> DataFrame:
    """Reduce each paired dense list to the three summary statistics used as model inputs."""
    truncated_df = _stack_dense_lists(
        log_df, layout, list(layout.paired_ids), layout.max_len
    )
    return truncated_df.selectExpr(
        layout.key, "fid", f"inline(array({lists.dense_summary('dense')}))"
    )


def pad_pairs(log_df: DataFrame, layout: RawLayout) -> DataFrame:
    """Left-pad each field's lists to the minimum widths that its rows need, and add masks.

    Ids are padded with 0 to the field's maximum count of non-zero ids per row. Values are padded
    with NaN to the field's maximum list length.
    """
    pairs_df = _truncate_pairs(stack_pairs(log_df, layout), layout)
    valid_len = "size(filter(ids, i -> i != 0))"
    widths = sql.aggregate(
        pairs_df, ["fid"], f"max({valid_len})", "max(size(dense))"
    ).collect()
    id_width = sql.case("fid", {fid: str(max(n, 1)) for fid, n, _ in widths}, "1")
    value_width = sql.case("fid", {fid: str(max(n, 1)) for fid, _, n in widths}, "1")

    nan = "float('nan')"
    ids_expr = f"transform({lists.last_n('ids', id_width)}, i -> coalesce(i, 0L))"
    values_expr = f"transform(dense, x -> coalesce(x, {nan}))"
    filled_df = pairs_df.selectExpr(
        layout.key,
        "fid",
        f"{valid_len} AS valid_len",
        f"{ids_expr} AS ids",
        f"{values_expr} AS dense",
    )
    padded_df = sql.with_columns(
        filled_df,
        {
            "ids": lists.pad_left("ids", id_width, "0L"),
            "dense": lists.pad_left("dense", value_width, nan),
        },
    )
    return padded_df.selectExpr(
        layout.key,
        "fid",
        "valid_len",
        "ids AS padded_ids",
        "transform(ids, i -> i != 0) AS id_mask",
        "dense AS padded_values",
        "transform(dense, x -> NOT isnan(x)) AS value_mask",
    )


def k_max_pool(log_df: DataFrame, layout: RawLayout, k: int) -> DataFrame:
    """Return the k largest values of each non-empty dense list, in their original order."""
    non_empty_df = _stack_dense_lists(log_df, layout, list(layout.dense_lists)).where(
        "size(dense) > 0"
    )
    cleaned_df = sql.with_columns(non_empty_df, {"dense": lists.clean_floats("dense")})
    top_k_df = cleaned_df.selectExpr(
        "*", f"{lists.top_k_positions('dense', k)} AS positions"
    )
    return top_k_df.selectExpr(
        layout.key,
        "fid",
        "positions",
        "transform(positions, i -> dense[i - 1]) AS top_values",
    )


def _stack_dense_lists(
    log_df: DataFrame, layout: RawLayout, fids: list[int], max_len: int | None = None
) -> DataFrame:
    structs = []
    for fid in fids:
        if (col_name := layout.dense_lists.get(fid)) in log_df.columns:
            values_expr = (
                lists.last_n(sql.quote(col_name), max_len)
                if max_len
                else sql.quote(col_name)
            )
            structs.append(sql.struct(fid=str(fid), dense=values_expr))
    return log_df.selectExpr(layout.key, f"inline({sql.array(structs)})")
