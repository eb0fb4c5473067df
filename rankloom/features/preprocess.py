"""Fill nulls, derive columns and cast them to their declared types before fitting."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rankloom.features.spec import SPLIT_COLUMN, FeatureSpec, Hook, TableSpec
from rankloom.functions import lists, numbers, sql

# Built-in numeric transforms that need no hook. `copy_from` is also built in.
NUMBER_FUNCTIONS = {
    "finite_or_zero": numbers.finite_or_zero,
    "finite_signed_log": numbers.finite_signed_log,
}


def preprocess(df: DataFrame, spec: TableSpec, for_scoring: bool = False) -> DataFrame:
    """Return the keys, split (if present), labels, then active features in reverse declared order.

    Columns are processed in that order, so a derived column sees the preprocessed values of columns
    declared after it. A source column missing from `df` raises an error, except that labels are
    optional when `for_scoring` is set. Labels and features in the result are never null.
    """
    dtypes = dict(df.dtypes)
    column_exprs = {name: sql.quote(name) for name in dtypes}
    passthrough_cols = [*spec.keys, *([SPLIT_COLUMN] if SPLIT_COLUMN in dtypes else [])]
    labels = [
        y
        for y in spec.labels
        if not for_scoring or set(_parse_preprocess(y)[1]) <= set(dtypes)
    ]
    ordered_specs = [*labels, *reversed(spec.columns)]

    for column in ordered_specs:
        func_name, source_cols = _parse_preprocess(column)
        if missing_cols := [name for name in source_cols if name not in column_exprs]:
            if column.active or column.preprocess:
                raise ValueError(
                    f"{column.name}: the source has no column {missing_cols[0]!r}"
                )
            continue
        input_exprs = [column_exprs[name] for name in source_cols]
        maps_null_to_zero = func_name in NUMBER_FUNCTIONS and column.fill_na is None
        has_declared_type = dtypes.get(column.name) == column.spark_type
        if column.preprocess and has_declared_type and not maps_null_to_zero:
            current_expr = column_exprs[column.name]
            input_exprs = [
                _fill_nulls(current_expr, column) if expr == current_expr else expr
                for expr in input_exprs
            ]

        if func_name in spec.hooks:
            derived_col = f"_derived_{column.name}"
            df = df.withColumn(
                derived_col, spec.hooks[func_name](*map(F.expr, input_exprs))
            )
            expr, expr_type = sql.quote(derived_col), dict(df.dtypes)[derived_col]
        elif func_name in NUMBER_FUNCTIONS:
            numeric_expr = _cast(
                input_exprs[0], dtypes[source_cols[0]], "double", column
            )
            expr, expr_type = NUMBER_FUNCTIONS[func_name](numeric_expr), "double"
        elif func_name == "copy_from":
            expr, expr_type = input_exprs[0], dtypes[source_cols[0]]
        else:
            raise ValueError(
                f"{column.name}: unknown preprocess function {func_name!r}"
            )
        column_exprs[column.name] = _fill_nulls(
            _cast(expr, expr_type, column.spark_type, column), column
        )
        dtypes[column.name] = column.spark_type

    output_cols = [
        *passthrough_cols,
        *(column.name for column in ordered_specs if column.active),
    ]
    return df.selectExpr(
        *(f"{column_exprs[name]} AS {sql.quote(name)}" for name in output_cols)
    )


def array_hook(
    function: Callable[..., np.ndarray], return_type: str = "double"
) -> Hook:
    """Wrap a NumPy function as a pandas UDF hook, for logic that Spark built-ins can't express.

    The function is called once per Arrow batch. Pass `np.vectorize(f)` for a scalar function.
    """

    def apply_batch(*columns: pd.Series) -> pd.Series:
        return pd.Series(function(*(column.to_numpy() for column in columns)))

    return lambda *columns: pandas_udf(apply_batch, return_type)(*columns)


def _parse_preprocess(column: FeatureSpec) -> tuple[str, list[str]]:
    """Parse 'name' or 'name(a, b)' into a function name and source columns (default: `column`)."""
    match = re.fullmatch(
        r"\s*(\w+)\s*(?:\((.*)\))?\s*", column.preprocess or "copy_from"
    )
    if match is None:
        raise ValueError(f"{column.name}: cannot read preprocess {column.preprocess!r}")
    source_cols = [name.strip() for name in (match[2] or "").split(",") if name.strip()]
    return match[1], source_cols or [column.name]


def _cast(expr: str, source_type: str, target_type: str, column: FeatureSpec) -> str:
    if source_type == target_type:
        return expr
    if source_type.startswith("array") and target_type == "string":
        return lists.join_tokens(expr, column.splitter)
    if (source_type, target_type) == ("string", "bigint"):
        return numbers.parse_integer(expr)
    if (source_type, target_type) == ("string", "array<float>"):
        return lists.parse_list(expr, column.splitter, "float")
    return f"try_cast({expr} AS {target_type})"


def _fill_nulls(expr: str, column: FeatureSpec) -> str:
    fill_expr = sql.literal(column.fill_value)
    if column.fill_na is not None:
        fill_expr = f"cast({fill_expr} AS {column.spark_type})"
    return f"coalesce({expr}, {fill_expr})"
