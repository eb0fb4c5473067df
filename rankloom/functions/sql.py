"""Helpers for building SQL expression strings from identifiers and values.

Expressions are built as strings because feature tables are wide: a projection of a hundred columns
reaches Spark in one call instead of thousands. Wrap an expression in `F.expr` to get a Column.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal(value: Any) -> str:
    """Format a string, number, boolean, None, or a list of these as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        # Escape "$": Spark applies variable substitution to "${name}" even in string literals.
        return "'" + escaped.replace("$", "\\u0024") + "'"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, (list, tuple)):
        return array(map(literal, value))
    return f"({value})"


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def total(terms: Sequence[str]) -> str:
    """Sum one or more terms as a balanced tree to keep the expression depth low."""
    mid = len(terms) // 2
    return f"({total(terms[:mid])} + {total(terms[mid:])})" if mid else terms[0]


def struct(**fields: str) -> str:
    return f"named_struct({', '.join(f'{literal(k)}, {v}' for k, v in fields.items())})"


def is_in(value: str, options: Iterable[Any]) -> str:
    in_list = ", ".join(map(literal, options))
    return f"{value} IN ({in_list})" if in_list else "false"


def case(value: str, results: Mapping[Any, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression that maps `value` via `results`. Equal results share one branch."""
    options_by_result: dict[str, list] = {}
    for option, result in results.items():
        if result != otherwise:
            options_by_result.setdefault(result, []).append(option)
    branches = [
        f"WHEN {is_in(value, o)} THEN {result}"
        for result, o in options_by_result.items()
    ]
    return f"CASE {' '.join(branches)} ELSE {otherwise} END" if branches else otherwise


def let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` so it is evaluated once per row, even inside a lambda in `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def aggregate(df: DataFrame, keys: Iterable[str], *agg_exprs: str) -> DataFrame:
    """Group by `keys` and apply the given SQL aggregate expressions."""
    return df.groupBy(*keys).agg(*map(expr, agg_exprs))


def stack(
    df: DataFrame, values: Iterable[str], name: str, id_cols: Iterable[str] = ()
) -> DataFrame:
    """Unpivot `values` to one row per input row and value, with the value's index in `slot`.

    Downstream logic is planned and compiled once, regardless of how many columns were stacked.
    """
    return df.selectExpr(*id_cols, f"posexplode({array(values)}) AS (slot, {name})")


def with_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add or replace multiple columns in a single projection."""
    if not columns:
        return df
    merged = {**{name: quote(name) for name in df.columns}, **columns}
    return df.selectExpr(
        *(f"{value} AS {quote(name)}" for name, value in merged.items())
    )
