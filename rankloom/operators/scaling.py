"""Fit scalers and quantile boundaries for many numeric columns at once.

Fitting ignores non-finite values. Columns are unpivoted into (slot, x) rows so that the query plan
stays the same size regardless of the number of columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame

from rankloom.functions import numbers, sql
from rankloom.operators.ordering import running_total
from rankloom.storage import materialize

# Whole-stage codegen fuses the unpivot and count of this many derived columns into a single loop.
# Each scan reads only the columns it needs.
COLUMNS_PER_SCAN = 16


@dataclass(frozen=True)
class ColumnStats:
    """The range, mean and population standard deviation of a column's finite values."""

    minimum: float
    maximum: float
    mean: float
    deviation: float

    def scaled(self, value_expr: str, scaler: str) -> str:
        """Return SQL for unclipped standard or min-max scaling.

        A constant column is only shifted to 0.
        """
        if self.minimum == self.maximum:
            offset, scale = self.minimum, 1.0
        elif scaler == "StandardScaler":
            offset, scale = self.mean, self.deviation or 1.0
        else:
            offset = self.minimum
            scale = self.maximum - self.minimum
        return f"({value_expr} - {sql.literal(offset)}) / {sql.literal(scale)}"


def unpivot_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one (slot, x) row per finite value, where `slot` is an index into `columns`."""
    value_exprs = [f"double({sql.quote(name)})" for name in columns]
    batch_dfs = []
    for start in range(0, len(value_exprs), COLUMNS_PER_SCAN):
        stacked_df = sql.stack(df, value_exprs[start : start + COLUMNS_PER_SCAN], "x")
        batch_dfs.append(stacked_df.selectExpr(f"slot + {start} AS slot", "x"))
    return reduce(DataFrame.union, batch_dfs).where(numbers.is_finite("x"))


def fit_column_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnStats]:
    """Compute summary statistics for each column that has at least one finite value."""
    agg_exprs = ("min(x)", "max(x)", "avg(x)", "stddev_pop(x)")
    stats_df = sql.aggregate(unpivot_finite_values(df, columns), ["slot"], *agg_exprs)
    return {columns[slot]: ColumnStats(*stats) for slot, *stats in stats_df.collect()}


def fit_quantiles(df: DataFrame, num_buckets: dict[str, int]) -> dict[str, list[float]]:
    """Compute the exact inner boundaries of each column's equal-frequency buckets.

    Boundary k of n sorted values lies at position k(n - 1)/buckets, interpolated linearly.
    Duplicates are aggregated before sorting, and only values adjacent to a boundary are collected.
    """
    columns = list(num_buckets)
    counts_df = sql.aggregate(
        unpivot_finite_values(df, columns), ["slot", "x"], "count(*) AS n"
    )
    histogram_df = materialize(counts_df)
    sizes = sql.aggregate(histogram_df, ["slot"], "sum(n)", "count(*)").collect()

    positions: list[list[Fraction]] = [[] for _ in columns]
    for slot, n_values, _ in sizes:
        n_buckets = num_buckets[columns[slot]]
        positions[slot] = [
            Fraction(k * (n_values - 1), n_buckets) for k in range(1, n_buckets)
        ]
    ranks = [
        sorted({round_fn(p) for p in ps for round_fn in (math.floor, math.ceil)})
        for ps in positions
    ]

    cumulative_df = running_total(
        histogram_df, ["slot"], ["x"], "n", "upto", sum(size[2] for size in sizes)
    )
    target_ranks = f"cast({sql.literal(ranks)} AS array<array<bigint>>)[slot]"
    matched_ranks = f"filter({target_ranks}, rank -> rank >= upto - n AND rank < upto)"
    matched_df = cumulative_df.selectExpr("slot", f"explode({matched_ranks})", "x")
    values_by_rank = {
        (slot, rank): Fraction(x) for slot, rank, x in matched_df.collect()
    }

    def interpolate(slot: int, position: Fraction) -> float:
        low = values_by_rank[slot, math.floor(position)]
        high = values_by_rank[slot, math.ceil(position)]
        return float(low + (high - low) * (position % 1))

    return {
        columns[slot]: [interpolate(slot, p) for p in positions[slot]]
        for slot, _, _ in sizes
    }


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], num_buckets: int, rank_error: float
) -> DataFrame:
    """Return approximate quantiles as (feature, k, n_values, boundary) rows.

    Uses mergeable sketches, so it takes a single pass and no sort.
    """
    probabilities = sql.literal([k / num_buckets for k in range(1, num_buckets)])
    quantiles_df = sql.aggregate(
        unpivot_finite_values(df, columns),
        ["slot"],
        "count(*) AS n_values",
        f"percentile_approx(x, {probabilities}, {math.ceil(2 / rank_error)}) AS boundaries",
    )
    exploded_df = quantiles_df.selectExpr(
        "slot", "n_values", "posexplode(boundaries) AS (i, boundary)"
    )
    feature_names = sql.literal(list(columns))
    return exploded_df.selectExpr(
        f"{feature_names}[slot] AS feature", "i + 1 AS k", "n_values", "boundary"
    )


def quantile_bucket(value_expr: str, boundaries: Sequence[float] | None) -> str:
    """Return SQL for a value's bucket index: the number of boundaries at or below it.

    The index is null for NaN and for a column that had no values to fit on.
    """
    if boundaries is None:
        return "bigint(NULL)"
    # Duplicate boundaries collapse into a single threshold.
    thresholds = sorted(set(boundaries))
    buckets = [
        0,
        *(
            sum(boundary <= threshold for boundary in boundaries)
            for threshold in thresholds
        ),
    ]

    def build_binary_search(low: int, high: int) -> str:
        if low == high:
            return f"{buckets[low]}L"
        mid = (low + high) // 2
        left = build_binary_search(low, mid)
        right = build_binary_search(mid + 1, high)
        return f"if({value_expr} < {sql.literal(thresholds[mid])}, {left}, {right})"

    return f"if(isnan({value_expr}), NULL, {build_binary_search(0, len(thresholds))})"
