"""Exact ranks and running totals per group, robust to data skew.

A plain window sends a whole group to one task. This module samples the sort keys to
range-partition the rows into slices of similar size, runs the window per group and slice, and adds
a prefix-sum offset for groups that span slices. The range boundaries are literals in the query
plan, so a retried task sees the same rows.

Sort keys are SQL expressions, all ascending; negate a number to sort it descending. The input is
scanned several times, so materialize it first if it is expensive to compute.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json, lit, to_json
from pyspark.sql.types import ArrayType

from rankloom.functions import sql
from rankloom.session import SHUFFLE_PARTITIONS, SLICE_ROWS, IntSetting
from rankloom.storage import materialize
from rankloom.tasks import create_local_df

# Range boundaries are embedded in the query plan, so the number of slices is capped.
MAX_SLICES = 2**15
MIN_SLICES = 32
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 30
# Up to this k, Spark keeps only each group's top k rows before the window shuffle.
WINDOW_GROUP_LIMIT_THRESHOLD = IntSetting(
    "spark.sql.optimizer.windowGroupLimitThreshold", 1000
)
# Whole-stage codegen only applies to rows with up to this many columns.
CODEGEN_MAX_FIELDS = IntSetting("spark.sql.codegen.maxFields", 100)
# Keys are serialized as JSON; these formats preserve microsecond precision in timestamps.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class RangePartitioning:
    """Range boundaries (`cuts`) sorted ascending by (groups, order). Each starts a new slice.

    `has_hot_key` is true when a single sort key has more rows than fit in one slice.
    """

    groups: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[str]
    has_hot_key: bool = False

    @classmethod
    def balanced(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        sort_keys: Sequence[str],
        n_rows: int | None = None,
    ) -> RangePartitioning:
        """Build similarly sized slices from a bounded sample, at most a few per shuffle partition.

        A grouped input that is small enough to fit in one slice gets no boundaries.
        """
        spark = df.sparkSession
        n_rows = df.count() if n_rows is None else n_rows
        max_slices = min(
            SLICES_PER_PARTITION * SHUFFLE_PARTITIONS.of(spark), n_rows, MAX_SLICES
        )
        n_slices = min(
            max(math.ceil(n_rows / SLICE_ROWS.of(spark)), MIN_SLICES), max_slices
        )
        if n_slices < 2 or (group_cols and n_rows <= SLICE_ROWS.of(spark)):
            return cls(group_cols, sort_keys, [])
        sample_size = n_slices * SAMPLES_PER_SLICE
        keys_df = df.selectExpr(f"{_sort_key_expr(group_cols, sort_keys)} AS key")
        sample = _collect_smallest_keys(
            keys_df.sample(min(1.0, sample_size / n_rows), seed=0), 2 * sample_size
        )
        cuts = [
            sample[len(sample) * i // n_slices] for i in range(1, n_slices) if sample
        ]
        distinct_cuts = [
            next(duplicates) for _, duplicates in groupby(cuts, json.loads)
        ]
        return cls(group_cols, sort_keys, distinct_cuts, len(distinct_cuts) < len(cuts))

    @classmethod
    def at_ranks(
        cls, df: DataFrame, sort_keys: Sequence[str], ranks: Sequence[int], n_rows: int
    ) -> RangePartitioning:
        """Build slices that start exactly at the given 1-based ranks.

        Counts the rows in approximate slices first, then sorts the keys of only those slices that
        contain a requested rank. The sort keys must uniquely identify each row.
        """
        if len(ranks) >= MAX_SLICES:
            raise ValueError(
                f"{len(ranks)} cut points are too many; number the rows instead"
            )
        if not ranks:
            return cls([], sort_keys, [])
        key_cols = [f"key{i}" for i in range(len(sort_keys))]
        keys_df = df.selectExpr(*sort_keys).toDF(*key_cols)
        approx_partitioning = cls.balanced(keys_df, [], key_cols, n_rows)
        sliced_df = approx_partitioning.assign(keys_df)
        slice_sizes = dict(sliced_df.groupBy("_slice").count().collect())
        offsets = list(
            accumulate(
                (slice_sizes.get(i, 0) for i in range(len(approx_partitioning.cuts))),
                initial=0,
            )
        )

        target_slices = sorted({bisect_left(offsets, rank) - 1 for rank in ranks})
        local_rank = (
            f"row_number() OVER (PARTITION BY _slice ORDER BY {', '.join(key_cols)})"
        )
        ranked_df = sliced_df.where(sql.is_in("_slice", target_slices)).selectExpr(
            f"{_sort_key_expr([], key_cols)} AS key",
            f"bigint({sql.literal(offsets)}[_slice]) + {local_rank} AS rank",
        )
        return cls(
            [],
            sort_keys,
            _collect_smallest_keys(
                ranked_df.where(sql.is_in("rank", ranks)), len(ranks)
            ),
        )

    def refined(
        self, df: DataFrame, n_slices: int, n_rows: int
    ) -> tuple[RangePartitioning, list[int]]:
        """Add boundaries from a bounded sample to get about `n_slices` similarly sized slices.

        Also returns the index of the slice that starts at each existing boundary.
        """
        sample_size = n_slices * SAMPLES_PER_SLICE
        keys_df = df.selectExpr(f"{_sort_key_expr(self.groups, self.order)} AS key")
        sample_df = keys_df.sample(
            min(1.0, sample_size / max(n_rows, 1)), 0
        ).selectExpr("key", "0 AS old")
        existing_cuts_df = create_local_df(
            df.sparkSession, zip(self.cuts), "cut string"
        ).select(
            from_json("cut", keys_df.schema["key"].dataType, LOSSLESS_JSON_OPTIONS),
            lit(1),
        )
        sorted_df = (
            sample_df.union(existing_cuts_df)
            .orderBy("key")
            .limit(4 * sample_size + len(self.cuts))
        )
        cuts, start_slices, keys_since_cut = [], [], 0
        for key, is_existing in sorted_df.select(
            to_json("key", LOSSLESS_JSON_OPTIONS), "old"
        ).collect():
            keys_since_cut += 1
            if is_existing or keys_since_cut == SAMPLES_PER_SLICE:
                cuts.append(key)
                keys_since_cut = 0
            if is_existing:
                start_slices.append(len(cuts))
        return RangePartitioning(self.groups, self.order, cuts), start_slices

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `_slice`, the number of boundaries less than or equal to each row's sort key."""
        if not self.cuts:
            return df.selectExpr("*", "0 AS _slice")
        strides = [2**power for power in reversed(range(len(self.cuts).bit_length()))]
        # Binary search, unrolled into one column per step because Spark only interprets a loop.
        # Rows too wide for whole-stage codegen would be copied per step, so they use the loop.
        if len(df.columns) + len(strides) < CODEGEN_MAX_FIELDS.of(df.sparkSession):
            cut_arrays = {
                f"_cuts{stride}": self.cuts[stride - 1 :: 2 * stride]
                for stride in strides
            }
            steps, slice_expr = {}, "0"
            for level in cut_arrays:
                steps[f"{level}_passed"] = (
                    f"2 * {slice_expr} + if(get({level}, {slice_expr}) <= _key, 1, 0)"
                )
                slice_expr = f"{level}_passed"
        else:
            cut_arrays, steps = {"_cuts": self.cuts}, {}
            slice_expr = f"""aggregate({sql.literal(strides)}, 0, (n, stride) ->
                n + if(get(_cuts, n + stride - 1) <= _key, stride, 0))"""
        keyed_df = _with_sort_key(
            df, _sort_key_expr(self.groups, self.order), cut_arrays
        )
        searched_df = keyed_df.selectExpr(
            "*", *(f"{step} AS {name}" for name, step in steps.items())
        )
        # Wrap the result in a generator so that downstream filters don't re-evaluate the search.
        sliced_df = searched_df.selectExpr(
            "*", f"explode(array({slice_expr})) AS _slice"
        )
        return sliced_df.drop("_key", *cut_arrays, *steps)

    def running_total(
        self, df: DataFrame, value_expr: str, output_col: str
    ) -> DataFrame:
        """Add the inclusive running sum of the integer `value_expr` within each group."""
        window = f"""OVER ({partition_by_clause([*self.groups, "_slice"])}
            ORDER BY {", ".join(self.order)} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
        local_total = (
            f"row_number() {window}"
            if value_expr == "1"
            else f"sum({value_expr}) {window}"
        )
        if not self.cuts:
            offset_df = df.selectExpr("*", "0 AS _slice", "0L AS _carried")
        else:
            sliced_df = self.assign(df)
            if self.groups:
                sliced_df = _with_sort_key(
                    sliced_df, _sort_key_expr(self.groups, []), {"_cuts": self.cuts}
                )
            is_continuation = self._cuts_own_group("_slice - 1")
            offsets = sql.literal(self._carried(sliced_df, value_expr, is_continuation))
            offset_df = sliced_df.selectExpr(
                "*", f"if({is_continuation}, bigint({offsets}[_slice]), 0L) AS _carried"
            ).drop("_key", "_cuts")
        totals_df = offset_df.selectExpr(
            "*", f"_carried + {local_total} AS {sql.quote(output_col)}"
        )
        return totals_df.drop("_slice", "_carried")

    def _cuts_own_group(self, cut_index: str) -> str:
        """Return a SQL predicate for whether boundary `cut_index` falls within the row's group."""
        if self.groups:
            return f"get(_cuts, {cut_index}) <=> _key"
        return f"{cut_index} BETWEEN 0 AND {len(self.cuts) - 1}"

    def _carried(
        self, sliced_df: DataFrame, value_expr: str, is_continuation: str
    ) -> list[int]:
        """Return each slice's offset: the total of its first group over all preceding slices."""
        spanning_df = sliced_df.where(self._cuts_own_group("_slice"))
        totals_df = sql.aggregate(
            spanning_df, ["_slice"], f"sum({value_expr})", f"bool_or({is_continuation})"
        )
        offsets = [0] * (len(self.cuts) + 1)
        for slice_id, total, started_earlier in sorted(totals_df.collect()):
            offsets[slice_id + 1] = total + (
                offsets[slice_id] if started_earlier else 0
            )
        return offsets


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_keys: Sequence[str],
    value_expr: str,
    output_col: str,
    n_rows: int | None = None,
) -> DataFrame:
    """Add the running sum of `value_expr` per group. Pass `n_rows` to avoid a count."""
    partitioning = RangePartitioning.balanced(df, group_cols, sort_keys, n_rows)
    if partitioning.has_hot_key:
        # Boundaries can't split equal keys, so add a unique tiebreaker, materialized to stay stable.
        df = materialize(df.selectExpr("*", "monotonically_increasing_id() AS _serial"))
        partitioning = RangePartitioning.balanced(
            df, group_cols, [*sort_keys, "_serial"], n_rows
        )
    return partitioning.running_total(df, value_expr, output_col).drop("_serial")


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_keys: Sequence[str],
    output_col: str,
    n_rows: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by `sort_keys`."""
    return running_total(df, group_cols, sort_keys, "1", output_col, n_rows)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_keys: Sequence[str],
    k: int,
    output_col: str,
) -> DataFrame:
    """Return the first k rows of each group by `sort_keys`, with a 1-based row number."""
    if k >= WINDOW_GROUP_LIMIT_THRESHOLD.of(df.sparkSession):
        return with_row_number(df, group_cols, sort_keys, output_col).where(
            f"{sql.quote(output_col)} <= {k}"
        )
    window = f"{partition_by_clause(group_cols)} ORDER BY {', '.join(sort_keys)}"
    ranked_df = df.selectExpr(
        "*", f"row_number() OVER ({window}) AS {sql.quote(output_col)}"
    )
    return ranked_df.where(f"{sql.quote(output_col)} <= {k}")


def partition_by_clause(columns: Sequence[str]) -> str:
    """Build a window's PARTITION BY clause from columns listed coarsest first.

    Spark sorts fastest when the first key alone decides the order, so the finest column goes first.
    """
    return (
        f"PARTITION BY {', '.join(map(sql.quote, reversed(columns)))}"
        if columns
        else ""
    )


def _sort_key_expr(group_cols: Sequence[str], sort_keys: Sequence[str]) -> str:
    """Build the composite sort key as a flat struct; nested structs compare many times slower."""
    return sql.struct(
        **{
            f"k{i}": key
            for i, key in enumerate([*map(sql.quote, group_cols), *sort_keys])
        }
    )


def _with_sort_key(
    df: DataFrame, key_expr: str, key_arrays: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add the struct `key_expr` as `_key`, plus literal arrays of that type parsed from JSON keys."""
    key_type = df.selectExpr(key_expr).schema[0].dataType.toNullable()
    array_cols = [
        from_json(
            lit(f"[{','.join(keys)}]"), ArrayType(key_type), LOSSLESS_JSON_OPTIONS
        ).alias(name)
        for name, keys in key_arrays.items()
    ]
    return df.select("*", expr(key_expr).cast(key_type).alias("_key"), *array_cols)


def _collect_smallest_keys(keys_df: DataFrame, limit: int) -> list[str]:
    sorted_df = keys_df.orderBy("key").limit(limit)
    return [
        key_json
        for (key_json,) in sorted_df.select(
            to_json("key", LOSSLESS_JSON_OPTIONS)
        ).collect()
    ]
