"""User-defined per-group metrics, aggregated into weighted means.

A metric returns either a value or a (value, weight) pair for each group; the weight defaults to 1.
It can be defined in three ways:

* as a function of `GroupScores` that returns Spark aggregate expressions. This scales to groups of
  any size;
* as a `MergedMetric`, whose Python functions compute partial aggregates of a group's labels and
  scores and merge them. This supports arbitrary code and groups of any size;
* as an `ArrayMetric` over NumPy arrays of the group's labels and scores. Each group must fit in a
  single task, so group sizes are validated first.
"""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema

from rankloom.functions import sql
from rankloom.functions.ragged import RaggedLayout, table_to_columns
from rankloom.operators.metrics import Scores, aggregate_by_score
from rankloom.tasks import Columns, to_nullable_schema, map_batches


@dataclass(frozen=True)
class GroupScores:
    """Input columns for an aggregate metric, with one row per distinct score in each group."""

    score: Column
    n_rows: Column
    label_sum: Column


@dataclass(frozen=True)
class MergedMetric:
    """A metric computed by merging partial aggregates.

    `summarise(y_true, y_pred)` summarises part of a group, `merge` combines two summaries and must
    be order-independent, and `finish` converts the fully merged summary into the group's result.
    """

    summarise: Callable[[np.ndarray, np.ndarray], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], float | tuple[float, float]]


@dataclass(frozen=True)
class ArrayMetric:
    """A metric that calls `function(y_true, y_pred)` on groups of at most `max_group_rows` rows."""

    function: Callable[[np.ndarray, np.ndarray], float | tuple[float, float]]
    max_group_rows: int = 5_000_000

    def merged(self) -> MergedMetric:
        """Convert to a `MergedMetric` that collects a group's rows and sorts them by score."""
        return MergedMetric(
            lambda y_true, y_pred: np.stack([y_true, y_pred]),
            lambda left, right: np.hstack([left, right]),
            lambda rows: self.function(*rows[:, np.lexsort(rows)]),
        )


AggregateMetric = Callable[[GroupScores], Column | tuple[Column, Column]]


def evaluate_custom_metrics(
    scores: Scores, metrics: Mapping[str, AggregateMetric | MergedMetric | ArrayMetric]
) -> DataFrame:
    """Return (metric, metric_value, total_weight) rows for each value of `scores.by`."""
    array_metrics = {
        name: m for name, m in metrics.items() if isinstance(m, ArrayMetric)
    }
    if array_metrics:
        _validate_group_sizes(scores, array_metrics)
    python_metrics = {
        name: m for name, m in metrics.items() if isinstance(m, MergedMetric)
    }
    python_metrics |= {name: metric.merged() for name, metric in array_metrics.items()}
    agg_metrics = {name: m for name, m in metrics.items() if name not in python_metrics}
    result_dfs = (
        [_evaluate_aggregate_metrics(scores, agg_metrics)] if agg_metrics else []
    )
    result_dfs += (
        [_evaluate_python_metrics(scores, python_metrics)] if python_metrics else []
    )
    return sql.aggregate(
        reduce(DataFrame.unionByName, result_dfs),
        [*scores.by, "metric"],
        "try_divide(sum(value * weight), sum(weight)) AS metric_value",
        "sum(weight) AS total_weight",
    )


def _with_default_weight(result: Any, default_weight: Any) -> tuple:
    return result if isinstance(result, tuple) else (result, default_weight)


def _unpivot_metrics(
    per_group_df: DataFrame, scores: Scores, names: list[str]
) -> DataFrame:
    """Unpivot columns value_0, weight_0, value_1, ... into one row per group and metric."""
    structs = [
        sql.struct(
            metric=name, value=f"double(value_{i})", weight=f"double(weight_{i})"
        )
        for i, name in enumerate(map(sql.literal, names))
    ]
    return per_group_df.selectExpr(
        *map(sql.quote, scores.by), f"inline({sql.array(structs)})"
    )


def _evaluate_aggregate_metrics(
    scores: Scores, metrics: Mapping[str, AggregateMetric]
) -> DataFrame:
    keys = [*scores.by, "grp"]
    group = GroupScores(col("p"), col("n"), col("hits"))
    agg_exprs = []
    for i, metric in enumerate(metrics.values()):
        value, weight = _with_default_weight(metric(group), lit(1))
        agg_exprs += [value.alias(f"value_{i}"), weight.alias(f"weight_{i}")]
    per_group_df = (
        aggregate_by_score(scores.grouped, keys).groupBy(*keys).agg(*agg_exprs)
    )
    return _unpivot_metrics(per_group_df, scores, list(metrics))


def _validate_group_sizes(scores: Scores, metrics: Mapping[str, ArrayMetric]) -> None:
    sizes_df = scores.grouped.groupBy(*scores.by, "grp").count()
    max_size = sizes_df.selectExpr("max(count)").collect()[0][0] or 0
    for name, metric in metrics.items():
        if max_size > metric.max_group_rows:
            raise ValueError(
                f"a group of {max_size} rows is too large for {name!r}; write it as a MergedMetric"
            )


def _evaluate_python_metrics(
    scores: Scores, metrics: Mapping[str, MergedMetric]
) -> DataFrame:
    """Evaluate metrics with map-side partial aggregation, so only the summaries are shuffled."""
    keys = [*scores.by, "grp"]
    metric_list = list(metrics.values())

    def summarise_batch(batch: pa.Table) -> Columns:
        groups = batch.group_by(keys, use_threads=False).aggregate(
            [("y", "list"), ("p", "list")]
        )
        (layout, y_true), (_, y_pred) = RaggedLayout.of(
            groups["y_list"]
        ), RaggedLayout.of(groups["p_list"])
        group_arrays = zip(
            *(
                np.split(values.to_numpy(), layout.offsets[1:-1])
                for values in (y_true, y_pred)
            )
        )
        summaries = [
            pickle.dumps([m.summarise(*arrays) for m in metric_list])
            for arrays in group_arrays
        ]
        return table_to_columns(groups) | {"summaries": summaries}

    def merge_summaries(left: list, right: list) -> list:
        return [m.merge(a, b) for m, a, b in zip(metric_list, left, right)]

    def finalise_group(key: list, partials: Iterator[dict]) -> dict:
        merged = reduce(
            merge_summaries, (pickle.loads(row["summaries"]) for row in partials)
        )
        results = (
            _with_default_weight(m.finish(summary), 1)
            for m, summary in zip(metric_list, merged)
        )
        flat_results = [float(x) for result in results for x in result]
        return dict(zip(arrow_schema.names, [*key, *flat_results]))

    def finalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = (row for batch in batches for row in batch.to_pylist())
        groups = itertools.starmap(
            finalise_group,
            itertools.groupby(partials, lambda row: [row[k] for k in keys]),
        )
        while chunk := list(itertools.islice(groups, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    sorted_df = scores.grouped.select(*keys, "y", "p").sortWithinPartitions(*keys)
    quoted_keys = [sql.quote(key) for key in keys]
    result_exprs = [
        f"0D AS {prefix}_{i}"
        for i in range(len(metric_list))
        for prefix in ("value", "weight")
    ]
    schema = to_nullable_schema(
        sorted_df.selectExpr(*quoted_keys, *result_exprs).schema
    )
    arrow_schema = to_arrow_schema(schema)
    partials_df = map_batches(
        sorted_df,
        summarise_batch,
        sorted_df.selectExpr(*quoted_keys, "X'' AS summaries").schema,
    )
    per_group_df = (
        partials_df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(finalise_partition, schema)
    )
    return _unpivot_metrics(per_group_df, scores, list(metrics))
