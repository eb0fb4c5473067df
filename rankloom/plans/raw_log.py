"""Clean the raw wide impression log and split it chronologically into flat tables.

<output>/
    train/ valid/ test/     Parquet sorted by time, one column per feature
    origin/                 source, layout and split ratios; reruns must match these
    config/                 dataset_config.json and columns.json; written last
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rankloom.features.spec import SPLIT_COLUMN, SPLITS, as_list
from rankloom.functions import lists, numbers, sql
from rankloom.operators.ordering import MAX_SLICES, RangePartitioning
from rankloom.operators.raw_profile import (
    code_list_expr,
    code_text_expr,
    label_expr,
    profile_dense_lists,
)
from rankloom.operators.splits import split_sizes_from_ratios
from rankloom.session import tune_for_wide_rows
from rankloom.sources.parquet import (
    read_parquet,
    read_splits,
    with_row_position,
    write_splits,
)
from rankloom.sources.raw_layout import IMPRESSION_LOG_LAYOUT, RawLayout
from rankloom.storage import (
    Location,
    publishing,
    require_disjoint_paths,
    record_or_validate_settings,
)

# Bounds on rows per file. Within them, files are sized to keep all cores busy.
MIN_FILE_ROWS = 1_000
MAX_FILE_ROWS = 200_000
# Approximate limit on the values sorted per task, assuming every list is at its maximum length.
MAX_SORTED_VALUES = 2**26

DenseProfiles = Mapping[str, Mapping[str, Any]]


@dataclass(frozen=True)
class PreparedLog:
    """Prepared rows with a split column, and a dataset config that declares every column.

    Timestamps are not model inputs, so the output files omit them. Only the run that writes the
    files sets `timed`: the same rows with a `log_time` column, computed from the source.
    """

    rows: DataFrame
    dataset_config: dict[str, Any]
    timed: DataFrame | None = None


def prepare_raw_log(
    spark: SparkSession,
    source: str,
    output: str,
    layout: RawLayout = IMPRESSION_LOG_LAYOUT,
    train_ratio: float = 0.8,
    valid_ratio: float = 0.1,
    dataset_id: str = "impressions",
) -> PreparedLog:
    """Clean and split the Parquet log at `source`, reusing the result in `output` if it exists."""
    output_dir = Location(spark, output)
    targets = {split: output_dir / split for split in SPLITS}
    config_dir = output_dir / "config"
    source_config = {
        "source": source,
        "layout": asdict(layout),
        "ratios": [train_ratio, valid_ratio],
    }
    timestamped_df = None
    if config_dir.is_finished():
        record_or_validate_settings(output_dir / "origin", source_config)
    else:
        require_disjoint_paths([source], targets.values())
        log_df = read_parquet(tune_for_wide_rows(spark), source)
        required = [
            layout.time,
            layout.label_type,
            *layout.entities,
            *as_list(layout.key),
        ]
        if missing := [name for name in required if name not in log_df.columns]:
            raise ValueError(f"{source} lacks the declared columns {missing}")
        record_or_validate_settings(output_dir / "origin", source_config)
        log_df = log_df if layout.key else with_row_position(log_df)
        skipped = layout.missing_from(log_df.columns)
        layout = layout.present_in(log_df.columns)
        dense = _collect_dense_profiles(log_df, layout)
        sizes = split_sizes_from_ratios(log_df.count(), train_ratio, valid_ratio)

        truncated_df = _truncate_lists(log_df, layout, dense)
        sorted_df = _split_chronologically(
            truncated_df, layout, sizes, _max_values_per_row(layout, dense)
        )
        timestamped_df = _clean_log(sorted_df, layout, dense)
        output_df = timestamped_df.drop("log_time")
        pending_targets = {
            split: path for split, path in targets.items() if not path.is_finished()
        }
        write_splits(
            output_df, output_dir, pending_targets, max_file_rows=MAX_FILE_ROWS
        )
        schema = output_df.drop(SPLIT_COLUMN).schema
        _validate_output(
            spark.read.parquet(str(targets["train"])), sizes[0], schema, layout, dense
        )

        config = {
            "data_root": str(output_dir),
            **{f"{split}_data": str(target) for split, target in targets.items()},
            **_build_column_config(layout, dense),
        }
        with publishing(config_dir) as staging_dir:
            (staging_dir / "dataset_config.json").write_json({dataset_id: config})
            (staging_dir / "columns.json").write_json(
                {"skipped": skipped, "dense": dense, "schema": schema.jsonValue()}
            )
    [(dataset_id, config)] = (config_dir / "dataset_config.json").read_json().items()
    schema = StructType.fromJson((config_dir / "columns.json").read_json()["schema"])
    return PreparedLog(
        read_splits(targets, schema),
        {"dataset_id": dataset_id, **config},
        timestamped_df,
    )


def _collect_dense_profiles(log_df: DataFrame, layout: RawLayout) -> DenseProfiles:
    """Return the profile of each dense column, in layout order."""
    profiles = (
        profile_dense_lists(log_df, layout).collect() if layout.dense_lists else []
    )
    profiles_by_name = {profile.column_name: profile.asDict() for profile in profiles}
    return {name: profiles_by_name[name] for name in layout.dense_lists.values()}


def _truncate_lists(
    log_df: DataFrame, layout: RawLayout, dense: DenseProfiles
) -> DataFrame:
    """Truncate lists to their latest entries before the shuffle. Fixed-size vectors are unchanged."""
    list_cols = [
        *layout.id_lists,
        *(name for name, p in dense.items() if p["kind"] != "fixed"),
    ]
    return sql.with_columns(
        log_df, {c: lists.last_n(sql.quote(c), layout.max_len) for c in list_cols}
    )


def _max_values_per_row(layout: RawLayout, dense: DenseProfiles) -> int:
    """Return the maximum number of values in a row after its lists are truncated."""
    widths = [
        p["max_dim"] if p["kind"] == "fixed" else layout.max_len for p in dense.values()
    ]
    n_scalars = len([layout.time, layout.label_type, *layout.entities, *layout.scalars])
    return n_scalars + len(layout.id_lists) * layout.max_len + sum(widths)


def _split_chronologically(
    log_df: DataFrame, layout: RawLayout, sizes: Sequence[int], values_per_row: int
) -> DataFrame:
    """Range-partition the rows by time, add the split column, and sort within partitions.

    Only the split boundaries are ranked exactly. The other partition boundaries come from a sample
    of the timestamps, so the wide rows are shuffled only once.
    """
    n_rows = sum(sizes)
    rows_per_core = math.ceil(
        n_rows / log_df.sparkSession.sparkContext.defaultParallelism
    )
    max_sort_rows = math.ceil(MAX_SORTED_VALUES / values_per_row)
    rows_per_file = min(max(rows_per_core, MIN_FILE_ROWS), MAX_FILE_ROWS, max_sort_rows)
    n_partitions = min(max(math.ceil(n_rows / rows_per_file), 1), MAX_SLICES // 2)
    start_ranks = {
        s: start
        for s, start, n in zip(SPLITS, accumulate(sizes, initial=1), sizes)
        if n
    }

    time_expr = f"coalesce(bigint({sql.quote(layout.time)}), 0L)"
    key_cols = [layout.key] if layout.key else ["file_path", "row_index"]
    split_ranges = RangePartitioning.at_ranks(
        log_df,
        [time_expr, *map(sql.quote, key_cols)],
        [*start_ranks.values()][1:],
        n_rows,
    )
    partitioning, start_partitions = split_ranges.refined(log_df, n_partitions, n_rows)
    partitioned_df = partitioning.assign(log_df).repartitionById(
        len(partitioning.cuts) + 1, "_slice"
    )
    split_index_expr = sql.total(
        ["0", *(f"int(_slice >= {start})" for start in start_partitions)]
    )
    split_expr = f"{sql.literal(list(start_ranks) or SPLITS)}[{split_index_expr}]"
    split_df = partitioned_df.selectExpr(
        "*", f"{split_expr} AS {SPLIT_COLUMN}", f"{time_expr} AS log_time"
    )
    return split_df.sortWithinPartitions(SPLIT_COLUMN, "log_time", *key_cols)


def _clean_log(log_df: DataFrame, layout: RawLayout, dense: DenseProfiles) -> DataFrame:
    dtypes = dict(log_df.dtypes)
    column_exprs = {"label": label_expr(layout)}
    for name in (*layout.entities, *layout.scalars):
        column_exprs[name] = code_text_expr(sql.quote(name), dtypes[name])
    for name in layout.id_lists:
        codes = code_list_expr(sql.quote(name), dtypes[name])
        column_exprs[name] = lists.join_tokens(codes, layout.splitter, null_token="0")
    for name, profile in dense.items():
        values = lists.clean_floats(f"cast({sql.quote(name)} AS array<float>)")
        if profile["kind"] == "fixed":
            zeros = f"array_repeat(0.0F, {profile['max_dim']})"
            values = f"if({lists.length(sql.quote(name))} = 0, {zeros}, {values})"
        column_exprs[name] = values
    select_exprs = [
        f"{expr} AS {sql.quote(name)}" for name, expr in column_exprs.items()
    ]
    return log_df.selectExpr(
        *as_list(layout.key), "log_time", SPLIT_COLUMN, *select_exprs
    )


def _validate_output(
    train_df: DataFrame,
    n_rows: int,
    schema: StructType,
    layout: RawLayout,
    dense: DenseProfiles,
) -> None:
    """Raise unless the written train split has the expected schema, row count and valid dense lists."""
    if train_df.schema.simpleString() != schema.simpleString():
        raise RuntimeError(
            f"the written train split has other columns: {train_df.schema}"
        )
    invalid_count_exprs = []
    for name, profile in dense.items():
        column = sql.quote(name)
        is_fixed = profile["kind"] == "fixed"
        size_constraint = (
            f"= {profile['max_dim']}" if is_fixed else f"<= {layout.max_len}"
        )
        max_abs = f"coalesce(greatest(array_max({column}), -array_min({column})), 0)"
        is_valid = f"size({column}) {size_constraint} AND {numbers.is_finite(max_abs)}"
        invalid_count_exprs.append(f"count_if({column} IS NULL OR NOT ({is_valid}))")
    row_count, *invalid_counts = train_df.selectExpr(
        "count(*)", *invalid_count_exprs
    ).collect()[0]
    if row_count != n_rows or any(invalid_counts):
        invalid_by_column = {name: n for name, n in zip(dense, invalid_counts) if n}
        raise RuntimeError(
            f"train has {row_count} of {n_rows} rows; faulty dense lists: {invalid_by_column}"
        )


def _build_column_config(layout: RawLayout, dense: DenseProfiles) -> dict[str, Any]:
    sequence_options = {
        "splitter": layout.splitter,
        "max_len": layout.max_len,
        "padding": "pre",
    }
    columns = [
        {"name": c, "type": "categorical"} for c in (*layout.entities, *layout.scalars)
    ]
    columns += [
        {"name": c, "type": "sequence", **sequence_options} for c in layout.id_lists
    ]
    for name, profile in dense.items():
        if profile["kind"] == "fixed":
            options = {"embedding_dim": profile["max_dim"]}
        else:
            options = {"max_len": layout.max_len, "paired_with": profile["paired_with"]}
        columns.append(
            {"name": name, "type": profile["feature_type"], "dtype": "object"} | options
        )
    return {
        "data_format": "parquet",
        "row_key": layout.key,
        "min_categr_count": 1,
        "label_col": {"name": "label", "dtype": "float"},
        "feature_cols": [
            {"active": True, "dtype": "str", **column} for column in columns
        ],
    }
