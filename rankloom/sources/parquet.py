"""Read Parquet sources and write one Parquet directory per split."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from rankloom.features.spec import SPLIT_COLUMN, SPLITS
from rankloom.functions import sql
from rankloom.operators.ordering import MAX_SLICES, RangePartitioning, with_row_number
from rankloom.storage import Location, commit, staging

# Block numbers are zero-padded to this width so that their paths sort in block order.
BLOCK_DIGITS = 8


def read_parquet(
    spark: SparkSession, path: str, n_rows: int | None = None
) -> DataFrame:
    """Read a file, directory or glob pattern, optionally limited to `n_rows` rows per file."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FileNotFoundError(f"no parquet files at {path}") from error
        raise
    return df if n_rows is None else df.where(f"_metadata.row_index < {n_rows}")


def with_row_position(rows: DataFrame) -> DataFrame:
    """Add `file_path` and `row_index` columns to a DataFrame returned by `read_parquet`."""
    return rows.select("*", "_metadata.file_path", "_metadata.row_index")


def union_splits(parts: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-split DataFrames into one with a split column."""
    tagged_dfs = [
        df.withColumn(SPLIT_COLUMN, lit(split)) for split, df in parts.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def select_splits(rows: DataFrame, source_names: Mapping[str, str]) -> DataFrame:
    """Select and relabel splits in one scan; `source_names` maps each to its source column value.

    A union of per-split scans would repeat every partition, leaving mostly empty partitions in
    any job that reads a single split.
    """
    split_exprs = (
        f"if({sql.is_in(SPLIT_COLUMN, [n])}, {sql.literal(s)}, NULL)"
        for s, n in source_names.items()
    )
    filtered_df = rows.where(sql.is_in(SPLIT_COLUMN, source_names.values()))
    return filtered_df.withColumn(
        SPLIT_COLUMN, expr(f"explode(array_compact({sql.array(split_exprs)}))")
    )


def read_splits(split_dirs: Mapping[str, Location], schema: StructType) -> DataFrame:
    """Read the output of `write_splits` into one DataFrame."""
    return union_splits(
        {
            split: path.spark.read.schema(schema).parquet(str(path))
            for split, path in split_dirs.items()
        }
    )


def write_splits(
    rows: DataFrame,
    root: Location,
    targets: Mapping[str, Location],
    partition_cols: Sequence[str] = (),
    max_file_rows: int = 0,
) -> None:
    """Write each split in `targets` to its directory under `root`, in one pass over `rows`.

    Each target is committed atomically. A split with no rows is written as an empty table, and
    a row with a null or unknown split fails the write.
    """
    error_expr = (
        f"raise_error(concat('unknown split ', coalesce({SPLIT_COLUMN}, 'null')))"
    )
    split_filter = f"if({sql.is_in(SPLIT_COLUMN, SPLITS)}, {sql.is_in(SPLIT_COLUMN, targets)}, {error_expr})"
    with staging(root) as staging_dir:
        writer = rows.where(split_filter).write.partitionBy(
            SPLIT_COLUMN, *partition_cols
        )
        writer.option("maxRecordsPerFile", max_file_rows).parquet(str(staging_dir))
        for split, target in targets.items():
            partition_dir = staging_dir / f"{SPLIT_COLUMN}={split}"
            if not partition_dir.exists():
                rows.drop(SPLIT_COLUMN, *partition_cols).limit(0).write.parquet(
                    str(partition_dir)
                )
            commit(partition_dir, target)


def write_blocks(
    rows: DataFrame,
    root: Location,
    targets: Mapping[str, Location],
    order: Sequence[str],
    block_size: int,
    split_sizes: Mapping[str, int] | None = None,
) -> None:
    """Write each split, sorted by `order`, as `block=N/` partitions of `block_size` rows.

    Only the last block of a split may be smaller.
    """
    sizes = dict(
        sorted(
            (split_sizes or dict(rows.groupBy(SPLIT_COLUMN).count().collect())).items()
        )
    )
    if sum(sizes.values()) // block_size + len(sizes) < MAX_SLICES:
        blocks_df = _assign_blocks_by_boundaries(rows, order, block_size, sizes)
    else:
        blocks_df = _assign_blocks_by_rank(rows, order, block_size)
    formatted_df = sql.with_columns(
        blocks_df, {"block": f"format_string('%0{BLOCK_DIGITS}d', block)"}
    )
    sorted_df = formatted_df.sortWithinPartitions(
        SPLIT_COLUMN, "block", *map(expr, order)
    )
    write_splits(sorted_df, root, targets, ["block"])


def _assign_blocks_by_boundaries(
    rows: DataFrame,
    order: Sequence[str],
    block_size: int,
    split_sizes: Mapping[str, int],
) -> DataFrame:
    """Assign blocks by range boundaries, ranking only the sort keys and shuffling full rows once."""
    start_ranks, slice_offsets, n_rows = [], {}, 0
    for split, size in split_sizes.items():
        slice_offsets[split] = str(len(start_ranks))
        start_ranks += range(n_rows + 1, n_rows + size + 1, block_size)
        n_rows += size
    sliced_df = RangePartitioning.at_ranks(
        rows, [SPLIT_COLUMN, *order], start_ranks[1:], n_rows
    ).assign(rows)
    repartitioned_df = sliced_df.repartitionById(max(len(start_ranks), 1), "_slice")
    block_expr = f"_slice - {sql.case(SPLIT_COLUMN, slice_offsets, '0')}"
    return repartitioned_df.selectExpr("* EXCEPT (_slice)", f"{block_expr} AS block")


def _assign_blocks_by_rank(
    rows: DataFrame, order: Sequence[str], block_size: int
) -> DataFrame:
    """Assign blocks by row number, at the cost of a second shuffle.

    Used when there are too many block boundaries to embed in the query plan.
    """
    ranked_df = with_row_number(rows, [SPLIT_COLUMN], order, "_rank")
    blocks_df = ranked_df.selectExpr(
        "* EXCEPT (_rank)", f"(_rank - 1) DIV {block_size} AS block"
    )
    return blocks_df.repartition(SPLIT_COLUMN, "block")


def compute_block_stats(blocks_df: DataFrame, key: str, batch_size: int) -> DataFrame:
    """Return the row count and key range of each block written by `write_blocks`, along with
    the row, block and batch counts of its split."""
    stats_df = sql.aggregate(
        blocks_df.selectExpr(SPLIT_COLUMN, "int(block) AS block_no", key),
        [SPLIT_COLUMN, "block_no"],
        "count(*) AS n_rows",
        f"min({key}) AS first_{key}",
        f"max({key}) AS last_{key}",
    )
    split_window = f"OVER (PARTITION BY {SPLIT_COLUMN})"
    return stats_df.selectExpr(
        "*",
        f"sum(n_rows) {split_window} AS split_rows",
        f"count(*) {split_window} AS split_blocks",
        f"(sum(n_rows) {split_window} + {batch_size - 1}) DIV {batch_size} AS split_batches",
    )
