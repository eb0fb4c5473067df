"""Exact-size train/valid/test splits and deterministic per-epoch shuffling."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from rankloom.features.spec import SPLIT_COLUMN, SPLITS
from rankloom.functions import sql
from rankloom.operators.ordering import RangePartitioning, with_row_number


def resolve_split_size(n_rows: int, size: float) -> int:
    """Convert `size` to a row count. A value below 1 is a fraction of `n_rows`, rounded down."""
    if size < 0:
        raise ValueError(f"a split size can't be negative: {size}")
    return math.floor(n_rows * Fraction(str(size))) if size < 1 else int(size)


def random_sort_keys(key_cols: Sequence[str], seed: int | str) -> list[str]:
    """Return pseudo-random sort keys that depend on the seed and key columns, not on data layout."""
    quoted_cols = [sql.quote(name) for name in key_cols]
    return [f"xxhash64({seed}, {', '.join(quoted_cols)})", *quoted_cols]


def split_in_order(
    df: DataFrame, sort_keys: Sequence[str], sizes: Sequence[int]
) -> DataFrame:
    """Set the split column so that train, valid and test get `sizes` rows, in `sort_keys` order.

    Only the sort keys are ranked, to find the first key of each split. Rows are then labeled by
    comparison with those boundaries, without a shuffle. The sort keys must be unique per row.
    """
    non_empty_splits = [
        (split, size) for split, size in zip(SPLITS, sizes) if size
    ] or [(SPLITS[0], 0)]
    split_names, counts = zip(*non_empty_splits)
    start_ranks = [1 + sum(counts[:i]) for i in range(1, len(counts))]
    partitioning = RangePartitioning.at_ranks(df, sort_keys, start_ranks, sum(sizes))
    labeled_df = sql.with_columns(
        partitioning.assign(df), {SPLIT_COLUMN: f"{sql.literal(split_names)}[_slice]"}
    )
    return labeled_df.drop("_slice")


def split_holdout(
    df: DataFrame,
    key_cols: Sequence[str],
    valid_size: float = 0,
    test_size: float = 0,
    split_type: str = "sequential",
    seed: int = 2019,
) -> DataFrame:
    """Hold out the last rows as test and the preceding rows as valid, in key or random order."""
    if not key_cols:
        raise ValueError("splitting needs a row_key that tells the rows apart")
    orderings = {
        "sequential": [sql.quote(name) for name in key_cols],
        "random": random_sort_keys(key_cols, seed),
    }
    if split_type not in orderings:
        raise ValueError(
            f"unknown split_type {split_type!r}; use one of {list(orderings)}"
        )
    n_rows = df.count()
    n_valid = resolve_split_size(n_rows, valid_size)
    n_test = resolve_split_size(n_rows, test_size)
    if n_valid + n_test > n_rows:
        raise ValueError(f"can't hold out {n_valid} + {n_test} of {n_rows} rows")
    return split_in_order(
        df, orderings[split_type], [n_rows - n_valid - n_test, n_valid, n_test]
    )


def split_sizes_from_ratios(
    n_rows: int, train_ratio: float, valid_ratio: float
) -> list[int]:
    """Convert ratios to split sizes, flooring the cumulative row counts. Test gets the remainder."""
    train_frac = Fraction(str(train_ratio))
    valid_frac = Fraction(str(valid_ratio))
    if min(train_frac, valid_frac) < 0 or train_frac + valid_frac > 1:
        raise ValueError(
            f"ratios {train_ratio} and {valid_ratio} don't fit into a whole"
        )
    train_end = math.floor(n_rows * train_frac)
    valid_end = math.floor(n_rows * (train_frac + valid_frac))
    return [train_end, valid_end - train_end, n_rows - valid_end]


def shuffle_epochs(
    df: DataFrame,
    key_cols: Sequence[str],
    epochs: int,
    batch_size: int,
    seed: int = 2019,
) -> DataFrame:
    """Repeat each row once per `epoch`, adding its shuffled position `pos` and its `batch_no`."""
    repeated_df = df.selectExpr(f"explode(sequence(1, {epochs})) AS epoch", "*")
    numbered_df = with_row_number(
        repeated_df, ["epoch"], random_sort_keys(key_cols, f"{seed}, epoch"), "pos"
    )
    return sql.with_columns(
        numbered_df, {"pos": "pos - 1", "batch_no": f"(pos - 1) DIV {batch_size}"}
    )
