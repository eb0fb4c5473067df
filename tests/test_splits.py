from collections import Counter

import numpy as np
import pytest

from rankloom.operators.splits import (
    split_holdout,
    split_sizes_from_ratios,
    resolve_split_size,
    shuffle_epochs,
)
from rankloom.queries.datasets import random_split, shuffle_training_rows
from tests.support import collect_sorted_tuples


def test_split_sizes_are_floored_without_floating_point_error():
    assert resolve_split_size(100, 0.29) == 29
    assert resolve_split_size(100, 29) == 29
    assert split_sizes_from_ratios(10, 0.7, 0.1) == [7, 1, 2]
    assert split_sizes_from_ratios(1, 0.8, 0.1) == [0, 0, 1]


def test_rejects_oversized_holdout_and_unknown_split_type(spark):
    with pytest.raises(ValueError, match="can't hold out"):
        split_holdout(spark.range(3), ["id"], 2, 2)
    with pytest.raises(ValueError, match="unknown split_type"):
        split_holdout(spark.range(3), ["id"], 1, 1, "stratified")


@pytest.mark.parametrize(
    ("n_rows", "valid", "test"), [(0, 0, 0), (3, 0, 3), (3, 1, 0), (2, 1, 1)]
)
def test_allows_empty_splits(spark, n_rows, valid, test):
    expected = ["train"] * (n_rows - valid - test) + ["valid"] * valid + ["test"] * test
    split_df = split_holdout(spark.range(n_rows), ["id"], valid, test)
    assert collect_sorted_tuples(split_df) == list(enumerate(expected))


def test_random_order_depends_on_seed_not_partitioning(spark, as_if_large):
    df = spark.range(500)

    def collect_split(input_df, seed):
        return collect_sorted_tuples(
            split_holdout(input_df, ["id"], 0.1, 70, "random", seed)
        )

    def collect_shuffled(input_df):
        return sorted(shuffle_epochs(input_df, ["id"], 2, 64).collect())

    assert (
        collect_split(df, 1)
        == collect_split(df.repartition(7), 1)
        != collect_split(df, 2)
    )
    assert collect_shuffled(df) == collect_shuffled(df.repartition(7))


def test_random_split_has_exact_sizes_and_no_order_bias(spark, large_tables):
    splits = [
        split for _, split in collect_sorted_tuples(random_split(spark, large_tables))
    ]
    holdout_size = len(splits) // 10
    assert Counter(splits) == {
        "train": len(splits) - 2 * holdout_size,
        "valid": holdout_size,
        "test": holdout_size,
    }
    first_half_counts = Counter(splits[: len(splits) // 2])
    assert all(
        0.4 < first_half_counts[split] / holdout_size < 0.6
        for split in ("valid", "test")
    )


def test_epochs_are_uncorrelated_permutations(spark, large_tables):
    shuffled_pdf = shuffle_training_rows(spark, large_tables).toPandas()
    assert (shuffled_pdf.batch_no == shuffled_pdf.pos // 10_000).all()
    positions = (
        shuffled_pdf.pivot(index="sample_id", columns="epoch", values="pos")
        .to_numpy()
        .T
    )
    sequential_positions = np.arange(positions.shape[1])
    assert (np.sort(positions) == sequential_positions).all()
    assert (
        np.abs(np.corrcoef([sequential_positions, *positions]) - np.eye(3)).max() < 0.1
    )
