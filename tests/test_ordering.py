import random
import re
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, groupby

import pytest

from rankloom.operators.ordering import (
    RangePartitioning,
    top_k_per_group,
    with_row_number,
    running_total,
)
from rankloom.tasks import create_local_df
from tests.support import collect_sorted_tuples, get_physical_plan, session_settings

NAMES = ["", "a", "B", "it's", 'say "x"', "\\", "é", "～", "\U0001f600"]
SCORES = [0.5, -0.0, 1e-300, 0.1 + 0.2, float("inf"), float("-inf")]


@pytest.fixture(scope="module")
def entries():
    """Return (id, grp, score, name, amount) tuples with a skewed group key and many ties."""
    rng = random.Random(1)
    groups = ["hot"] * 12 + [None, "", "a", "z"]
    return [
        (i, *map(rng.choice, (groups, SCORES, NAMES)), rng.randrange(4))
        for i in range(3000)
    ]


@pytest.fixture(scope="module")
def rows(spark, entries):
    return create_local_df(
        spark, entries, "id int, grp string, score double, name string, amount int"
    )


def sort_and_group(entries):
    sorted_entries = sorted(entries, key=lambda e: (repr(e[1]), -e[2], e[3], e[0]))
    return [list(group) for _, group in groupby(sorted_entries, lambda e: e[1])]


def test_row_numbers_match_python_sort(rows, entries, either_plan):
    ranked_df = with_row_number(rows, ["grp"], ["-score", "name", "id"], "rank")
    expected = {
        e[0]: i for group in sort_and_group(entries) for i, e in enumerate(group, 1)
    }
    assert dict(ranked_df.select("id", "rank").collect()) == expected


def test_running_total_accumulates_across_partitions(rows, entries, as_if_large):
    totals_df = running_total(
        rows, ["grp"], ["-score", "name", "id"], "amount", "total"
    )
    expected = {}
    for group in sort_and_group(entries):
        expected.update(zip((e[0] for e in group), accumulate(e[4] for e in group)))
    assert dict(totals_df.select("id", "total").collect()) == expected


def test_each_range_boundary_appears_once_in_plan(spark, as_if_large):
    df = spark.range(3000)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        partitioning = RangePartitioning.balanced(df, [], ["concat('cut-', id, ';')"])
    partitioned_df = partitioning.assign(df)
    bound_counts = Counter(re.findall(r"cut-\d+;", get_physical_plan(partitioned_df)))
    assert len(partitioning.cuts) > 250 and list(bound_counts.values()) == [1] * len(
        partitioning.cuts
    )
    expected = {
        i: sum(bound <= f"cut-{i};" for bound in bound_counts) for i in range(3000)
    }
    assert dict(partitioned_df.select("id", "_slice").collect()) == expected


def test_skewed_group_is_spread_across_partitions(rows, entries, as_if_large):
    partitioned_df = RangePartitioning.balanced(
        rows, ["grp"], ["-score", "name", "id"]
    ).assign(rows)
    partition_sizes = dict(partitioned_df.groupBy("_slice").count().collect())
    assert max(partition_sizes.values()) < len(entries) / 10


def test_duplicate_rows_are_ranked_across_multiple_tasks(spark, as_if_large):
    duplicates_df = spark.range(3000).selectExpr(
        "'hot' AS grp", "greatest(id, 2000) AS score"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        ranked_df = with_row_number(duplicates_df, ["grp"], ["score"], "rank")
        actual = collect_sorted_tuples(
            ranked_df.selectExpr("rank", "score", "spark_partition_id()")
        )
    assert [row[:2] for row in actual] == [(i + 1, max(i, 2000)) for i in range(3000)]
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 1000


@pytest.mark.parametrize("more_columns", [0, 120])
def test_partitions_start_exactly_at_requested_ranks(rows, entries, more_columns):
    rows = rows.selectExpr("*", *(f"id AS c{i}" for i in range(more_columns)))
    ranks = [1, 2, 1500, 3000]
    partitioned_df = RangePartitioning.at_ranks(
        rows, ["name", "id"], ranks, len(entries)
    ).assign(rows)
    sorted_entries = sorted(entries, key=lambda e: (e[3], e[0]))
    expected = {
        e[0]: sum(rank <= i for rank in ranks) for i, e in enumerate(sorted_entries, 1)
    }
    assert dict(partitioned_df.select("id", "_slice").collect()) == expected


def test_positive_and_negative_zero_are_same_sort_key(spark, as_if_large):
    zeros_df = create_local_df(spark, [(0.0,), (-0.0,), (-0.0,)] * 100, "score double")
    ranked_df = with_row_number(zeros_df, [], ["score"], "rank")
    assert sorted(row.rank for row in ranked_df.collect()) == list(range(1, 301))


def test_timestamp_boundaries_preserve_microseconds(spark):
    records = [(i, datetime(2025, 3, 1) + timedelta(microseconds=i)) for i in range(50)]
    df = create_local_df(spark, records, "id int, at timestamp")
    partitioned_df = RangePartitioning.at_ranks(df, ["at"], [31], len(records)).assign(
        df
    )
    assert dict(partitioned_df.groupBy("_slice").count().collect()) == {0: 30, 1: 20}


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_per_group_matches_python_sort(rows, entries, as_if_large, k):
    top_k_df = top_k_per_group(rows, ["grp"], ["-score", "name", "id"], k, "rank")
    expected = {e[0] for group in sort_and_group(entries) for e in group[:k]}
    assert {row.id for row in top_k_df.collect()} == expected


def test_row_number_handles_empty_input(rows, as_if_large):
    assert with_row_number(rows.where("id < 0"), [], ["id"], "rank").collect() == []
