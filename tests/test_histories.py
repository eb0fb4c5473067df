"""Test the history operators on small inputs with hand-computed expected results."""

import math

import numpy as np
import pytest

from rankloom.operators import histories, history_search, pooling
from rankloom.operators.history_search import HashPlanes
from rankloom.operators.vector_lists import VectorLists
from rankloom.plans.side_tables import SideTables
from rankloom.tasks import create_local_df

# Items 1 and 3 have identical vectors, item 5 has a null vector, and item 9 is not in the table.
ITEMS = [
    (0, 0, [0.0, 0.0]),
    (1, 10, [1.0, 0.0]),
    (2, 20, [0.0, 2.0]),
    (3, None, [1.0, 0.0]),
    (4, 40, [-3.0, -1.0]),
    (5, 50, None),
]
USERS = [
    (7, [2, 1, 0, 3, 9, 4], [10, 20, 30, None, 50, 60], [5, 4, 3, 0, 1]),
    (8, None, None, None),
]
# Cases: a full history, a two-entry prefix, an unknown user, and a user with a null history.
SAMPLES = [(0, 7, 1, 99, 65), (1, 7, 2, 2, 12), (2, 6, 1, 3, 0), (3, 8, 5, 3, 0)]
# The LSH signatures of items 1 to 4 are 1, 2, 1 and 0.
PLANES = HashPlanes(np.eye(2))


@pytest.fixture(scope="module")
def tables(spark):
    history_schema = (
        "full_item_seq array<long>, full_time_seq array<long>, neg_item_seq array<long>"
    )
    sample_schema = (
        "id long, user_index long, item_index long, seq_len int, sample_ms long"
    )
    return (
        create_local_df(spark, SAMPLES, sample_schema),
        create_local_df(spark, USERS, f"user_index long, {history_schema}"),
        create_local_df(
            spark, ITEMS, "item_index long, cate long, item_vector array<float>"
        ),
    )


@pytest.fixture
def lists(tables):
    return VectorLists.of_histories(*tables, ["id"], 10, 2)


def values(df, *columns):
    return [
        row[1:] if len(columns) > 1 else row[1]
        for row in sorted(df["id", *columns].collect())
    ]


def test_assemble_inputs_uses_only_visible_history(tables):
    df = histories.assemble_inputs(*tables, 3, {"cates": "cate"})
    assert values(df, "item_seq", "cates", "history_mask") == [
        ([3, 9, 4, 1], [0, 0, 40, 10], [True, True, True]),
        ([0, 2, 1, 2], [0, 20, 10, 20], [False, True, True]),
        ([0, 0, 0, 1], [0, 0, 0, 10], [False] * 3),
        ([0, 0, 0, 5], [0, 0, 0, 50], [False] * 3),
    ]


def test_post_padding_keeps_first_entries(tables):
    df = SideTables(*tables[1:], max_len=3, padding="post").assemble(tables[0])
    assert values(df, "item_seq") == [
        [2, 1, 0, 1],
        [2, 1, 0, 2],
        [0, 0, 0, 1],
        [0, 0, 0, 5],
    ]
    vectors = values(df, "item_vector_seq")
    assert vectors[1] == [[0, 2], [1, 0], [0, 0], [0, 2]] and vectors[3] == [[0, 0]] * 4
    with pytest.raises(ValueError, match="unknown padding"):
        SideTables(*tables[1:], padding="both")


def test_recent_and_null_timestamp_actions_are_masked(tables):
    df = histories.mask_recent_actions(*tables[:2], ["id"], 4, 15)
    assert values(df, "keep_mask") == [
        [0, 0, 1, 0],
        [0, 0, 0, 0],
        [0, 0, 0, 1],
        [0, 0, 0, 1],
    ]


def test_next_item_examples_skip_padding_and_missing_negatives(tables):
    df = histories.build_next_item_examples(*tables[:2], ["id"], 10)
    prefix_examples = [(1, 0, 2, 4), (1, 1, 2, 1)]
    suffix_examples = [(4, 0, 3, 1), (4, 1, 3, 9), (5, 1, 9, 4)]
    actual = values(df, "pos", "label", "item_index", "next_item")
    assert actual == prefix_examples + suffix_examples + prefix_examples


def test_pooling_skips_entries_without_a_vector(lists):
    pooled_df = pooling.pool_sum_and_mean(lists)
    assert values(pooled_df, "n_items", "sum_vector")[:3] == [
        (4, [-1, 1]),
        (2, [1, 2]),
        (0, [0, 0]),
    ]
    assert values(pooled_df, "mean_vector")[0] == pytest.approx([-0.25, 0.25])
    last_and_max = values(pooling.pool_last_and_max(lists), "last_vector", "max_vector")
    assert last_and_max[:3] == [([-3, -1], [1, 2]), ([1, 0], [1, 2]), ([0, 0], [0, 0])]


def test_target_attention_weights_only_top_k_entries(lists):
    weight = 1 / (1 + math.exp(-4 / math.sqrt(2)))
    expected = [[1, 0], [1 - weight, 2 * weight], [0, 0], [0, 0]]
    np.testing.assert_allclose(
        values(pooling.target_attention(lists, 2), "interest"), expected
    )


def test_searches_break_ties_by_position(lists):
    soft_df = history_search.soft_search(lists, 3)
    soft_results = values(soft_df, "positions", "top_items", "scores", "pooled")
    assert soft_results[0] == ([2, 4, 1], [1, 3, 2], [1, 1, 0], [11, 3])
    assert soft_results[1:3] == [([1, 2], [2, 1], [4, 0], [0, 8]), ([], [], [], [0, 0])]
    hashed_results = values(
        history_search.hashed_search(lists, PLANES, 3), "positions", "distances"
    )
    assert hashed_results[:3] == [([2, 4, 6], [0, 0, 1]), ([1, 2], [0, 2]), ([], [])]


def test_signature_bit_is_set_only_for_positive_projection(tables):
    signatures_df = history_search.with_signature(tables[2], "item_vector", PLANES)
    assert [row.signature for row in sorted(signatures_df.collect())] == [0, 1, 2, 1, 0]


def test_multi_interest_search_uses_one_query_per_interest(lists):
    df = history_search.multi_interest_search(lists, PLANES, 2, 1).where("id = 0")
    assert values(df, "interest", "positions", "distances") == [
        ("global", [1, 6], [0, 1]),
        ("short", [1, 6], [1, 0]),
        ("target", [2, 4], [0, 0]),
    ]


def test_collisions_are_pooled_per_hash(lists):
    row = history_search.collision_pooling(lists, PLANES, 2, 1).where("id = 0").first()
    assert (row.collisions, row.pooled) == ([2, 3], [0.5, -0.5])
    assert row.pooled_unit == pytest.approx([(1 - 0.5**0.5) / 2, -(0.5**0.5) / 2])
