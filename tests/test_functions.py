import math
import random

import numpy as np
import pyarrow as pa
import pytest

from rankloom.functions import lists, numbers, sql
from rankloom.functions.ragged import RaggedLayout
from rankloom.tasks import create_local_df

NAN, INF = float("nan"), float("inf")


@pytest.fixture
def applied(spark):
    """Return a helper that evaluates a SQL expression for each given value of column `x`."""

    def evaluate(expression: str, value_type: str, values: list) -> list:
        df = create_local_df(spark, [(value,) for value in values], f"x {value_type}")
        return [row[0] for row in df.coalesce(1).selectExpr(expression).collect()]

    return evaluate


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        "it's",
        "back\\slash",
        "${spark.master}",
        "",
        -1,
        0.1,
        -INF,
        True,
        None,
        [1, 2],
    ]
    assert list(spark.range(1).selectExpr(*map(sql.literal, values)).first()) == values


def test_case_merges_identical_branches_and_uses_default(applied):
    expression = sql.case("x", {"a": "1", "b": "1", "c": "2", "d": "0"}, "0")
    assert expression.count("WHEN") == 2
    assert applied(expression, "string", ["a", "b", "c", "d", None]) == [1, 1, 2, 0, 0]


def test_to_integer_string_truncates_toward_zero(applied):
    values = [2.9, -2.9, -0.5, NAN, INF, None, 1e20]
    expected = ["2", "-2", "0", "0", "0", "0", "1" + "0" * 20]
    assert applied(numbers.to_integer_string("x"), "double", values) == expected


def test_parse_integer_accepts_only_ascii_integers(applied):
    texts = ["007", "-3", "+4", " 5", "5\n", "1.0", "٣", "9" * 19, ""]
    assert applied(numbers.parse_integer("x"), "string", texts) == [
        7,
        -3,
        4,
        *[None] * 6,
    ]


@pytest.mark.parametrize(
    ("padding", "expected"),
    [("pre", [[2, 3], [0, 1], [0, 0]]), ("post", [[1, 2], [1, 0], [0, 0]])],
)
def test_lists_are_truncated_and_padded_on_same_side(applied, padding, expected):
    values = [[1, 2, 3], [1], None]
    assert (
        applied(lists.pad_or_truncate("x", 2, padding, "0"), "array<int>", values)
        == expected
    )
    layout, flat_values = RaggedLayout.of(pa.array(values))
    assert layout.padded(flat_values.to_numpy(), 2, padding).tolist() == expected


@pytest.mark.parametrize("splitter", ["^", "|", ".", " ", "::"])
def test_split_tokens_uses_literal_delimiter_and_keeps_empty_tokens(applied, splitter):
    texts = [splitter.join(["a", "", "b", ""]), ""]
    assert applied(lists.split_tokens("x", splitter), "string", texts) == [
        ["a", "", "b", ""],
        [""],
    ]


def test_clean_floats_replaces_null_and_non_finite_elements_with_zero(applied):
    values = [[1.5, 2.0], [None, 1.0], [NAN], [INF, -INF], [], None]
    expected = [[1.5, 2.0], [0.0, 1.0], [0.0], [0.0, 0.0], [], None]
    assert applied(lists.clean_floats("x"), "array<float>", values) == expected


def test_dense_summary_skips_invalid_elements(applied):
    summaries = applied(
        lists.dense_summary("x"), "array<float>", [[3.0, -1.0, NAN], None]
    )
    assert tuple(summaries[0]) == pytest.approx((math.log(2) / 2, 0, math.log(3)))
    assert tuple(summaries[1]) == (0, 0, 0)


@pytest.mark.parametrize("k", [1, 3, 5])
def test_top_k_positions_match_stable_sort(applied, k):
    rng = random.Random(k)
    values = [
        rng.choices([-1.0, -0.0, 0.0, 2.0], k=rng.randint(1, 9)) for _ in range(300)
    ]
    expected = [
        sorted(sorted(range(1, len(v) + 1), key=lambda i: -v[i - 1])[:k])
        for v in values
    ]
    assert applied(lists.top_k_positions("x", k), "array<float>", values) == expected


def test_ragged_layout_handles_empty_rows():
    layout = RaggedLayout([0, 3, 0, 1, 0])
    values = np.array([2.0, 1.0, 1.0, 5.0])
    assert layout.sum(values).tolist() == [0, 4, 0, 5, 0]
    assert layout.sum(layout.softmax(values * 1000)).tolist() == [0, 1, 0, 1, 0]
    selected_layout, indices = layout.smallest(values, 2)
    assert (selected_layout.lengths.tolist(), indices.tolist()) == (
        [0, 2, 0, 1, 0],
        [1, 2, 3],
    )
