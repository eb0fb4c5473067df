from itertools import combinations

import numpy as np
import pytest

from rankloom.operators import two_tower
from rankloom.operators.fusion import EmbeddingFusion
from rankloom.operators.scoring import Checkpoint
from rankloom.queries.scoring import higher_order_interactions, score_deep_fm
from rankloom.queries.scoring_sql import BI_INTERACTIONS
from rankloom.session import MODEL_BYTES
from rankloom.tasks import create_local_df
from tests.support import collect_sorted_tuples, assert_matches_sql, session_settings

WEIGHTS = [
    ("a", "x", 1.0, [1.0, 2.0]),
    ("a", "__OOV__", 2.0, [-1.0, 0.5]),
    ("b", "x", 4.0, [3.0, -2.0]),
    ("m", "", 0.5, [0.25, 1.0]),
    ("n", "", 0.25, [2.0, 4.0]),
    ("bias", "", 8.0, [9.0, 9.0]),
]
SAMPLES = [
    (1, "x", "x", 2.0, -1.0),
    (2, None, "y", 1e12, float("nan")),
    (3, "", "x", None, 1.0),
]
# Expected embeddings of the four fields for each sample.
FIELD_EMBEDDINGS = [
    [[1, 2], [3, -2], [0.5, 2], [-2, -4]],
    [[-1, 0.5], [0, 0], [0.25e12, 1e12], [0, 0]],
    [[-1, 0.5], [3, -2], [0, 0], [2, 4]],
]


@pytest.fixture
def checkpoint(spark):
    schema = "feature string, token string, weight float, factors array<float>"
    return Checkpoint(
        create_local_df(spark, WEIGHTS, schema), ["a", "b"], ["m", "n"], n_factors=2
    )


@pytest.fixture
def samples(spark):
    return create_local_df(
        spark, SAMPLES, "id int, a string, b string, m double, n double"
    )


def test_scoring_handles_oov_tokens_nulls_and_nans(checkpoint, samples):
    logits_df = checkpoint.linear(samples, ["id"]).select("id", "logit")
    assert collect_sorted_tuples(logits_df) == [
        (1, 13.75),
        (2, 10 + 0.5e12),
        (3, 14.25),
    ]


def test_higher_order_interactions_match_brute_force(checkpoint, samples):
    def sum_interactions(fields, order):
        return sum(
            (np.prod(subset, axis=0) for subset in combinations(fields, order)),
            np.zeros(2),
        )

    actual = [
        row[1:]
        for row in collect_sorted_tuples(checkpoint.higher_orders(samples, ["id"], 5))
    ]
    expected = [
        [sum_interactions(fields, order) for order in range(1, 6)]
        for fields in FIELD_EMBEDDINGS
    ]
    np.testing.assert_allclose(actual, expected, rtol=1e-12)


def test_second_order_matches_bi_interaction(spark, small_tables):
    second_order_df = higher_order_interactions(spark, small_tables).select(
        "sample_id", "order_2"
    )
    expected_sql = f"SELECT sample_id, interaction AS order_2 FROM ({BI_INTERACTIONS})"
    assert_matches_sql(second_order_df, expected_sql, small_tables)


@pytest.mark.parametrize(
    ("units", "complaint"),
    [
        ([(1, 1, 7)], "takes \\[7\\] inputs but gets 8"),
        ([(1, 1, 8), (1, 2, 8)], "one unit"),
    ],
)
def test_deep_fm_rejects_invalid_layer_shapes(
    spark, checkpoint, samples, units, complaint
):
    rows = [(layer, unit, 0.0, [1.0] * n_inputs) for layer, unit, n_inputs in units]
    layers_df = create_local_df(
        spark, rows, "layer_no int, unit_no int, bias float, weights array<float>"
    )
    with pytest.raises(ValueError, match=complaint):
        checkpoint.deep_factorization_machine(samples, ["id"], layers_df)


def test_deep_fm_rejects_layers_over_model_size_limit(spark, small_tables):
    with session_settings(spark, {MODEL_BYTES.key: "1000"}):
        with pytest.raises(ValueError, match="exceed"):
            score_deep_fm(spark, small_tables)


@pytest.mark.parametrize("n_items", [0, 3, 900])
def test_top_items_match_brute_force(spark, monkeypatch, as_if_large, n_items):
    monkeypatch.setattr(two_tower, "TILE_ITEMS", 16)
    rng = np.random.default_rng(5)
    # Small integers give exact scores and many ties. User 0 has a zero vector, so all items tie.
    users, items = (rng.integers(-3, 4, (n, 4)).astype(float) for n in (60, n_items))
    users[0], items[: n_items // 3] = 0, 1
    top_items_df = two_tower.top_items(
        create_local_df(
            spark,
            enumerate(users.tolist()),
            "user_index long, user_vector array<float>",
        ),
        create_local_df(
            spark,
            enumerate(items.tolist(), 1),
            "item_index long, item_vector array<float>",
        ),
        k=5,
    )
    exact_top_k = np.argsort(-users @ items.T, kind="stable")[:, :5] + 1
    expected = [
        (user, rank + 1, item) for (user, rank), item in np.ndenumerate(exact_top_k)
    ]
    assert sorted(row[:3] for row in top_items_df.collect()) == expected


def test_approximate_search_cost_is_sublinear_in_item_count(spark, monkeypatch):
    monkeypatch.setattr(two_tower, "TILE_USERS", 16)
    rng = np.random.default_rng(6)
    users = rng.normal(size=(100, 8))
    items = rng.normal(size=(50_000, 8))

    def create_vectors_df(tower, matrix):
        schema = f"{tower}_index long, {tower}_vector array<float>"
        return create_local_df(spark, enumerate(matrix.tolist(), 1), schema)

    search_cost = {}
    for n_items in (5_000, 50_000):
        search_cost[n_items] = spark.sparkContext.accumulator(0)
        items_df = create_vectors_df("item", items[:n_items])
        top_items_df = two_tower.top_items(
            create_vectors_df("user", users), items_df, 10, False, search_cost[n_items]
        )
        exact_top_k = np.argsort(-users @ items[:n_items].T)[:, :10] + 1
        assert (
            sum(
                row.item_index in exact_top_k[row.user_index - 1]
                for row in top_items_df.collect()
            )
            >= 950
        )
    assert search_cost[50_000].value < 4 * search_cost[5_000].value


def test_embedding_fusion_validates_usage_and_projection_shape():
    with pytest.raises(ValueError, match="unknown usage"):
        EmbeddingFusion("mean", 3, 2, np.zeros((3, 2)))
    with pytest.raises(ValueError, match="5 by 2"):
        EmbeddingFusion("concat", 3, 2, np.zeros((3, 2)))
