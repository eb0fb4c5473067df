"""Test gradients, convergence, and model invariance to the execution plan and partitioning."""

import pickle
from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pytest

from rankloom.features.feature_map import FeatureMap
from rankloom.features.spec import FeatureSpec
from rankloom.models.feed_forward import FeedForwardTrainer
from rankloom.models.fitting import GaussianPrior, Trainer
from rankloom.models.inputs import InputLayout
from rankloom.models.settings import ModelSettings
from rankloom.models.solvers import ConvergenceError
from rankloom.models.weight_model import WeightModel
from rankloom.storage import materialize
from rankloom.tasks import SharedResultCache, run_concurrently
from tests.support import LARGE_DATA_SETTINGS, auc, get_stored_bytes, session_settings

N_SAMPLES = 600
FEATURE_MAP = FeatureMap(
    "shop",
    (
        FeatureSpec("item", "categorical", vocab_size=14, source="item"),
        FeatureSpec(
            "seen", "sequence", vocab_size=14, max_len=4, share_embedding="item"
        ),
        FeatureSpec("price", "numeric", source="item"),
    ),
    ("y",),
)
REGULARIZED_PARAMS = {
    "net_regularizer": 0.01,
    "embedding_regularizer": 0.01,
    "embedding_dim": 2,
}


@pytest.fixture(scope="module")
def samples():
    """Generate samples where `y` depends on item and price, and `again` flags items in `seen`."""
    rng = np.random.default_rng(0)
    items = np.where(np.arange(N_SAMPLES) % 3, rng.integers(1, 13, N_SAMPLES), 1)
    histories = rng.integers(0, 13, (N_SAMPLES, 4))
    prices = rng.normal(50, 1, N_SAMPLES)
    clicks = 1 - 3 * (items % 2) + 50 - prices > rng.logistic(size=N_SAMPLES)
    in_history = (histories == items[:, None]).any(axis=1)
    columns = {
        "item": items,
        "seen": histories.tolist(),
        "price": prices,
        "y": 1.0 * clicks,
    }
    return pd.DataFrame({"id": range(N_SAMPLES), **columns, "again": 1.0 * in_history})


@pytest.fixture(scope="module")
def rows(spark, samples):
    return materialize(spark.createDataFrame(samples).coalesce(1))


def predictions(model, df):
    return model.predict(df, ["id"]).toPandas().sort_values("id").iloc[:, -1].to_numpy()


@pytest.mark.parametrize("model", ["LR", "FM", "DSSM"])
def test_gradients_match_finite_differences(rows, model):
    settings = ModelSettings(model, embedding_dim=2)
    layout = InputLayout(FEATURE_MAP, settings)
    tasks = [False, True]
    block = layout.block(
        layout.pack(rows.limit(40), [], ["y", "again"]).toArrow(), [50.0]
    )
    weights = np.random.default_rng(1).normal(
        size=(len(block.rows), 2 + 2 * settings.n_factors)
    )
    gradient = block.gradient(weights, tasks)
    for index in list(np.ndindex(weights.shape))[1:]:
        delta = np.zeros_like(weights)
        delta[index] = 1e-6
        loss_plus, loss_minus = (
            block.gradient(weights + d, tasks)[0, 0] for d in (delta, -delta)
        )
        assert gradient[index] == pytest.approx(
            (loss_plus - loss_minus) / 2e-6, rel=1e-4, abs=1e-5
        )


def test_linear_fit_matches_newtons_method(samples, rows):
    pooled_history = np.eye(14)[np.stack(samples.seen)][:, :, 1:].sum(axis=1)
    pooled_history /= np.maximum(pooled_history.sum(axis=1, keepdims=True), 1)
    inputs = np.column_stack(
        [np.ones(N_SAMPLES), np.eye(14)[samples["item"]], pooled_history, samples.price]
    )
    weights = np.zeros(inputs.shape[1])
    penalty = np.diag([0] + [0.01] * (inputs.shape[1] - 1))
    for _ in range(30):
        expected = 1 / (1 + np.exp(-inputs @ weights))
        hessian = inputs.T * (expected * (1 - expected)) @ inputs / N_SAMPLES + penalty
        gradient = inputs.T @ (expected - samples.y) / N_SAMPLES + penalty @ weights
        weights -= np.linalg.solve(hessian, gradient)
    model = Trainer(
        rows, FEATURE_MAP, ModelSettings("LR", tolerance=1e-9, **REGULARIZED_PARAMS)
    ).converged()
    np.testing.assert_allclose(predictions(model, rows), expected, atol=1e-4)


def test_fit_raises_when_max_iterations_is_exceeded(rows):
    with pytest.raises(ConvergenceError):
        Trainer(rows, FEATURE_MAP, ModelSettings("LR", max_iterations=2)).converged()


@pytest.mark.parametrize(
    "settings",
    [
        ModelSettings("LR", tolerance=0.01, net_regularizer="l1_l2(0.003, 0.01)"),
        ModelSettings("FM", tolerance=0.05, embedding_scale=0.3, **REGULARIZED_PARAMS),
        ModelSettings(
            "DSSM", optimizer="adam", steps_per_epoch=2, **REGULARIZED_PARAMS
        ),
    ],
    ids=lambda settings: settings.model,
)
def test_model_is_invariant_to_plan_and_partitioning(spark, rows, settings):
    def fit_predict(df):
        trainer = Trainer(df, FEATURE_MAP, settings)
        model = (
            trainer.converged() if settings.optimizer == "lbfgs" else trainer.epoch(0.3)
        )
        return predictions(model, df)

    single_partition_preds = fit_predict(rows)
    assert single_partition_preds.std() > 0.1
    np.testing.assert_allclose(
        fit_predict(rows.repartition(4)), single_partition_preds, atol=1e-6
    )
    with session_settings(
        spark, LARGE_DATA_SETTINGS | {"spark.rankloom.blockKeys": "200"}
    ):
        np.testing.assert_allclose(
            fit_predict(rows.repartition(3)), single_partition_preds, atol=1e-6
        )


def test_feed_forward_network_is_invariant_to_partitioning(samples, rows):
    settings = ModelSettings(
        "DNN", hidden_units=[4], tolerance=0.01, **REGULARIZED_PARAMS
    )
    single_partition_preds, repartitioned_preds = (
        predictions(FeedForwardTrainer(train_df, FEATURE_MAP, settings).epoch(0), rows)
        for train_df in (rows, rows.repartition(4))
    )
    np.testing.assert_allclose(single_partition_preds, repartitioned_preds, atol=1e-4)
    assert auc(samples.y, pd.Series(single_partition_preds)) > 0.8


def test_match_features_capture_history_only_signal(samples, rows):
    feature_map = replace(FEATURE_MAP, labels=("again",))
    base_settings = ModelSettings("LR", tolerance=0.01)
    match_settings = replace(base_settings, target_field="item", sequence_field="seen")
    train_df = rows.where("id < 400")
    holdout_df = rows.where("id >= 400")
    labels = samples.again[400:].reset_index(drop=True)
    base_auc, match_auc = (
        auc(
            labels,
            pd.Series(
                predictions(
                    Trainer(train_df, feature_map, settings).converged(), holdout_df
                )
            ),
        )
        for settings in (base_settings, match_settings)
    )
    assert base_auc < 0.75 and match_auc > 0.99


def test_incremental_training_approximates_full_training(rows):
    settings = ModelSettings("LR", **REGULARIZED_PARAMS)
    initial_filter = "item < 4 OR (item < 10 AND id % 2 = 0)"
    initial_trainer = Trainer(rows.where(initial_filter), FEATURE_MAP, settings)
    prior = GaussianPrior(initial_trainer.converged(), initial_trainer.curvature())
    updated_model = Trainer(
        rows.where(f"NOT ({initial_filter})"), FEATURE_MAP, settings, earlier=prior
    ).converged()
    full_model = Trainer(rows, FEATURE_MAP, settings).converged()
    assert (updated_model.n_samples, updated_model.centres) == (
        N_SAMPLES,
        pytest.approx(full_model.centres),
    )
    expected = predictions(full_model, rows)
    mean_abs_errors = [
        abs(predictions(model, rows) - expected).mean()
        for model in (updated_model, prior.model)
    ]
    assert mean_abs_errors[0] < min(0.04, mean_abs_errors[1] / 2)


def test_samples_with_same_history_are_colocated(spark, as_if_large):
    history_spec = FeatureSpec("seen", "sequence", vocab_size=402, max_len=5)
    # Each partition has all 100 users, plus 100 visitors whose history holds only the OOV ID.
    visits_df = spark.range(0, 800, 1, 4).selectExpr(
        "concat(if(id % 200 < 100, sequence(id % 100 * 4 + 1, id % 100 * 4 + 4), array()),"
        " array(401L)) AS seen",
        "double(id) AS price",
        "double(id % 2) AS y",
    )
    feature_map = FeatureMap("visits", (history_spec, FEATURE_MAP["price"]), ("y",))
    blocks = Trainer(
        visits_df, feature_map, ModelSettings("FM", embedding_dim=2)
    )._blocks.collect()
    assert 400 <= sum(0 < row < 401 for block in blocks for row in block.rows) <= 412
    block_sizes = [len(pickle.loads(block.content).labels) for block in blocks]
    assert sum(block_sizes) == 800 and max(block_sizes) < 300


def test_large_linear_model_predicts_without_materializing_feature_values(spark):
    numeric_specs = [FeatureSpec(f"x{i}", "numeric") for i in range(40)]
    feature_map = FeatureMap(
        "wide", (FEATURE_MAP["item"], FEATURE_MAP["seen"], *numeric_specs), ("y", "z")
    )
    settings = ModelSettings("LR", target_field="item", sequence_field="seen")
    weights_df = spark.range(-44, 25).selectExpr(
        "id AS row", "array(sin(id), cos(id)) AS vector"
    )
    model = WeightModel(
        feature_map, settings, np.linspace(0, 1, 43).tolist(), 1, weights_df
    )
    wide_df = spark.range(0, 5000, 1, 2).selectExpr(
        "id",
        "nullif(id % 14, 3) AS item",
        "array(0L, id % 5, id % 13) AS seen",
        *(f"if(id % 50 = {i}, NULL, sin(id * 40 + {i})) AS x{i}" for i in range(40)),
    )
    expected = model.predict(wide_df, ["id", "item"]).orderBy("id").toPandas()
    bytes_before = get_stored_bytes(spark)
    with session_settings(spark, LARGE_DATA_SETTINGS):
        actual = model.predict(wide_df, ["id", "item"]).orderBy("id").toPandas()
    pd.testing.assert_frame_equal(actual, expected, check_exact=True)
    assert (
        0 < get_stored_bytes(spark) - bytes_before < 5000 * len(numeric_specs) * 8 / 4
    )


def test_trainers_differing_only_in_regularization_share_cached_blocks(spark, rows):
    weak_reg = ModelSettings("LR", tolerance=0.01, net_regularizer=0.001)
    strong_reg = replace(weak_reg, net_regularizer=0.1)
    cache = SharedResultCache()
    grid = [
        weak_reg,
        strong_reg,
        replace(weak_reg, target_field="item", sequence_field="seen"),
    ]
    trainers = run_concurrently(
        spark, [partial(Trainer, rows, FEATURE_MAP, s, shared=cache) for s in grid]
    )
    assert trainers[0]._blocks is trainers[1]._blocks is not trainers[2]._blocks
    expected = predictions(Trainer(rows, FEATURE_MAP, strong_reg).converged(), rows)
    np.testing.assert_array_equal(predictions(trainers[1].converged(), rows), expected)
