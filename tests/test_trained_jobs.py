"""Evaluate the training jobs by their predictive performance on held-out data."""

import numpy as np
import pandas as pd
import pytest

from rankloom.queries import training
from rankloom.queries.tables import CATEGORICALS, table_path
from tests.support import auc, start_jobs

pytestmark = pytest.mark.slow

# Maps each job to its (input table, label column, minimum holdout AUC).
CLICK_MODELS = {
    training.run_experiment_lr: ("task_samples", "click", 0.66),
    training.train_fm: ("task_samples", "click", 0.65),
    training.train_mlp: ("task_samples", "click", 0.63),
    training.run_experiment_sequence: ("seq_samples", "label", 0.64),
    training.run_experiment_long_history: ("long_samples", "label", 0.63),
}


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@pytest.fixture(scope="module")
def trained_results(request, spark, large_tables):
    yield from start_jobs(request, spark, large_tables)


@pytest.fixture
def result(trained_results, job):
    return trained_results[job].result().to_pandas()


def load_train_and_holdout(tables, table_name):
    samples = (
        pd.read_parquet(table_path(tables, table_name))
        .set_index("sample_id")
        .sort_index()
    )
    return samples[samples.split == "train"], samples[samples.split != "train"]


def log_loss(labels, scores):
    return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))


@parametrize_jobs(*CLICK_MODELS)
def test_click_models_beat_click_rate_baseline(result, large_tables, job):
    table_name, label_col, min_auc = CLICK_MODELS[job]
    train, holdout = load_train_and_holdout(large_tables, table_name)
    scored = result.set_index("sample_id").sort_index()
    assert list(scored) == ["split", label_col, "y_pred"]
    assert scored[label_col].equals(holdout[label_col].fillna(0))
    assert auc(scored[label_col], scored.y_pred) >= min_auc
    click_rate = train[label_col].fillna(0).mean()
    assert log_loss(scored[label_col], scored.y_pred) < log_loss(
        scored[label_col], click_rate
    )


@parametrize_jobs(training.run_experiment_wide)
def test_model_trained_from_raw_log_meets_min_auc(result):
    assert result.row_id.is_unique and result.y_pred.between(0, 1).all()
    assert auc(result.label, result.y_pred) >= 0.60


@parametrize_jobs(training.run_experiment_multitask)
def test_multitask_model_meets_min_auc_for_both_labels(result):
    assert auc(result.click, result.click_pred) >= 0.66
    assert auc(result.conversion, result.conversion_pred) >= 0.58


@parametrize_jobs(training.train_two_tower)
def test_two_tower_prediction_is_sigmoid_of_dot_product(result):
    logits = (np.stack(result.user_side) * np.stack(result.item_side)).sum(axis=1)
    np.testing.assert_allclose(result.y_pred, 1 / (1 + np.exp(-logits)), rtol=1e-7)
    assert auc(result.label, result.y_pred) >= 0.60


@parametrize_jobs(training.train_regression, training.predict_with_saved_model)
def test_rating_predictions_beat_mean_baseline(result, large_tables):
    train, holdout = load_train_and_holdout(large_tables, "seq_samples")
    predictions = result.set_index("sample_id").iloc[:, -1]
    ratings = holdout.rating.fillna(0)
    error = np.linalg.norm(ratings - predictions[ratings.index])
    assert error <= 0.93 * np.linalg.norm(ratings - train.rating.fillna(0).mean())


@parametrize_jobs(training.train_with_early_stopping)
def test_early_stopping_marks_last_improved_epoch_as_best(result):
    [best] = result[result.is_best].itertuples()
    assert best.epoch == result.epoch[result.improved].max() and best.valid_auc >= 0.63
    assert len(result) == min(best.epoch + 2, 10)
    np.testing.assert_allclose(result.monitor, result.valid_auc - result.valid_logloss)


@parametrize_jobs(training.grid_search)
def test_grid_search_runs_all_combinations_and_marks_best_trial(result, large_tables):
    train, _ = load_train_and_holdout(large_tables, "task_samples")
    token_counts = [train[col][train[col] != ""].value_counts() for col in CATEGORICALS]
    feature_counts = {
        min_count: 63 + sum(2 + (c >= min_count).sum() for c in token_counts)
        for min_count in (1, 10)
    }
    trials = result.sort_values("run_no")
    assert trials[["regularizer", "min_count", "total_features"]].values.tolist() == [
        [penalty, min_count, n_features]
        for penalty in (1e-6, 1e-4, 1e-2)
        for min_count, n_features in feature_counts.items()
    ]
    [best] = trials[trials.is_best].itertuples()
    assert best.monitor == trials.monitor.max() and best.valid_auc >= 0.66


@parametrize_jobs(training.train_sparse_lr)
def test_sparse_weights_are_close_to_optimal(result, large_tables):
    train, _ = load_train_and_holdout(large_tables, "task_samples")
    feature_to_index = {
        key: index for index, key in enumerate(zip(result.feature, result.token))
    }
    tokens = train[CATEGORICALS].fillna("").assign(bias="")
    indices = np.array(
        [[feature_to_index[col, token] for token in tokens[col]] for col in tokens]
    ).T
    assert len(np.unique(indices)) == len(result)

    # The L2 penalty makes the objective strongly convex, so the minimum-norm subgradient
    # bounds the optimality gap.
    weights, penalty = result.weight.to_numpy(), 1e-4
    residuals = (
        1 / (1 + np.exp(-weights[indices].sum(axis=1)))
        - train.click.fillna(0).to_numpy()
    )
    gradient = np.bincount(indices.ravel(), residuals.repeat(indices.shape[1])) / len(
        train
    )
    gradient += penalty * (weights + np.sign(weights))
    min_subgradient = np.where(
        weights == 0, np.maximum(np.abs(gradient) - penalty, 0), gradient
    )
    assert min_subgradient @ min_subgradient / (2 * penalty) <= 0.001


@parametrize_jobs(training.run_experiment_encoded)
def test_model_trained_from_encoded_archives_meets_min_auc(result):
    assert list(result) == ["block_id", "row_no", "split", "user_id", "label", "y_pred"]
    assert not result.duplicated(["block_id", "row_no"]).any()
    assert auc(result.label, result.y_pred) >= 0.65
