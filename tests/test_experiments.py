from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from rankloom.features.spec import FeatureSpec
from rankloom.models.fitting import Trainer
from rankloom.models.settings import ModelSettings, Penalty
from rankloom.models.sparse import fit_sparse_logistic
from rankloom.models.training import train_epochs
from rankloom.models.weight_model import WeightModel
from rankloom.operators.monitor import MetricMonitor
from rankloom.plans.config import Configuration
from rankloom.plans.dataset import build_dataset
from rankloom.plans.experiment import Experiment, result_table, run_experiment
from rankloom.plans.prediction import Predictor
from rankloom.plans.tuning import Search
from rankloom.queries.tables import table
from rankloom.queries.training import standard_configuration
from tests.support import collect_sorted_tuples, get_file_mtimes

N_SAMPLES = 900
EXPERIMENTS = {
    "linear": {"model": "LR", "tolerance": 0.05, "regularizer": 1e-3},
    "factors": {
        "model": "FM",
        "optimizer": "adam",
        "learning_rate": 0.3,
        "steps_per_epoch": 3,
    },
}


@pytest.fixture(scope="module")
def samples():
    """Generate clicks that favor even item IDs and low prices. One item has a third of the rows."""
    rng = np.random.default_rng(0)
    items = np.where(np.arange(N_SAMPLES) % 3, rng.integers(0, 12, N_SAMPLES), 0)
    prices = rng.normal(size=N_SAMPLES)
    pdf = pd.DataFrame(
        {
            "id": range(N_SAMPLES),
            "split": rng.choice(
                ["train", "valid", "test"], N_SAMPLES, p=[0.6, 0.2, 0.2]
            ),
            "item": items.astype(str),
            "user": rng.integers(0, 90, N_SAMPLES).astype(str),
            "price": prices,
            "y": 1.0
            * (2 - 5 * (items % 2) - 2 * prices > rng.logistic(size=N_SAMPLES)),
        }
    )
    pdf.loc[1:3, "item"], pdf.loc[4:5, "price"], pdf.loc[6, "y"] = None, np.inf, None
    return pdf


def make_config(samples, root):
    root.mkdir(exist_ok=True)
    samples.to_parquet(root / "samples.parquet")
    dataset = {
        "data_root": str(root / "datasets"),
        "data_format": "parquet",
        "train_data": str(root / "samples.parquet"),
        "split_col": "split",
        "row_key": "id",
        "min_categr_count": 1,
        "label_col": {"name": "y"},
        "feature_cols": [
            {"name": ["item", "user"], "type": "categorical"},
            {"name": "price", "type": "numeric"},
        ],
    }
    base = {"model": "DNN", "dataset_id": "shop", "model_root": str(root / "models")}
    return Configuration(
        {"Base": base | {"embedding_dim": 2}, **EXPERIMENTS}, {"shop": dataset}
    )


@pytest.fixture
def configuration(samples, tmp_path):
    return make_config(samples, tmp_path)


@pytest.mark.parametrize("exp_id", EXPERIMENTS)
def test_run_is_recorded_and_reloaded_predictions_match(
    spark, configuration, either_plan, exp_id
):
    with pytest.raises(FileNotFoundError, match="no trained model"):
        Predictor.load(spark, configuration, exp_id)
    result = run_experiment(spark, configuration, exp_id)
    assert result.model.settings.model == EXPERIMENTS[exp_id]["model"]
    assert result.test["AUC"] > 0.8

    [record] = result_table(spark, configuration.model(exp_id)).read().collect()
    assert record[:4] == (exp_id, "shop", result.valid, result.test)
    raw_df = spark.read.parquet(configuration.dataset("shop")["train_data"])
    unlabelled_df = raw_df.where("split != 'train'").drop("split", "y")
    scored_df = Predictor.load(spark, configuration, exp_id).predict(unlabelled_df)
    assert collect_sorted_tuples(scored_df) == collect_sorted_tuples(
        result.predictions.select("id", "y_pred")
    )


def test_no_label_leakage_from_test_split(spark, samples, tmp_path):
    flipped = samples.assign(y=samples.y.where(samples.split != "test", 1 - samples.y))
    predictions = [
        run_experiment(spark, make_config(pdf, tmp_path / name), "factors").predictions
        for name, pdf in (("given", samples), ("flipped", flipped))
    ]
    np.testing.assert_allclose(
        *(collect_sorted_tuples(p.select("id", "y_pred")) for p in predictions)
    )


@pytest.mark.parametrize("frozen", [True, False])
def test_pretrained_embeddings_are_frozen_or_fine_tuned(
    spark, configuration, tmp_path, frozen
):
    np.savez(
        tmp_path / "items.npz", key=["0", "unseen"], value=[[1.0, 2.0], [3.0, 4.0]]
    )
    embedding_config = {
        "pretrained_emb": str(tmp_path / "items.npz"),
        "pretrain_dim": 2,
    }
    configuration.datasets["shop"]["feature_cols"] = [
        {
            "name": "item",
            "type": "categorical",
            "freeze_emb": frozen,
            **embedding_config,
        },
        {"name": "price", "type": "numeric"},
    ]
    model = run_experiment(spark, configuration, "factors").model
    first_row = model.layout.first_row["item"]
    weights = dict(model.weights.collect())
    most_frequent_row = first_row + 1
    unseen_row = first_row + model.feature_map["item"].vocab_size - 1
    assert (weights[most_frequent_row][1:] == [1, 2]) == frozen
    assert weights.get(unseen_row, [0, 0, 0])[1:] == ([3, 4] if frozen else [0, 0])


def test_saved_model_loads_its_side_tables(spark, odd_tables):
    configuration = standard_configuration(spark, odd_tables)
    result = run_experiment(spark, configuration, "long_history")
    holdout_df = (
        table(spark, odd_tables, "long_samples").where("split != 'train'").drop("label")
    )
    scored_df = Predictor.load(spark, configuration, "long_history").predict(holdout_df)
    assert collect_sorted_tuples(scored_df) == collect_sorted_tuples(
        result.predictions.select("sample_id", "label_pred")
    )


@pytest.mark.parametrize(
    ("settings", "error", "complaint"),
    [
        (None, KeyError, "unknown experiment id"),
        ({"dataset_id": "other"}, KeyError, "unknown dataset id"),
        ({"model": "Guesser"}, ValueError, "unknown model"),
        ({"metrics": ["gAUC"]}, ValueError, "needs a group column"),
        ({"monitor": "AUK"}, ValueError, "unknown metric"),
        ({"optimizer": "adam"}, ValueError, "trained with lbfgs"),
        ({"target_field": "item"}, ValueError, "equally many"),
    ],
)
def test_invalid_experiments_fail_before_dataset_build(
    spark, configuration, tmp_path, settings, error, complaint
):
    experiments = configuration.experiments | ({"trial": settings} if settings else {})
    with pytest.raises(error, match=complaint):
        run_experiment(spark, replace(configuration, experiments=experiments), "trial")
    assert not (tmp_path / "datasets").exists()


def test_unused_settings_are_logged(spark, configuration, caplog):
    settings = configuration.model("factors") | {
        "learnig_rate": 0.1,
        "dnn_hidden_units": [4],
    }
    assert Experiment(spark, "factors", settings).settings.hidden_units == [4]
    assert "['learnig_rate']" in caplog.text


def test_training_decays_learning_rate_stops_early_and_keeps_best_epoch(
    spark, configuration, folder
):
    dataset = build_dataset(spark, configuration.dataset("shop"))
    settings = ModelSettings(
        "LR", optimizer="sgd", learning_rate=0.1, steps_per_epoch=1, epochs=10
    )
    trainer = Trainer(dataset.split("train"), dataset.feature_map, settings)
    aucs = [0.6, 0.5, 0.7, 0.7, 0.1]
    epoch_weights = []

    def validate(model):
        epoch_weights.append(collect_sorted_tuples(model.weights))
        return {"AUC": aucs[len(epoch_weights) - 1]}

    best_path, epochs = train_epochs(
        trainer, validate, MetricMonitor({"AUC": 1}), folder / "run"
    )
    assert [epoch.improved for epoch in epochs] == [True, False, True, False, False]
    assert [epoch.learning_rate for epoch in epochs] == [0.1, 0.1, 0.01, 0.01, 0.001]
    assert (
        collect_sorted_tuples(WeightModel.load(best_path).weights) == epoch_weights[2]
    )
    assert len((folder / "run" / "epoch-*").matches()) == 2


def test_each_training_row_is_used_once_per_epoch(spark, configuration):
    dataset = build_dataset(spark, configuration.dataset("shop"))

    def train_one_epoch(n_steps):
        """Use a tiny learning rate so that the mini-batch steps sum to one full-batch step."""
        settings = ModelSettings("LR", optimizer="sgd", steps_per_epoch=n_steps)
        model = Trainer(dataset.split("train"), dataset.feature_map, settings).epoch(
            1e-9 / n_steps
        )
        return [
            weight
            for _, (weight,) in collect_sorted_tuples(model.weights.where("row >= 0"))
        ]

    np.testing.assert_allclose(train_one_epoch(3), train_one_epoch(1), rtol=1e-5)


@pytest.mark.parametrize("kept_clicks", [1, 0.1, 0])
def test_sparse_logistic_fit_minimizes_objective(spark, samples, kept_clicks):
    clicks = samples.y.fillna(0) * (samples.id < kept_clicks * N_SAMPLES)
    pdf = samples.assign(item=samples["item"].fillna(""), y=clicks, bias="")
    penalty = Penalty(l1=5e-3, l2=1e-3)
    features = [FeatureSpec(name, "categorical") for name in ("item", "user")]
    train_df = spark.createDataFrame(pdf[["item", "user", "y"]])
    fitted = fit_sparse_logistic(train_df, features, "y", penalty).toPandas()
    assert len(fitted) == pdf["item"].nunique() + pdf.user.nunique() + 1

    inputs = np.array(
        [pdf[f] == token for f, token in zip(fitted.feature, fitted.token)], float
    ).T
    labels = pdf.y.to_numpy()

    def objective(w):
        loss = np.mean(np.logaddexp(0, inputs @ w) - labels * (inputs @ w))
        return loss + penalty.l1 * np.abs(w).sum() + penalty.l2 / 2 * w @ w

    ref_weights = np.zeros(len(fitted))
    for _ in range(5000):
        residuals = 1 / (1 + np.exp(-inputs @ ref_weights)) - labels
        updated = ref_weights - (
            residuals @ inputs / len(labels) + penalty.l2 * ref_weights
        )
        ref_weights = np.sign(updated) * np.maximum(np.abs(updated) - penalty.l1, 0)
    assert objective(fitted.weight.to_numpy()) <= objective(ref_weights) + 1e-4


def test_combination_ids_are_unique_and_path_independent(samples, tmp_path):
    param_grid = {"regularizer": [0.01, 0.1], "min_categr_count": [1, 10]}
    combinations_a, combinations_b = (
        Search(
            make_config(samples, tmp_path / name), "linear", param_grid
        ).combinations()
        for name in ("here", "there")
    )
    assert [c.exp_id for c in combinations_a] == [c.exp_id for c in combinations_b]
    assert len({c.exp_id[-8:] for c in combinations_a}) == 4
    assert len({c.dataset["dataset_id"] for c in combinations_a}) == 2


def test_grid_search_rejects_options_missing_from_base_config(configuration):
    with pytest.raises(ValueError, match="momentum"):
        Search(configuration, "linear", {"momentum": [0.9]}).combinations()


def test_interrupted_grid_search_resumes(spark, configuration, tmp_path):
    search = Search(configuration, "linear", {"regularizer": [100.0, 1e-3]})
    first, second = search.combinations()
    assert [
        trial.combination for trial in search.run(spark, finished=[second.exp_id])
    ] == [first]
    mtimes_before = get_file_mtimes(tmp_path)

    trials = search.run(spark)
    assert [trial.is_best for trial in trials] == [False, True]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert result_table(spark, first.model).read().count() == 2
    saved_config = Configuration.read(tmp_path / "models" / "configs" / second.exp_id)
    assert saved_config.model(second.exp_id) == second.model
