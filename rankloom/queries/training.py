"""Model training jobs: end-to-end experiments, early stopping and hyperparameter tuning."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rankloom.features.preprocess import preprocess
from rankloom.features.spec import SPLIT_COLUMN
from rankloom.functions import lists, numbers
from rankloom.models.settings import Penalty
from rankloom.models.sparse import fit_sparse_logistic
from rankloom.plans.config import BASE_EXPERIMENT_ID, Configuration
from rankloom.plans.experiment import ExperimentResult, run_experiment
from rankloom.plans.prediction import Predictor
from rankloom.plans.tuning import Search, build_trial_table
from rankloom.queries.datasets import npz_dataset_config
from rankloom.queries.raw_log import ITEM_HISTORY_TARGETS, wide_dataset_config
from rankloom.queries.tables import (
    CATEGORICAL_COLUMNS,
    CONTEXT_COLUMNS,
    NUMERICAL_COLUMNS,
    RECENT_HISTORY_OPTIONS,
    SEED,
    TASK_LABELS,
    sample_dataset_config,
    build_sample_spec,
    table,
    table_path,
)
from rankloom.storage import create_scratch_folder, write_table
from rankloom.tasks import create_local_df

# Apply a signed log transform to heavy-tailed numeric features, then standardize them.
LOG_SCALED_OPTIONS = {
    "type": "numeric",
    "preprocess": "finite_signed_log",
    "normalizer": "StandardScaler",
}
TASK_COLUMNS = [CATEGORICAL_COLUMNS, NUMERICAL_COLUMNS | LOG_SCALED_OPTIONS]
IMPRESSION_COLUMNS = [
    {"name": "user_id", "type": "categorical", "source": "user"},
    {"name": ["item_id", "cate_id", "brand"], "type": "categorical", "source": "item"},
    {"name": "price", **LOG_SCALED_OPTIONS, "source": "item"},
]
HISTORY_COLUMNS = [
    {
        "name": "click_history",
        **RECENT_HISTORY_OPTIONS,
        "share_embedding": "item_id",
        "source": "user",
    },
    {
        "name": "cate_history",
        **RECENT_HISTORY_OPTIONS,
        "share_embedding": "cate_id",
        "source": "user",
    },
]
TARGET_SEQUENCE_FIELDS = {
    "target_field": ["item_id", "cate_id"],
    "sequence_field": ["click_history", "cate_history"],
}
SIDE_ITEM_FIELDS = ["item_index", "cate_id", "brand_id"]
CLICK_TASK_CONFIG = {"dataset_id": "tasks", "use_labels": "click"}

EXPERIMENTS: dict[str, dict[str, Any]] = {
    BASE_EXPERIMENT_ID: {
        "model": "LR",
        "regularizer": 1e-3,
        "seed": SEED,
        "metrics": ["logloss", "AUC"],
        "monitor": {"AUC": 1, "logloss": -1},
        "monitor_mode": "max",
    },
    "lr": CLICK_TASK_CONFIG,
    "lr_by_epoch": {
        **CLICK_TASK_CONFIG,
        "optimizer": "adam",
        "learning_rate": 0.05,
        "steps_per_epoch": 4,
        "epochs": 10,
        "early_stop_patience": 2,
    },
    "fm": {
        **CLICK_TASK_CONFIG,
        "model": "FM",
        "embedding_dim": 10,
        "embedding_regularizer": 0.01,
    },
    "mlp": {
        **CLICK_TASK_CONFIG,
        "model": "DNN",
        "hidden_units": [64, 32],
        "steps_per_epoch": 15,
        "epochs": 10,
        "early_stop_patience": 1,
    },
    "multitask": {"dataset_id": "tasks"},
    "sequence": {"dataset_id": "sequences", **TARGET_SEQUENCE_FIELDS},
    "encoded": {
        "dataset_id": "encoded_clicks",
        **TARGET_SEQUENCE_FIELDS,
        "metrics": ["logloss", "AUC", "gAUC"],
        "group_id": "user_id",
    },
    "two_tower": {"dataset_id": "sequences", "model": "DSSM", "embedding_dim": 8},
    "rating": {
        "dataset_id": "ratings",
        "task": "regression",
        "metrics": ["RMSE"],
        "monitor": "RMSE",
        "monitor_mode": "min",
    },
    "wide": {
        "dataset_id": "impressions",
        "regularizer": 1e-2,
        "target_field": list(ITEM_HISTORY_TARGETS.values()),
        "sequence_field": list(ITEM_HISTORY_TARGETS),
    },
    "long_history": {
        "dataset_id": "long_samples",
        "target_field": SIDE_ITEM_FIELDS,
        "sequence_field": [f"history_{name}" for name in SIDE_ITEM_FIELDS],
    },
}


def standard_configuration(spark: SparkSession, data_dir: str) -> Configuration:
    """Build the configuration for `EXPERIMENTS` and their datasets, using new scratch folders."""

    def build_dataset_config(
        table_name: str, labels: Any, columns: list[dict]
    ) -> dict[str, Any]:
        settings = {
            "label_col": {"name": labels},
            "feature_cols": columns,
            "min_categr_count": 10,
        }
        return sample_dataset_config(spark, data_dir, table_name, **settings)

    long_samples_config = build_dataset_config(
        "long_samples", "label", CONTEXT_COLUMNS
    ) | {
        "rebuild_dataset": False,
        "user_info": table_path(data_dir, "user_info"),
        "item_info": table_path(data_dir, "item_info"),
        "max_len": 50,
    }
    datasets = {
        "tasks": build_dataset_config("task_samples", TASK_LABELS, TASK_COLUMNS),
        "sequences": build_dataset_config(
            "seq_samples", "label", [*IMPRESSION_COLUMNS, *HISTORY_COLUMNS]
        ),
        "ratings": build_dataset_config("seq_samples", "rating", IMPRESSION_COLUMNS),
        "impressions": wide_dataset_config(spark, data_dir) | {"min_categr_count": 10},
        "long_samples": long_samples_config,
    }
    base_config = EXPERIMENTS[BASE_EXPERIMENT_ID] | {
        "model_root": str(create_scratch_folder(spark, "models"))
    }
    return Configuration(EXPERIMENTS | {BASE_EXPERIMENT_ID: base_config}, datasets)


def _run(spark: SparkSession, data_dir: str, exp_id: str) -> ExperimentResult:
    return run_experiment(spark, standard_configuration(spark, data_dir), exp_id)


def _predict_holdout(spark: SparkSession, data_dir: str, exp_id: str) -> DataFrame:
    result = _run(spark, data_dir, exp_id)
    pred_col = f"{result.model.labels[0]}_pred"
    return result.predictions.selectExpr(
        f"* EXCEPT ({pred_col})", f"{pred_col} AS y_pred"
    )


def run_experiment_lr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features, fit a logistic regression on clicks, and score the holdout splits."""
    return _predict_holdout(spark, data_dir, "lr")


def run_experiment_multitask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a multi-task model on shared features and predict both click and conversion."""
    return _run(spark, data_dir, "multitask").predictions


def run_experiment_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a click model on the frequency and recency of the item and category in the history."""
    return _predict_holdout(spark, data_dir, "sequence")


def run_experiment_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a click model on the raw log's categorical codes, histories and paired dense arrays."""
    return _predict_holdout(spark, data_dir, "wide")


def run_experiment_long_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a click model on attribute and vector similarity between target item and history."""
    return _predict_holdout(spark, data_dir, "long_history")


def run_experiment_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a click model from encoded NPZ files and their feature map, with per-user metrics."""
    configuration = standard_configuration(spark, data_dir)
    dataset_config = npz_dataset_config(spark, data_dir)
    configuration = Configuration(
        configuration.experiments, {dataset_config["dataset_id"]: dataset_config}
    )
    predictions = run_experiment(spark, configuration, "encoded").predictions
    return predictions.withColumnsRenamed(
        {"row_index": "row_no", "label_pred": "y_pred"}
    )


def train_fm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a factorization machine with 10 latent factors and score the holdout splits."""
    return _predict_holdout(spark, data_dir, "fm")


def train_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an MLP with hidden layers of 64 and 32 units and score the holdout splits."""
    return _predict_holdout(spark, data_dir, "mlp")


def train_two_tower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a two-tower model that predicts clicks from the dot product of user and item vectors."""
    result = _run(spark, data_dir, "two_tower")
    holdout_df = result.dataset.split("valid", "test")
    embeddings_df = result.model.towers(
        holdout_df, ["sample_id", SPLIT_COLUMN, "label"]
    )
    y_pred = numbers.sigmoid(lists.dot("user_side", "item_side"))
    return embeddings_df.selectExpr("*", f"{y_pred} AS y_pred")


def train_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a rating model with squared error loss and score the holdout splits."""
    return _predict_holdout(spark, data_dir, "rating")


def predict_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the rating model, then score all raw, unlabeled samples using only the
    saved artifacts, as a separate inference run would."""
    configuration = standard_configuration(spark, data_dir)
    run_experiment(spark, configuration, "rating")
    unlabeled_df = table(spark, data_dir, "seq_samples").drop(
        SPLIT_COLUMN, "label", "rating"
    )
    return Predictor.load(spark, configuration, "rating").predict(unlabeled_df)


def train_with_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression with early stopping and return per-epoch validation results."""
    epochs = _run(spark, data_dir, "lr_by_epoch").epochs
    best_epoch = max(epoch.number for epoch in epochs if epoch.improved)
    rows = []
    for epoch in epochs:
        metrics = (
            epoch.metrics.get("AUC"),
            epoch.metrics.get("logloss"),
            epoch.monitor,
        )
        flags = (epoch.improved, epoch.number == best_epoch)
        rows.append((epoch.number, epoch.learning_rate, *metrics, *flags))
    return create_local_df(
        spark,
        rows,
        "epoch int, learning_rate double, valid_auc double, valid_logloss double, monitor double,"
        " improved boolean, is_best boolean",
    )


def train_sparse_lr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic-net logistic regression on categorical tokens and export the weights."""
    spec = build_sample_spec(CATEGORICAL_COLUMNS, label="click")
    train_df = preprocess(
        table(spark, data_dir, "task_samples").where(f"{SPLIT_COLUMN} = 'train'"), spec
    )
    penalty = Penalty(l1=1e-4, l2=1e-4)
    weights = fit_sparse_logistic(
        train_df, spec.features, "click", penalty, max_gap=1e-3
    )
    return write_table(weights, create_scratch_folder(spark, "weights"))


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a logistic regression's L2 penalty and minimum token count, flagging the best trial."""
    param_grid = {"regularizer": [1e-6, 1e-4, 1e-2], "min_categr_count": [1, 10]}
    search = Search(standard_configuration(spark, data_dir), "lr", param_grid)
    return build_trial_table(
        spark, search.run(spark, at_once=len(search.combinations()))
    ).selectExpr(
        "run_no",
        "exp_id",
        "double(options.regularizer) AS regularizer",
        "int(options.min_categr_count) AS min_count",
        "total_features",
        *(
            f"{s}['{m}'] AS {s}_{m.lower()}"
            for s in ("valid", "test")
            for m in ("AUC", "logloss")
        ),
        "monitor",
        "is_best",
    )
