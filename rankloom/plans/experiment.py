"""Run an experiment from its config and record its metrics in the result table.

<model_root>/<dataset_id>/<exp_id>/run-*/    checkpoints and best.json for one run
<model_root>/results/                        the result table, unless `result_table` is set
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rankloom.features.spec import SPLIT_COLUMN, Hook
from rankloom.models.feed_forward import FeedForwardTrainer, Model, load_model
from rankloom.models.fitting import Trainer
from rankloom.models.settings import ModelSettings
from rankloom.models.training import EpochResult, train_epochs
from rankloom.operators.metrics import (
    LOG_LOSS_NAMES,
    Scores,
    validate_metrics,
    evaluate_tasks,
)
from rankloom.operators.monitor import Metrics, MetricMonitor
from rankloom.plans.config import Configuration
from rankloom.plans.dataset import Dataset, build_dataset
from rankloom.plans.side_tables import SideTables
from rankloom.sources.results import ResultTable
from rankloom.storage import Location, UniqueFolder, materialize
from rankloom.tasks import SharedResultCache

log = logging.getLogger(__name__)

DEFAULT_METRICS = ("logloss", "AUC")
# Experiment config keys that are not model settings.
RUN_CONFIG_KEYS = {
    "dataset_id",
    "model_root",
    "result_table",
    "use_features",
    "use_labels",
    "feature_specs",
    "metrics",
    "group_id",
    "monitor",
    "monitor_mode",
}


@dataclass(frozen=True)
class ExperimentResult:
    """Result of a run: the model reloaded from `checkpoint`, and its holdout predictions and metrics."""

    dataset: Dataset
    model: Model
    checkpoint: Location
    epochs: Sequence[EpochResult]
    predictions: DataFrame
    valid: Metrics
    test: Metrics


def run_experiment(
    spark: SparkSession,
    configuration: Configuration,
    exp_id: str,
    hooks: Mapping[str, Hook] | None = None,
) -> ExperimentResult:
    """Build or reuse the dataset, train and save the model, and record its holdout metrics."""
    experiment = Experiment(spark, exp_id, configuration.model(exp_id))
    return experiment.run(
        load_dataset(spark, configuration.dataset(experiment.dataset_id), hooks)
    )


def load_dataset(
    spark: SparkSession,
    config: Mapping[str, Any],
    hooks: Mapping[str, Hook] | None = None,
) -> Dataset:
    """Build or reuse the dataset, joining the `user_info` and `item_info` tables if configured."""
    dataset = build_dataset(spark, config, hooks)
    side_tables = SideTables.from_config(spark, config)
    return side_tables.extend(dataset) if side_tables else dataset


def result_table(spark: SparkSession, config: Mapping[str, Any]) -> ResultTable:
    path = config.get("result_table") or f"{config['model_root']}/results"
    return ResultTable(Location(spark, path))


class Experiment:
    """Trains and evaluates one model. Its settings are validated before any data is read."""

    def __init__(self, spark: SparkSession, exp_id: str, config: Mapping[str, Any]):
        self.spark = spark
        self.exp_id = exp_id
        self.config = config
        self.dataset_id = config["dataset_id"]
        self.folder = Location(spark, config["model_root"]) / self.dataset_id / exp_id
        self.settings = ModelSettings.from_config(config)
        self.monitor = MetricMonitor.from_config(config)
        # With multiple labels, a monitored metric may be named `<label>_<metric>`.
        monitored = [
            m if m in LOG_LOSS_NAMES else m.rpartition("_")[2]
            for m in self.monitor.weights
        ]
        self.metrics = list(
            dict.fromkeys([*(config.get("metrics") or DEFAULT_METRICS), *monitored])
        )
        self.group = config.get("group_id")
        validate_metrics(self.metrics, self.group is not None)
        provided_keys = {name for name, value in config.items() if value}
        if ignored_keys := sorted(
            provided_keys - RUN_CONFIG_KEYS - ModelSettings.names()
        ):
            log.warning("%s: the settings %s have no effect", exp_id, ignored_keys)

    def run(
        self, dataset: Dataset, shared: SharedResultCache | None = None
    ) -> ExperimentResult:
        """Train in a new run folder, evaluate the reloaded best model, and record the result.

        Pass the same `shared` cache to runs on one dataset to pack its training rows only once.
        """
        run_dir = UniqueFolder(
            self.folder, f"run-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
        )
        checkpoint, epochs = self._fit(dataset, run_dir, shared)
        (run_dir / "best.json").write_json(
            {
                "checkpoint": checkpoint.name,
                "epochs": [asdict(epoch) for epoch in epochs],
            }
        )

        model = load_model(checkpoint)
        holdout_df = dataset.split("valid", "test")
        predictions_df = materialize(
            model.predict(holdout_df, self._carried(dataset, model.labels))
        )
        metrics_by_split = self._evaluate(predictions_df, dataset, model.labels)
        valid = metrics_by_split.get("valid", {})
        test = metrics_by_split.get("test", {})
        log.info("%s: valid %s, test %s", self.exp_id, valid, test)
        result_table(self.spark, self.config).record(
            self.exp_id, self.dataset_id, valid, test
        )
        return ExperimentResult(
            dataset, model, checkpoint, epochs, predictions_df, valid, test
        )

    def latest_checkpoint(self) -> Location:
        """Return the best checkpoint of the latest run that finished training."""
        manifests = (self.folder / "run-*" / "best.json").matches()
        if not manifests:
            raise FileNotFoundError(
                f"experiment {self.exp_id!r} has no trained model yet"
            )
        return manifests[-1].parent / manifests[-1].read_json()["checkpoint"]

    def _fit(
        self, dataset: Dataset, run_dir: Location, shared: SharedResultCache | None
    ) -> tuple[Location, list[EpochResult]]:
        feature_map = dataset.feature_map.select(
            *map(self.config.get, ("use_features", "feature_specs", "use_labels"))
        )
        train_df = dataset.split("train")
        if self.settings.model == "DNN":
            trainer = FeedForwardTrainer(train_df, feature_map, self.settings)
        else:
            trainer = Trainer(
                train_df, feature_map, self.settings, dataset.pretrained, shared=shared
            )
            if self.settings.optimizer == "lbfgs":
                trainer.converged().save(run_dir / "converged")
                return run_dir / "converged", []
        passthrough_cols = self._carried(dataset, feature_map.labels)

        def validate(model: Model) -> Metrics:
            predictions_df = materialize(
                model.predict(dataset.split("valid"), passthrough_cols)
            )
            return self._evaluate(predictions_df, dataset, feature_map.labels).get(
                "valid", {}
            )

        validate_fn = validate if "valid" in dataset.splits else None
        return train_epochs(trainer, validate_fn, self.monitor, run_dir)

    def _carried(self, dataset: Dataset, labels: Sequence[str]) -> list[str]:
        columns = [
            *dataset.keys,
            SPLIT_COLUMN,
            *([self.group] if self.group else []),
            *labels,
        ]
        return list(dict.fromkeys(columns))

    def _evaluate(
        self, predictions_df: DataFrame, dataset: Dataset, labels: Sequence[str]
    ) -> dict[str, Metrics]:
        """Return metrics by split. With multiple labels, include each `<label>_<metric>` and the mean."""
        tie_breaker = dataset.keys[0] if dataset.keys else None
        tasks = {label: f"{label}_pred" for label in labels}
        if len(tasks) == 1:
            scores = Scores.of(
                predictions_df,
                *tasks.popitem(),
                [SPLIT_COLUMN],
                self.group,
                tie_breaker,
            )
            metrics_df = scores.evaluate(self.metrics).selectExpr("*", "'mean' AS task")
        else:
            metrics_df = evaluate_tasks(
                predictions_df,
                tasks,
                self.metrics,
                [SPLIT_COLUMN],
                self.group,
                tie_breaker,
            )
        metrics_by_split: dict[str, dict] = {}
        for row in metrics_df.collect():
            prefix = "" if row.task == "mean" else f"{row.task}_"
            metrics_by_split.setdefault(row[SPLIT_COLUMN], {}).update(
                {prefix + m: row[m] for m in self.metrics}
            )
        return metrics_by_split
