"""Grid search over dataset and model options."""

from __future__ import annotations

import hashlib
import itertools
import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rankloom.features.spec import Hook, as_list
from rankloom.operators.monitor import Metrics
from rankloom.plans.config import Configuration, read_settings
from rankloom.plans.dataset import Dataset
from rankloom.plans.experiment import Experiment, load_dataset, result_table
from rankloom.storage import Location, publishing
from rankloom.tasks import SharedResultCache, create_local_df, run_concurrently

# Config keys that only specify storage locations. Excluded from ID hashes unless they are tuned.
LOCATION_CONFIG_KEYS = (
    "data_root",
    "model_root",
    "result_table",
    "prepared_root",
    "raw_log",
    "lines_table",
    "train_data",
    "valid_data",
    "test_data",
    "user_info",
    "item_info",
)
TRIAL_SCHEMA = """run_no int, exp_id string, options map<string, string>, total_features bigint,
    valid map<string, double>, test map<string, double>, monitor double, is_best boolean"""


@dataclass(frozen=True)
class GridPoint:
    """One combination of tuned `options`, with the resulting model and dataset configs."""

    run_no: int
    exp_id: str
    options: Mapping[str, Any]
    model: Mapping[str, Any]
    dataset: Mapping[str, Any]

    def write(self, spark: SparkSession) -> None:
        """Write a config directory from which this grid point can be run standalone."""
        config_dir = Location(spark, self.model["model_root"]) / "configs" / self.exp_id
        if not config_dir.is_finished():
            with publishing(config_dir) as staging_dir:
                (staging_dir / "model_config.json").write_json(
                    {self.exp_id: self.model}
                )
                dataset_configs = {self.dataset["dataset_id"]: self.dataset}
                (staging_dir / "dataset_config.json").write_json(dataset_configs)


@dataclass(frozen=True)
class Trial:
    """A grid point and its evaluation results."""

    combination: GridPoint
    total_features: int
    valid: Metrics
    test: Metrics
    monitor: float
    is_best: bool = False


@dataclass(frozen=True)
class Search:
    """A base experiment and a search space over its model and dataset options."""

    configuration: Configuration
    base_exp_id: str
    space: Mapping[str, Any]

    @classmethod
    def read(cls, path: str | Path) -> Search:
        """Load a grid search from a config file that defines `base_expid` and `tuner_space`.

        Base configs are read from the `base_config` directory (default: the file's directory) or
        inline from `model_config` and `dataset_config`. If set, `dataset_id` overrides the base
        experiment's dataset.
        """
        tuner_config = read_settings(path)
        base_config = Configuration.read(
            tuner_config.get("base_config", Path(path).parent)
        )
        experiments = {
            **base_config.experiments,
            **tuner_config.get("model_config", {}),
        }
        datasets = {**base_config.datasets, **tuner_config.get("dataset_config", {})}
        base_exp_id = tuner_config["base_expid"]
        if "dataset_id" in tuner_config and base_exp_id in experiments:
            experiments[base_exp_id] = {
                **experiments[base_exp_id],
                "dataset_id": tuner_config["dataset_id"],
            }
        return cls(
            Configuration(experiments, datasets),
            base_exp_id,
            tuner_config["tuner_space"],
        )

    def combinations(self) -> list[GridPoint]:
        """Return the Cartesian product of the search space, with the last option varying fastest."""
        base_model = self.configuration.model(self.base_exp_id)
        base_dataset = self.configuration.dataset(base_model["dataset_id"])
        if unknown_options := sorted(
            set(self.space) - ({*base_model, *base_dataset} - {"dataset_id"})
        ):
            raise ValueError(
                f"the base configuration has no options {unknown_options} to tune"
            )
        grid = itertools.product(
            *(as_list(values) or [None] for values in self.space.values())
        )
        grid_points = []
        for run_no, values in enumerate(grid, 1):
            options = dict(zip(self.space, values))
            dataset_config = base_dataset | {
                name: options[name] for name in options if name in base_dataset
            }
            if set(options) & set(base_dataset):
                dataset_config["dataset_id"] += f"_{self._digest(dataset_config)}"
            model_config = base_model | {
                name: options[name] for name in options if name in base_model
            }
            model_config["dataset_id"] = dataset_config["dataset_id"]
            exp_id = f"{self.base_exp_id}_{run_no:03d}_{self._digest(model_config)}"
            grid_points.append(
                GridPoint(run_no, exp_id, options, model_config, dataset_config)
            )
        return grid_points

    def run(
        self,
        spark: SparkSession,
        finished: Collection[str] = (),
        at_once: int = 4,
        hooks: Mapping[str, Hook] | None = None,
    ) -> list[Trial]:
        """Run up to `at_once` experiments concurrently and return every trial that has a result.

        Each dataset variant is built once. Experiment IDs in `finished` or in the result table are
        skipped, so an interrupted search can resume. If trials tie on the monitored metric, the
        first is marked as best.
        """
        grid_points = self.combinations()
        experiments = [Experiment(spark, p.exp_id, p.model) for p in grid_points]
        for point in grid_points:
            point.write(spark)
        datasets = _build_dataset_variants(spark, grid_points, at_once, hooks)

        results = result_table(spark, grid_points[0].model)
        exp_ids = [point.exp_id for point in grid_points]
        completed_ids = {*finished, *results.latest(exp_ids)}
        inputs = {
            name: (dataset, SharedResultCache()) for name, dataset in datasets.items()
        }
        pending_runs = [
            partial(e.run, *inputs[e.dataset_id])
            for e in experiments
            if e.exp_id not in completed_ids
        ]
        run_concurrently(spark, pending_runs, at_once)

        latest_results = results.latest(exp_ids)
        monitor = experiments[0].monitor
        trials = []
        for point in grid_points:
            if result := latest_results.get(point.exp_id):
                total_features = datasets[result.dataset_id].feature_map.total_features
                monitor_value = monitor.value(result.valid)
                trials.append(
                    Trial(
                        point, total_features, result.valid, result.test, monitor_value
                    )
                )
        select_best = max if monitor.mode == "max" else min
        best_trial = select_best(trials, key=lambda trial: trial.monitor, default=None)
        return [replace(trial, is_best=trial is best_trial) for trial in trials]

    def _digest(self, config: Mapping[str, Any]) -> str:
        hash_fields = {
            k: v
            for k, v in config.items()
            if k not in LOCATION_CONFIG_KEYS or k in self.space
        }
        return hashlib.sha256(
            json.dumps(hash_fields, sort_keys=True).encode()
        ).hexdigest()[:8]


def build_trial_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial, with tuned options as strings and metrics keyed by name."""
    rows = [
        (
            trial.combination.run_no,
            trial.combination.exp_id,
            [(name, str(value)) for name, value in trial.combination.options.items()],
            trial.total_features,
            list(trial.valid.items()),
            list(trial.test.items()),
            trial.monitor,
            trial.is_best,
        )
        for trial in trials
    ]
    return create_local_df(spark, rows, TRIAL_SCHEMA)


def _build_dataset_variants(
    spark: SparkSession,
    grid_points: Sequence[GridPoint],
    at_once: int,
    hooks: Mapping[str, Hook] | None,
) -> dict[str, Dataset]:
    variants = {p.dataset["dataset_id"]: p.dataset for p in grid_points}
    build_tasks = [
        partial(load_dataset, spark, variant, hooks) for variant in variants.values()
    ]
    # Variants of a raw log share its prepared splits, so build serially to avoid concurrent writes.
    shares_output = any(variant.get("raw_log") for variant in variants.values())
    return dict(
        zip(
            variants,
            run_concurrently(spark, build_tasks, 1 if shares_output else at_once),
        )
    )
