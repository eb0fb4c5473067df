"""Model and training settings, parsed from an experiment config."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from typing import Any, NamedTuple

from rankloom.features.spec import as_list

MODELS = ("LR", "FM", "DSSM", "DNN")
TASKS = ("binary_classification", "regression")
OPTIMIZERS = ("lbfgs", "adam", "sgd")
# Alternative config keys accepted for each setting.
SETTING_ALIASES = {
    "hidden_units": ("dnn_hidden_units",),
    "embedding_regularizer": ("regularizer",),
    "net_regularizer": ("regularizer",),
    "target_field": ("din_target_field",),
    "sequence_field": ("din_sequence_field",),
}


class Penalty(NamedTuple):
    """Elastic net coefficients for the penalty l1 * sum(|w|) + l2 * sum(w^2) / 2."""

    l1: float = 0.0
    l2: float = 0.0

    @classmethod
    def parse(cls, setting: float | str | None) -> Penalty:
        """Parse a number (the L2 coefficient), 'l1(a)', 'l2(b)' or 'l1_l2(a, b)'."""
        match = re.fullmatch(r"(l1|l2|l1_l2)\((.*)\)", str(setting))
        if match is None:
            return cls(l2=float(setting or 0))
        return cls(
            **dict(
                zip(match[1].split("_"), map(float, match[2].split(",")), strict=True)
            )
        )


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters. See the README for a description of each."""

    model: str
    task: str | Sequence[str] = "binary_classification"
    seed: int = 2019

    optimizer: str = "lbfgs"
    tolerance: float = 1e-4
    max_iterations: int = 1000
    embedding_regularizer: float | str | None = None
    net_regularizer: float | str | None = None

    learning_rate: float = 0.01
    steps_per_epoch: int = 8
    epochs: int = 1
    early_stop_patience: int = 2
    reduce_lr_on_plateau: bool = True
    save_best_only: bool = True

    embedding_dim: int = 10
    embedding_scale: float = 0.02
    hidden_units: Sequence[int] = (64, 32)
    target_field: Sequence = ()
    sequence_field: Sequence = ()

    def __post_init__(self) -> None:
        for name, allowed in (
            ("model", MODELS),
            ("task", TASKS),
            ("optimizer", OPTIMIZERS),
        ):
            if unknown := sorted(set(as_list(getattr(self, name))) - set(allowed)):
                raise ValueError(f"unknown {name} {unknown}; use one of {allowed}")
        if self.model == "DNN" and (
            "regression" in self.task or self.optimizer != "lbfgs"
        ):
            raise ValueError("the model DNN is a classifier that is trained with lbfgs")
        if self.relations and self.model == "DSSM":
            raise ValueError("separate towers cannot compare a history with its target")

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> ModelSettings:
        """Build the settings from an experiment config, ignoring unrelated keys."""
        kwargs = {}
        for setting in fields(cls):
            keys = (setting.name, *SETTING_ALIASES.get(setting.name, ()))
            if values := [config[key] for key in keys if config.get(key) is not None]:
                kwargs[setting.name] = (
                    float(values[0]) if setting.type == "float" else values[0]
                )
        return cls(**kwargs | {"optimizer": kwargs.get("optimizer", "lbfgs").lower()})

    @classmethod
    def names(cls) -> set[str]:
        """Return all accepted config keys, including aliases."""
        return {setting.name for setting in fields(cls)}.union(
            *SETTING_ALIASES.values()
        )

    @property
    def n_factors(self) -> int:
        return self.embedding_dim if self.model in ("FM", "DSSM") else 0

    @property
    def relations(self) -> list[tuple[str, str]]:
        """The (target, history) feature pairs to match, with any nested groups flattened."""
        targets, histories = (
            [name for group in as_list(setting) for name in as_list(group)]
            for setting in (self.target_field, self.sequence_field)
        )
        if len(targets) != len(histories):
            raise ValueError(
                "target_field and sequence_field must name equally many features"
            )
        return list(zip(targets, histories))

    def is_regression(self, n_labels: int) -> list[bool]:
        tasks = [self.task] * n_labels if isinstance(self.task, str) else self.task
        if len(tasks) != n_labels:
            raise ValueError(f"{len(tasks)} tasks don't match {n_labels} labels")
        return [task == "regression" for task in tasks]
