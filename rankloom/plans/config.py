"""Experiment and dataset settings, from a mapping or from a folder of YAML or JSON files."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Any

# The entry that holds the default settings inherited by every experiment.
BASE_EXPERIMENT_ID = "Base"

Settings = Mapping[str, Any]


def read_settings(path: str | Path) -> dict[str, Any]:
    text = Path(path).read_text(encoding="utf-8")
    if Path(path).suffix == ".json":
        return json.loads(text)
    try:
        import yaml
    except ImportError as exc:
        raise RuntimeError(
            f"reading {path} needs PyYAML; JSON works without it"
        ) from exc
    return yaml.safe_load(text)


@dataclass(frozen=True)
class Configuration:
    """Settings keyed by experiment id and by dataset id."""

    experiments: Mapping[str, Settings]
    datasets: Mapping[str, Settings]

    @classmethod
    def read(cls, folder: str | Path) -> Configuration:
        """Load `model_config` and `dataset_config`, each a single file or a folder of files."""

        def read_section(name: str) -> dict[str, Settings]:
            paths = sorted(
                [*Path(folder).glob(f"{name}.*"), *Path(folder).glob(f"{name}/*")]
            )
            files = [
                path for path in paths if path.suffix in (".json", ".yaml", ".yml")
            ]
            return {
                key: value
                for path in files
                for key, value in read_settings(path).items()
            }

        return cls(read_section("model_config"), read_section("dataset_config"))

    def dataset(self, dataset_id: str) -> dict[str, Any]:
        if dataset_id not in self.datasets:
            raise KeyError(f"unknown dataset id {dataset_id!r}")
        return {**self.datasets[dataset_id], "dataset_id": dataset_id}

    def model(self, exp_id: str) -> dict[str, Any]:
        """Return the base settings merged with the experiment's overrides."""
        if exp_id == BASE_EXPERIMENT_ID or exp_id not in self.experiments:
            raise KeyError(f"unknown experiment id {exp_id!r}")
        return {
            **self.experiments.get(BASE_EXPERIMENT_ID, {}),
            **self.experiments[exp_id],
        }
