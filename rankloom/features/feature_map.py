"""Feature metadata that describes an encoded dataset's columns to a model."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from rankloom.features.spec import FeatureSpec, as_list, expand_names
from rankloom.functions import sql

# Feature maps from other tools may include these options. They are derivable, so they are ignored.
IMPLIED_OPTIONS = ("padding_idx", "oov_idx")


@dataclass(frozen=True)
class FeatureMap:
    """Ordered features, with `vocab_size` and `max_len` resolved, and the label names."""

    dataset_id: str
    features: tuple[FeatureSpec, ...]
    labels: tuple[str, ...]

    def __getitem__(self, name: str) -> FeatureSpec:
        for feature in self.features:
            if feature.name == name:
                return feature
        raise KeyError(f"dataset {self.dataset_id!r} has no feature {name!r}")

    @property
    def num_fields(self) -> int:
        """The number of features that get an embedding."""
        return sum(
            feature.type not in ("meta", "dense_seq") for feature in self.features
        )

    @property
    def total_features(self) -> int:
        """The width of a one-hot encoded row, counting each shared vocabulary once."""
        num_numeric = sum(feature.type == "numeric" for feature in self.features)
        vocab_owners = [f for f in self.features if f.has_ids and not f.share_embedding]
        return num_numeric + sum(feature.vocab_size for feature in vocab_owners)

    @property
    def input_length(self) -> int:
        """The number of values in a row's fixed-width features."""
        return sum(width_of(feature) for feature in self.features)

    def select(
        self,
        use_features: Sequence[str] | None = None,
        overrides: Iterable[Mapping[str, Any]] | None = None,
        use_labels: str | Sequence[str] | None = None,
    ) -> FeatureMap:
        """Return a copy with the given features and labels, in order, and `overrides` applied."""
        if unknown_labels := sorted(set(as_list(use_labels)) - set(self.labels)):
            raise KeyError(
                f"dataset {self.dataset_id!r} has no labels {unknown_labels}"
            )
        selected = {
            f.name: f for f in ([self[n] for n in use_features or []] or self.features)
        }
        for override in expand_names(overrides):
            name = self[override["name"]].name
            if name in selected:
                selected[name] = replace(selected[name], **override)
        labels = tuple(as_list(use_labels)) or self.labels
        return replace(self, features=tuple(selected.values()), labels=labels)

    def inputs(
        self,
        sources: str | Sequence[str] | None = None,
        types: str | Sequence[str] | None = None,
    ) -> list[FeatureSpec]:
        """Return the non-meta features, optionally filtered by source and type."""
        return [
            feature
            for feature in self.features
            if feature.type != "meta"
            and (not sources or feature.source in as_list(sources))
            and (not types or feature.type in as_list(types))
        ]

    def project(
        self,
        df: DataFrame,
        keys: Sequence[str] = (),
        sources: str | Sequence[str] | None = None,
        types: str | Sequence[str] | None = None,
    ) -> DataFrame:
        """Select the keys, the matching input features and the labels from `df`."""
        columns = [
            *keys,
            *(feature.name for feature in self.inputs(sources, types)),
            *self.labels,
        ]
        return df.selectExpr(*map(sql.quote, columns))

    def to_json(self) -> dict[str, Any]:
        feature_dicts = [feature.to_dict() for feature in self.features]
        return {
            "dataset_id": self.dataset_id,
            "num_fields": self.num_fields,
            "total_features": self.total_features,
            "input_length": self.input_length,
            "labels": list(self.labels),
            "features": [{options.pop("name"): options} for options in feature_dicts],
        }

    @classmethod
    def from_json(cls, document: Mapping[str, Any]) -> FeatureMap:
        features = [
            FeatureSpec(
                name, **{k: v for k, v in options.items() if k not in IMPLIED_OPTIONS}
            )
            for entry in document["features"]
            for name, options in entry.items()
        ]
        return cls(document["dataset_id"], tuple(features), tuple(document["labels"]))


def width_of(feature: FeatureSpec) -> int:
    """Return the number of values per row of an encoded feature, or 0 if it is variable-length."""
    widths = {
        "sequence": feature.max_len,
        "embedding": feature.embedding_dim,
        "dense_seq": 0,
    }
    return widths.get(feature.type, 1)
