"""Feature and table specifications: each column's type and how it is encoded."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, fields
from typing import Any

from pyspark.sql import Column

SPLITS = ("train", "valid", "test")
# Identifies each row's split in a DataFrame that holds multiple splits.
SPLIT_COLUMN = "split"

FEATURE_TYPES = ("meta", "numeric", "categorical", "sequence", "embedding", "dense_seq")
SCALERS = ("StandardScaler", "MinMaxScaler")
CATEGORY_PROCESSORS = ("quantile_bucket", "hash_bucket")
# Maps each declared dtype to its Spark type and default null fill value (overridden by `fill_na`).
DTYPES = {
    "str": ("string", ""),
    "int": ("bigint", 0),
    "float": ("double", 0.0),
    "object": ("array<float>", []),
}
# Dataset-level settings that each column inherits unless it overrides them.
INHERITED_OPTIONS = ("min_categr_count", "num_buckets")

Hook = Callable[..., Column]


@dataclass(frozen=True)
class FeatureSpec:
    """The specification of a single column. See the README for all options."""

    name: str
    type: str
    dtype: str = "str"
    active: bool = True
    source: str = ""
    fill_na: Any = None
    preprocess: str | None = None

    normalizer: str | None = None
    category_processor: str | None = None
    num_buckets: int = 10

    min_categr_count: int = 1
    max_features: int | None = None
    lower: bool = False
    remap: bool = True
    vocab_size: int | None = None
    share_embedding: str | None = None

    splitter: str = "^"
    max_len: int = 0
    padding: str = "post"
    paired_with: str | None = None

    pretrained_emb: str | Mapping[str, str] | None = None
    pretrain_dim: int | None = None
    pretrain_usage: str = "init"
    freeze_emb: bool = True

    embedding_dim: int | None = None
    emb_output_dim: int | None = None
    feature_encoder: str | None = None

    def __post_init__(self) -> None:
        allowed_values = {
            "type": (*FEATURE_TYPES, "label"),
            "dtype": tuple(DTYPES),
            "padding": ("pre", "post"),
            "category_processor": (None, *CATEGORY_PROCESSORS),
            "pretrain_usage": ("init", "sum", "concat"),
        }
        for option, values in allowed_values.items():
            if getattr(self, option) not in values:
                raise ValueError(
                    f"{self.name}: unknown {option} {getattr(self, option)!r}; use one of {values}"
                )

    @property
    def has_ids(self) -> bool:
        """Whether the encoded column holds embedding lookup ids."""
        return self.type in ("categorical", "sequence")

    @property
    def has_vocabulary(self) -> bool:
        if self.type == "meta":
            return self.remap
        return self.has_ids and self.category_processor is None

    @property
    def owner(self) -> str:
        """The name of the feature that owns this feature's (possibly shared) vocabulary."""
        return self.share_embedding or self.name

    @property
    def spark_type(self) -> str:
        return "string" if self.type == "sequence" else DTYPES[self.dtype][0]

    @property
    def fill_value(self) -> Any:
        if self.fill_na is not None:
            return self.fill_na
        return "" if self.type == "sequence" else DTYPES[self.dtype][1]

    @property
    def missing_token(self) -> str:
        """The missing-value token, encoded as unknown in a categorical and padding in a sequence."""
        token = "" if self.fill_na is None else str(self.fill_na)
        return token.lower() if self.lower else token

    def to_dict(self) -> dict[str, Any]:
        """Return the options that differ from their defaults."""
        values = {option: getattr(self, option.name) for option in fields(self)}
        return {
            option.name: value
            for option, value in values.items()
            if value != option.default
        }


def expand_names(entries: Mapping | Iterable[Mapping] | None) -> list[dict[str, Any]]:
    """Expand entries whose `name` may be a list into one entry per column."""
    entries = [entries] if isinstance(entries, Mapping) else entries or []
    return [
        {**entry, "name": name} for entry in entries for name in as_list(entry["name"])
    ]


def as_list(value: Any) -> list:
    """Normalize None, a scalar, a list or a tuple to a list."""
    if value is None:
        return []
    return list(value) if isinstance(value, (list, tuple)) else [value]


@dataclass(frozen=True)
class TableSpec:
    """The column specifications of a sample table.

    `keys` are passed through unchanged. `hooks` maps the names used in the `preprocess` and
    `normalizer` options to user-defined functions.
    """

    columns: tuple[FeatureSpec, ...]
    labels: tuple[FeatureSpec, ...] = ()
    keys: tuple[str, ...] = ()
    hooks: Mapping[str, Hook] = field(default_factory=dict, compare=False)

    @classmethod
    def from_config(
        cls, config: Mapping[str, Any], hooks: Mapping[str, Hook] | None = None
    ) -> TableSpec:
        """Build a spec from `feature_cols`, `label_col` and `row_key` in a dataset config."""
        inherited = {
            option: config[option] for option in INHERITED_OPTIONS if option in config
        }
        return cls(
            tuple(
                _parse_feature_spec({**inherited, **entry})
                for entry in expand_names(config["feature_cols"])
            ),
            tuple(
                _parse_feature_spec({"dtype": "float", **entry, "type": "label"})
                for entry in expand_names(config.get("label_col"))
            ),
            tuple(as_list(config.get("row_key"))),
            hooks or {},
        )

    def to_config(self) -> dict[str, Any]:
        return {
            "feature_cols": [column.to_dict() for column in self.columns],
            "label_col": [label.to_dict() for label in self.labels],
            "row_key": list(self.keys),
        }

    def __post_init__(self) -> None:
        names = [
            *self.keys,
            SPLIT_COLUMN,
            *(column.name for column in (*self.labels, *self.columns)),
        ]
        if duplicates := sorted({name for name in names if names.count(name) > 1}):
            raise ValueError(
                f"column names are reserved or declared twice: {duplicates}"
            )
        vocab_features = {
            f.name: f for f in self.features if f.has_vocabulary and f.has_ids
        }
        for feature in self.features:
            if feature.type not in FEATURE_TYPES:
                raise ValueError(
                    f"{feature.name}: unknown type {feature.type!r} for a feature"
                )
            if feature.normalizer not in (None, *SCALERS, *self.hooks):
                raise ValueError(
                    f"{feature.name}: unknown normalizer {feature.normalizer!r}"
                )
            owner = vocab_features.get(feature.owner)
            if feature.share_embedding and (
                owner is None or owner.share_embedding or owner.remap != feature.remap
            ):
                raise ValueError(
                    f"{feature.name}: unknown sharing target {feature.owner!r}"
                )
            if feature.pretrained_emb and not (owner is feature and feature.remap):
                raise ValueError(
                    f"{feature.name}: pretrained_emb needs an own, fitted vocabulary"
                )

    @property
    def features(self) -> list[FeatureSpec]:
        """The active columns. Inactive columns are only used as inputs to derived columns."""
        return [column for column in self.columns if column.active]


def _parse_feature_spec(entry: dict[str, Any]) -> FeatureSpec:
    if unknown_options := sorted(
        set(entry) - {option.name for option in fields(FeatureSpec)}
    ):
        raise ValueError(f"{entry['name']}: unknown options {unknown_options}")
    default_dtypes = {"numeric": "float", "embedding": "object", "dense_seq": "object"}
    dtype = entry.get("dtype", default_dtypes.get(entry.get("type"), "str"))
    return FeatureSpec(**{**entry, "dtype": getattr(dtype, "__name__", dtype)})
