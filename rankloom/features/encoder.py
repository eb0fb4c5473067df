"""Fit feature encodings on the training split and apply them to any DataFrame."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.features.feature_map import FeatureMap, width_of
from rankloom.features.preprocess import preprocess
from rankloom.features.spec import SCALERS, SPLIT_COLUMN, FeatureSpec, Hook, TableSpec
from rankloom.functions import lists, sql
from rankloom.operators.encoding import declared_ids_expr, encode_tokens, hash_bucket
from rankloom.operators.scaling import (
    ColumnStats,
    fit_quantiles,
    fit_column_stats,
    quantile_bucket,
)
from rankloom.operators.vocabulary import (
    Vocabulary,
    build_declared_vocabulary,
    fit_vocabulary,
    token_list_expr,
)
from rankloom.sources.pretrained import PretrainedVectors
from rankloom.storage import Location, publishing
from rankloom.tasks import run_concurrently


@dataclass(frozen=True)
class Encoder:
    """Column specifications and their fitted state.

    If `is_declared` is set, the input is pre-encoded and nothing was fitted.
    """

    dataset_id: str
    spec: TableSpec
    vocabulary: Vocabulary | None = None
    spreads: Mapping[str, ColumnStats] = field(default_factory=dict)
    boundaries: Mapping[str, list[float]] = field(default_factory=dict)
    widths: Mapping[str, int] = field(default_factory=dict)
    pretrained: Mapping[str, PretrainedVectors] = field(default_factory=dict)
    is_declared: bool = False

    @classmethod
    def fit(
        cls, df: DataFrame, spec: TableSpec, dataset_id: str = "dataset"
    ) -> Encoder:
        """Fit on the 'train' split, or on all rows if there is no split column.

        Each kind of state is fitted in one pass that reads only the columns it needs.
        """
        spark = df.sparkSession
        if SPLIT_COLUMN not in df.columns:
            df = df.selectExpr("*", f"'train' AS {SPLIT_COLUMN}")
        df = preprocess(df, spec)
        train_df = df.where(f"{SPLIT_COLUMN} = 'train'")

        vocab_features = [f for f in spec.features if f.has_vocabulary]
        scaled_cols = [
            f.name
            for f in spec.features
            if f.type == "numeric" and f.normalizer in SCALERS
        ]
        quantile_features = [
            f for f in spec.features if f.category_processor == "quantile_bucket"
        ]
        bucket_counts = {
            feature.name: feature.num_buckets for feature in quantile_features
        }
        unsized_features = _get_unsized_features(spec)
        pretrained = _pretrained(spark, spec)
        pretrained_keys = {name: vectors.keys() for name, vectors in pretrained.items()}

        steps = {
            "vocabulary": (
                vocab_features,
                lambda: fit_vocabulary(df, vocab_features, pretrained_keys),
            ),
            "spreads": (scaled_cols, lambda: fit_column_stats(train_df, scaled_cols)),
            "boundaries": (
                bucket_counts,
                lambda: fit_quantiles(train_df, bucket_counts),
            ),
            "widths": (
                unsized_features,
                lambda: _compute_max_lengths(train_df, unsized_features),
            ),
        }
        required_steps = {
            name: step for name, (columns, step) in steps.items() if columns
        }
        fitted_state = dict(
            zip(required_steps, run_concurrently(spark, list(required_steps.values())))
        )
        return cls(dataset_id, spec, pretrained=pretrained, **fitted_state)

    @classmethod
    def declared(cls, spark: SparkSession, spec: TableSpec, dataset_id: str) -> Encoder:
        """Build an encoder for pre-encoded samples from declared sizes, without scanning them."""
        if unsized_names := [feature.name for feature in _get_unsized_features(spec)]:
            raise ValueError(
                f"already encoded lists need a max_len or embedding_dim: {unsized_names}"
            )
        vocab_features = [f for f in spec.features if f.has_vocabulary and f.has_ids]
        vocabulary = build_declared_vocabulary(spark, vocab_features)
        pretrained = _pretrained(spark, spec)
        return cls(
            dataset_id, spec, vocabulary, pretrained=pretrained, is_declared=True
        )

    @property
    def feature_map(self) -> FeatureMap:
        features = tuple(self._completed(feature) for feature in self.spec.features)
        return FeatureMap(
            self.dataset_id, features, tuple(y.name for y in self.spec.labels)
        )

    def _completed(self, feature: FeatureSpec) -> FeatureSpec:
        if feature.name in self.widths:
            option = "max_len" if feature.type == "sequence" else "embedding_dim"
            feature = replace(feature, **{option: self.widths[feature.name]})
        if feature.category_processor:
            return replace(feature, vocab_size=feature.num_buckets)
        if feature.has_ids:
            return replace(
                feature, vocab_size=self.vocabulary.extents[feature.owner].size
            )
        return feature

    def embeddings(self, name: str) -> DataFrame:
        """Return a feature's pretrained vectors as (idx, embedding) rows to initialize a model."""
        vectors = self.pretrained[name]
        matrix_df = vectors.matrix(
            self.vocabulary.table.where(f"feature = {sql.literal(name)}")
        )
        if self.feature_map[name].freeze_emb:
            return matrix_df.select("idx", "embedding")
        trainable_expr = vectors.trainable(
            "embedding", "idx", self.vocabulary.extents[name].unknown_id
        )
        return matrix_df.selectExpr("idx", f"{trainable_expr} AS embedding")

    def transform(self, df: DataFrame) -> DataFrame:
        """Encode raw rows as model inputs: keys, split, labels, then features in declared order."""
        if self.is_declared:
            return self._within_declared_ranges(df)
        df = preprocess(df, self.spec, for_scoring=True)
        features = self.feature_map.features
        column_exprs = {f.name: expr for f in features if (expr := self._expression(f))}
        df = sql.with_columns(df, column_exprs)
        if hook_features := [f for f in features if f.normalizer in self.spec.hooks]:
            df = df.withColumns(
                {
                    f.name: self.spec.hooks[f.normalizer](F.expr(sql.quote(f.name)))
                    for f in hook_features
                }
            )
        if vocab_features := [f for f in features if f.has_vocabulary]:
            df = encode_tokens(df, vocab_features, self.vocabulary, self.spec.keys)
        feature_cols = [feature.name for feature in features]
        output_cols = [
            *(name for name in df.columns if name not in feature_cols),
            *feature_cols,
        ]
        return df.selectExpr(*map(sql.quote, output_cols))

    def _within_declared_ranges(self, df: DataFrame) -> DataFrame:
        """Conform pre-encoded rows to the declared id ranges and lengths, keeping all columns."""
        label_cols = [
            label.name for label in self.spec.labels if label.name in df.columns
        ]
        column_exprs = {
            name: f"coalesce(double({sql.quote(name)}), 0D)" for name in label_cols
        }
        for f in self.feature_map.features:
            if f.type == "categorical":
                column_exprs[f.name] = declared_ids_expr(f)
            elif f.type == "sequence":
                padded_expr = lists.pad_or_truncate("ids", f.max_len, f.padding, "0L")
                column_exprs[f.name] = sql.let("ids", declared_ids_expr(f), padded_expr)
        return sql.with_columns(df, column_exprs)

    def _expression(self, feature: FeatureSpec) -> str | None:
        """Return the SQL expression that scales or buckets a feature, or None if neither applies."""
        column = sql.quote(feature.name)
        if feature.name in self.spreads:
            return self.spreads[feature.name].scaled(column, feature.normalizer)
        if feature.category_processor == "quantile_bucket":
            return quantile_bucket(column, self.boundaries.get(feature.name))
        if feature.category_processor == "hash_bucket":
            return hash_bucket(feature)
        return None

    def save(self, folder: Location) -> Encoder:
        """Save the state atomically and return an encoder backed by the saved files."""
        with publishing(folder) as staging_dir:
            if self.vocabulary:
                self.vocabulary.save(staging_dir / "vocabulary")
            for name, vectors in self.pretrained.items():
                vectors.save(staging_dir / "pretrained" / name)
            (staging_dir / "feature_map.json").write_json(self.feature_map.to_json())
            (staging_dir / "encoder.json").write_json(
                {
                    "dataset_id": self.dataset_id,
                    **self.spec.to_config(),
                    "is_declared": self.is_declared,
                    "has_vocabulary": self.vocabulary is not None,
                    "spreads": {
                        name: asdict(stats) for name, stats in self.spreads.items()
                    },
                    "boundaries": self.boundaries,
                    "widths": self.widths,
                    "pretrained": {name: v.dim for name, v in self.pretrained.items()},
                }
            )
        return Encoder.load(folder, self.dataset_id, self.spec.hooks)

    @classmethod
    def load(
        cls, folder: Location, dataset_id: str, hooks: Mapping[str, Hook] | None = None
    ) -> Encoder:
        """Load a saved encoder. Hooks are not serialized, so pass the same ones again."""
        if not folder.is_finished():
            raise FileNotFoundError(f"no fitted state in {folder}")
        state = (folder / "encoder.json").read_json()
        if state["dataset_id"] != dataset_id:
            raise ValueError(
                f"{folder} belongs to {state['dataset_id']!r}, not {dataset_id!r}"
            )
        return cls(
            dataset_id,
            TableSpec.from_config(state, hooks),
            Vocabulary.load(folder / "vocabulary") if state["has_vocabulary"] else None,
            {name: ColumnStats(**stats) for name, stats in state["spreads"].items()},
            state["boundaries"],
            state["widths"],
            {
                name: PretrainedVectors.load(folder / "pretrained" / name, dim)
                for name, dim in state["pretrained"].items()
            },
            state["is_declared"],
        )


def _get_unsized_features(spec: TableSpec) -> list[FeatureSpec]:
    """Return the fixed-width list features that have no declared width."""
    return [f for f in spec.features if f.type != "dense_seq" and not width_of(f)]


def _pretrained(spark: SparkSession, spec: TableSpec) -> dict[str, PretrainedVectors]:
    return {
        f.name: PretrainedVectors.read(
            spark, f.pretrained_emb, f.pretrain_dim or f.embedding_dim
        )
        for f in spec.features
        if f.pretrained_emb
    }


def _compute_max_lengths(
    train_df: DataFrame, features: list[FeatureSpec]
) -> dict[str, int]:
    """Return the maximum length of each list feature."""
    list_exprs = [
        token_list_expr(f) if f.type == "sequence" else sql.quote(f.name)
        for f in features
    ]
    max_lengths = train_df.selectExpr(
        *(f"coalesce(max(size({e})), 0)" for e in list_exprs)
    ).collect()[0]
    return {feature.name: width for feature, width in zip(features, max_lengths)}
