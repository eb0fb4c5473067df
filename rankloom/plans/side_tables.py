"""Build model inputs by joining samples with user history and item attribute side tables.

`item_index` and each item ID column `x` produce a target item feature `x` and a sequence feature
`history_x` with a shared vocabulary. An ID list column produces one sequence for the target item
and one flattened over the history. A vector column `v` produces the target item's vector and
`affinity_v`: the mean, maximum and last of its dot products with the history items' vectors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rankloom.features.feature_map import FeatureMap, width_of
from rankloom.features.spec import FeatureSpec, expand_names
from rankloom.functions import lists, sql
from rankloom.operators import histories
from rankloom.operators.encoding import declared_ids_expr
from rankloom.plans.dataset import Dataset
from rankloom.sources.parquet import read_parquet
from rankloom.storage import materialize

# Aggregate expressions that infer an item column's feature options, by the column's Spark type.
_ID_OPTION_EXPRS = {"vocab_size": "greatest(max({}), 0) + 2"}
_ID_LIST_OPTION_EXPRS = {
    "type": "'sequence'",
    "vocab_size": "greatest(max(array_max({})), 0) + 2",
    "max_len": "greatest(max(size({})), 1)",
}
_VECTOR_OPTION_EXPRS = {
    "type": "'embedding'",
    "embedding_dim": "greatest(max(size({})), 1)",
}
OPTION_EXPRS_BY_TYPE = {
    **dict.fromkeys(["int", "bigint"], _ID_OPTION_EXPRS),
    **dict.fromkeys(["array<int>", "array<bigint>"], _ID_LIST_OPTION_EXPRS),
    "array<float>": _VECTOR_OPTION_EXPRS,
}
AFFINITY_EXPRS = (
    "aggregate(products, 0D, (s, x) -> s + x) / greatest(size(products), 1)",
    "array_max(products)",
    "try_element_at(products, -1)",
)


@dataclass(frozen=True)
class SideTables:
    """User history and item attribute tables. Padding 'pre' keeps the last `max_len` known history
    entries and 'post' keeps the first. Item column options in `declared` override inferred ones.
    """

    users: DataFrame
    items: DataFrame
    max_len: int = 50
    padding: str = "pre"
    declared: Sequence[Mapping[str, Any]] = ()

    def __post_init__(self) -> None:
        if self.padding not in ("pre", "post"):
            raise ValueError(f"unknown padding {self.padding!r}; use 'pre' or 'post'")

    @classmethod
    def from_config(
        cls, spark: SparkSession, config: Mapping[str, Any]
    ) -> SideTables | None:
        """Load the `user_info` and `item_info` tables, or return None if `user_info` is not set.

        If `item_cols` is set, only those item columns and `item_index` are selected.
        """
        if not config.get("user_info"):
            return None
        users_df, items_df = (
            read_parquet(spark, config[name]) for name in ("user_info", "item_info")
        )
        if item_cols := expand_names(config.get("item_cols")):
            items_df = items_df.select(
                *dict.fromkeys(["item_index", *(c["name"] for c in item_cols)])
            )
        options = {
            name: config[name] for name in ("max_len", "padding") if name in config
        }
        return cls(users_df, items_df, declared=item_cols, **options)

    def assemble(self, samples_df: DataFrame) -> DataFrame:
        """Build inputs for trainers outside Spark: `item_seq` (the padded history followed by the
        target item), `history_mask`, and an aligned `x_seq` for each item column `x`.
        """
        features = [f for f in self._target_features() if f.name != "item_index"]
        attributes = {f"{feature.name}_seq": feature.name for feature in features}
        df = histories.assemble_inputs(
            samples_df, self.users, self.items, self.max_len, attributes, self.padding
        )
        padded_vector_exprs = {
            name: f"transform({sql.quote(name)}, v -> {_fixed_width_vector_expr('v', feature)})"
            for name, feature in zip(attributes, features)
            if feature.type == "embedding"
        }
        return sql.with_columns(df, padded_vector_exprs)

    def extend(self, dataset: Dataset) -> Dataset:
        """Add the item features to the dataset, materializing the join so it runs only once."""
        item_features = {
            f.name: f
            for t in self._target_features()
            for f in (t, self._along_history(t))
        }
        base_features = [
            f for f in dataset.feature_map.features if f.name not in item_features
        ]
        feature_map = replace(
            dataset.feature_map, features=(*base_features, *item_features.values())
        )
        joined_df = materialize(self.attach(dataset.rows, feature_map))
        return replace(dataset, rows=joined_df, feature_map=feature_map)

    def attach(self, samples_df: DataFrame, feature_map: FeatureMap) -> DataFrame:
        """Join the item features in `feature_map`, keeping IDs within its vocabulary sizes."""
        targets = [f for f in feature_map.features if f.name in self.items.columns]
        df = histories.with_history(
            samples_df, self.users, self.max_len, padding=self.padding
        )
        padded_history = histories.padded_ids("history", self.max_len, self.padding)
        df = df.selectExpr(
            *map(sql.quote, samples_df.columns),
            f"concat(array(item_index), {padded_history}) AS _ids",
        )

        # Looking up `item_index` like any other attribute maps unknown items to padding.
        lookup_exprs = {
            f"_{f.name}": declared_ids_expr(f) if f.has_ids else sql.quote(f.name)
            for f in targets
        }
        items_df = sql.with_columns(self.items, lookup_exprs)
        attributes = dict(zip(lookup_exprs, lookup_exprs))
        df = histories.with_item_attributes(
            df, "_ids", 1 + self.max_len, items_df, attributes
        )

        column_exprs = {}
        for target in targets:
            values_col = sql.quote(f"_{target.name}")
            target_expr = f"{values_col}[0]"
            history_expr = f"slice({values_col}, 2, {self.max_len})"
            if target.type == "sequence":
                history_expr = f"flatten({history_expr})"
            elif target.type == "embedding":
                valid_vectors = f"filter({history_expr}, v -> size(v) > 0 AND size(v) = size({target_expr}))"
                pooled = sql.array(
                    f"float(coalesce({expr}, 0))" for expr in AFFINITY_EXPRS
                )
                dot_products = (
                    f"transform({valid_vectors}, v -> {lists.dot('v', target_expr)})"
                )
                history_expr = sql.let("products", dot_products, pooled)
                target_expr = _fixed_width_vector_expr(target_expr, target)
            column_exprs |= {
                target.name: target_expr,
                self._along_history(target).name: history_expr,
            }
        return sql.with_columns(df, column_exprs).drop("_ids", *attributes)

    def _target_features(self) -> list[FeatureSpec]:
        """Infer a feature spec for each ID, ID list and vector item column in a single pass."""
        option_exprs = {
            name: {
                option: expr.format(sql.quote(name))
                for option, expr in OPTION_EXPRS_BY_TYPE[dtype].items()
            }
            for name, dtype in self.items.dtypes
            if dtype in OPTION_EXPRS_BY_TYPE
        }
        inferred = self.items.selectExpr(
            *(sql.struct(**e) for e in option_exprs.values())
        ).collect()[0]
        overrides = {column["name"]: column for column in self.declared}
        return [
            replace(
                FeatureSpec(name, "categorical", source="item"),
                **options.asDict() | overrides.get(name, {}),
            )
            for name, options in zip(option_exprs, inferred)
        ]

    def _along_history(self, target: FeatureSpec) -> FeatureSpec:
        if target.type == "embedding":
            name = f"affinity_{target.name}"
            return FeatureSpec(
                name, "embedding", source="pair", embedding_dim=len(AFFINITY_EXPRS)
            )
        return FeatureSpec(
            f"history_{target.name}",
            "sequence",
            source="user",
            vocab_size=target.vocab_size,
            max_len=self.max_len * width_of(target),
            padding=self.padding,
            share_embedding=target.name,
        )


def _fixed_width_vector_expr(vector_expr: str, feature: FeatureSpec) -> str:
    return lists.pad_or_truncate(vector_expr, feature.embedding_dim, "post", "0.0F")
