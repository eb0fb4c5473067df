"""Model input preparation: Spark packs encoded rows into arrays, and tasks turn them into blocks."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rankloom.features.feature_map import FeatureMap
from rankloom.features.spec import FeatureSpec
from rankloom.functions import lists, sql
from rankloom.functions.ragged import RaggedLayout, to_matrix
from rankloom.models.blocks import LOSS_ROW, SampleBlock, DesignMatrix
from rankloom.models.settings import ModelSettings

# Number of dense values that summarise a dense sequence or a history's matches with its target.
N_SUMMARY_VALUES = 3
# Supported `feature_encoder` values for sequences: True for mean pooling, False for sum pooling.
POOLINGS = {"MaskedAveragePooling": True, "MaskedSumPooling": False}
# Approximate maximum number of ids and values that one task sorts when clustering samples.
SORTED_INPUTS = 2**25


class InputLayout:
    """Groups a model's features by input type and maps each input to a weight row.

    Fields are categorical features, with one id each, and sequences, whose ids are pooled. Each
    field has its own linear weights, and fields that share a vocabulary share their factors.
    Numeric features, embeddings and summaries are dense values, stored at the negative row indices
    after the bias.
    """

    def __init__(self, feature_map: FeatureMap, settings: ModelSettings):
        self.fields = feature_map.inputs(types=["categorical", "sequence"])
        self.valued = feature_map.inputs(types=["numeric", "embedding", "dense_seq"])
        if settings.model == "DSSM":
            # User-item cross features belong to neither tower.
            self.valued = [
                feature for feature in self.valued if feature.source != "pair"
            ]
        self.relations = [
            (feature_map[t], feature_map[h]) for t, h in settings.relations
        ]
        dims = {"numeric": 1, "dense_seq": N_SUMMARY_VALUES}
        value_features = [
            f for f in self.valued for _ in range(dims.get(f.type, f.embedding_dim))
        ]
        value_features += [
            history for _, history in self.relations for _ in range(N_SUMMARY_VALUES)
        ]
        self.n_values = len(value_features)
        self.bias_row = -1 - len(value_features)

        vocab_sizes = {
            name: f.vocab_size for f in self.fields for name in (f.name, f.owner)
        }
        *offsets, self.n_rows = accumulate(vocab_sizes.values(), initial=0)
        if self.n_rows >= 2**63:
            raise ValueError(
                "the vocabularies span more ids than a bigint holds; remap them"
            )
        self.first_row = dict(zip(vocab_sizes, offsets))

        self._takes_mean = np.array([_takes_mean(field) for field in self.fields], bool)
        # Masks over the bias, dense values and fields that select the inputs of each model side.
        is_item = np.array(
            [False, *(f.source == "item" for f in (*value_features, *self.fields))]
        )
        side_masks = {"FM": [np.ones_like(is_item)], "DSSM": [~is_item, is_item]}
        self.sides = side_masks.get(settings.model, [])
        if not all(mask.any() for mask in self.sides):
            raise ValueError("a two-tower model needs features whose source is 'item'")

    @property
    def inputs_per_row(self) -> int:
        return 1 + self.n_values + sum(field.max_len or 1 for field in self.fields)

    def pack(
        self, df: DataFrame, keep_cols: Sequence[str], labels: Sequence[str] = ()
    ) -> DataFrame:
        """Return `keep_cols` plus the arrays `_ids` (per field), `_values` (finite) and `_labels`."""
        id_exprs = [
            (
                f"array_remove({sql.quote(field.name)}, 0L)"
                if field.type == "sequence"
                else f"array(coalesce({sql.quote(field.name)}, 0L))"
            )
            for field in self.fields
        ]
        value_exprs = ["array()"]
        for is_numeric, group in groupby(self.valued, lambda f: f.type == "numeric"):
            if is_numeric:
                value_exprs.append(
                    sql.array(sql.quote(feature.name) for feature in group)
                )
            else:
                value_exprs += map(_numeric_values_expr, group)
        value_exprs += [
            _history_match_features(*relation) for relation in self.relations
        ]
        packed_df = df.selectExpr(
            *map(sql.quote, keep_cols),
            f"cast({sql.array(id_exprs)} AS array<array<bigint>>) AS _ids",
            f"cast(concat({', '.join(value_exprs)}) AS array<double>) AS _values",
            f"cast({sql.array(map(sql.quote, labels))} AS array<double>) AS _labels",
        )
        return sql.with_columns(packed_df, {"_values": lists.clean_floats("_values")})

    def clustered(self, packed_df: DataFrame) -> DataFrame:
        """Repartition and sort packed rows to co-locate similar histories.

        Overlapping histories usually share their highest in-vocabulary id, which is a rare id in a
        fitted vocabulary. Rows with a frequent key, or no key, are split by content hash.
        """
        histories = [f for f in self.fields if f.type == "sequence" and f.max_len != 1]
        if not histories:
            return packed_df
        field = max(histories, key=lambda history: history.vocab_size)
        known_ids = (
            f"array_remove(_ids[{self.fields.index(field)}], {field.vocab_size - 1}L)"
        )
        keyed_df = packed_df.selectExpr(
            "*", f"array_max({known_ids}) AS _anchor", "xxhash64(*) AS _content"
        )
        n_inputs = packed_df.selectExpr(
            "sum(size(flatten(_ids)) + size(_values))"
        ).collect()[0][0]
        n_partitions = max(
            packed_df.rdd.getNumPartitions(), math.ceil(n_inputs / SORTED_INPUTS)
        )
        partitioned_df = keyed_df.repartitionByRange(
            n_partitions, "_anchor", "_content"
        )
        return partitioned_df.sortWithinPartitions("_anchor", "_content").select(
            *packed_df.columns
        )

    def wanted_rows(self, packed_df: DataFrame, key_col: str) -> DataFrame:
        """Return a (`key_col`, row) pair for each weight row that the packed rows reference."""
        linear_offsets, factor_offsets = (
            sql.literal(self._offsets(attr).tolist()) for attr in ("name", "owner")
        )
        row_exprs = [f"sequence({self.bias_row}L, -1L)"] + [
            f"flatten(transform(_ids, (ids, i) -> transform(ids, id -> id + {offsets}[i])))"
            for offsets in dict.fromkeys(
                [linear_offsets, factor_offsets] if self.fields else []
            )
        ]
        return packed_df.selectExpr(
            key_col, f"explode(concat({', '.join(row_exprs)})) AS row"
        )

    def block(self, batch: pa.Table, centres: Sequence[float]) -> SampleBlock:
        ragged, ids = RaggedLayout.of(RaggedLayout.of(batch["_ids"])[1])
        ids, sample_idx, field_idx = ids.to_numpy(), *self._places(ragged)
        use_mean = np.resize(self._takes_mean, len(ragged.lengths))
        pool_weights = ragged.per_entry(
            np.where(use_mean, 1 / np.maximum(ragged.lengths, 1), 1).astype("f4")
        )
        centred = to_matrix(batch["_values"], self.n_values) - centres
        dense = np.hstack([np.ones((batch.num_rows, 1)), centred])

        attrs = ["name", "owner"] if self.sides else ["name"]
        used_rows, slots = np.unique(
            [ids + self._offsets(a)[field_idx] for a in attrs], return_inverse=True
        )
        slots = (slots.reshape(len(attrs), len(ids)) + 1 + dense.shape[1]).astype(
            np.int32
        )
        sides = []
        for mask in self.sides:
            in_side = mask[dense.shape[1] :][field_idx]
            # Scale dense values to count as one field, or their pairwise terms would dominate.
            values = dense * mask[: dense.shape[1]] / np.sqrt(max(self.n_values, 1))
            sides.append(
                DesignMatrix(
                    values,
                    sample_idx[in_side],
                    slots[1][in_side],
                    pool_weights[in_side],
                )
            )
        return SampleBlock(
            np.concatenate([[LOSS_ROW], np.arange(self.bias_row, 0), used_rows]),
            DesignMatrix(dense, sample_idx, slots[0], pool_weights),
            sides,
            RaggedLayout.of(batch["_labels"])[1].to_numpy().reshape(batch.num_rows, -1),
        )

    def contributions(
        self, batch: pa.Table, block: SampleBlock, weights: np.ndarray
    ) -> np.ndarray:
        """Return the linear logit contribution of the bias, each dense value and each field."""
        linear = block.linear
        shape = (batch.num_rows, len(self.fields))
        cell_idx = RaggedLayout.of(RaggedLayout.of(batch["_ids"])[1])[0].row
        per_field = np.bincount(
            cell_idx, linear.value * weights[linear.slot], np.prod(shape)
        )
        return np.hstack(
            [linear.dense * weights[1 : 2 + self.n_values], per_field.reshape(shape)]
        )

    def _places(self, ragged: RaggedLayout) -> tuple[np.ndarray, np.ndarray]:
        return np.divmod(ragged.row.astype(np.int32), max(len(self.fields), 1))

    def _offsets(self, attr: str) -> np.ndarray:
        return np.array(
            [self.first_row[getattr(field, attr)] for field in self.fields], np.int64
        )


def _takes_mean(feature: FeatureSpec) -> bool:
    encoder = feature.feature_encoder or "MaskedAveragePooling"
    pooling = encoder.removeprefix("layers.").removesuffix("()")
    if pooling not in POOLINGS:
        raise ValueError(
            f"{feature.name}: unknown feature_encoder {encoder!r}; use {list(POOLINGS)}"
        )
    return POOLINGS[pooling]


def _numeric_values_expr(feature: FeatureSpec) -> str:
    column = sql.quote(feature.name)
    if feature.type == "embedding":
        return lists.pad_or_truncate(column, feature.embedding_dim, "post", "0.0F")
    recent = lists.last_n(column, feature.max_len) if feature.max_len else column
    return sql.let(
        "m", lists.dense_summary(recent), "array(m.mean_value, m.last_value, m.log_len)"
    )


def _history_match_features(target: FeatureSpec, history: FeatureSpec) -> str:
    """Build SQL for the log count, relative frequency and recency of the target in the history.

    Two out-of-vocabulary ids do not count as a match.
    """
    if (
        history.type != "sequence"
        or target.type != "categorical"
        or target.owner != history.owner
    ):
        raise ValueError(
            f"{history.name} is no sequence that shares the ids of {target.name}"
        )
    target_id = f"if({sql.quote(target.name)} = {target.vocab_size - 1}, 0L, {sql.quote(target.name)})"
    count = f"(size(seen) - size(array_remove(seen, {target_id})))"
    recency = (
        f"coalesce(try_divide(1D, array_position(reverse(seen), {target_id})), 0D)"
    )
    summary = f"array(log1p({count}), {count} / greatest(size(seen), 1), {recency})"
    return sql.let("seen", f"array_remove({sql.quote(history.name)}, 0L)", summary)
