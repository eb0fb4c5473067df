"""A trained linear, factorization or two-tower model, stored as a lookup table of weights."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rankloom.features.feature_map import FeatureMap
from rankloom.functions import sql
from rankloom.functions.ragged import table_to_columns, from_matrix, to_matrix
from rankloom.models.blocks import SampleBlock, sigmoid
from rankloom.models.inputs import InputLayout
from rankloom.models.settings import ModelSettings
from rankloom.models.weight_plans import VECTOR_SCHEMA, to_aligned_matrix
from rankloom.operators.lookup import SideTable
from rankloom.storage import Location, publishing
from rankloom.tasks import Columns, to_nullable_schema


@dataclass(frozen=True)
class WeightModel:
    """A trained model backed by a DataFrame of weights.

    `centres` holds the means of the dense features over the `n_samples` training samples.
    """

    feature_map: FeatureMap
    settings: ModelSettings
    centres: Sequence[float]
    n_samples: int
    weights: DataFrame

    @property
    def labels(self) -> Sequence[str]:
        return self.feature_map.labels

    @cached_property
    def layout(self) -> InputLayout:
        return InputLayout(self.feature_map, self.settings)

    def predict(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return `keep_cols` plus a `<label>_pred` column for each label."""
        pred_cols = [f"{label}_pred" for label in self.labels]
        is_regression = self.settings.is_regression(len(pred_cols))
        added_schema = ", ".join(f"{sql.quote(name)} double" for name in pred_cols)
        table = SideTable(self.weights, ["row"])
        # A weight table too large to broadcast forces a shuffle of the input rows. A linear model
        # needs only the weighted sum of their dense features, so compute that before the shuffle.
        pre_aggregate = (
            not table.fits and not self.settings.n_factors and self.layout.n_values > 0
        )

        def predict_batch(
            batch: pa.Table, block: SampleBlock, weights: list[np.ndarray]
        ) -> Columns:
            terms = np.hstack(
                [block.forward(label_weights)[0] for label_weights in weights]
            )
            if pre_aggregate:
                terms += to_matrix(batch["_sums"], len(pred_cols))
            logits = map(_round_off_noise, terms.T)
            return {
                n: x if raw else sigmoid(x)
                for n, x, raw in zip(pred_cols, logits, is_regression)
            }

        if not pre_aggregate:
            return self._map(df, keep_cols, predict_batch, added_schema, table.n_bytes)
        summed_df = self._with_value_sums(df, keep_cols)
        sparse_model = self._without_values()
        return sparse_model._map(
            summed_df, [*keep_cols, "_sums"], predict_batch, added_schema, table.n_bytes
        ).drop("_sums")

    def towers(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return `keep_cols` plus a two-tower model's `user_side` and `item_side` embeddings.

        Their dot product is the first label's logit. Each embedding holds the tower's latent
        factors and its linear term, which is aligned with a constant 1 in the other embedding.
        """
        layout = self.layout

        def embed_batch(
            batch: pa.Table, block: SampleBlock, weights: list[np.ndarray]
        ) -> Columns:
            user, item = block.forward(weights[0])[1]
            terms = layout.contributions(batch, block, weights[0][:, 0])
            user_linear, item_linear = (
                terms[:, mask].sum(axis=1) for mask in layout.sides
            )
            ones = np.ones(len(terms))
            return {
                "user_side": from_matrix(
                    _round_off_noise(np.column_stack([user, user_linear, ones]))
                ),
                "item_side": from_matrix(
                    _round_off_noise(np.column_stack([item, ones, item_linear]))
                ),
            }

        return self._map(
            df,
            keep_cols,
            embed_batch,
            "user_side array<double>, item_side array<double>",
        )

    def explain(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return `keep_cols` plus a `contributions` array.

        For each label in turn, it lists the linear terms of the bias, dense features and fields.
        """
        layout = self.layout

        def explain_batch(
            batch: pa.Table, block: SampleBlock, weights: list[np.ndarray]
        ) -> Columns:
            terms = [
                layout.contributions(batch, block, label_weights[:, 0])
                for label_weights in weights
            ]
            return {"contributions": from_matrix(np.hstack(terms))}

        return self._map(df, keep_cols, explain_batch, "contributions array<double>")

    def save(self, path: Location) -> None:
        with publishing(path) as staging_path:
            self.write(staging_path)

    def write(self, path: Location) -> None:
        self.weights.write.parquet(str(path / "weights"))
        metadata = {
            "feature_map": self.feature_map.to_json(),
            "settings": asdict(self.settings),
            "centres": list(self.centres),
            "n_samples": self.n_samples,
        }
        (path / "model.json").write_json(metadata)

    @classmethod
    def load(cls, path: Location) -> WeightModel:
        metadata = (path / "model.json").read_json()
        return cls(
            FeatureMap.from_json(metadata["feature_map"]),
            ModelSettings(**metadata["settings"]),
            metadata["centres"],
            metadata["n_samples"],
            path.spark.read.schema(VECTOR_SCHEMA).parquet(str(path / "weights")),
        )

    def _with_value_sums(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return `keep_cols`, the fields and `_sums`, the bias plus dense terms of each logit."""
        layout = self.layout
        centres = sql.literal(list(self.centres))
        dense_table = self.weights.where("row < 0").toArrow()
        dense_weights = to_aligned_matrix(
            dense_table, np.arange(layout.bias_row, 0), len(self.labels)
        )
        sum_exprs = []
        for bias, *coefs in dense_weights.T.tolist():
            terms = f"transform(_values, (x, i) -> (x - {centres}[i]) * {sql.literal(coefs)}[i])"
            sum_exprs.append(
                f"aggregate({terms}, {sql.literal(bias)}, (total, x) -> total + x)"
            )
        columns = list(
            dict.fromkeys([*keep_cols, *(field.name for field in layout.fields)])
        )
        packed_df = layout.pack(df, columns)
        return packed_df.selectExpr(
            *map(sql.quote, columns), f"{sql.array(sum_exprs)} AS _sums"
        )

    def _without_values(self) -> WeightModel:
        """Return this linear model with only its sparse fields, without dense features or bias."""
        return WeightModel(
            replace(self.feature_map, features=tuple(self.layout.fields)),
            replace(self.settings, target_field=(), sequence_field=()),
            [],
            self.n_samples,
            self.weights.where("row >= 0"),
        )

    def _map(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        batch_fn: Callable,
        added_schema: str,
        n_bytes: int | None = None,
    ) -> DataFrame:
        layout = self.layout
        centres = self.centres
        n_labels = len(self.labels)
        width = n_labels * (1 + self.settings.n_factors)

        def process_batch(batch: pa.Table, weight_table: pa.Table) -> Columns:
            block = layout.block(batch, centres)
            weights = np.hsplit(
                to_aligned_matrix(weight_table, block.rows, width), n_labels
            )
            return table_to_columns(batch) | batch_fn(batch, block, weights)

        return SideTable(self.weights, ["row"], n_bytes).map(
            layout.pack(df, keep_cols),
            process_batch,
            StructType(
                [
                    *(df.schema[name] for name in keep_cols),
                    *to_nullable_schema(added_schema),
                ]
            ),
            lambda blocks_df: layout.wanted_rows(blocks_df, "_block"),
            layout.inputs_per_row,
        )


def _round_off_noise(values: np.ndarray) -> np.ndarray:
    """Round to float32 precision, as the low-order digits depend on a row's position in its batch."""
    return values.astype(np.float32).astype(np.float64)
