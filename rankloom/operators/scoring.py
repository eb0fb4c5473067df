"""Batch inference with a model checkpoint that is stored as tables.

The weight table has the schema (feature, token, weight, factors). A categorical feature looks up
its token's row, falling back to the feature's '__OOV__' row if the token is null, empty or unknown.
A numerical feature multiplies its empty-token row by its value. The 'bias' feature is also stored
as an empty-token row. Missing rows default to zeros.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rankloom.functions import numbers, sql
from rankloom.functions.ragged import table_to_columns, find, from_matrix, to_matrix
from rankloom.operators.lookup import (
    TOKEN_KEY,
    SideTable,
    TokenTable,
    by_feature,
    explode_tokens,
    measure_table_bytes,
)
from rankloom.operators.vocabulary import OOV_TOKEN
from rankloom.session import MODEL_BYTES
from rankloom.tasks import Columns, to_nullable_schema

# Score rows in chunks of this size so that their field vectors stay in the CPU cache.
ROWS_PER_CHUNK = 512
PARAMETERS_EXPR = "array_prepend(factors, weight) AS row"


@dataclass(frozen=True)
class FieldBatch:
    """Model inputs for a batch of rows. Each parameter vector is a weight followed by the factors.

    `looked_up` holds the categorical parameter vectors, indexed by (field, row). `values` holds the
    numerical values, indexed by (field, row), and `per_unit` holds their parameter vectors.
    """

    bias: float
    looked_up: np.ndarray
    values: np.ndarray
    per_unit: np.ndarray

    @property
    def linear(self) -> np.ndarray:
        numerical_terms = self.values * self.per_unit[:, :1]
        return (
            self.bias + self.looked_up[..., 0].sum(axis=0) + numerical_terms.sum(axis=0)
        )

    @cached_property
    def factors(self) -> np.ndarray:
        """The latent factors of all fields, indexed by (field, row, factor)."""
        numerical_factors = self.values[..., None] * self.per_unit[:, None, 1:]
        return np.concatenate([self.looked_up[..., 1:], numerical_factors])

    def interactions(self, max_order: int) -> np.ndarray:
        """Sum the element-wise products of all field combinations of each order up to `max_order`.
        The result is indexed by (order - 1, row, factor).

        Uses the recurrence for elementary symmetric polynomials. It is linear in the number of
        fields and, unlike differences of power sums, loses no precision when one field dominates.
        """
        sums = np.zeros((max_order, *self.factors.shape[1:]))
        for field_factors in self.factors:
            sums[1:] += field_factors * sums[:-1]
            sums[0] += field_factors
        return sums

    @property
    def pair_term(self) -> np.ndarray:
        """The second-order term for each row: the sum of inner products over all field pairs."""
        return self.interactions(2)[-1].sum(axis=1)


@dataclass(frozen=True, eq=False)
class Checkpoint:
    """Stored model weights for the given fields, each with `n_factors` latent factors."""

    weights: DataFrame
    categoricals: Sequence[str]
    numericals: Sequence[str]
    n_factors: int

    def linear(self, samples_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Compute the linear model's `logit` and `y_pred`. For regression, `logit` is the output.

        Numerical terms are summed first to keep rows narrow during the weight lookups.
        """
        bias, oov_weights, numerical_weights = (
            params[:, 0].tolist() for params in self._field_rows
        )
        numerical_terms = [
            f"{numbers.finite_or_zero(sql.quote(name))} * {sql.literal(weight)}"
            for name, weight in zip(self.numericals, numerical_weights)
        ]
        features_by_col = {
            f"_token{i}": name for i, name in enumerate(self.categoricals)
        }
        narrow_df = samples_df.selectExpr(
            *map(sql.quote, keep_cols),
            f"{sql.total([*map(sql.literal, bias), *numerical_terms])} AS _base",
            *(
                f"{sql.quote(name)} AS {column}"
                for column, name in features_by_col.items()
            ),
        )
        weighted_df = self._token_weights.replace(narrow_df, features_by_col, "weight")
        token_terms = [
            f"coalesce({c}, {sql.literal(weight)})"
            for c, weight in zip(features_by_col, oov_weights)
        ]
        logit = sql.total(["_base", *token_terms])
        scored_df = weighted_df.selectExpr(
            *map(sql.quote, keep_cols), f"{logit} AS logit"
        )
        return scored_df.selectExpr("*", f"{numbers.sigmoid('logit')} AS y_pred")

    def factorization_machine(
        self, samples_df: DataFrame, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Compute the FM model's `linear_term`, `pair_term`, their sum `logit`, and `y_pred`."""

        def score_chunk(fields: FieldBatch) -> Columns:
            return {"linear_term": fields.linear, "pair_term": fields.pair_term}

        terms_df = self._map(
            samples_df, keep_cols, score_chunk, "linear_term double, pair_term double"
        )
        logit = "linear_term + pair_term"
        return terms_df.selectExpr(
            "*", f"{logit} AS logit", f"{numbers.sigmoid(logit)} AS y_pred"
        )

    def deep_factorization_machine(
        self, samples_df: DataFrame, keep_cols: Sequence[str], mlp_weights_df: DataFrame
    ) -> DataFrame:
        """Compute DeepFM's `fm_term`, `deep_term` (a ReLU MLP on the same factors) and `y_pred`."""
        n_inputs = (len(self.categoricals) + len(self.numericals)) * self.n_factors
        *hidden_layers, (output_weights, output_bias) = read_mlp_layers(
            mlp_weights_df, n_inputs
        )

        def score_chunk(fields: FieldBatch) -> Columns:
            activations = fields.factors.transpose(1, 0, 2).reshape(-1, n_inputs)
            for weights, bias in hidden_layers:
                activations = np.maximum(activations @ weights.T + bias, 0)
            return {
                "fm_term": fields.linear + fields.pair_term,
                "deep_term": (activations @ output_weights.T + output_bias)[:, 0],
            }

        terms_df = self._map(
            samples_df, keep_cols, score_chunk, "fm_term double, deep_term double"
        )
        return terms_df.selectExpr(
            "*", f"{numbers.sigmoid('fm_term + deep_term')} AS y_pred"
        )

    def bi_interaction(
        self, samples_df: DataFrame, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Pool all second-order interactions into the vector `interaction`, and compute its sum."""

        def score_chunk(fields: FieldBatch) -> Columns:
            pooled = fields.interactions(2)[-1]
            return {"interaction": pooled, "interaction_sum": pooled.sum(axis=1)}

        result_ddl = "interaction array<double>, interaction_sum double"
        return self._map(samples_df, keep_cols, score_chunk, result_ddl)

    def higher_orders(
        self, samples_df: DataFrame, keep_cols: Sequence[str], max_order: int
    ) -> DataFrame:
        """Pool the interactions of each order n up to `max_order` into a vector `order_<n>`."""
        output_cols = [f"order_{order}" for order in range(1, max_order + 1)]

        def score_chunk(fields: FieldBatch) -> Columns:
            return dict(zip(output_cols, fields.interactions(max_order)))

        return self._map(
            samples_df,
            keep_cols,
            score_chunk,
            ", ".join(f"{c} array<double>" for c in output_cols),
        )

    def pair_products(
        self, samples_df: DataFrame, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Compute `products`, the inner products of all field pairs i < j, ordered by (i, j)."""
        left_idx, right_idx = np.triu_indices(
            len(self.categoricals) + len(self.numericals), 1
        )

        def score_chunk(fields: FieldBatch) -> Columns:
            row_factors = np.ascontiguousarray(fields.factors.transpose(1, 0, 2))
            return {
                "products": (row_factors @ row_factors.transpose(0, 2, 1))[
                    :, left_idx, right_idx
                ]
            }

        return self._map(samples_df, keep_cols, score_chunk, "products array<double>")

    @property
    def _of_tokens(self) -> DataFrame:
        return self.weights.where(
            f"{sql.is_in('feature', self.categoricals)} AND token != ''"
        )

    @cached_property
    def _token_weights(self) -> TokenTable:
        return TokenTable(self._of_tokens.select(*TOKEN_KEY, "weight"))

    @cached_property
    def _token_rows(self) -> SideTable:
        return SideTable(
            self._of_tokens.selectExpr(*TOKEN_KEY, PARAMETERS_EXPR), TOKEN_KEY
        )

    @cached_property
    def _field_rows(self) -> list[np.ndarray]:
        """The parameter matrices for the bias, the categorical OOV tokens and the numericals."""
        features = ["bias", *self.categoricals, *self.numericals]
        params_df = self.weights.where(
            f"({sql.is_in('feature', self.categoricals)} AND token = '{OOV_TOKEN}')"
            f" OR ({sql.is_in('feature', ['bias', *self.numericals])} AND token = '')"
        )
        matrix = np.zeros((len(features), 1 + self.n_factors))
        for feature, params in params_df.selectExpr(
            "feature", PARAMETERS_EXPR
        ).collect():
            if len(params) != 1 + self.n_factors:
                raise ValueError(
                    f"{feature} has {len(params) - 1} factors, not {self.n_factors}"
                )
            matrix[features.index(feature)] = params
        return np.split(matrix, [1, 1 + len(self.categoricals)])

    def _map(
        self,
        samples_df: DataFrame,
        keep_cols: Sequence[str],
        score_chunk: Callable[[FieldBatch], Columns],
        result_ddl: str,
    ) -> DataFrame:
        """Return `keep_cols` plus the columns that `score_chunk` computes from each sample's fields."""
        categoricals = self.categoricals
        numericals = self.numericals
        n_params = 1 + self.n_factors
        bias, oov_params, numerical_params = self._field_rows

        def score_batch(batch: pa.Table, lookup_tables: dict[str, pa.Table]) -> Columns:
            token_params = np.empty((len(categoricals), batch.num_rows, n_params))
            for i, name in enumerate(categoricals):
                idx = find(batch[name], lookup_tables[name]["token"])
                token_params[i] = oov_params[i]
                token_params[i, idx >= 0] = to_matrix(
                    lookup_tables[name]["row"].take(idx[idx >= 0]), n_params
                )
            values = np.empty((len(numericals), batch.num_rows))
            for i, name in enumerate(numericals):
                values[i] = batch[name].to_numpy()
            np.nan_to_num(values, copy=False, posinf=0, neginf=0)

            outputs = []
            for start in range(0, batch.num_rows, ROWS_PER_CHUNK):
                chunk = slice(start, start + ROWS_PER_CHUNK)
                fields = FieldBatch(
                    bias[0, 0],
                    token_params[:, chunk],
                    values[:, chunk],
                    numerical_params,
                )
                outputs.append(score_chunk(fields))
            combined = {
                name: np.concatenate([output[name] for output in outputs])
                for name in outputs[0]
            }
            results = {
                name: from_matrix(v) if v.ndim == 2 else v
                for name, v in combined.items()
            }
            return table_to_columns(batch) | results

        def get_lookup_keys(blocks_df: DataFrame) -> DataFrame:
            token_exprs = [(name, f"array({sql.quote(name)})") for name in categoricals]
            return explode_tokens(blocks_df, token_exprs, "_block")

        input_df = samples_df.selectExpr(
            *map(sql.quote, [*keep_cols, *categoricals, *numericals])
        )
        schema = StructType(
            [
                *(input_df.schema[name] for name in keep_cols),
                *to_nullable_schema(result_ddl),
            ]
        )
        side_table = self._token_rows
        prepare = partial(by_feature, features=categoricals)
        return side_table.map(
            input_df,
            score_batch,
            schema,
            get_lookup_keys,
            len(categoricals),
            prepare=prepare,
        )


def read_mlp_layers(
    mlp_weights_df: DataFrame, n_inputs: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Load each layer's weights and biases from (layer_no, unit_no, bias, weights) rows.

    Raises ValueError unless each layer's input size matches the previous layer's output size and
    the last layer has a single unit.
    """
    if (n_bytes := measure_table_bytes(mlp_weights_df)) > MODEL_BYTES.of(
        mlp_weights_df.sparkSession
    ):
        raise ValueError(f"layers of {n_bytes} bytes exceed {MODEL_BYTES.key}")
    units = mlp_weights_df.toArrow().sort_by("unit_no")
    layers = []
    for layer_no in sorted(set(units["layer_no"].to_pylist())):
        layer = units.filter(pc.field("layer_no") == layer_no)
        input_sizes = set(pc.list_value_length(layer["weights"]).to_pylist())
        if input_sizes != {n_inputs}:
            raise ValueError(
                f"layer {layer_no} takes {sorted(input_sizes)} inputs but gets {n_inputs}"
            )
        layers.append((to_matrix(layer["weights"], n_inputs), layer["bias"].to_numpy()))
        n_inputs = layer.num_rows
    if not layers or n_inputs != 1:
        raise ValueError("the last layer must have exactly one unit")
    return layers
