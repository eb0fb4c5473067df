"""Fit a weight table to encoded rows.

Rows are packed into blocks once and materialized in shared storage. Each step is one Spark job that
computes per-block gradients and sums them by weight row. Only weight rows used by some sample are
trained, since regularisation alone would leave the others at 0. Each label has its own weights.

In every step, each partition emits partial sums for every weight row it uses. This is expensive for
large factor models, so their samples are clustered first to confine rare ids to few partitions.
"""

from __future__ import annotations

import pickle
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row

from rankloom.features.feature_map import FeatureMap
from rankloom.functions import numbers, sql
from rankloom.functions.ragged import RaggedLayout, from_matrix
from rankloom.models.blocks import LOSS_ROW
from rankloom.models.inputs import InputLayout
from rankloom.models.settings import ModelSettings, Penalty
from rankloom.models.solvers import GradientDescent, WeightTerms, minimise
from rankloom.models.weight_model import WeightModel
from rankloom.models.weight_plans import (
    Samples,
    Vector,
    choose_weight_plan,
    can_broadcast_weights,
    sum_vectors,
)
from rankloom.storage import materialize
from rankloom.tasks import Columns, SharedResultCache, map_batches

INPUTS_PER_BLOCK = 2**20
BLOCKS_SCHEMA = (
    "step int, rows array<bigint>, squares array<array<double>>, content binary"
)


@dataclass(frozen=True)
class GaussianPrior:
    """A previously fitted linear model and the curvature of its summed loss at each weight."""

    model: WeightModel
    curvature: DataFrame


def trainable(rows: DataFrame, feature_map: FeatureMap) -> DataFrame:
    """Return the rows whose labels are all finite."""
    return rows.where(
        " AND ".join(numbers.is_finite(sql.quote(y)) for y in feature_map.labels)
    )


class Trainer:
    """Minimises the mean loss over the given rows plus the regularisation penalty on all weights.

    `pretrained` maps feature names to (idx, embedding) tables that initialise the factors. With an
    `earlier` prior, weights are warm-started from it and regularised towards it as strongly as its
    samples would constrain them. Fits on the same rows can reuse one `shared` cache so that
    identical blocks are materialized only once.
    """

    def __init__(
        self,
        rows: DataFrame,
        feature_map: FeatureMap,
        settings: ModelSettings,
        pretrained: Mapping[str, DataFrame] | None = None,
        earlier: GaussianPrior | None = None,
        penalise_bias: bool = False,
        shared: SharedResultCache | None = None,
    ):
        self.feature_map = feature_map
        self.settings = settings
        self._earlier = earlier
        self._layout = InputLayout(feature_map, settings)
        self._is_regression = settings.is_regression(len(feature_map.labels))
        self._width = len(feature_map.labels) * (1 + settings.n_factors)
        packed = self._layout.pack(trainable(rows, feature_map), [], feature_map.labels)
        shared = shared or SharedResultCache()
        inputs_key = repr((feature_map, settings.model, settings.relations))
        self._measure(shared.once(inputs_key, partial(_compute_means, packed)))
        self._given = (
            self._carried_over() if earlier else self._pretrained(pretrained or {})
        )

        batching_key = (
            self._width,
            settings.optimizer,
            settings.steps_per_epoch,
            settings.seed,
        )
        self._blocks, self._used = shared.once(
            (inputs_key, batching_key, *self._centres),
            partial(self._stored_blocks, packed),
        )
        self._plan = choose_weight_plan(
            self._used.select("row"), self._used.count(), self._width
        )
        self._terms = self._plan.load(self._term_table(penalise_bias), 5 * self._width)

    def converged(self, max_gap: float | None = None) -> WeightModel:
        """Fit to the configured tolerance, or until provably within `max_gap` of the minimum."""
        weights = minimise(
            self._plan,
            self._terms,
            self._width,
            partial(self._gradient, self._plan.attach(self._blocks), self._n_samples),
            max_gap or self.settings.tolerance,
            self.settings.max_iterations,
            proven=max_gap is not None,
        )
        return self._model(weights)

    def epoch(self, learning_rate: float) -> WeightModel:
        """Train for one epoch, using each row in exactly one step, and return the model."""
        for samples in self._steps:
            batch_size = self._n_samples / len(self._steps)
            gradient = self._gradient(samples, batch_size, self._descent.weights)
            self._descent.step(gradient, learning_rate)
        return self._model(self._descent.weights)

    def curvature(self) -> DataFrame:
        """Return the curvature for a `GaussianPrior`, summed over current and earlier samples."""
        variances = sql.literal(self._spreads)
        df = self._used.selectExpr(
            "row", f"transform({variances}, s -> s * squares[0]) AS vector"
        )
        return (
            sum_vectors(df.union(self._earlier.curvature), self._width)
            if self._earlier
            else df
        )

    @cached_property
    def _steps(self) -> list[Samples]:
        steps = range(self.settings.steps_per_epoch)
        return [
            self._plan.attach(materialize(self._blocks.where(f"step = {n}")))
            for n in steps
        ]

    @cached_property
    def _descent(self) -> GradientDescent:
        return GradientDescent(
            self._plan, self._terms, self._width, self.settings.optimizer == "adam"
        )

    def _gradient(self, samples: Samples, n_samples: float, weights: Vector) -> Vector:
        is_regression = self._is_regression
        return self._plan.gather(
            samples, lambda b, w: b.gradient(w, is_regression) / n_samples, weights
        )

    def _model(self, weights: Vector) -> WeightModel:
        weights_df = self._plan.table(weights).where(f"row != {LOSS_ROW}")
        if self._given is not None:
            retained_df = self._given.where("rests").join(self._used, "row", "anti")
            weights_df = weights_df.union(retained_df.select("row", "given"))
        return WeightModel(
            self.feature_map, self.settings, self._centres, self._n_seen, weights_df
        )

    def _stored_blocks(self, packed: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Materialize the blocks and the sums of squared inputs for each weight row they use."""
        max_rows = min(
            self._layout.n_rows, self._n_samples * self._layout.inputs_per_row
        )
        if self.settings.n_factors and not can_broadcast_weights(
            packed.sparkSession, max_rows, self._width
        ):
            packed = self._layout.clustered(packed)
        blocks_df = _pack_blocks(packed, self._layout, self._centres, self.settings)
        usage_df = blocks_df.selectExpr(
            "inline(arrays_zip(rows, squares)) AS (row, squares)"
        )
        agg_expr = "array(sum(squares[0]), sum(squares[1])) AS squares"
        return blocks_df.drop("squares"), materialize(
            sql.aggregate(usage_df, ["row"], agg_expr)
        )

    def _measure(self, stats: list[Row]) -> None:
        """Set the sample count, dense value centres and each label's optimal constant logit."""
        if not stats:
            raise ValueError(
                f"dataset {self.feature_map.dataset_id!r} has no train rows"
            )
        self._n_samples = self._n_seen = stats[0][2]
        label_means, centres = np.split(
            np.array([row[1] for row in stats]), [len(self._is_regression)]
        )
        probs = ((label_means * self._n_samples + 0.5) / (self._n_samples + 1)).clip(
            1e-12, 1 - 1e-12
        )
        self._biases = np.where(
            self._is_regression, label_means, np.log(probs / (1 - probs))
        ).tolist()
        self._spreads = np.where(self._is_regression, 1.0, probs * (1 - probs)).tolist()
        if self._earlier:
            prior_model = self._earlier.model
            self._n_seen += prior_model.n_samples
            centres += (
                (prior_model.centres - centres) * prior_model.n_samples / self._n_seen
            )
        self._centres = centres.tolist()

    def _carried_over(self) -> DataFrame:
        """Return the prior's weights, with the bias adjusted for the shift in centres."""
        prior_model = self._earlier.model
        bias_row = self._layout.bias_row
        dense = np.array(
            [
                row.vector
                for row in sorted(prior_model.weights.where("row < 0").collect())
            ]
        )
        bias = dense[0] + np.subtract(self._centres, prior_model.centres) @ dense[1:]
        curvature_df = self._earlier.curvature.withColumnRenamed("vector", "firmness")
        return prior_model.weights.join(curvature_df, "row").selectExpr(
            "row",
            f"if(row = {bias_row}, {sql.literal(bias.tolist())}, vector) AS given",
            "firmness",
            "false AS frozen",
            "true AS rests",
        )

    def _pretrained(self, tables: Mapping[str, DataFrame]) -> DataFrame | None:
        """Return initial factors from the pretrained embeddings, or None if there are none.

        Frozen embeddings are also retained for ids absent from the training data. Fine-tuned ones
        are not, because those vectors would be stale relative to the trained ones.
        """
        field_dfs, n_factors = [], self.settings.n_factors
        for field in self._layout.fields:
            if not (n_factors and field.pretrained_emb and field.name in tables):
                continue
            if (field.pretrain_usage, field.pretrain_dim) != ("init", n_factors):
                raise ValueError(
                    f"{field.name}: factors need the usage init and their dimension"
                )
            label_weights = "concat(array(0D), cast(embedding AS array<double>))"
            use_embedding = f"{field.freeze_emb} OR exists(embedding, x -> x != 0)"
            embeddings_df = tables[field.name].where(use_embedding)
            field_dfs.append(
                embeddings_df.selectExpr(
                    f"idx + {self._layout.first_row[field.name]}L AS row",
                    f"flatten(array_repeat({label_weights}, {len(self._is_regression)})) AS given",
                    "cast(NULL AS array<double>) AS firmness",
                    f"{field.freeze_emb} AS frozen",
                    f"{field.freeze_emb} AS rests",
                )
            )
        return reduce(DataFrame.union, field_dfs) if field_dfs else None

    def _term_table(self, penalise_bias: bool) -> DataFrame:
        """Build the concatenated `WeightTerms` of each used row. `i` indexes a row's weights."""
        settings = self.settings
        label_width = 1 + self.settings.n_factors
        if self._given is None:
            null_array = "cast(NULL AS array<double>)"
            rows = self._used.selectExpr(
                "*",
                f"{null_array} AS given",
                f"{null_array} AS firmness",
                "false AS frozen",
            )
        else:
            rows = self._used.join(self._given, "row", "left")
        is_factor = f"i % {label_width} > 0"
        is_bias = f"row = {self._layout.bias_row}"
        sum_squares = f"squares[int({is_factor})]"
        is_trainable = (
            f"{sum_squares} > 0 AND NOT ({is_factor} AND ({is_bias} OR frozen IS TRUE))"
        )
        bias, variance = (
            f"{sql.literal(values)}[int(i DIV {label_width})]"
            for values in (self._biases, self._spreads)
        )
        random_init = f"xxhash64(row, i, {settings.seed}) / {2.0**63}D * {settings.embedding_scale}D"
        default_init = f"if({is_factor}, if({is_trainable}, {random_init}, 0D), if({is_bias}, {bias}, 0D))"
        penalties = map(
            Penalty.parse, (settings.embedding_regularizer, settings.net_regularizer)
        )
        is_penalised = f"{is_trainable} AND ({penalise_bias} OR NOT {is_bias})"
        l1, l2 = (
            f"if({is_penalised}, if({is_factor}, {embedding_reg}D, {net_reg}D), 0D)"
            for embedding_reg, net_reg in zip(*penalties)
        )
        # Regularise towards the prior's weights, including its samples' share of the L2 penalty.
        n_prior_samples = self._n_seen - self._n_samples
        prior_l2 = f"(coalesce(firmness[i], 0D) + {l2} * {n_prior_samples}) / {self._n_samples}"
        hessian_diag = (
            f"{variance} * {sum_squares} / {self._n_samples} + {l2} + {prior_l2}"
        )
        terms = WeightTerms(
            start=f"coalesce(given[i], {default_init})",
            anchor=f"coalesce(try_divide(given[i] * {prior_l2}, {l2} + {prior_l2}), 0D)",
            l1=l1,
            l2=f"{l2} + {prior_l2}",
            scale=f"if({is_trainable}, 1 / sqrt({hessian_diag} + {numbers.EPSILON}D), 0D)",
        )
        columns = (
            f"transform(sequence(0, {self._width - 1}), i -> {term})" for term in terms
        )
        return rows.selectExpr("row", f"concat({', '.join(columns)}) AS vector")


def _compute_means(packed: DataFrame) -> list[Row]:
    """Return (slot, mean, count) for each label, followed by each dense value."""
    values_df = packed.selectExpr("posexplode(concat(_labels, _values)) AS (slot, x)")
    return sorted(sql.aggregate(values_df, ["slot"], "avg(x)", "count(*)").collect())


def _pack_blocks(
    packed: DataFrame,
    layout: InputLayout,
    centres: list[float],
    settings: ModelSettings,
) -> DataFrame:
    """Materialize one row per block. A sample's step depends only on its content and the seed."""
    n_steps = 1 if settings.optimizer == "lbfgs" else settings.steps_per_epoch
    block_size = max(1, INPUTS_PER_BLOCK // layout.inputs_per_row)

    def build_blocks(batch: pa.Table) -> Columns:
        steps, blocks = [], []
        for step in pc.unique(batch["step"]).to_pylist():
            step_rows = batch.filter(pc.equal(batch["step"], step))
            for start in range(0, step_rows.num_rows, block_size):
                steps.append(step)
                blocks.append(layout.block(step_rows.slice(start, block_size), centres))
        ragged = RaggedLayout([len(block.rows) for block in blocks])
        return {
            "step": steps,
            "rows": ragged.lists(np.concatenate([block.rows for block in blocks])),
            "squares": ragged.lists(
                from_matrix(np.vstack([block.squares() for block in blocks]))
            ),
            "content": [pickle.dumps(block) for block in blocks],
        }

    step = (
        f"pmod(hash(_ids, _values, _labels, {settings.seed}), {n_steps})"
        if n_steps > 1
        else "0"
    )
    blocks = map_batches(
        packed.selectExpr("*", f"{step} AS step"),
        build_blocks,
        BLOCKS_SCHEMA,
        min_rows=block_size,
    )
    return materialize(blocks.selectExpr("monotonically_increasing_id() AS block", "*"))
