"""Spark ML feed-forward classifiers whose input dimension does not grow with the data.

A linear model first reduces each field, regardless of vocabulary size, to its logit contribution.
One network per label then learns the interactions between those contributions.

Spark ML initialises, saves and scores the networks. Gradients are aggregated over materialized
blocks with NumPy, whose matrix multiplication is much faster than a JVM without native BLAS.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, lit, transform, xxhash64

from rankloom.features.feature_map import FeatureMap
from rankloom.functions.ragged import to_matrix
from rankloom.models.blocks import sigmoid
from rankloom.models.fitting import Trainer, trainable
from rankloom.models.line_search import minimise_lbfgs
from rankloom.models.settings import ModelSettings
from rankloom.models.weight_model import WeightModel
from rankloom.storage import Location, materialize, publishing
from rankloom.tasks import unpickle_column

# Rows per stack. As in Spark ML, stacks are weighted equally, even a partition's partial last one.
STACK_SIZE = 128
# Blocks are small enough to fit in CPU cache, and tasks large enough to amortise startup overhead.
BLOCK_ROWS = 8 * STACK_SIZE
ROWS_PER_TASK = 2**17
# The logit is the second output minus the first.
LOGIT_CONTRAST = np.array([-1.0, 1.0])
# Logit contributions are small, so scale them up to reach the nonlinear range of the sigmoid.
INPUT_GAIN = 4


@dataclass(frozen=True)
class FeedForwardModel:
    linear: WeightModel
    networks: Sequence[MultilayerPerceptronClassificationModel]

    @property
    def feature_map(self) -> FeatureMap:
        return self.linear.feature_map

    @property
    def labels(self) -> Sequence[str]:
        return self.linear.labels

    def predict(self, rows: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return `keep_cols` plus a `<label>_pred` column for each label."""
        rows = _inputs(self.linear, rows, keep_cols)
        for label, network in zip(self.labels, self.networks):
            scored_df = network.transform(rows)
            rows = scored_df.withColumn(
                f"{label}_pred", vector_to_array("_odds")[1]
            ).drop("_odds")
        return rows.drop("_inputs")

    def save(self, model_dir: Location) -> None:
        with publishing(model_dir) as staging_dir:
            self.linear.write(staging_dir)
            for index, network in enumerate(self.networks):
                network.save(str(staging_dir / f"network-{index}"))


Model = WeightModel | FeedForwardModel


def load_model(model_dir: Location) -> Model:
    linear = WeightModel.load(model_dir)
    if linear.settings.model != "DNN":
        return linear
    paths = [str(model_dir / f"network-{index}") for index in range(len(linear.labels))]
    return FeedForwardModel(
        linear, [*map(MultilayerPerceptronClassificationModel.load, paths)]
    )


@dataclass(frozen=True)
class ExampleBlock:
    """A task-local block of network inputs and labels, with one row per sample."""

    inputs: np.ndarray
    labels: np.ndarray

    def sums(
        self, layers: Sequence[int], weights: np.ndarray, label: int
    ) -> np.ndarray:
        """Return the stack count, summed per-stack mean log loss and its gradient as one array.

        `weights` uses Spark ML's layout: each layer's matrix in input-major order, then its biases.
        """
        ends = np.cumsum([(n_in + 1) * n_out for n_in, n_out in pairwise(layers)])
        layer_params = [
            w.reshape(-1, n) for w, n in zip(np.split(weights, ends[:-1]), layers[1:])
        ]
        activations = [self.inputs]
        for layer in layer_params[:-1]:
            activations.append(
                _sigmoid_in_place(activations[-1] @ layer[:-1] + layer[-1])
            )
        logits = (
            activations[-1] @ layer_params[-1][:-1] + layer_params[-1][-1]
        ) @ LOGIT_CONTRAST

        stack_ids = np.arange(len(logits)) // STACK_SIZE
        targets = self.labels[:, label]
        sample_weights = 1 / np.bincount(stack_ids)[stack_ids]
        loss = sample_weights @ np.logaddexp(0, (1 - 2 * targets) * logits)
        deltas = np.outer(sample_weights * (sigmoid(logits) - targets), LOGIT_CONTRAST)
        grads = []
        for layer, activation in zip(reversed(layer_params), reversed(activations)):
            grads[:0] = (activation.T @ deltas).ravel(), deltas.sum(axis=0)
            if activation is not self.inputs:
                deltas = deltas @ layer[:-1].T
                deltas *= activation
                deltas *= np.subtract(1, activation, out=activation)
        return np.concatenate([[stack_ids[-1] + 1, loss], *grads])


def _sigmoid_in_place(x: np.ndarray) -> np.ndarray:
    """Apply the sigmoid to `x` in place and return it."""
    with np.errstate(over="ignore"):
        np.exp(np.negative(x, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


class FeedForwardTrainer:
    """Runs `steps_per_epoch` full-batch L-BFGS steps per epoch. Validation decides when to stop.

    Rows are partitioned and sorted by content hash, and the partition count depends only on the
    row count, so the stacks are identical on any cluster.
    """

    def __init__(
        self, rows: DataFrame, feature_map: FeatureMap, settings: ModelSettings
    ):
        self.settings = settings
        self._linear = Trainer(rows, feature_map, settings).converged()
        train_df = feature_map.project(trainable(rows, feature_map))
        hashed_df = train_df.withColumn("_place", xxhash64("*"))
        inputs_df = self._linear.explain(hashed_df, ["_place", *feature_map.labels])
        n_partitions = math.ceil(math.sqrt(self._linear.n_samples / (2 * STACK_SIZE)))
        shuffled_df = inputs_df.repartition(
            n_partitions, "_place"
        ).sortWithinPartitions("_place")
        self._blocks = _pack_examples(
            shuffled_df, feature_map.labels, self._linear.n_samples
        )
        layout = self._linear.layout
        labels = self._linear.labels
        input_dim = len(labels) * (1 + layout.n_values + len(layout.fields))
        self._layers = [input_dim, *settings.hidden_units, 2]
        self._weights = [self._network().weights.toArray()] * len(labels)

    def epoch(self, learning_rate: float) -> FeedForwardModel:
        """Train for one epoch. `learning_rate` is unused because line search sets the step size."""
        self._weights = [
            minimise_lbfgs(
                partial(self._loss, label), weights, self.settings.steps_per_epoch
            )
            for label, weights in enumerate(self._weights)
        ]
        return FeedForwardModel(self._linear, [*map(self._network, self._weights)])

    def _loss(self, label: int, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean log loss over all stacks and its gradient."""
        layers = self._layers
        sums = self._blocks.map(
            lambda block: block.sums(layers, weights, label)
        ).treeReduce(np.add)
        return sums[1] / sums[0], sums[2:] / sums[0]

    def _network(
        self, weights: np.ndarray | None = None
    ) -> MultilayerPerceptronClassificationModel:
        """Build a Spark ML model from `weights` or seeded random ones, via a zero-iteration fit."""
        estimator = MultilayerPerceptronClassifier(
            featuresCol="_inputs",
            labelCol="_label",
            probabilityCol="_odds",
            predictionCol="",
            rawPredictionCol="",
            layers=self._layers,
            maxIter=0,
            seed=self.settings.seed,
        )
        if weights is not None:
            estimator.setInitialWeights(Vectors.dense(weights))
        zeros = array_to_vector(array_repeat(lit(0.0), self._layers[0]))
        dummy_df = self._linear.weights.sparkSession.range(1, numPartitions=1)
        return estimator.fit(
            dummy_df.withColumns({"_inputs": zeros, "_label": lit(0.0)})
        )


def _pack_examples(shuffled_df: DataFrame, labels: Sequence[str], n_rows: int) -> RDD:
    """Materialize `ExampleBlock`s. Only an input partition's last block can have a partial stack."""

    def serialize_block(rows: pa.Table) -> pa.RecordBatch:
        contributions = rows["contributions"]
        inputs = INPUT_GAIN * to_matrix(contributions, len(contributions[0]))
        targets = np.column_stack([rows[label].to_numpy() for label in labels]).astype(
            float
        )
        if not np.isin(targets, (0, 1)).all():
            raise ValueError("the model DNN needs labels that are 0 or 1")
        return pa.record_batch(
            {"content": [pickle.dumps(ExampleBlock(inputs, targets))]}
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            rows = pa.Table.from_batches([*buffered, batch])
            while rows.num_rows > BLOCK_ROWS:
                yield serialize_block(rows[:BLOCK_ROWS])
                rows = rows[BLOCK_ROWS:]
            buffered = rows.to_batches()
        if buffered:
            yield serialize_block(pa.Table.from_batches(buffered))

    blocks_df = materialize(shuffled_df.mapInArrow(pack_partition, "content binary"))
    return unpickle_column(
        blocks_df.coalesce(math.ceil(n_rows / ROWS_PER_TASK)), "content"
    )


def _inputs(
    linear: WeightModel, rows: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    scaled = array_to_vector(transform("contributions", lambda x: INPUT_GAIN * x))
    return (
        linear.explain(rows, keep_cols)
        .withColumn("_inputs", scaled)
        .drop("contributions")
    )
