"""Compare block-trained feed-forward networks with those trained by Spark ML."""

import numpy as np
import pandas as pd
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.sql.functions import xxhash64

from rankloom.features.feature_map import FeatureMap
from rankloom.features.spec import FeatureSpec
from rankloom.models import feed_forward
from rankloom.models.line_search import minimise_lbfgs
from rankloom.models.settings import ModelSettings
from rankloom.storage import materialize
from tests.support import session_settings

FEATURE_MAP = FeatureMap(
    "plane", (FeatureSpec("a", "numeric"), FeatureSpec("b", "numeric")), ("y",)
)


def test_block_training_matches_spark_ml_without_full_mlp_fit(spark, monkeypatch):
    a, b, noise = np.random.default_rng(0).normal(size=(3, 900))
    samples = pd.DataFrame({"a": a, "b": b, "y": 1.0 * (a + b + a * b > noise)})
    train_df = materialize(spark.createDataFrame(samples).coalesce(1))
    settings = ModelSettings(
        "DNN", hidden_units=[6, 4], tolerance=0.01, steps_per_epoch=15
    )
    row_counts = []
    original_fit = MultilayerPerceptronClassifier.fit

    def spy_fit(estimator, df):
        row_counts.append(df.count())
        return original_fit(estimator, df)

    monkeypatch.setattr(MultilayerPerceptronClassifier, "fit", spy_fit)
    monkeypatch.setattr(feed_forward, "BLOCK_ROWS", 256)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        model = feed_forward.FeedForwardTrainer(train_df, FEATURE_MAP, settings).epoch(
            0
        )
    assert max(row_counts) == 1

    keyed_df = FEATURE_MAP.project(train_df).withColumn("place", xxhash64("*"))
    inputs_df = feed_forward._inputs(model.linear, keyed_df, ["place", "y"])
    estimator = MultilayerPerceptronClassifier(
        featuresCol="_inputs",
        labelCol="y",
        layers=[3, 6, 4, 2],
        maxIter=15,
        seed=settings.seed,
    )
    expected = original_fit(
        estimator,
        materialize(inputs_df.repartition(2, "place").sortWithinPartitions(1)),
    )
    np.testing.assert_allclose(model.networks[0].weights, expected.weights, atol=1e-6)


def test_lbfgs_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = [2 * (x - 1) - 400 * x * (y - x**2), 200 * (y - x**2)]
        return (1 - x) ** 2 + 100 * (y - x**2) ** 2, np.array(gradient)

    np.testing.assert_allclose(
        minimise_lbfgs(rosenbrock, np.array([-1.2, 1.0]), 100), [1, 1], atol=1e-5
    )
