"""Run batch inference on new rows with a model saved by an earlier experiment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rankloom.features.encoder import Encoder
from rankloom.features.spec import Hook
from rankloom.models.feed_forward import Model, load_model
from rankloom.plans.config import Configuration
from rankloom.plans.dataset import get_dataset_folder
from rankloom.plans.experiment import Experiment
from rankloom.plans.side_tables import SideTables


@dataclass(frozen=True)
class Predictor:
    """A trained model with the encoder and side tables needed to score raw rows."""

    encoder: Encoder
    model: Model
    side_tables: SideTables | None = None

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        configuration: Configuration,
        exp_id: str,
        hooks: Mapping[str, Hook] | None = None,
    ) -> Predictor:
        """Load the best checkpoint of the experiment's latest finished run. No samples are read."""
        experiment = Experiment(spark, exp_id, configuration.model(exp_id))
        model = load_model(experiment.latest_checkpoint())
        dataset_config = configuration.dataset(experiment.dataset_id)
        state_dir = get_dataset_folder(spark, dataset_config) / "state"
        encoder = Encoder.load(state_dir, experiment.dataset_id, hooks)
        return cls(encoder, model, SideTables.from_config(spark, dataset_config))

    def predict(
        self, df: DataFrame, keep_cols: Sequence[str] | None = None
    ) -> DataFrame:
        """Return a `<label>_pred` column per label, plus `keep_cols` (by default the row key).

        The input does not need labels and may contain out-of-vocabulary tokens.
        """
        features_df = self.encoder.transform(df)
        if self.side_tables:
            features_df = self.side_tables.attach(features_df, self.model.feature_map)
        return self.model.predict(
            features_df, self.encoder.spec.keys if keep_cols is None else keep_cols
        )
