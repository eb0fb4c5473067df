"""Incremental, single-pass training of a linear model on a stream of blocks.

Each block is fitted using the posterior of the previous blocks as a Gaussian prior on the weights
(Chapelle, Manavoglu and Rosales, 2014). Weights of frequent tokens therefore change little, weights
of new tokens adapt quickly, and no learning rate is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rankloom.features.encoder import Encoder
from rankloom.features.spec import SCALERS, SPLIT_COLUMN, FeatureSpec, TableSpec
from rankloom.models.fitting import GaussianPrior, Trainer, trainable
from rankloom.models.settings import ModelSettings
from rankloom.models.weight_model import WeightModel
from rankloom.models.weight_plans import VECTOR_SCHEMA
from rankloom.plans.prediction import Predictor
from rankloom.sources.stores import NumberedFolders
from rankloom.storage import Location, cached
from rankloom.streaming.blocks import BlockStream


def train_on_blocks(
    stream: BlockStream, spec: TableSpec, settings: ModelSettings, folder: Location
) -> Predictor:
    """Update and checkpoint the model on each block's train split, and return the final predictor.

    The encoder is not fitted on the data, so categorical features must use hash buckets and
    numeric features must be unscaled.
    """
    if settings.model != "LR":
        raise ValueError("only the model LR is trained block by block")
    if unsupported := [
        feature.name for feature in spec.features if _requires_fitting(feature)
    ]:
        raise ValueError(
            f"{unsupported} would have to be fitted first; use hash buckets and no scaler"
        )
    encoder = Encoder.fit(stream.empty(), spec, "stream")
    checkpoints = NumberedFolders(folder / "models", "batch")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        committed_ids = checkpoints.finished()
        if batch_id in committed_ids:
            return
        encoded_df = encoder.transform(batch_df.where(f"{SPLIT_COLUMN} = 'train'"))
        with cached(trainable(encoded_df, encoder.feature_map)) as train_df:
            if train_df.isEmpty():
                return
            prior = (
                _load_posterior(checkpoints[committed_ids[-1]])
                if committed_ids
                else None
            )
            trainer = Trainer(train_df, encoder.feature_map, settings, earlier=prior)
        with checkpoints.publishing(batch_id) as staging_dir:
            trainer.converged().write(staging_dir)
            trainer.curvature().write.parquet(str(staging_dir / "curvature"))
        for stale_id in committed_ids:
            checkpoints.discard(stale_id)

    stream.for_each(process_batch, folder)
    checkpoint_ids = checkpoints.finished()
    if not checkpoint_ids:
        raise ValueError(f"no block in {stream.path} has train rows")
    return Predictor(encoder, WeightModel.load(checkpoints[checkpoint_ids[-1]]))


def _requires_fitting(feature: FeatureSpec) -> bool:
    return (
        feature.has_vocabulary
        or feature.normalizer in SCALERS
        or feature.category_processor == "quantile_bucket"
        or (feature.type == "sequence" and not feature.max_len)
    )


def _load_posterior(checkpoint_dir: Location) -> GaussianPrior:
    curvature_df = checkpoint_dir.spark.read.schema(VECTOR_SCHEMA).parquet(
        str(checkpoint_dir / "curvature")
    )
    return GaussianPrior(WeightModel.load(checkpoint_dir), curvature_df)
