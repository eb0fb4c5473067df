"""Jobs that apply the stored checkpoint in `model_weights` to `task_samples`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankloom.functions import sql
from rankloom.operators.metrics import Scores
from rankloom.operators.scoring import Checkpoint
from rankloom.queries.tables import CATEGORICALS, NUMERICALS, table
from rankloom.storage import materialize

KEY_COLUMNS = ["sample_id"]
N_FACTORS = 10


def load_checkpoint(spark: SparkSession, data_dir: str) -> Checkpoint:
    return Checkpoint(
        table(spark, data_dir, "model_weights"), CATEGORICALS, NUMERICALS, N_FACTORS
    )


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "task_samples")


def score_lr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict clicks with the checkpoint's linear weights."""
    return load_checkpoint(spark, data_dir).linear(
        _load_samples(spark, data_dir), KEY_COLUMNS
    )


def score_fm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict clicks with the checkpoint as a factorization machine."""
    return load_checkpoint(spark, data_dir).factorization_machine(
        _load_samples(spark, data_dir), KEY_COLUMNS
    )


def score_deep_fm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict clicks with DeepFM: the factorization machine plus an MLP over its factors."""
    checkpoint = load_checkpoint(spark, data_dir)
    mlp_weights_df = table(spark, data_dir, "mlp_weights")
    return checkpoint.deep_factorization_machine(
        _load_samples(spark, data_dir), KEY_COLUMNS, mlp_weights_df
    )


def bi_interaction_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool each sample's second-order field interactions into a vector and its sum."""
    return load_checkpoint(spark, data_dir).bi_interaction(
        _load_samples(spark, data_dir), KEY_COLUMNS
    )


def higher_order_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool each sample's field interactions of orders 1 to 5 into one vector per order."""
    checkpoint = load_checkpoint(spark, data_dir)
    return checkpoint.higher_orders(
        _load_samples(spark, data_dir), KEY_COLUMNS, max_order=5
    )


def field_pair_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise inner products of each sample's categorical field embeddings."""
    checkpoint = Checkpoint(
        table(spark, data_dir, "model_weights"), CATEGORICALS, [], N_FACTORS
    )
    return checkpoint.pair_products(_load_samples(spark, data_dir), KEY_COLUMNS)


def evaluate_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the checkpoint's linear and FM models on every split in a single scoring pass."""
    checkpoint = load_checkpoint(spark, data_dir)
    scored_df = checkpoint.factorization_machine(
        _load_samples(spark, data_dir), ["split", "click"]
    )
    model_structs = [
        sql.struct(model="'lr'", z="linear_term"),
        sql.struct(model="'fm'", z="logit"),
    ]
    logits_df = scored_df.selectExpr(
        "split", "coalesce(click, 0D) AS click", f"inline({sql.array(model_structs)})"
    )
    scores = Scores.of(materialize(logits_df), "click", "z", ["model", "split"])
    return scores.overall(from_logits=True).select(
        "model", "split", "n_rows", "logloss", "auc"
    )
