"""Sparse logistic regression with one weight per token and L1/L2 regularisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rankloom.features.feature_map import FeatureMap
from rankloom.features.spec import FeatureSpec
from rankloom.functions import sql
from rankloom.models.fitting import Trainer
from rankloom.models.settings import ModelSettings, Penalty
from rankloom.operators.vocabulary import count_tokens, vocabulary_from_counts
from rankloom.storage import materialize
from rankloom.tasks import create_local_df


def fit_sparse_logistic(
    df: DataFrame,
    features: Sequence[FeatureSpec],
    label_col: str,
    penalty: Penalty,
    max_gap: float = 1e-4,
) -> DataFrame:
    """Fit a sparse logistic regression and return its (feature, token, weight) rows.

    The regularised log loss is guaranteed to be within `max_gap` of the optimum. Every token of
    the categorical `features` gets a weight, as does the feature 'bias', which is also regularised.

    The magnitude of the loss gradient for a token's weight is bounded by the fraction of rows
    containing that token. If that fraction does not exceed the L1 penalty, the optimal weight is
    exactly 0, so at most 1/l1 tokens per feature need fitting, regardless of the data size.
    """
    if penalty.l2 <= 0:
        raise ValueError("the proof of convergence needs an L2 penalty")
    names = [feature.name for feature in features]
    n_rows = df.count()
    if not n_rows:
        schema = "feature string, token string, weight double"
        return create_local_df(df.sparkSession, [("bias", "", 0.0)], schema)
    token_counts = materialize(count_tokens(df, features))
    is_active = f"cnt > {sql.literal(penalty.l1 * n_rows)}"
    active_vocab = vocabulary_from_counts(token_counts.where(is_active), names)

    # Encode each feature as a length-1 sequence, so inactive tokens become padding and add nothing.
    ids_df = active_vocab.lookup.replace(
        df.select(label_col, *names), dict(zip(names, names)), "idx"
    )
    train_df = sql.with_columns(
        ids_df, {n: f"array(coalesce({sql.quote(n)}, 0L))" for n in names}
    )
    vocab_sizes = {name: extent.size for name, extent in active_vocab.extents.items()}
    fields = [
        FeatureSpec(name, "sequence", vocab_size=vocab_sizes[name], max_len=1)
        for name in names
    ]
    settings = ModelSettings("LR", net_regularizer=f"l1_l2({penalty.l1}, {penalty.l2})")
    trainer = Trainer(
        train_df,
        FeatureMap("tokens", tuple(fields), (label_col,)),
        settings,
        penalise_bias=True,
    )
    model = trainer.converged(max_gap)

    row_offset = sql.case(
        "feature", {n: str(row) for n, row in model.layout.first_row.items()}
    )
    indexed_df = active_vocab.entries.selectExpr(
        "feature", "token", f"idx + {row_offset} AS row"
    )
    fitted_df = indexed_df.join(model.weights, "row").selectExpr(
        "feature", "token", "vector[0] AS weight"
    )
    inactive_df = token_counts.where(f"NOT {is_active}").selectExpr(
        "feature", "token", "0D"
    )
    bias_row_df = model.weights.where(f"row = {model.layout.bias_row}")
    bias_df = bias_row_df.selectExpr("'bias'", "''", "vector[0]")
    return fitted_df.union(inactive_df).union(bias_df)
