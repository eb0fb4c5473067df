"""Streaming scoring and incremental evaluation of predictions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from rankloom.operators.metrics import (
    Scores,
    aggregate_by_score,
    compute_logloss_and_auc,
)
from rankloom.operators.ordering import RangePartitioning
from rankloom.sources.stores import CountStore, NumberedFolders
from rankloom.storage import Location, materialize
from rankloom.streaming.blocks import BlockStream


def score_blocks(
    stream: BlockStream, score_fn: Callable[[DataFrame], DataFrame], job_dir: Location
) -> DataFrame:
    """Score each batch with `score_fn`, append the output, and return all predictions so far."""
    output = NumberedFolders(job_dir / "predictions", "batch")
    stream.for_each(
        lambda batch_df, batch_id: output.write(batch_id, score_fn(batch_df)), job_dir
    )
    return output.read(score_fn(stream.empty()).schema)


def evaluate_blocks(
    stream: BlockStream,
    label_col: str,
    score_col: str,
    group_cols: Sequence[str],
    job_dir: Location,
) -> DataFrame:
    """Compute log loss and AUC over all blocks so far, exactly matching a batch evaluation.

    Per-batch AUCs cannot be merged, so the state holds counts per distinct score, which can.
    State never expires, and late rows are counted like any others.
    """

    def count_by_score(batch_df: DataFrame) -> DataFrame:
        return aggregate_by_score(
            Scores.of(batch_df, label_col, score_col, group_cols).rows, group_cols
        )

    store = CountStore(
        job_dir / "levels", count_by_score(stream.empty()).schema, [*group_cols, "p"]
    )
    stream.for_each(
        lambda batch_df, batch_id: store.merge(batch_id, count_by_score(batch_df)),
        job_dir,
    )
    score_counts_df = materialize(store.read())
    return compute_logloss_and_auc(
        score_counts_df, RangePartitioning.balanced(score_counts_df, group_cols, ["p"])
    )
