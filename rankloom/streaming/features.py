"""Streaming feature encoding and incremental updates to token ids and counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rankloom.features.encoder import Encoder
from rankloom.features.spec import SPLIT_COLUMN, SPLITS, FeatureSpec
from rankloom.functions import sql
from rankloom.operators.lookup import TOKEN_KEY, SideTable
from rankloom.operators.vocabulary import count_tokens
from rankloom.sources.parquet import union_splits, write_splits
from rankloom.sources.stores import CountStore, NumberedFolders, VocabularyStore
from rankloom.storage import Location
from rankloom.streaming.blocks import BlockStream


def encode_blocks(
    stream: BlockStream, encoder: Encoder, job_dir: Location
) -> DataFrame:
    """Encode each batch, append it to per-split directories, and return all rows written so far."""
    outputs = {split: NumberedFolders(job_dir / split, "batch") for split in SPLITS}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        targets = {
            s: out[batch_id]
            for s, out in outputs.items()
            if not out[batch_id].is_finished()
        }
        if targets:
            write_splits(encoder.transform(batch_df), job_dir, targets)

    stream.for_each(process_batch, job_dir)
    schema = encoder.transform(stream.empty()).drop(SPLIT_COLUMN).schema
    return union_splits(
        {split: output.read(schema) for split, output in outputs.items()}
    )


def assign_group_ids(
    stream: BlockStream,
    group_col: str,
    passthrough_cols: Sequence[str],
    job_dir: Location,
) -> DataFrame:
    """Assign a stable `group_idx` to each value of `group_col` when it first appears, and return
    all rows written so far. Null and empty values are not assigned to a group."""
    store = VocabularyStore(job_dir / "ids", [group_col])
    output = NumberedFolders(job_dir / "rows", "batch")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = count_tokens(batch_df, [FeatureSpec(group_col, "meta")]).where(
            "token != ''"
        )
        id_lookup = SideTable(store.merge(batch_id, counts_df), TOKEN_KEY)
        keyed_df = batch_df.selectExpr(
            *passthrough_cols,
            f"{sql.literal(group_col)} AS feature",
            f"string({sql.quote(group_col)}) AS token",
        )
        output.write(
            batch_id,
            id_lookup.join(keyed_df).selectExpr(*passthrough_cols, "idx AS group_idx"),
        )

    stream.for_each(process_batch, job_dir)
    return output.read(
        stream.empty().selectExpr(*passthrough_cols, "0L AS group_idx").schema
    )


def count_train_tokens(
    stream: BlockStream, features: Sequence[FeatureSpec], job_dir: Location
) -> DataFrame:
    """Incrementally count tokens in the train split and return the (feature, token, cnt) totals.

    `vocabulary_from_counts` can refit from these totals without rereading earlier blocks.
    """
    schema = "feature string, token string, cnt bigint"
    store = CountStore(job_dir / "counts", schema, TOKEN_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = count_tokens(batch_df.where(f"{SPLIT_COLUMN} = 'train'"), features)
        store.merge(batch_id, counts_df.where("token != ''"))

    stream.for_each(process_batch, job_dir)
    return store.read()
