"""Test that streaming jobs recover from a failure between writing and committing a micro-batch."""

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rankloom.features.encoder import Encoder
from rankloom.features.spec import TableSpec
from rankloom.models.settings import ModelSettings
from rankloom.operators.metrics import Scores
from rankloom.queries.streams import learn_clicks, number_users
from rankloom.queries.tables import get_table_schema, table, table_path
from rankloom.session import BROADCAST_BYTES
from rankloom.sources.stores import NumberedFolders
from rankloom.streaming.blocks import BlockStream
from rankloom.streaming.features import (
    assign_group_ids,
    count_train_tokens,
    encode_blocks,
)
from rankloom.streaming.predictions import evaluate_blocks, score_blocks
from rankloom.streaming.training import train_on_blocks
from rankloom.tasks import create_local_df
from tests.support import collect_sorted_tuples, auc, session_settings

SCHEMA = "id bigint, split string, user string, y double, p double"
BLOCKS = [
    [
        (1, "train", "b", 1.0, 0.9),
        (2, "train", "c", 0.0, 0.5),
        (3, "valid", "c", 1.0, 0.5),
    ],
    [
        (4, "train", "a", 0.0, 0.2),
        (5, "train", "b", 1.0, 0.1),
        (6, "test", None, None, 0.3),
    ],
    [
        (7, "train", "", 0.0, 0.5),
        (8, "train", "a", 0.0, None),
        (9, "test", "d", 1.0, 1.0),
    ],
]
USER_FEATURE = {"name": "user", "type": "categorical"}


def make_table_spec(feature_config):
    config = {
        "feature_cols": [feature_config],
        "label_col": {"name": "y"},
        "row_key": "id",
    }
    return TableSpec.from_config(config)


@dataclass(frozen=True)
class FailingStream(BlockStream):
    def for_each(self, process_batch, folder):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped")

        super().for_each(process_then_fail, folder)


@pytest.fixture
def all_rows(spark):
    return create_local_df(spark, [row for block in BLOCKS for row in block], SCHEMA)


@pytest.fixture
def interrupted(spark, tmp_path):
    """Return a runner that fails a job on its second block, adds the third, and restarts it."""
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()

    def write_block(block_index):
        path = input_dir / f"block-{block_index}.parquet"
        columns = list(map(list, zip(*BLOCKS[block_index])))
        pq.write_table(pa.table(columns, ["id", "split", "user", "y", "p"]), path)
        os.utime(path, (block_index + 1, block_index + 1))

    def run_with_restart(job):
        write_block(0)
        write_block(1)
        with pytest.raises(StreamingQueryException, match="stopped"):
            job(FailingStream(spark, str(input_dir), SCHEMA, files_per_batch=1))
        write_block(2)
        return job(BlockStream(spark, str(input_dir), SCHEMA, files_per_batch=1))

    return run_with_restart


def test_streaming_encoding_matches_batch(interrupted, all_rows, folder):
    encoder = Encoder.fit(all_rows, make_table_spec(USER_FEATURE))
    encoded_df = interrupted(
        lambda stream: encode_blocks(stream, encoder, folder / "job")
    )
    expected_df = encoder.transform(all_rows)
    assert collect_sorted_tuples(
        encoded_df.select(*expected_df.columns)
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("broadcast_bytes", ["0", "100", "10000"])
def test_group_ids_are_incremental_and_stable(
    spark, interrupted, folder, broadcast_bytes
):
    with session_settings(spark, {BROADCAST_BYTES.key: broadcast_bytes}):
        group_ids_df = interrupted(
            lambda stream: assign_group_ids(stream, "user", ["id"], folder / "job")
        )
    assert [idx for _, idx in collect_sorted_tuples(group_ids_df)] == [
        2,
        1,
        1,
        3,
        2,
        None,
        None,
        3,
        4,
    ]


def test_replayed_batch_is_not_double_counted(interrupted, folder):
    features = make_table_spec(USER_FEATURE).features
    counts_df = interrupted(
        lambda stream: count_train_tokens(stream, features, folder / "job")
    )
    assert collect_sorted_tuples(counts_df.drop("feature")) == [
        ("a", 2),
        ("b", 2),
        ("c", 1),
    ]


def test_rows_are_scored_exactly_once(interrupted, all_rows, folder):
    def score(batch_df):
        return batch_df.selectExpr("id", "p * 2 AS y_pred")

    scored_df = interrupted(lambda stream: score_blocks(stream, score, folder / "job"))
    assert collect_sorted_tuples(scored_df) == collect_sorted_tuples(score(all_rows))


def test_streaming_metrics_match_batch(interrupted, all_rows, folder):
    metrics_df = interrupted(
        lambda stream: evaluate_blocks(stream, "y", "p", [], folder / "job")
    )
    assert metrics_df.first() == pytest.approx(
        Scores.of(all_rows, "y", "p").overall().first()
    )


def test_restart_does_not_change_trained_model(spark, interrupted, all_rows, folder):
    spec = make_table_spec(
        USER_FEATURE | {"category_processor": "hash_bucket", "num_buckets": 1000}
    )
    settings = ModelSettings("LR", net_regularizer=0.1, tolerance=0.01)
    resumed_model = interrupted(
        lambda stream: train_on_blocks(stream, spec, settings, folder / "job")
    )
    uninterrupted_stream = BlockStream(
        spark, str(folder / "arrivals"), SCHEMA, files_per_batch=1
    )
    expected_model = train_on_blocks(
        uninterrupted_stream, spec, settings, folder / "unbroken"
    )

    predictions = collect_sorted_tuples(resumed_model.predict(all_rows))
    np.testing.assert_allclose(
        predictions, collect_sorted_tuples(expected_model.predict(all_rows))
    )
    assert dict(predictions)[1] > dict(predictions)[9] > dict(predictions)[4]
    assert NumberedFolders(folder / "job" / "models", "batch").finished() == [1, 2]
    assert NumberedFolders(folder / "unbroken" / "models", "batch").finished() == [2]


def test_training_rejects_features_that_require_fitting(spark, folder):
    stream = BlockStream(spark, str(folder / "arrivals"), SCHEMA)
    for feature_config in (
        USER_FEATURE,
        {"name": "p", "type": "numeric", "normalizer": "StandardScaler"},
    ):
        with pytest.raises(ValueError, match="fitted first"):
            train_on_blocks(
                stream, make_table_spec(feature_config), ModelSettings("LR"), folder
            )


def test_builtin_jobs_index_users_and_train_on_edge_case_data(spark, odd_tables):
    def create_stream(table_name):
        return BlockStream(
            spark,
            table_path(odd_tables, table_name),
            get_table_schema(table_name),
            files_per_batch=5,
        )

    user_index_pdf = (
        number_users(create_stream("seq_samples"))
        .drop("sample_id")
        .distinct()
        .toPandas()
    )
    known_users_pdf = user_index_pdf[user_index_pdf.user_id.fillna("") != ""]
    assert known_users_pdf.user_id.is_unique
    assert sorted(user_index_pdf.group_idx.dropna()) == [
        *range(1, len(known_users_pdf) + 1)
    ]
    train_df = table(spark, odd_tables, "task_samples").where("split = 'train'")
    scored_pdf = learn_clicks(create_stream("task_samples"), train_df).toPandas()
    assert auc(scored_pdf.click, scored_pdf.y_pred) > 0.8
