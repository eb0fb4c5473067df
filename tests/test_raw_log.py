import json
import logging
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rankloom.operators.paired_lists import (
    inspect_first_record_pairs,
    find_misaligned_pairs,
)
from rankloom.operators.raw_profile import profile_dense_lists
from rankloom.plans import raw_log
from rankloom.plans.dataset import build_dataset
from rankloom.sources.raw_layout import RawLayout
from rankloom.tasks import create_local_df
from tests.support import collect_sorted_tuples, get_file_mtimes

LAYOUT = RawLayout(
    scalars=["code", "absent_code"],
    id_lists=["ids"],
    dense_lists={1: "weights", 2: "vector"},
    paired_ids={1: "ids"},
    max_len=2,
)


@pytest.fixture
def source(tmp_path):
    """Write 20 impressions in descending event time order; the last has a null event time."""
    float_list_type = pa.list_(pa.float32())
    log_data = {
        "row_id": range(20),
        "event_time": [*range(19, 0, -1), None],
        "user_id": [5, None] * 10,
        "item_id": [1] * 20,
        "label_type": [2, None] * 10,
        "code": [-2.7, float("nan")] * 10,
        "ids": [[1, None, 3], None] * 10,
        "weights": pa.array([[0.5, float("inf"), 1.5], None] * 10, float_list_type),
        "vector": pa.array([[1.0, None, 3.0], []] * 10, float_list_type),
    }
    pq.write_table(pa.table(log_data), tmp_path / "log.parquet")
    return str(tmp_path / "log.parquet")


def test_log_is_cleaned_profiled_and_written_in_time_order(
    spark, source, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(raw_log, "MAX_FILE_ROWS", 3)
    output_dir = tmp_path / "prepared"
    with caplog.at_level(logging.WARNING):
        prepared = raw_log.prepare_raw_log(spark, source, str(output_dir), LAYOUT)

    assert collect_sorted_tuples(prepared.rows)[:2] == [
        (0, 1.0, "5", "1", "-2", "0^3", [0.0, 1.5], [1.0, 0.0, 3.0], "test"),
        (1, 0.0, "0", "1", "0", "", [], [0.0, 0.0, 0.0], "test"),
    ]
    row_ids_by_split = {
        split: [
            row_id
            for file in sorted((output_dir / split).glob("*.parquet"))
            for row_id in pq.read_table(file)["row_id"].to_pylist()
        ]
        for split in ("train", "valid", "test")
    }
    assert row_ids_by_split == {
        "train": list(range(19, 3, -1)),
        "valid": [3, 2],
        "test": [1, 0],
    }

    columns = json.loads((output_dir / "config" / "columns.json").read_text())
    assert columns["skipped"] == ["absent_code"] and "absent_code" in caplog.text
    dense_profiles = {
        n: (p["kind"], p["lengths"], p["null_rows"])
        for n, p in columns["dense"].items()
    }
    assert dense_profiles == {
        "weights": ("paired_seq", [3], 10),
        "vector": ("fixed", [3], 10),
    }

    mtimes_before = get_file_mtimes(output_dir)
    raw_log.prepare_raw_log(spark, source, str(output_dir), LAYOUT)
    assert get_file_mtimes(output_dir) == mtimes_before
    assert (
        build_dataset(spark, prepared.dataset_config).feature_map.input_length
        == 3 + 2 + 3
    )


def test_empty_log_columns_are_profiled_as_empty(spark, source):
    profile_df = profile_dense_lists(
        spark.read.parquet(source).where("row_id < 0"), LAYOUT
    )
    assert collect_sorted_tuples(
        profile_df.select("column_name", "null_rows", "kind")
    ) == [
        ("vector", 0, "empty"),
        ("weights", 0, "empty"),
    ]


def test_alignment_check_skips_fields_with_missing_columns(spark, source):
    log_df = spark.read.parquet(source).withColumnRenamed("vector", "other")
    layout = replace(LAYOUT, paired_ids={1: "ids", 2: "ids"})
    assert find_misaligned_pairs(log_df, layout).collect() == []
    assert find_misaligned_pairs(log_df.drop("ids"), layout).collect() == []


def test_inspection_supports_string_ids_and_delimited_lists(spark):
    records = [(2, "u7", "1^2^3", "0.5^1.5"), (1, "u8", " ", None), (3, "u7", "4", "1")]
    log_df = create_local_df(
        spark, records, "row_id bigint, user_id string, ids string, weights string"
    )
    assert collect_sorted_tuples(inspect_first_record_pairs(log_df, LAYOUT, "u7")) == [
        (1, "u7", 2, 2, 3, 2, False, [1, 2], [0.5, 1.5])
    ]
    assert collect_sorted_tuples(inspect_first_record_pairs(log_df, LAYOUT, "u8")) == [
        (1, "u8", 1, 1, 0, 0, True, [], [])
    ]


@pytest.mark.parametrize("user", ["6", "nobody"])
def test_unknown_user_logs_warning(spark, source, caplog, user):
    with caplog.at_level(logging.WARNING):
        assert (
            inspect_first_record_pairs(
                spark.read.parquet(source), LAYOUT, user
            ).collect()
            == []
        )
    assert user in caplog.text


def test_custom_layout_without_row_key_preserves_duplicates(
    spark, tmp_path, either_plan
):
    event_times = [None, 9] + [5] * 18
    log_data = {
        "at": event_times,
        "kind": [7, 1] + [7] * 18,
        "shop": [time or 0 for time in event_times],
    }
    pq.write_table(
        pa.table(log_data | {"undeclared": event_times}), tmp_path / "log.parquet"
    )
    layout_config = {
        "time": "at",
        "label_type": "kind",
        "positive_type": 7,
        "entities": [],
    }
    layout_config |= {"scalars": ["shop", "absent"]}

    def prepare_log(output_name, **overrides):
        layout = RawLayout.from_config(layout_config | overrides)
        source_path = str(tmp_path / "log.parquet")
        return raw_log.prepare_raw_log(
            spark, source_path, str(tmp_path / output_name), layout
        )

    prepared = prepare_log("whole")
    expected = [(0.0, "9", "test"), (1.0, "0", "train"), (1.0, "5", "test")]
    expected += [(1.0, "5", "train")] * 15 + [(1.0, "5", "valid")] * 2
    assert sorted(prepared.rows.collect()) == sorted(expected)
    timestamped_df = prepared.timed.selectExpr("label", "string(log_time)", "split")
    assert sorted(timestamped_df.collect()) == sorted(expected)
    with pytest.raises(ValueError, match="lacks the declared"):
        prepare_log("untimed", time="when")
    with pytest.raises(ValueError, match="other settings"):
        prepare_log("whole", positive_type=1)


def test_wide_rows_are_sorted_in_more_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(raw_log, "MAX_SORTED_VALUES", 10_000)
    id_exprs = [
        f"id AS {name}" for name in ("row_id", "event_time", "user_id", "item_id")
    ]
    layout = RawLayout(
        scalars=[], id_lists=["ids"], dense_lists={}, paired_ids={}, max_len=96
    )
    source_path = str(tmp_path / "log")
    spark.range(1000).selectExpr(
        *id_exprs, "2 AS label_type", "array(id) AS ids"
    ).write.parquet(source_path)
    timestamped_df = raw_log.prepare_raw_log(
        spark, source_path, str(tmp_path / "prepared"), layout
    ).timed
    partitions = timestamped_df.rdd.map(lambda row: row.row_id).glom().collect()
    assert sum(partitions, []) == list(range(1000)) and max(map(len, partitions)) < 200
