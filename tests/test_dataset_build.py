import json

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from rankloom.plans.dataset import DatasetBuilder, build_dataset
from rankloom.sources.vocabulary_files import read_vocabularies, write_vocabularies
from tests.support import collect_sorted_tuples, get_file_mtimes, session_settings

ITEM_FEATURE = {"name": "item", "type": "categorical"}
SAMPLES = {
    "id": [1, 2, 3, 4, 5],
    "item": ["b", "a", "b", "c", None],
    "y": [1.0, None, 0.0, 1.0, 0.0],
    "part": ["train", "train", "train", "valid", "test"],
}
EXPECTED_ENCODED_ROWS = [
    (1, "train", 1.0, 1),
    (2, "train", 0.0, 2),
    (3, "train", 0.0, 1),
    (4, "valid", 1.0, 3),
    (5, "test", 0.0, 3),
]


@pytest.fixture
def config(tmp_path):
    pq.write_table(pa.table(SAMPLES), tmp_path / "samples.parquet")
    return {
        "dataset_id": "shop",
        "data_root": str(tmp_path),
        "data_format": "parquet",
        "train_data": str(tmp_path / "samples.parquet"),
        "split_col": "part",
        "row_key": "id",
        "feature_cols": [ITEM_FEATURE],
        "label_col": {"name": "y"},
    }


def built(spark, config):
    return collect_sorted_tuples(
        build_dataset(spark, config).rows.select("id", "split", "y", "item")
    )


def test_completed_build_is_reused_without_reading_source(spark, config, tmp_path):
    assert built(spark, config) == EXPECTED_ENCODED_ROWS
    (tmp_path / "samples.parquet").write_bytes(b"made unreadable for the test")
    mtimes_before = get_file_mtimes(tmp_path)
    assert built(spark, config) == EXPECTED_ENCODED_ROWS
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_resumed_build_writes_only_incomplete_splits(spark, config, tmp_path):
    DatasetBuilder(spark, config).write(["train"])
    mtimes_before = get_file_mtimes(tmp_path)
    (tmp_path / "shop" / "valid").mkdir()
    partial_output = pa.table({"id": [4], "y": [1.0], "item": [3]})
    pq.write_table(partial_output, tmp_path / "shop" / "valid" / "part-0.parquet")

    assert built(spark, config) == EXPECTED_ENCODED_ROWS
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_changed_column_config_requires_new_dataset_id(spark, config):
    build_dataset(spark, config)
    with pytest.raises(ValueError, match="new dataset_id"):
        build_dataset(spark, config | {"min_categr_count": 2})


@pytest.mark.parametrize("size", [1, 0.3])
def test_holdout_sizes_accept_counts_or_fractions(spark, config, size):
    holdout_config = config | {"split_col": None, "valid_size": size, "test_size": size}
    assert built(spark, holdout_config) == EXPECTED_ENCODED_ROWS


def test_splits_by_position_without_row_key(spark, config):
    keyless_config = config | {"split_col": None, "row_key": None, "test_size": 2}
    df = build_dataset(spark, keyless_config).rows
    assert sorted(df.collect()) == [
        (0.0, 1, "train"),
        (0.0, 2, "train"),
        (0.0, 3, "test"),
        (1.0, 1, "train"),
        (1.0, 3, "test"),
    ]


def test_splits_can_be_written_in_blocks(spark, config, tmp_path):
    assert built(spark, config | {"data_block_size": 2}) == EXPECTED_ENCODED_ROWS
    files = sorted((tmp_path / "shop" / "train").glob("*/*.parquet"))
    assert [pq.ParquetFile(file).metadata.num_rows for file in files] == [2, 1]


def test_builds_from_csv_directories_and_quarantines_malformed_lines(
    spark, config, tmp_path
):
    # The line without an id is synthetic and intentionally malformed.
    csv_by_split = {
        "train": "1|b|1\n2|a|\nb|0\n3|b|0",
        "valid": "4|c|1",
        "test": "5||0",
    }
    for split, text in csv_by_split.items():
        (tmp_path / split).mkdir()
        (tmp_path / split / "part.csv").write_text(f"id|item|y\n{text}\n")
    paths = {f"{split}_data": str(tmp_path / split) for split in csv_by_split}

    csv_config = config | paths | {"data_format": "csv", "sep": "|", "split_col": None}
    assert built(spark, csv_config) == [
        (str(key), *rest) for key, *rest in EXPECTED_ENCODED_ROWS
    ]
    [rejected] = spark.read.parquet(str(tmp_path / "shop" / "rejected")).collect()
    assert rejected.file_name.endswith("train/part.csv")
    assert (rejected.line_no, rejected.line) == (4, "b|0")


def test_unknown_split_value_fails_build(spark, config, tmp_path):
    splits = ["train", "train", "dev", "valid", "test"]
    pq.write_table(pa.table(SAMPLES | {"part": splits}), tmp_path / "samples.parquet")
    with pytest.raises(SparkRuntimeException, match="unknown split dev"):
        build_dataset(spark, config)
    assert not (tmp_path / "shop" / "train").exists()


def test_invalid_sources_fail_build(spark, config, tmp_path):
    with pytest.raises(ValueError, match="unsupported data_format"):
        build_dataset(spark, config | {"data_format": "xlsx"})
    with pytest.raises(FileNotFoundError):
        build_dataset(spark, config | {"train_data": str(tmp_path / "absent")})
    with pytest.raises(ValueError, match="is to be written"):
        build_dataset(
            spark, config | {"train_data": str(tmp_path / "shop" / "train" / "*")}
        )


def test_pre_encoded_samples_are_registered_without_rewriting(spark, config, tmp_path):
    pq.write_table(
        pa.table(SAMPLES | {"item": [1, None, 9, -1, 2]}), tmp_path / "samples.parquet"
    )
    mtimes_before = get_file_mtimes(tmp_path)
    config |= {"rebuild_dataset": False}
    with pytest.raises(ValueError, match="need a vocab_size"):
        build_dataset(spark, config)

    rows = built(spark, config | {"feature_cols": [ITEM_FEATURE | {"vocab_size": 4}]})
    assert [row[-1] for row in rows] == [1, 0, 3, 3, 2]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert [path.name for path in (tmp_path / "shop").iterdir()] == ["state"]


def test_archives_use_saved_feature_map(spark, tmp_path):
    seen_spec = {
        "type": "sequence",
        "share_embedding": "item",
        "vocab_size": 4,
        "max_len": 3,
    }
    item_spec = {"type": "categorical", "padding_idx": 0, "vocab_size": 4}
    features = [{"item": item_spec}, {"seen": seen_spec}]
    feature_map_json = {"dataset_id": "shop", "labels": ["y"], "features": features}
    (tmp_path / "shop").mkdir()
    (tmp_path / "shop" / "feature_map.json").write_text(json.dumps(feature_map_json))
    np.savez(tmp_path / "train.npz", y=[0, 1], item=[2, 1], seen=[[1, 7, 0], [0, 2, 0]])

    config = {"dataset_id": "shop", "data_root": str(tmp_path), "data_format": "npz"}
    dataset = build_dataset(spark, config | {"train_data": str(tmp_path / "train.npz")})
    df = dataset.rows.select("y", "item", "seen")
    assert collect_sorted_tuples(df) == [(0, 2, [1, 3, 0]), (1, 1, [0, 2, 0])]
    assert dataset.feature_map.total_features == 4


def test_row_limited_build_is_not_reused_with_different_settings(
    spark, config, tmp_path
):
    limited_config = config | {"n_rows": 3}
    assert built(spark, limited_config) == EXPECTED_ENCODED_ROWS[:3]
    source_override = {"train_data": str(tmp_path / "other")}
    split_override = {"split_col": None, "test_size": 1}
    for changed_config in (
        config,
        limited_config | source_override,
        limited_config | split_override,
    ):
        with pytest.raises(ValueError, match="other settings"):
            build_dataset(spark, changed_config)


def test_unknown_label_column_fails_build(spark, config):
    with pytest.raises(ValueError, match="no column 'clicked'"):
        build_dataset(spark, config | {"label_col": {"name": "clicked"}})


@pytest.mark.parametrize("lacking", ["y", "item", "id"])
def test_split_missing_declared_column_fails_build(spark, config, tmp_path, lacking):
    pq.write_table(pa.table(SAMPLES).drop_columns(lacking), tmp_path / "valid.parquet")
    config |= {"split_col": None, "valid_data": str(tmp_path / "valid.parquet")}
    with pytest.raises(ValueError, match=f"valid.parquet.* no column '{lacking}'"):
        build_dataset(spark, config)


@pytest.mark.parametrize("n_rows", [None, 30])
def test_csv_line_numbers_are_preserved_across_partitions(
    spark, config, tmp_path, n_rows
):
    for name in ("a", "b"):
        lines = ["item,y", *(f"t{i},{i}" for i in range(2, 61)), "cut off"]
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    config |= {
        "data_format": "csv",
        "split_col": None,
        "row_key": "line_no",
        "n_rows": n_rows,
    }
    config |= {
        "train_data": str(tmp_path / "*.csv"),
        "test_data": str(tmp_path / "a.csv"),
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        df = build_dataset(spark, config).rows
    line_numbers = range(2, 2 + (n_rows or 59))
    expected = [
        (split, n, n) for split in ("test", "train", "train") for n in line_numbers
    ]
    assert sorted(df.select("split", "line_no", "y").collect()) == sorted(expected)


def test_vocabularies_are_exported_per_feature_in_id_order(
    spark, config, folder, tmp_path
):
    tokens = ['"quoted"\n', " 007", "e\u0301", "é", "b"]
    pq.write_table(
        pa.table(SAMPLES | {"seen": ["^".join(tokens)] * 5}), config["train_data"]
    )
    config["feature_cols"] = [
        ITEM_FEATURE,
        {"name": "seen", "type": "sequence", "share_embedding": "item"},
    ]
    write_vocabularies(DatasetBuilder(spark, config).encoder, folder / "exported")
    expected = ["__PAD__", "b", "a", *sorted(tokens[:4]), "__OOV__"]
    for feature in ("item", "seen"):
        files = sorted((tmp_path / "exported" / f"feature={feature}").glob("part-*"))
        records = [
            json.loads(line)
            for file in files
            for line in file.read_bytes().splitlines()
        ]
        assert records == [
            {"token": token, "idx": idx} for idx, token in enumerate(expected)
        ]
    reloaded_df = read_vocabularies(folder / "exported").where("feature = 'seen'")
    assert collect_sorted_tuples(reloaded_df.select("idx", "token")) == list(
        enumerate(expected)
    )
