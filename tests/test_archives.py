"""Tests for reading encoded samples from NumPy archives. The malformed archives are synthetic."""

import io
import json

import numpy as np
import pandas as pd
import pytest

from rankloom.plans.dataset import build_dataset
from rankloom.queries.datasets import register_npz_dataset
from rankloom.queries.tables import table_path
from tests.support import collect_sorted_tuples

FEATURE_MAP = {
    "dataset_id": "shop",
    "labels": ["y"],
    "features": [
        {"item": {"type": "categorical", "vocab_size": 5}},
        {
            "seen": {
                "type": "sequence",
                "vocab_size": 5,
                "max_len": 2,
                "share_embedding": "item",
            }
        },
    ],
}


def test_reports_invalid_archives_and_reads_valid_ones(spark, tmp_path):
    seen = np.asfortranarray([[0, 1], [-1, 3]], ">i4")
    valid_arrays = {"y": [[1], [0]], "item": [7.0, 2.0], "seen": seen}
    archives = {
        "good": valid_arrays | {"undeclared": [1]},
        "no_rows": {"y": [], "item": [], "seen": np.empty((0, 2))},
        "lacking": {"y": [1], "item": [1]},
        "narrow": valid_arrays | {"seen": [[1], [2]]},
        "short": valid_arrays | {"item": [1]},
    }
    for name, arrays in archives.items():
        np.savez(tmp_path / f"{name}.npz", **arrays)
    (tmp_path / "cut.npz").write_bytes((tmp_path / "good.npz").read_bytes()[:200])
    (tmp_path / "map.json").write_text(json.dumps(FEATURE_MAP))
    config = {
        "dataset_id": "shop",
        "data_root": str(tmp_path / "built"),
        "data_format": "npz",
    }
    config |= {"feature_map": str(tmp_path / "map.json"), "train_data": str(tmp_path)}

    df = build_dataset(spark, config).rows.select("row_index", "y", "item", "seen")
    assert collect_sorted_tuples(df) == [(0, 1.0, 4, [0, 1]), (1, 0.0, 2, [4, 3])]
    [report_dir] = (tmp_path / "built" / "shop").glob("report-*")
    errors = pd.read_parquet(report_dir / "rejected").sort_values("file_path").problem
    assert [error[:12] for error in errors] == [
        "cannot be op",
        "has no array",
        "has 1 values",
        "has arrays o",
    ]
    assert pd.read_parquet(report_dir / "counts").values.tolist() == [["train", 2, 1]]
    with pytest.raises(ValueError, match="belongs to 'shop'"):
        build_dataset(spark, config | {"dataset_id": "other"})


def test_archive_table_is_scanned_once_for_all_splits(spark, tmp_path):
    content = io.BytesIO()
    np.savez(content, y=[1], item=[2], seen=[[0, 1]])
    blocks = {"block_id": range(5), "split": ["old", "new", "old", "other", None]}
    pd.DataFrame(blocks | {"content": content.getvalue()}).to_parquet(
        tmp_path / "blocks.parquet"
    )
    (tmp_path / "map.json").write_text(json.dumps(FEATURE_MAP))
    config = {
        "dataset_id": "shop",
        "data_root": str(tmp_path / "built"),
        "data_format": "npz",
    }
    config |= {
        "feature_map": str(tmp_path / "map.json"),
        "row_key": ["block_id", "row_index"],
    }
    config |= {"archive_table": str(tmp_path / "blocks.parquet")}
    config |= {"train_data": "old", "valid_data": "new", "test_data": "new"}

    df = build_dataset(spark, config).rows.select("block_id", "split")
    assert sorted(collect_sorted_tuples(df)) == [
        (0, "train"),
        (1, "test"),
        (1, "valid"),
        (2, "train"),
    ]
    assert df.rdd.getNumPartitions() == 1


def test_standard_archives_match_numpy_load(spark, small_tables):
    widths = dict.fromkeys(
        ["label", "user_id", "item_id", "cate_id", "brand", "price"], 1
    )
    widths |= {"item_vector": 16, "click_history": 50, "cate_history": 50}
    oov_ids = {"item_id": 5_000_000, "click_history": 5_000_000, "brand": 801}
    oov_ids |= {"cate_id": 41, "cate_history": 41}
    blocks = []
    table = pd.read_parquet(table_path(small_tables, "npz_blocks")).sort_values(
        "block_id"
    )
    for content in table.content:
        if content and content.rfind(b"PK\5\6") > 0:
            block = dict(np.load(io.BytesIO(content)))
            n_rows = len(block.get("label", ()))
            if all(
                name in block and block[name].size == n_rows * w
                for name, w in widths.items()
            ):
                blocks.append(block)
    actual = (
        register_npz_dataset(spark, small_tables)
        .toPandas()
        .sort_values(["block_id", "row_no"])
    )
    for name, width in widths.items():
        expected = np.concatenate([block[name].reshape(-1, width) for block in blocks])
        if name in oov_ids:
            expected = np.where(
                expected < 0, oov_ids[name], np.minimum(expected, oov_ids[name])
            )
        np.testing.assert_array_equal(np.vstack(actual[name].tolist()), expected)
