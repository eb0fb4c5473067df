import gzip

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rankloom.sources import parquet
from rankloom.sources.csv import (
    CsvLayout,
    filter_lines_by_folder,
    parse_header,
    read_lines,
)
from rankloom.sources.npz import read_npz
from rankloom.sources.pretrained import PretrainedVectors
from rankloom.sources.results import ResultTable
from rankloom.sources.stores import CountStore, VocabularyStore
from rankloom.tasks import create_local_df
from tests.support import collect_sorted_tuples, get_file_mtimes, session_settings

LAYOUT = CsvLayout({"name": "string", "n": "bigint", "x": "double"})
# Synthetic test data; every line is intentionally malformed.
MALFORMED_LINES = [
    "",
    "name,n,x",
    "a,1",
    "a,1,2,3",
    '"open,1,2',
    "a, 1,2",
    "a,1,NaN",
    "a,1,1e999",
]
MALFORMED_LINES.append(f"a,{2**63},0")
COUNT_SCHEMA = "feature string, token string, cnt bigint"


def test_csv_parses_valid_lines_and_rejects_malformed_lines(spark, tmp_path):
    valid_lines = ['"a,""b""",-1,.5e1', 'NULL,,""', ' x"y ,+7,"2."', '"",0,0']
    (tmp_path / "a.csv").write_text(
        "\n".join(["name,n,x", *valid_lines, *MALFORMED_LINES])
    )
    parsed = LAYOUT.parse(read_lines(spark, str(tmp_path)))
    assert collect_sorted_tuples(parsed.good.drop("file_name")) == [
        (2, 'a,"b"', -1, 5.0),
        (3, "NULL", None, None),
        (4, ' x"y ', 7, 2.0),
        (5, None, 0, 0.0),
    ]
    assert collect_sorted_tuples(parsed.rejected.drop("file_name")) == list(
        enumerate(MALFORMED_LINES, 6)
    )


def test_csv_with_only_malformed_lines_returns_no_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n".join(["name,n,x", *MALFORMED_LINES]))
    assert LAYOUT.parse(read_lines(spark, str(tmp_path))).good.collect() == []


def test_line_numbers_continue_across_input_splits(spark, tmp_path):
    text = "\n".join(map(str, range(1, 3001)))
    (tmp_path / "plain.csv").write_text(text)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = read_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 6000
    assert all(row.line_no == int(row.line) for row in lines)


def test_row_limit_applies_per_file(spark, tmp_path):
    for name, start in (("a", 0), ("b", 10)):
        numbers = list(range(start, start + 5))
        (tmp_path / f"{name}.csv").write_text(
            "\n".join(["n;x", *(f"{n};1" for n in numbers)])
        )
        pq.write_table(pa.table({"n": numbers}), tmp_path / f"{name}.parquet")
    lines_df = read_lines(spark, str(tmp_path))
    layout = CsvLayout.of(parse_header(lines_df, ";"), {"n": "bigint"}, ";")
    expected = [(0,), (1,), (10,), (11,)]
    assert (
        collect_sorted_tuples(layout.parse(lines_df, n_rows=2).good.select("n"))
        == expected
    )
    assert (
        collect_sorted_tuples(
            parquet.read_parquet(spark, f"{tmp_path}/*.parquet", n_rows=2)
        )
        == expected
    )


@pytest.mark.parametrize("name", ["", "absent"])
def test_readers_raise_on_empty_or_missing_path(spark, tmp_path, name):
    path = str(tmp_path / name)
    lines_df = create_local_df(
        spark, [("a/b.csv", 1, "x")], "file_name string, line_no int, line string"
    )
    readers = [
        lambda: read_lines(spark, path),
        lambda: parquet.read_parquet(spark, path),
        lambda: read_npz(spark, path, {"x": "int"}),
        lambda: filter_lines_by_folder(lines_df, {"train": path}, "split"),
    ]
    for read in readers:
        with pytest.raises(FileNotFoundError):
            read()


def test_read_npz_loads_rows_with_matrices_as_array_columns(spark, tmp_path):
    np.savez(tmp_path / "a.npz", y=np.array([1, 0]), ids=np.array([[1, 2], [0, 3]]))
    np.savez(tmp_path / "b.npz", y=np.array([0.5]), ids=np.array([[4.0, 5.0]]))
    df = read_npz(spark, str(tmp_path), {"y": "double", "ids": "array<bigint>"})
    expected = [(0, [0, 3], 1), (0.5, [4, 5], 0), (1, [1, 2], 0)]
    assert collect_sorted_tuples(df.select("y", "ids", "row_index")) == expected


def test_pretrained_vectors_load_from_npz(spark, tmp_path):
    np.savez(
        tmp_path / "v.npz",
        key=np.array([7, 3, 7]),
        value=np.array([[1.0], [2.0], [3.0]]),
    )
    vectors = PretrainedVectors.read(spark, str(tmp_path / "v.npz"), 1)
    assert collect_sorted_tuples(vectors.latest()) == [("3", [2.0]), ("7", [3.0])]


@pytest.mark.parametrize("most_blocks_in_a_plan", [2, 100])
def test_write_blocks_writes_one_file_per_block_in_path_order(
    spark, folder, tmp_path, monkeypatch, most_blocks_in_a_plan
):
    monkeypatch.setattr(parquet, "MAX_SLICES", most_blocks_in_a_plan)
    df = spark.range(40).selectExpr("39 - id AS id").repartition(3)
    df = df.selectExpr("id", "if(id < 35, 'train', 'test') AS split")
    split_dirs = {split: folder / split for split in ("train", "valid", "test")}
    parquet.write_blocks(df, folder, split_dirs, ["id"], 3)

    def read_block_ids(split):
        files = sorted((tmp_path / split).glob("*/*.parquet"))
        return [pq.ParquetFile(file).read()["id"].to_pylist() for file in files]

    assert read_block_ids("train") == [
        list(range(i, min(i + 3, 35))) for i in range(0, 35, 3)
    ]
    assert read_block_ids("test") == [[35, 36, 37], [38, 39]]
    assert read_block_ids("valid") == [] and split_dirs["valid"].is_finished()


def test_vocabulary_merge_is_idempotent_and_preserves_ids(spark, folder, tmp_path):
    store = VocabularyStore(folder, ["f"])
    store.merge(1, create_local_df(spark, [("f", "b", 1), ("f", "c", 5)], COUNT_SCHEMA))
    second_batch_df = create_local_df(
        spark, [("f", "b", 9), ("f", "a", 1)], COUNT_SCHEMA
    )
    store.merge(2, second_batch_df)
    mtimes_before = get_file_mtimes(tmp_path)
    store.merge(2, second_batch_df)

    assert get_file_mtimes(tmp_path) == mtimes_before
    entries_df = store.current().entries.select("idx", "token", "added_in")
    assert collect_sorted_tuples(entries_df) == [(1, "c", 1), (2, "b", 1), (3, "a", 2)]
    assert [store.extents(batch_id)["f"].unknown_id for batch_id in (1, 2)] == [3, 4]
    with pytest.raises(ValueError, match="comes after"):
        store.merge(0, second_batch_df)


def test_count_compaction_preserves_totals(spark, folder):
    store = CountStore(folder, COUNT_SCHEMA, ["feature", "token"], fold_every=2)
    for batch_id in (0, 1, 1, 2):
        store.merge(
            batch_id, create_local_df(spark, [("f", "a", 10**batch_id)], COUNT_SCHEMA)
        )
    assert [path.name for path in (folder / "tier*").matches()] == [
        "tier0=00000002",
        "tier1=00000001",
    ]
    assert collect_sorted_tuples(store.read()) == [("f", "a", 111)]


def test_compaction_limits_directory_count_across_restart(spark, folder):
    for batch_ids in (range(22), range(20, 40)):
        store = CountStore(folder, COUNT_SCHEMA, ["feature", "token"], fold_every=4)
        for batch_id in batch_ids:
            store.merge(
                batch_id,
                create_local_df(spark, [("f", "a", 2**batch_id)], COUNT_SCHEMA),
            )
    assert collect_sorted_tuples(store.read()) == [("f", "a", 2**40 - 1)]
    # Four directories hold the current state. The other three belong to the first run, so the
    # second run must not delete them.
    assert len((folder / "tier*").matches()) == 7


def test_vocabulary_compaction_preserves_ids_and_history(spark, folder):
    store = VocabularyStore(folder, ["f"], fold_every=2)
    for batch_id in (0, 1, 2, 1, 3):
        counts_df = create_local_df(
            spark, [("f", "a", 9), ("f", f"t{batch_id}", 1)], COUNT_SCHEMA
        )
        token_ids = {
            token: idx for _, token, idx in store.merge(batch_id, counts_df).collect()
        }
        assert (token_ids["a"], token_ids[f"t{batch_id}"]) == (1, batch_id + 2)
    assert (
        store.extents(0)["f"].unknown_id == 3 and store.current().entries.count() == 5
    )
    assert len((folder / "tier*").matches()) == 3


def test_result_table_appends_rows_with_timestamp_and_command(folder):
    results = ResultTable(folder / "results")
    assert results.read().collect() == []
    results.record("a", "shop", {"AUC": 0.5}, {"AUC": None})
    results.record("a", "shop", {"AUC": 0.7}, {})

    rows = results.read().orderBy("recorded_at").collect()
    assert [(row.valid, row.test) for row in rows] == [
        ({"AUC": 0.5}, {"AUC": None}),
        ({"AUC": 0.7}, {}),
    ]
    assert all(row.command and row.recorded_at for row in rows)
    assert results.latest(["a", "b"]) == {"a": rows[1]}
