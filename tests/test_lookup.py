import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from rankloom.functions.ragged import find
from rankloom.operators.lookup import SideTable, TokenTable, by_feature
from rankloom.session import BLOCK_KEYS, BROADCAST_BYTES
from rankloom.tasks import create_local_df
from tests.support import collect_sorted_tuples, get_physical_plan, session_settings

N_ROWS = 6000


@pytest.fixture(scope="module")
def squares(spark):
    return spark.range(500).selectExpr("id AS key", "id * id AS square")


@pytest.fixture(scope="module")
def rows(spark):
    """Generate skewed rows: half have join key 7, and some have null or unmatched keys."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 11 != 0 THEN id % 600 END"
    return spark.range(N_ROWS).selectExpr("id", f"int({key_expr}) AS key")


def expected_squares(df):
    return [
        (i, key * key if key is not None and key < 500 else None)
        for i, key in collect_sorted_tuples(df)
    ]


def test_left_join_keeps_every_row(rows, squares, either_plan):
    joined_df = SideTable(squares, ["key"]).join(rows)
    assert collect_sorted_tuples(joined_df.select("id", "square")) == expected_squares(
        rows
    )


def test_inner_join_keeps_each_matched_row_once(rows, squares, either_plan):
    joined_df = SideTable(squares, ["key"]).join(rows, how="inner")
    expected = [row for row in expected_squares(rows) if row[1] is not None]
    assert collect_sorted_tuples(joined_df.select("id", "square")) == expected


def test_map_passes_matching_side_rows_to_each_batch(rows, squares, either_plan):
    def lookup_squares(batch, side):
        indices = find(batch["key"].cast(pa.int64()), side["key"])
        return {
            "id": batch["id"],
            "square": side["square"].take(pa.array(indices, mask=indices < 0)),
        }

    table = SideTable(squares, ["key"])
    mapped_df = table.map(
        rows, lookup_squares, "id bigint, square bigint", lambda blocks: blocks, 100
    )
    assert collect_sorted_tuples(mapped_df) == expected_squares(rows)


def test_table_is_broadcast_only_within_size_threshold(spark, rows, squares):
    assert "BroadcastHashJoin" in get_physical_plan(
        SideTable(squares, ["key"]).join(rows)
    )
    with session_settings(spark, {BROADCAST_BYTES.key: str(500 * 16 - 1)}):
        oversized_table = SideTable(squares, ["key"])
    assert "Broadcast" not in get_physical_plan(oversized_table.join(rows))


def test_hot_key_is_spread_across_partitions(spark, rows, squares, as_if_large):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = SideTable(squares, ["key"]).join(rows)
        partition_sizes = dict(
            joined_df.groupBy(spark_partition_id()).count().collect()
        )
    assert max(partition_sizes.values()) < N_ROWS / 4


def test_small_vocabularies_are_broadcast_and_large_ones_shuffled(spark, as_if_large):
    entries = [("few", "a", 1), *(("many", str(i), i) for i in range(200))]
    table = TokenTable(
        create_local_df(spark, entries, "feature string, token string, idx bigint")
    )
    assert {(*part.features, part.side.fits) for part in table.parts} == {
        ("few", True),
        ("many", False),
    }
    samples = [(1, "a", "17", "a"), (2, None, "a", None)]
    df = create_local_df(spark, samples, "id int, x string, y string, z string")
    encoded_df = table.replace(df, {"x": "few", "y": "many", "z": "none"}, "idx")
    assert collect_sorted_tuples(encoded_df) == [
        (1, 1, 17, None),
        (2, None, None, None),
    ]


def test_keys_per_batch_are_bounded(spark, rows, squares, either_plan):
    def count_rows(batch, side):
        return {"n_rows": [batch.num_rows]}

    table = SideTable(squares, ["key"])
    keys_per_row = BLOCK_KEYS.of(spark) // 250
    mapped_df = table.map(
        rows.coalesce(1), count_rows, "n_rows int", lambda blocks: blocks, keys_per_row
    )
    assert collect_sorted_tuples(mapped_df) == [(250,)] * (N_ROWS // 250)


def test_find_locates_few_keys_in_long_column():
    column = pa.chunked_array([["a", None, "b", "b"], [*"cdefghijk"]])
    assert find(pa.array(["k", None, "b", "?", "k"]), column).tolist() == [
        12,
        -1,
        2,
        -1,
        12,
    ]


def test_batch_size_does_not_grow_with_broadcast_table_size(spark, rows, squares):
    table = SideTable(squares, ["key"], n_bytes=BROADCAST_BYTES.of(spark))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        sizes_df = table.map(
            rows,
            lambda batch, _: {"n": [len(batch)]},
            "n int",
            lambda blocks: blocks,
            1,
        )
        assert max(collect_sorted_tuples(sizes_df)) <= (100,)


def test_broadcast_table_is_prepared_once_per_task(spark, rows, squares):
    calls = []
    call_counts_df = SideTable(squares, ["key"]).map(
        rows.coalesce(1),
        lambda batch, side: {"n_calls": [len(calls)]},
        "n_calls int",
        lambda blocks: blocks,
        BLOCK_KEYS.of(spark) // 1000,
        prepare=lambda side: calls.append(side),
    )
    assert collect_sorted_tuples(call_counts_df) == [(1,)] * (N_ROWS // 1000)


def test_block_size_is_capped_for_rows_with_few_keys(spark, squares, as_if_large):
    df = spark.range(0, 30_000, 1, 1).selectExpr("id % 500 AS key")
    table = SideTable(squares, ["key"])
    sizes_df = table.map(
        df, lambda batch, _: {"n": [len(batch)]}, "n int", lambda blocks: blocks, 1
    )
    assert collect_sorted_tuples(sizes_df) == [(10_000,)] * 3


def test_by_feature_is_zero_copy_for_single_feature():
    vocab = pa.table({"feature": ["item"] * 3, "token": [*"abc"], "idx": [1, 2, 3]})
    item_vocab = by_feature(vocab, ["item", "item"])["item"]
    assert item_vocab.equals(vocab.drop_columns("feature"))
    assert (
        item_vocab["idx"].chunk(0).buffers()[1].address
        == vocab["idx"].chunk(0).buffers()[1].address
    )
    mixed_vocab = vocab.set_column(0, "feature", [["item", "user", "item"]])
    assert by_feature(mixed_vocab, ["item"])["item"]["idx"].to_pylist() == [1, 3]
