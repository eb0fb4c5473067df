"""Skew-tolerant key lookups against side tables of any size.

A side table's size is estimated first. If it fits within `spark.rankloom.broadcastBytes`, it is
broadcast and the input rows are not shuffled. Otherwise it stays distributed:

* `SideTable.join` detects hot keys and salts them before a shuffle join;
* `SideTable.map` splits the rows into blocks and joins only each block's distinct keys to the
  table. A hot key is then looked up once per block, and the rows are shuffled once regardless of
  how many keys they contain.

Under both plans, `SideTable.map` processes one block of bounded size at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from rankloom.functions import lists, sql
from rankloom.functions.ragged import table_to_columns, find
from rankloom.session import BLOCK_KEYS, BROADCAST_BYTES, SHUFFLE_PARTITIONS
from rankloom.storage import materialize
from rankloom.tasks import Columns, to_nullable_schema, to_arrow_table, ship_package

# Maximum number of keys to salt; adaptive query execution handles milder skew.
MAX_HOT_KEYS = 100
# Maximum rows per block, even when each row has few keys.
BLOCK_ROWS = 10_000
# Every join copies the row. Above this many joins, one Arrow lookup for all columns is faster.
MAX_JOINS = 6

TOKEN_KEY = ["feature", "token"]


def value_bytes_expr(value: str, data_type: DataType) -> str:
    """Return a SQL expression for the uncompressed size of `value` in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"(8L + coalesce(octet_length({value}), 0))"
    if isinstance(data_type, (StructType, MapType)):
        return value_bytes_expr(f"to_json({value})", StringType())
    if isinstance(data_type, ArrayType):
        element_bytes = value_bytes_expr("e", data_type.elementType)
        if element_bytes.isdigit():
            return f"(8L + {element_bytes}L * {lists.length(value)})"
        return f"coalesce(aggregate({value}, 8L, (n, e) -> n + {element_bytes}), 8L)"
    return "4" if isinstance(data_type, (FloatType, IntegerType)) else "8"


def total_bytes_expr(table: DataFrame) -> str:
    """Return a SQL aggregate for the total uncompressed size of rows of `table` in bytes."""
    sizes = [
        value_bytes_expr(sql.quote(field.name), field.dataType)
        for field in table.schema
    ]
    return f"coalesce(sum({' + '.join(sizes)}), 0)"


def measure_table_bytes(table: DataFrame) -> int:
    return table.selectExpr(total_bytes_expr(table)).collect()[0][0]


class SideTable:
    """A lookup table with one row per key, for many-to-one joins.

    `n_bytes` is an upper bound on its uncompressed size. If omitted, the table is measured.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], n_bytes: int | None = None
    ):
        self.table = table
        self.keys = list(keys)
        self.spark = table.sparkSession
        self.n_bytes = measure_table_bytes(table) if n_bytes is None else n_bytes
        self.fits = self.n_bytes <= BROADCAST_BYTES.of(self.spark)

    def join(
        self, rows: DataFrame, keyed_like: DataFrame | None = None, how: str = "left"
    ) -> DataFrame:
        """Join the table to `rows`, which must have join key columns with the same names.

        Falls back to `salted_join` if the table is too large to broadcast; see its other arguments.
        """
        if self.fits:
            return rows.join(broadcast(self.table), self.keys, how)
        return salted_join(rows, self.table, self.keys, keyed_like, how)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Semi-join `rows` to the table. Keys are not salted, so `rows` must not have hot keys."""
        keys_df = self.table.select(*self.keys)
        return rows.join(
            keys_df.hint("broadcast" if self.fits else "merge"), self.keys, "left_semi"
        )

    def map(
        self,
        rows: DataFrame,
        compute: Callable[[pa.Table, Any], Columns],
        schema: str | StructType,
        explode_keys: Callable[[DataFrame], DataFrame],
        keys_per_row: int,
        row_key: Sequence[str] = (),
        prepare: Callable[[pa.Table], Any] = lambda side: side,
    ) -> DataFrame:
        """Run `compute(batch, side)`, where `side` has at least the table rows the batch needs.

        `explode_keys` must emit one row per lookup key (at most `keys_per_row` per input row), use
        the table's key column names, and preserve `_block`. Pass a unique `row_key` if `rows` is
        cheap to recompute; without one, it may have to be materialized.
        `prepare` preprocesses `side` once for all the batches of a task that share it.
        """
        block_rows = max(
            1, min(BLOCK_ROWS, BLOCK_KEYS.of(self.spark) // max(keys_per_row, 1))
        )
        spark_schema = to_nullable_schema(schema)
        arrow_schema = to_arrow_schema(spark_schema)
        ship_package(self.spark)

        def compute_block(block: pa.Table, side: Any) -> pa.Table:
            return to_arrow_table(compute(block, side), arrow_schema).combine_chunks()

        if self.fits:
            broadcast_table = self._broadcast

            def map_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                get_side = cache(lambda: prepare(broadcast_table.value))
                for batch in batches:
                    for start in range(0, batch.num_rows, block_rows):
                        block = pa.Table.from_batches([batch.slice(start, block_rows)])
                        yield from compute_block(block, get_side()).to_batches()

            return rows.mapInArrow(map_partition, spark_schema)

        if row_key:
            row_key_sql = ", ".join(map(sql.quote, row_key))
            n_blocks = rows.count() // block_rows + 1
            blocks = rows.selectExpr(
                "*", f"pmod(xxhash64({row_key_sql}), {n_blocks}) AS _block"
            )
        else:
            # Block ids depend on row order and are read twice, so materialize to keep them stable.
            blocks = materialize(
                rows.selectExpr(
                    "*", f"monotonically_increasing_id() DIV {block_rows} AS _block"
                )
            )
        key_exprs = _cast_join_keys(self.table, self.keys)
        block_keys = (
            explode_keys(blocks)
            .selectExpr("_block", *key_exprs)
            .toDF("_asker", *self.keys)
        )
        matched_df = block_keys.distinct().join(self.table.hint("merge"), self.keys)

        def process_cogroup(block: pa.Table, matches: pa.Table) -> pa.Table:
            return compute_block(
                block.drop_columns("_block"), prepare(matches.drop_columns("_asker"))
            )

        return (
            blocks.groupBy("_block")
            .cogroup(matched_df.groupBy("_asker"))
            .applyInArrow(process_cogroup, spark_schema)
        )

    @cached_property
    def _broadcast(self) -> Broadcast:
        return self.spark.sparkContext.broadcast(self.table.toArrow().combine_chunks())


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    keyed_like: DataFrame | None = None,
    how: str = "left",
) -> DataFrame:
    """Run a left or inner shuffle join, salting hot keys to spread their `rows` across tasks.

    If given, `keyed_like` is a cheaper DataFrame with the same keys, used to detect hot keys.
    """
    keys_df = rows if keyed_like is None else keyed_like
    salt_count = _salt_count_expr(
        keys_df, f"xxhash64({', '.join(_cast_join_keys(table, keys))})"
    )
    salt = f"if({salt_count} > 1, int(pmod(xxhash64(*), {salt_count})), 0)"
    replicated_df = table.selectExpr(
        "*", f"explode(sequence(0, {salt_count} - 1)) AS _salt"
    )
    salted_df = rows.selectExpr("*", f"{salt} AS _salt")
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _cast_join_keys(table: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return SQL expressions that cast the join keys to their types in `table`."""
    types = dict(table.dtypes)
    return [f"cast({sql.quote(key)} AS {types[key]})" for key in keys]


def _salt_count_expr(rows: DataFrame, key_hash: str) -> str:
    """Return a SQL expression for the number of salt buckets to spread each key's rows across."""
    n_rows, top_keys = rows.selectExpr(
        "count(*)", f"approx_top_k({key_hash}, {MAX_HOT_KEYS}, {10 * MAX_HOT_KEYS})"
    ).collect()[0]
    bucket_size = max(n_rows / (4 * SHUFFLE_PARTITIONS.of(rows.sparkSession)), 1)
    hot_entries = [
        f"{key}L, {math.ceil(n / bucket_size)}"
        for key, n in top_keys or []
        if n > bucket_size
    ]
    return (
        f"coalesce(try_element_at(map({', '.join(hot_entries)}), {key_hash}), 1)"
        if hot_entries
        else "1"
    )


def by_feature(side: pa.Table, features: Sequence[str]) -> dict[str, pa.Table]:
    """Split a (feature, token, ...) batch into one table for each of `features`.

    A single-feature batch is not copied, as it may be an entire broadcast vocabulary.
    """
    names = list(dict.fromkeys(features))
    if len(names) == 1 and side["feature"].unique().to_pylist() == names:
        return {names[0]: side.drop_columns("feature")}
    feature_indices = find(side["feature"], pa.array(names, pa.string()))
    order = np.argsort(feature_indices, kind="stable")
    offsets = np.searchsorted(feature_indices[order], np.arange(len(names) + 1))
    grouped = side.drop_columns("feature").take(order)
    return {
        name: grouped[start:end]
        for name, start, end in zip(names, offsets, offsets[1:])
    }


def explode_tokens(
    rows: DataFrame, token_lists: Sequence[tuple[str, str]], *keep_cols: str
) -> DataFrame:
    """Explode (feature, array expression) pairs into one (feature, token) row per element."""
    names, array_exprs = zip(*token_lists)
    exploded_df = rows.selectExpr(
        *keep_cols, f"posexplode({sql.array(array_exprs)}) AS (_slot, _tokens)"
    )
    return exploded_df.selectExpr(
        *keep_cols,
        f"{sql.literal(names)}[_slot] AS feature",
        "explode(_tokens) AS token",
    )


@dataclass(frozen=True)
class TokenTableShard:
    """The rows of a token table for a subset of its features."""

    features: frozenset[str]
    side: SideTable


class TokenTable:
    """A side table keyed by (feature, token), such as vocabularies or per-token weights.

    Typically only a few features have high cardinality. The smallest features are broadcast
    together up to the broadcast threshold, and only the rest require a shuffle.
    """

    def __init__(self, table: DataFrame, feature_bytes: dict[str, int] | None = None):
        if feature_bytes is None:
            feature_bytes = dict(
                sql.aggregate(table, ["feature"], total_bytes_expr(table)).collect()
            )
        names = sorted(feature_bytes, key=feature_bytes.get)
        cumulative_bytes = np.cumsum([feature_bytes[name] for name in names])
        n_broadcast = int(
            np.searchsorted(
                cumulative_bytes, BROADCAST_BYTES.of(table.sparkSession), "right"
            )
        )
        self.table = table
        self.parts = [
            TokenTableShard(
                frozenset(shard_features),
                SideTable(
                    table.where(sql.is_in("feature", shard_features)),
                    TOKEN_KEY,
                    sum(feature_bytes[name] for name in shard_features),
                ),
            )
            for shard_features in (names[n_broadcast:], names[:n_broadcast])
            if shard_features
        ]

    def replace(
        self,
        rows: DataFrame,
        features: dict[str, str],
        value: str,
        row_key: Sequence[str] = (),
    ) -> DataFrame:
        """Replace tokens with their `value` from the table, or null if unmatched. `features` maps
        column names to feature names. See `SideTable.map` for `row_key`."""
        known_features = set().union(*(shard.features for shard in self.parts))
        null_expr = f"cast(NULL AS {self.table.schema[value].dataType.simpleString()})"
        rows = sql.with_columns(
            rows, {c: null_expr for c, f in features.items() if f not in known_features}
        )
        for shard in self.parts:
            shard_cols = {c: f for c, f in features.items() if f in shard.features}
            if shard_cols and shard.side.fits and len(shard_cols) <= MAX_JOINS:
                rows = _replace_by_joins(rows, shard_cols, shard.side, value)
            elif shard_cols:
                rows = _replace_in_batches(rows, shard_cols, shard.side, value, row_key)
        return rows


def _replace_by_joins(
    rows: DataFrame, features: dict[str, str], side: SideTable, value: str
) -> DataFrame:
    # Combine feature and token into one join key so all joins reuse the same broadcast relation.
    names = sorted(set(features.values()))
    lookup_df = side.table.selectExpr(
        f"concat(array_position({sql.literal(names)}, feature), ':', token)",
        sql.quote(value),
    )
    broadcast_df = broadcast(lookup_df)
    select_exprs = {name: sql.quote(name) for name in rows.columns}
    for i, (column, feature) in enumerate(features.items()):
        join_key = f"concat('{names.index(feature) + 1}:', {sql.quote(column)})"
        rows = rows.join(
            broadcast_df.toDF(f"_key{i}", f"_value{i}"),
            expr(f"_key{i} = {join_key}"),
            "left",
        )
        select_exprs[column] = f"_value{i} AS {sql.quote(column)}"
    return rows.selectExpr(*select_exprs.values())


def _replace_in_batches(
    rows: DataFrame,
    features: dict[str, str],
    side: SideTable,
    value: str,
    row_key: Sequence[str],
) -> DataFrame:
    value_type = side.table.schema[value].dataType
    schema = StructType(
        [
            StructField(f.name, value_type) if f.name in features else f
            for f in rows.schema
        ]
    )
    token_lists = [
        (feature, f"array({sql.quote(c)})") for c, feature in features.items()
    ]

    def compute(batch: pa.Table, tables: dict[str, pa.Table]) -> Columns:
        columns = table_to_columns(batch)
        for column, feature in features.items():
            indices = find(batch[column], tables[feature]["token"])
            columns[column] = tables[feature][value].take(
                pa.array(indices, mask=indices < 0)
            )
        return columns

    def explode_keys(blocks: DataFrame) -> DataFrame:
        return explode_tokens(blocks, token_lists, "_block")

    prepare = partial(by_feature, features=list(features.values()))
    return side.map(
        rows, compute, schema, explode_keys, len(features), row_key, prepare
    )
