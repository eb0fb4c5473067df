"""Helpers for the corpus operators: materialization, size-aware broadcasts and Arrow batching."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    inline,
    lit,
    regexp_extract_all,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from rankloom.operators.lookup import SideTable
from rankloom.session import BROADCAST_BYTES
from rankloom.storage import Location, create_scratch_folder
from rankloom.tasks import Columns, to_nullable_schema, to_arrow_table, ship_package

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Upper bound on the size of a row of a few numeric columns in a broadcast hash table.
NARROW_ROW_BYTES = 64

Batches = Iterator[pa.RecordBatch]


def or_empty(name: str) -> Column:
    return coalesce(col(name), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a loop."""
    return transform(array(value), lambda x: body(x))[0]


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns via a generator so Catalyst cannot inline them into later operators."""
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.drop(*columns).select("*", inline(array(fields)))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the greatest text for each `doc_id`, dropping rows with a null id."""
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("row.text"))
    )
    docs_with_id = docs.where(col("doc_id").isNotNull()).repartition("doc_id")
    packed = docs_with_id.select("doc_id", struct("*").alias("row"))
    deduplicated = packed.withColumn("place", row_number).where("place = 1")
    return deduplicated.select(
        *(
            name if name == "doc_id" else deduplicated["row"][name].alias(name)
            for name in docs.columns
        )
    )


def broadcast_if_small(
    rows: DataFrame, row_bytes: int | Column = NARROW_ROW_BYTES
) -> DataFrame:
    """Broadcast a materialized join side if small. Otherwise Spark shuffles it and handles skew."""
    n_bytes = rows.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(rows) if n_bytes <= BROADCAST_BYTES.of(rows.sparkSession) else rows


def join_skewed(
    rows: DataFrame, side: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join skewed `rows` to a narrow, materialized `side`: broadcast if small, otherwise salted."""
    return SideTable(side, [key], NARROW_ROW_BYTES * side.count()).join(rows, how=how)


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` as a new table in the shared folder, so they survive executor loss."""
    return _materialise(rows, create_scratch_folder(rows.sparkSession, purpose))


def _materialise(rows: DataFrame, folder: Location) -> DataFrame:
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.parquet(str(folder), compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(str(folder))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable eager cleanup of shuffle files, which are not needed once a table is materialized.

    With concurrent writes, only the one that enabled the setting disables it again.
    """
    was_disabled = spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
    if was_disabled:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, "false")


class Workspace:
    """Context manager for a job's intermediate tables in the shared folder, deleted on exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._folder = create_scratch_folder(spark, purpose)
        self._steps = itertools.count()

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def store(self, rows: DataFrame) -> DataFrame:
        return _materialise(rows, self._folder / f"step-{next(self._steps)}")

    def lookup(self, rows: DataFrame) -> DataFrame:
        """Materialize narrow rows as a lookup table, with a broadcast hint if it is small."""
        return broadcast_if_small(self.store(rows))


def prepare_tasks(spark: SparkSession) -> None:
    """Ship the package to executors and, unless already configured, cap Arrow batch bytes.

    The cap keeps batches of long texts small.
    """
    ship_package(spark)
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, "8m")


def map_stream(
    rows: DataFrame, func: Callable[[Batches], Iterator[Columns]], schema: str
) -> DataFrame:
    """Apply the generator function `func` to the Arrow batches of each partition."""
    prepare_tasks(rows.sparkSession)
    spark_schema = to_nullable_schema(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield from to_arrow_table(
                columns, arrow_schema
            ).combine_chunks().to_batches()

    return rows.mapInArrow(map_partition, spark_schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these lengths, plus the end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slices_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices whose weight exceeds `limit` by at most their last row."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // limit, prepend=-1)
    ).tolist()
    return [slice(*bounds) for bounds in itertools.pairwise([*starts, len(weights)])]
