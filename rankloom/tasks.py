"""Spark execution helpers: package shipping, Arrow conversion, partitioning and concurrent jobs."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import RDD, inheritable_thread_target
from pyspark.serializers import CPickleSerializer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rankloom.storage import create_scratch_folder

Columns = dict[str, Any]

# Minimum file split size that Spark assigns to a scan task.
MIN_SCAN_TASK_BYTES = 2**22

_shipped_to: weakref.WeakSet = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to executors, so they do not need it installed."""
    package_dir = Path(__file__).parent
    with _ship_lock:
        if spark.sparkContext in _shipped_to or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        scratch_dir = create_scratch_folder(spark, package_dir.name)
        zip_path = scratch_dir / f"{scratch_dir.name}.zip"
        zip_path.write_bytes(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(str(zip_path))
        _shipped_to.add(spark.sparkContext)


def to_nullable_schema(schema: str | StructType) -> StructType:
    """Convert a DDL string or StructType to a schema that is nullable at every nesting level."""
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from NumPy or Arrow `columns`, selected by name and cast to `schema`."""
    return pa.table({name: columns[name] for name in schema.names}).cast(schema)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows that Spark can read without a Python worker."""
    spark_schema = to_nullable_schema(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.Table], Columns],
    schema: str | StructType,
    min_rows: int = 1,
) -> DataFrame:
    """Apply `func` to Arrow batches of `df`, coalesced to at least `min_rows` where possible."""
    ship_package(df.sparkSession)
    spark_schema = to_nullable_schema(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches, min_rows):
            yield from to_arrow_table(
                func(table), arrow_schema
            ).combine_chunks().to_batches()

    return df.mapInArrow(process_partition, spark_schema)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def unpickle_column(df: DataFrame, column: str) -> RDD:
    """Return an RDD that deserializes the pickled objects in a binary column one at a time.

    The raw bytes are passed through unchanged. `df.rdd` would encode them as text and decode them
    again, making several copies.
    """
    spark = df.sparkSession
    binary_encoder = spark._jvm.org.apache.spark.sql.Encoders.BINARY()
    java_rdd = getattr(df.select(column)._jdf, "as")(binary_encoder).javaRDD()
    return RDD(java_rdd, spark.sparkContext, CPickleSerializer())


def repartition_small_scan(df: DataFrame, bytes_per_task: int = 2**18) -> DataFrame:
    """Repartition a small scan to increase parallelism before compute-heavy work.

    Spark sizes scan tasks by compressed bytes, so a few megabytes end up on a single core. A scan
    that already uses at least half of the cores is returned unchanged to avoid a shuffle.
    """
    n_bytes = int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, n_bytes // bytes_per_task
    )
    if n_partitions <= 2 * (n_bytes // MIN_SCAN_TASK_BYTES) or n_partitions <= 2 * len(
        df.inputFiles()
    ):
        return df
    return df.repartition(n_partitions)


class SharedResultCache:
    """Thread-safe cache of results shared between jobs.

    The first caller computes the result for a key, and concurrent callers block until it is ready.
    """

    def __init__(self) -> None:
        self._locks: dict[Hashable, threading.Lock] = {}
        self._results: dict[Hashable, Any] = {}

    def once(self, key: Hashable, compute: Callable[[], Any]) -> Any:
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]


def run_concurrently(
    spark: SparkSession,
    jobs: Sequence[Callable[[], Any]],
    max_workers: int | None = None,
) -> list:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers or len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
