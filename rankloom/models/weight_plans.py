"""Broadcast and sharded storage for weights during training. Both plans do the same arithmetic.

A vector holds a few values per weight row. Solvers access vectors through three operations only:

* `apply(func, width, *vectors)` computes a new vector row by row;
* `total(func, *vectors)` sums a small result over all rows;
* `gather(samples, block_fn, weights)` calls `block_fn` on each block with the weight rows it uses,
  and sums the results.

`func` receives an array of row ids and each vector's matrix for those rows. `samples` are
materialized blocks that have been prepared once with the plan's `attach`.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import accumulate
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema

from rankloom.functions import sql
from rankloom.functions.ragged import from_matrix, to_matrix
from rankloom.models.blocks import SampleBlock
from rankloom.session import BLOCK_KEYS, BROADCAST_BYTES, MODEL_BYTES
from rankloom.tasks import map_batches, unpickle_column

VECTOR_SCHEMA = "row bigint, vector array<double>"
# Upper bound on the number of weight-sized vectors that any solver holds.
N_WORKING_VECTORS = 64
# Per-task gradients are collected directly to the driver up to MAX_COLLECT_BYTES in total. Above
# that, they are first summed on the executors, at about MAX_SUM_BYTES per task.
MAX_COLLECT_BYTES = 2**20
MAX_SUM_BYTES = 2**24
# Tasks that use at least this fraction of the weights scan the stored shards to avoid a shuffle.
SCANNED_SHARE = 1 / 16
# A vector is checkpointed to shared storage once its lineage exceeds this many operations.
MAX_LINEAGE = 24
# Rows are assigned to shards with a multiplicative hash modulo a prime.
SCATTER, PRIME = 742_938_285, 2**31 - 1

BlockFunction = Callable[[SampleBlock, np.ndarray], np.ndarray]


def to_vector_table(rows: np.ndarray, matrix: np.ndarray) -> pa.Table:
    return pa.table({"row": rows, "vector": from_matrix(matrix)})


def to_aligned_matrix(table: pa.Table, rows: np.ndarray, width: int) -> np.ndarray:
    """Return the vectors for sorted `rows` as a matrix, summing duplicates and zero-filling gaps."""
    table_rows = table["row"].to_numpy()
    matrix = np.zeros((len(rows), width))
    indices = np.minimum(np.searchsorted(rows, table_rows), len(rows) - 1)
    matched = rows[indices] == table_rows
    for total, column in zip(matrix.T, to_matrix(table["vector"], width)[matched].T):
        total += np.bincount(indices[matched], column, len(rows))
    return matrix


def sum_vectors(df: DataFrame, width: int) -> DataFrame:
    sums = sql.array(f"sum(vector[{i}])" for i in range(width))
    return sql.aggregate(df, ["row"], f"{sums} AS vector")


class BroadcastWeights:
    """Keeps vectors known to be small as driver-side arrays, so samples are never shuffled."""

    def __init__(self, keys_df: DataFrame):
        self._spark = keys_df.sparkSession
        self._rows = np.sort(keys_df.toArrow()["row"].to_numpy())

    def load(self, df: DataFrame, width: int) -> np.ndarray:
        return to_aligned_matrix(df.toArrow(), self._rows, width)

    def table(self, vector: np.ndarray) -> DataFrame:
        return self._spark.createDataFrame(
            to_vector_table(self._rows, vector), VECTOR_SCHEMA
        )

    def apply(self, func: Callable, width: int, *vectors: np.ndarray) -> np.ndarray:
        return func(self._rows, *vectors)

    def total(self, func: Callable, *vectors: np.ndarray) -> np.ndarray:
        return func(self._rows, *vectors)

    def attach(self, blocks_df: DataFrame) -> RDD:
        """Return an RDD with one block per element, so tasks stream blocks instead of batches."""
        return _coalesce_to_cores(_deserialise_blocks(blocks_df))

    def gather(
        self, samples: RDD, block_fn: BlockFunction, weights: np.ndarray
    ) -> np.ndarray:
        broadcast = self._spark.sparkContext.broadcast((self._rows, weights))
        n_bytes = samples.getNumPartitions() * weights.nbytes
        n_chunks = math.ceil(n_bytes / MAX_SUM_BYTES)

        def sum_partition(
            blocks: Iterable[SampleBlock],
        ) -> Iterator[tuple[int, np.ndarray]]:
            rows, local_weights = broadcast.value
            total = np.zeros_like(local_weights)
            for block in blocks:
                indices = np.searchsorted(rows, block.rows)
                total[indices] += block_fn(block, local_weights[indices])
            return enumerate(np.array_split(total, n_chunks))

        partial_sums = samples.mapPartitions(sum_partition)
        try:
            if n_bytes <= MAX_COLLECT_BYTES:
                return partial_sums.values().reduce(np.add)
            sums = partial_sums.reduceByKey(np.add, n_chunks, int).collectAsMap()
            return np.concatenate([sums[chunk_id] for chunk_id in range(n_chunks)])
        finally:
            broadcast.destroy()


class RoutedBlocks(NamedTuple):
    """Sample blocks with the routing tables between their partitions and the weight shards.

    Attributes:
        blocks: Each block, paired with the indices of its rows in the weights that its partition
            receives.
        counts: The number of blocks in each partition.
        routes: For each shard, the shard-local indices of the rows that each partition uses.
        share: The average fraction of all weight rows that a partition uses.
    """

    blocks: RDD
    counts: Sequence[int]
    routes: RDD
    share: float


class ShardedWeights:
    """Keeps vectors of any size as co-partitioned RDDs with one matrix per shard.

    Co-partitioning lets the solver's arithmetic run without a shuffle. Samples are not shuffled
    during a step either: each sample partition receives the weights it uses and sends back their
    partial sums. A task holds at most about `task_rows` weight rows across all of its vectors.

    Most vectors are only needed for a few steps, so they are cached on the executors. Periodic
    checkpoints limit recomputing a lost vector to `MAX_LINEAGE` consecutive operations.
    """

    def __init__(self, keys_df: DataFrame, n_keys: int, task_rows: int):
        self._spark = keys_df.sparkSession
        self._n_keys = n_keys
        self._task_rows = task_rows
        self._n_shards = math.ceil(n_keys * N_WORKING_VECTORS / task_rows)
        self._rows = _materialize_to_storage(
            self._dealt(keys_df).map(lambda shard: np.sort(shard["row"].to_numpy()))
        )
        self._lineages: dict[int, int] = {}

    def load(self, df: DataFrame, width: int) -> RDD:
        shards = self._dealt(df)
        return _materialize_to_storage(
            _zip_with(
                lambda rows, shard: to_aligned_matrix(shard, rows, width),
                self._rows,
                shards,
            )
        )

    def table(self, vector: RDD) -> DataFrame:
        def unpickle_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for content in (
                content for batch in batches for content in batch["content"]
            ):
                yield from to_vector_table(
                    *pickle.loads(content.as_buffer())
                ).to_batches()

        pickled = _zip_with(lambda *shard: (pickle.dumps(shard),), self._rows, vector)
        return self._spark.createDataFrame(pickled, "content binary").mapInArrow(
            unpickle_shards, VECTOR_SCHEMA
        )

    def apply(self, func: Callable, width: int, *vectors: RDD) -> RDD:
        return self._kept(_zip_with(func, self._rows, *vectors), *vectors)

    def total(self, func: Callable, *vectors: RDD) -> np.ndarray:
        return _zip_with(func, self._rows, *vectors).reduce(np.add)

    def attach(self, blocks_df: DataFrame) -> RoutedBlocks:
        n_shards = self._n_shards
        source_blocks = _deserialise_blocks(blocks_df)
        blocks = _coalesce_to_cores(source_blocks)
        required_rows, block_counts, row_counts = _get_required_rows(blocks)
        while max(row_counts) > self._task_rows and blocks is not source_blocks:
            blocks = _limit_partitions(
                source_blocks,
                len(row_counts) * math.ceil(max(row_counts) / self._task_rows),
            )
            required_rows, block_counts, row_counts = _get_required_rows(blocks)
        if max(row_counts) > self._task_rows:
            blocks = _materialize_to_storage(
                _deserialise_blocks(
                    _split_partitions(blocks_df, block_counts, self._task_rows)
                )
            )
            required_rows, block_counts, row_counts = _get_required_rows(blocks)

        def build_requests(partition_id: int, partition: Iterable) -> Iterator:
            for _, rows in partition:
                shard_ids = _assign_shards(rows, n_shards)
                order = np.argsort(shard_ids, kind="stable")
                distinct_ids, offsets = np.unique(shard_ids[order], return_index=True)
                for shard_id, shard_rows in zip(
                    distinct_ids.tolist(), np.split(rows[order], offsets[1:])
                ):
                    yield shard_id, (partition_id, shard_rows)

        def build_routes(rows: np.ndarray, shard_requests: dict) -> dict:
            return {
                pid: np.searchsorted(rows, requested).astype(np.int32)
                for pid, requested in shard_requests.items()
            }

        def index_block_rows(pairs: Iterable) -> Iterator:
            for block, required in pairs:
                if required is not None:
                    rows = required[1]
                    order = np.argsort(_assign_shards(rows, n_shards), kind="stable")
                    indices = np.argsort(order).astype(np.int32)
                yield indices[np.searchsorted(rows, block.rows)]

        requests = _shuffle_messages(
            required_rows.mapPartitionsWithIndex(build_requests), n_shards
        )
        # The blocks are already materialized, so cache only their row indices.
        paired = blocks.zip(_pad_partitions(required_rows, block_counts))
        indexed_blocks = blocks.zip(
            _materialize_to_cache(paired.mapPartitions(index_block_rows))
        )
        share = sum(row_counts) / len(row_counts) / self._n_keys
        return RoutedBlocks(
            indexed_blocks,
            block_counts,
            _materialize_to_storage(_zip_with(build_routes, self._rows, requests)),
            share,
        )

    def gather(
        self, samples: RoutedBlocks, block_fn: BlockFunction, weights: RDD
    ) -> RDD:
        def sum_partition(partition_id: int, pairs: Iterable) -> Iterator:
            shard_sums = {}
            for (block, indices), shard_weights in pairs:
                if shard_weights is not None:
                    local_weights = np.concatenate(list(shard_weights.values()))
                    total = np.zeros_like(local_weights)
                    ends = np.cumsum([len(chunk) for chunk in shard_weights.values()])
                    shard_sums = dict(zip(shard_weights, np.split(total, ends)))
                total[indices] += block_fn(block, local_weights[indices])
            return (
                (shard_id, (partition_id, part))
                for shard_id, part in shard_sums.items()
            )

        def merge_partial_sums(
            routes: dict, matrix: np.ndarray, parts: dict
        ) -> np.ndarray:
            total = np.zeros_like(matrix)
            for partition_id, part in parts.items():
                total[routes[partition_id]] += part
            return total

        blocks_with_weights = samples.blocks.zip(
            _pad_partitions(self._fetched(samples, weights), samples.counts)
        )
        partial_sums = _shuffle_messages(
            blocks_with_weights.mapPartitionsWithIndex(sum_partition), self._n_shards
        )
        return self._kept(
            _zip_with(merge_partial_sums, samples.routes, weights, partial_sums),
            weights,
        )

    def _kept(self, vector: RDD, *sources: RDD) -> RDD:
        """Cache a vector derived from `sources`, or checkpoint it if its lineage is too long."""
        depth = 1 + max(
            (self._lineages.get(source.id(), 0) for source in sources), default=0
        )
        if depth > MAX_LINEAGE:
            return _materialize_to_storage(vector)
        vector = _materialize_to_cache(vector)
        self._lineages[vector.id()] = depth
        return vector

    def _fetched(self, samples: RoutedBlocks, weights: RDD) -> RDD:
        """Fetch the weights that each sample partition uses, as a dict ordered by shard id."""

        def scan_shards(partition_id: int, shards: Iterable) -> Iterator[dict]:
            shard_weights = {
                s: matrix[routes[partition_id]]
                for (s, routes), matrix in shards
                if partition_id in routes
            }
            yield dict(sorted(shard_weights.items()))

        def build_responses(shards: Iterable) -> Iterator:
            for (shard_id, routes), matrix in shards:
                for partition_id, indices in routes.items():
                    yield partition_id, (shard_id, matrix[indices])

        sc = self._spark.sparkContext
        n_tasks = len(samples.counts)
        shard_ids = sc.parallelize(list(range(self._n_shards)), self._n_shards)
        shards = shard_ids.zip(samples.routes).zip(weights)
        if samples.share >= SCANNED_SHARE:
            return sc.union([shards.coalesce(1)] * n_tasks).mapPartitionsWithIndex(
                scan_shards
            )
        return _shuffle_messages(shards.mapPartitions(build_responses), n_tasks)

    def _dealt(self, df: DataFrame) -> RDD:
        """Repartition `df` by shard and return an RDD with one Arrow table per shard."""
        shard_id = expr(
            f"int(pmod(row, {PRIME}L) * {SCATTER} % {PRIME} % {self._n_shards})"
        )
        sharded_df = df.repartitionById(self._n_shards, shard_id)
        pickled_df = map_batches(
            sharded_df,
            lambda batch: {"content": [pickle.dumps(batch)]},
            "content binary",
        )
        empty_table = to_arrow_schema(df.schema).empty_table()
        return (
            _deserialise_blocks(pickled_df)
            .glom()
            .map(lambda tables: pa.concat_tables(tables or [empty_table]))
        )


def _assign_shards(rows: np.ndarray, n_shards: int) -> np.ndarray:
    return rows % PRIME * SCATTER % PRIME % n_shards


def _deserialise_blocks(packed: DataFrame) -> RDD:
    return unpickle_column(packed, "content")


def _coalesce_to_cores(blocks: RDD) -> RDD:
    """Coalesce to at most one partition per core.

    Each task sends a partial sum for every weight it uses, so without coalescing, the network
    traffic per step would grow with both the sample count and the vocabulary size.
    """
    return _limit_partitions(blocks, blocks.context.defaultParallelism)


def _limit_partitions(items: RDD, n_partitions: int) -> RDD:
    return (
        items.coalesce(n_partitions)
        if items.getNumPartitions() > n_partitions
        else items
    )


def _sorted_union(parts: list[np.ndarray]) -> np.ndarray:
    rows = np.sort(np.concatenate(parts))
    return np.delete(rows, np.flatnonzero(rows[1:] == rows[:-1]))


def _split_partitions(
    blocks_df: DataFrame, block_counts: Sequence[int], max_rows: int
) -> DataFrame:
    """Split each partition into the fewest runs of blocks that use at most `max_rows` weight rows.

    `block_counts` is the number of blocks in each input partition. Adjacent blocks stay together
    so that the weight rows they share are only transferred once.
    """

    def compute_run_lengths(partition: Iterable[SampleBlock]) -> Iterator[int]:
        rows, length = np.empty(0, np.int64), 0
        for block in partition:
            rows = _sorted_union([rows, block.rows])
            if length and len(rows) > max_rows:
                yield length
                rows, length = block.rows, 0
            length += 1
        if length:
            yield length

    run_ends = list(
        accumulate(
            _deserialise_blocks(blocks_df).mapPartitions(compute_run_lengths).collect()
        )
    )
    offset = f"{sql.literal([0, *accumulate(block_counts)])}[spark_partition_id()]"
    indexed_df = blocks_df.selectExpr(
        "*", f"{offset} + monotonically_increasing_id() % {2**33} AS _place"
    )
    run_id = expr(f"size(filter({sql.literal(run_ends)}, e -> e <= _place))")
    return indexed_df.withColumn("_run", run_id).repartitionById(len(run_ends), "_run")


def _get_required_rows(blocks: RDD) -> tuple[RDD, Sequence[int], Sequence[int]]:
    """Find the distinct weight rows that each partition uses.

    Returns an RDD with one (block count, distinct rows) pair per partition, followed by the
    per-partition block counts and distinct row counts.
    """

    def find_distinct_rows(
        partition: Iterable[SampleBlock],
    ) -> Iterator[tuple[int, np.ndarray]]:
        parts, n_blocks = [np.empty(0, np.int64)], 0
        for n_blocks, block in enumerate(partition, 1):
            parts.append(block.rows)
            if sum(map(len, parts)) > 2 * len(parts[0]):
                parts = [_sorted_union(parts)]
        yield n_blocks, _sorted_union(parts)

    required_rows = _materialize_to_cache(blocks.mapPartitions(find_distinct_rows))
    block_counts, row_counts = zip(*required_rows.mapValues(len).collect())
    return required_rows, block_counts, row_counts


def _shuffle_messages(messages: RDD, n_partitions: int) -> RDD:
    """Shuffle (receiver, (sender, payload)) pairs into one dict per receiver, ordered by sender."""
    received = messages.partitionBy(n_partitions, int).values().glom()
    return received.map(
        lambda partition: dict(sorted(partition, key=lambda message: message[0]))
    )


def _pad_partitions(rdd: RDD, counts: Sequence[int]) -> RDD:
    """Pad each single-element partition with None to its length in `counts`, as `zip` requires."""

    def pad(partition_id: int, partition: Iterable) -> list:
        return [*partition, *[None] * counts[partition_id]][: counts[partition_id]]

    return _serialise_unbatched(rdd.mapPartitionsWithIndex(pad))


def _zip_with(func: Callable, *rdds: RDD) -> RDD:
    """Zip co-partitioned `rdds` and apply `func` to their corresponding elements."""
    n_zips = len(rdds) - 1

    def flatten_and_apply(nested: Any) -> Any:
        args = [nested]
        for _ in range(n_zips):
            args[:1] = args[0]
        return func(*args)

    return reduce(RDD.zip, map(_serialise_unbatched, rdds)).map(flatten_and_apply)


def _serialise_unbatched(items: RDD) -> RDD:
    """Pickle large elements individually; `zip` would otherwise buffer them in batches of 100."""
    return items._reserialize(BatchedSerializer(CPickleSerializer(), 1))


def _materialize_to_cache(items: RDD) -> RDD:
    """Eagerly cache `items` on the executors. Spark unpersists the RDD once it is unreferenced."""
    items = _serialise_unbatched(items).persist(StorageLevel.MEMORY_AND_DISK)
    items.count()
    return items


def _materialize_to_storage(items: RDD) -> RDD:
    """Eagerly checkpoint `items` to shared storage and drop all references to its lineage."""
    items = _serialise_unbatched(items)
    items.checkpoint()
    # Spark writes the checkpoint after the first job. A job with no tasks avoids computing twice.
    items.context.runJob(items, list, [])
    return RDD(items._jrdd, items.context, items._jrdd_deserializer)


WeightPlan = BroadcastWeights | ShardedWeights
Vector = np.ndarray | RDD
Samples = RDD | RoutedBlocks


def can_broadcast_weights(spark: SparkSession, n_keys: float, width: int) -> bool:
    """Return whether `n_keys` rows of `width` weights fit in memory and can be broadcast each step."""
    max_bytes = min(
        BROADCAST_BYTES.of(spark), MODEL_BYTES.of(spark) / N_WORKING_VECTORS
    )
    return 8 * n_keys * (width + 1) <= max_bytes


def choose_weight_plan(keys_df: DataFrame, n_keys: int, width: int) -> WeightPlan:
    """Choose broadcast or sharded storage for the `n_keys` rows of `keys_df`, `width` weights each."""
    spark = keys_df.sparkSession
    if can_broadcast_weights(spark, n_keys, width):
        return BroadcastWeights(keys_df)
    return ShardedWeights(keys_df, n_keys, math.ceil(8 * BLOCK_KEYS.of(spark) / width))
