"""Approximate nearest neighbour search by Euclidean distance, using cross-polytope LSH.

Every vector is hashed into every table. Each query probes its closest buckets, and the candidates
are reranked by exact distance. The number of probes is tuned against a brute-force search on a
sample of the queries, so the search adapts to how well the vectors cluster.

If the queries and their probes fit within the broadcast threshold, they are broadcast to avoid
shuffling the vectors. Otherwise, probes and vectors are joined on the bucket key, a few tables at
a time. Both strategies return the same results.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    dense_rank,
    explode,
    lit,
    mode,
    row_number,
    size,
    xxhash64,
)

from rankloom.llm.cross_polytope import CrossPolytopeTables
from rankloom.llm.support import (
    Batches,
    Workspace,
    map_stream,
    concat_ranges,
    slices_by_weight,
    store,
)
from rankloom.session import BROADCAST_BYTES
from rankloom.tasks import Columns

log = logging.getLogger(__name__)

NEIGHBOURS_SCHEMA = "query_id long, vec_id long, distance double"
PAIR_BATCH_SIZE = 2**18
DISTANCE_BATCH_SIZE = 2**10

# Takes a matrix of vectors and yields batches of (query, vector) row indices to compare.
PairGenerator = Callable[[np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class SearchConfig:
    """Parameters for approximate nearest neighbour search.

    Each table has one bucket per `bucket_rows` vectors, or fewer buckets if needed to reach
    `recall` within `max_probes` probes per table. The centroid is estimated from `sample_size`
    vectors, and the probe count is tuned on the same number of queries.
    """

    k: int = 10
    recall: float = 0.97
    n_tables: int = 32
    bucket_rows: int = 16
    max_probes: int = 128
    sample_size: int = 256
    tables_per_join: int = 2
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return (query_id, rank, vec_id, distance) for each query's `config.k` nearest candidates.

    Both inputs have (vec_id, embedding); extra columns are ignored. A query never matches its own
    ID, and ties are broken by the smaller ID. Queries with too few candidates fall back to exact
    search. For duplicate IDs, the nearest row is used. Rows are skipped if the ID is null, or if
    the vector is null, zero, non-finite, contains a null, or is not of the most common dimension.
    """
    spark, vectors = vectors.sparkSession, _filter_valid_vectors(vectors)
    dimension = vectors.agg(mode(size("embedding"), deterministic=True)).first()[0]
    has_expected_dim = size("embedding") == lit(dimension)
    with Workspace(spark, "neighbours") as workspace:
        queries = workspace.store(
            _filter_valid_vectors(queries).where(has_expected_dim)
        )
        n_queries = queries.count()
        if not n_queries:
            return _rank_top_k(spark.createDataFrame([], NEIGHBOURS_SCHEMA), config.k)
        vectors = workspace.store(
            _drop_excess_duplicates(vectors.where(has_expected_dim), config.k)
        )
        n_vectors = vectors.count()
        tables, n_probes = tune(vectors, n_vectors, queries, config)
        n_bytes = n_queries * (8 * dimension + 16 * config.n_tables * n_probes)
        if n_bytes <= BROADCAST_BYTES.of(spark):
            query_block = queries.toArrow()
            neighbours = _broadcast_search(
                vectors,
                query_block,
                _make_probe_pairing(_column_to_matrix(query_block), tables, n_probes),
                config.k,
            )
        else:
            neighbours = _bucket_join_search(
                vectors, queries, tables, n_probes, config, workspace
            )
        neighbours = workspace.store(_rank_top_k(neighbours, config.k))
        complete_queries = neighbours.where(col("rank") == min(config.k, n_vectors))
        incomplete_queries = queries.join(
            complete_queries.selectExpr("query_id AS vec_id"), "vec_id", "anti"
        )
        exact_results = [
            _exact(vectors, query_block, config.k)
            for query_block in _blocks(workspace.store(incomplete_queries), 4096)
        ]
        if exact_results:
            neighbours = _rank_top_k(
                reduce(DataFrame.union, exact_results, neighbours.drop("rank")),
                config.k,
            )
        return store(neighbours, "neighbours")


def tune(
    vectors: DataFrame, n_vectors: int, queries: DataFrame, config: SearchConfig
) -> tuple[CrossPolytopeTables, int]:
    """Choose the most hash bits, then the fewest probes, that meet the recall on sampled queries."""

    def sample(df: DataFrame) -> pa.Table:
        sort_key = xxhash64("vec_id", "embedding", lit(config.seed))
        return df.orderBy(sort_key).limit(config.sample_size).toArrow()

    query_sample = sample(queries)
    centroid = _column_to_matrix(sample(vectors)).mean(axis=0)
    ground_truth = broadcast(
        _rank_top_k(_exact(vectors, query_sample, config.k), config.k)
    )
    true_neighbours = vectors.join(ground_truth, "vec_id").toArrow()
    index_by_id = {
        vec_id: i for i, vec_id in enumerate(query_sample["vec_id"].to_pylist())
    }
    query_indices = [
        index_by_id[query_id] for query_id in true_neighbours["query_id"].to_pylist()
    ]
    n_bits = (n_vectors // config.bucket_rows).bit_length()
    while query_indices and n_bits:
        tables = CrossPolytopeTables(
            centroid, n_bits, range(config.n_tables), config.seed
        )
        probes = tables.buckets(_column_to_matrix(query_sample), config.max_probes)
        neighbour_buckets = tables.buckets(_column_to_matrix(true_neighbours))
        hits = np.array(
            [
                (probes[i] == buckets).any(axis=0)
                for i, buckets in zip(query_indices, neighbour_buckets)
            ]
        )
        recalls = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        if recalls[-1] >= config.recall:
            last_probe = int(np.argmax(recalls >= config.recall))
            log.info(
                "%d bits and %d probes give a recall of %.3f",
                n_bits,
                last_probe + 1,
                recalls[last_probe],
            )
            return tables, last_probe + 1
        n_bits -= 1
    return CrossPolytopeTables(centroid, 0, range(1), config.seed), 1


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return df.where(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('inf'))"
    ).select(col("vec_id").cast("long"), "embedding")


def _drop_excess_duplicates(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest IDs per distinct vector, since no others can be in a query's top k."""
    id_rank = dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.withColumn("place", id_rank).where(col("place") <= k + 1).drop("place")
    )


def _column_to_matrix(
    batch: pa.Table | pa.RecordBatch, column: str = "embedding"
) -> np.ndarray:
    values = pa.table(batch)[column].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(batch.num_rows, -1)


def _blocks(queries: DataFrame, block_size: int) -> Iterator[pa.Table]:
    rows = iter(()) if queries.isEmpty() else queries.toLocalIterator()
    while block := list(itertools.islice(rows, block_size)):
        yield pa.Table.from_pylist([row.asDict() for row in block])


def _euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(left - right).sum(axis=1))


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    min_distances = candidates.groupBy("query_id", "vec_id").agg(
        F.min("distance").alias("distance")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    ranked = min_distances.select("query_id", rank.alias("rank"), "vec_id", "distance")
    return ranked.where(col("rank") <= k)


def _top_k_indices(
    query_keys: np.ndarray, vec_ids: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's k nearest distinct IDs, sorted by query and distance."""
    order = np.lexsort((distances, vec_ids, query_keys))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(query_keys[order]) != 0) | (np.diff(vec_ids[order]) != 0)
    order = order[is_first]
    order = order[np.lexsort((distances[order], query_keys[order]))]
    return order[
        np.arange(len(order)) - np.searchsorted(query_keys[order], query_keys[order])
        < k
    ]


def _make_probe_pairing(
    queries: np.ndarray, tables: CrossPolytopeTables, n_probes: int
) -> PairGenerator:
    """Build a generator that pairs each vector once with every query probing any of its buckets."""
    probes = tables.buckets(queries, n_probes).reshape(len(queries), -1)
    order = np.argsort(probes, axis=None)
    sorted_probes = probes.ravel()[order]
    probe_query_indices = order // probes.shape[1]

    def generate_pairs(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        buckets = tables.buckets(vectors)[:, :, 0]
        starts = np.searchsorted(sorted_probes, buckets)
        counts = np.searchsorted(sorted_probes, buckets, "right") - starts
        for chunk in slices_by_weight(counts.sum(axis=1), PAIR_BATCH_SIZE):
            vec_indices = np.repeat(
                np.arange(len(vectors))[chunk], counts[chunk].sum(axis=1)
            )
            query_indices = probe_query_indices[
                concat_ranges(starts[chunk].ravel(), counts[chunk].ravel())
            ]
            pair_keys = np.sort(query_indices * len(vectors) + vec_indices)
            yield np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(vectors))

    return generate_pairs


def _exact(vectors: DataFrame, query_block: pa.Table, k: int) -> DataFrame:
    """Run a brute-force search over all vectors for a bounded block of queries."""
    n_queries = query_block.num_rows

    def generate_pairs(matrix: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        n_pairs = n_queries * len(matrix)
        for start in range(0, n_pairs, PAIR_BATCH_SIZE):
            yield np.divmod(
                np.arange(start, min(start + PAIR_BATCH_SIZE, n_pairs)), n_queries
            )[::-1]

    return _broadcast_search(vectors, query_block, generate_pairs, k)


def _broadcast_search(
    vectors: DataFrame, query_block: pa.Table, generate_pairs: PairGenerator, k: int
) -> DataFrame:
    """Broadcast the queries and return each partition's top k per query among the generated pairs."""
    payload = query_block["vec_id"].to_numpy(), _column_to_matrix(query_block)
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(payload)

    def search_partition(batches: Batches) -> Iterator[Columns]:
        query_ids, queries = broadcast_queries.value
        top_k = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        kth_distances = np.full(len(queries), np.inf)
        for batch in batches:
            vec_ids = batch["vec_id"].to_numpy()
            matrix = _column_to_matrix(batch)
            for query_indices, vec_indices in generate_pairs(matrix):
                distances = np.empty(len(vec_indices))
                for start in range(0, len(vec_indices), DISTANCE_BATCH_SIZE):
                    chunk = slice(start, start + DISTANCE_BATCH_SIZE)
                    distances[chunk] = _euclidean_distances(
                        queries[query_indices[chunk]], matrix[vec_indices[chunk]]
                    )
                is_candidate = (distances <= kth_distances[query_indices]) & (
                    query_ids[query_indices] != vec_ids[vec_indices]
                )
                candidates = (
                    query_indices[is_candidate],
                    vec_ids[vec_indices[is_candidate]],
                    distances[is_candidate],
                )
                merged = [np.concatenate(parts) for parts in zip(top_k, candidates)]
                top_indices = _top_k_indices(*merged, k)
                top_k = tuple(column[top_indices] for column in merged)
                counts = np.bincount(top_k[0], minlength=len(queries))
                kth_distances[counts == k] = top_k[2][
                    np.cumsum(counts)[counts == k] - 1
                ]
        yield {
            "query_id": query_ids[top_k[0]],
            "vec_id": top_k[1],
            "distance": top_k[2],
        }

    return map_stream(vectors, search_partition, NEIGHBOURS_SCHEMA)


def _bucket_join_search(
    vectors: DataFrame,
    queries: DataFrame,
    tables: CrossPolytopeTables,
    n_probes: int,
    config: SearchConfig,
    workspace: Workspace,
) -> DataFrame:
    """Join queries and vectors on the bucket key, then rerank by exact distance.

    Spark splits skewed buckets, and each batch of pairs is reduced to its top k as it arrives.
    """

    def rerank(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            query_ids = batch["query_id"].to_numpy()
            vec_ids = batch["vec_id"].to_numpy()
            distances = _euclidean_distances(
                _column_to_matrix(batch, "query"), _column_to_matrix(batch)
            )
            top_indices = _top_k_indices(query_ids, vec_ids, distances, config.k)
            yield {
                "query_id": query_ids[top_indices],
                "vec_id": vec_ids[top_indices],
                "distance": distances[top_indices],
            }

    results = []
    for start in range(0, len(tables.numbers), config.tables_per_join):
        table_subset = replace(
            tables, numbers=tables.numbers[start : start + config.tables_per_join]
        )
        probes = _assign_buckets(queries, table_subset, n_probes).toDF(
            "query_id", "query", "bucket"
        )
        pairs = probes.join(_assign_buckets(vectors, table_subset, 1), "bucket").where(
            "query_id != vec_id"
        )
        results.append(
            workspace.store(
                _rank_top_k(
                    map_stream(pairs, rerank, NEIGHBOURS_SCHEMA), config.k
                ).drop("rank")
            )
        )
    return reduce(DataFrame.union, results)


def _assign_buckets(
    df: DataFrame, tables: CrossPolytopeTables, n_probes: int
) -> DataFrame:
    def append_buckets(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = tables.buckets(_column_to_matrix(batch), n_probes)
            bucket_lists = pa.FixedSizeListArray.from_arrays(
                buckets.ravel(), buckets[0].size
            )
            yield batch.append_column("buckets", bucket_lists)

    hashed_df = map_stream(
        df, append_buckets, f"{df.schema.toDDL()}, buckets array<long>"
    )
    return hashed_df.select("vec_id", "embedding", explode("buckets").alias("bucket"))
