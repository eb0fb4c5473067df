"""Scores and recommendations from the stored user and item vectors of a two-tower model.

Top-k retrieval uses a two-level index to avoid a cross join of users and items. Items are clustered
into regions, and each region into cells of a few dozen items, so both levels grow with the square
root of the item count. Each user first scores the best cells of their best region to get a score
threshold (the `floor` column) that at least k items meet. Regions and cells whose upper bound is
below that threshold are then pruned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from rankloom.functions import lists, numbers, sql
from rankloom.functions.ragged import RaggedLayout, table_to_columns, to_matrix
from rankloom.operators.lookup import SideTable
from rankloom.operators.ordering import top_k_per_group
from rankloom.session import BROADCAST_BYTES
from rankloom.storage import materialize
from rankloom.tasks import (
    Columns,
    to_nullable_schema,
    to_arrow_table,
    create_local_df,
    map_batches,
)

ITEMS_PER_CELL = 64
# Target number of users per task, and of items per tile (a hash partition of one region's items).
TILE_USERS = 2**16
TILE_ITEMS = 2**16
# Batch sizes: user-cluster pairs compared at a time, and rows per output batch.
MAX_BOUNDS_PER_BATCH = 2**18
BATCH_ROWS = 10_000
THRESHOLD_SAMPLE_ITEMS = 256
SAMPLES_PER_REGION = 40
KMEANS_ITERATIONS = 8
# Floating-point tolerance, relative to the largest possible score.
TOLERANCE = 1e-9
# Approximate search assumes that the offset of a cluster's farthest item, projected onto the user
# vector, is within this many standard deviations of the projection of a random direction.
NUM_STD_DEVS = 2.5

PROBE_SCHEMA = "user_index bigint, user_vector array<float>, floor double, tile bigint, is_home boolean"
TILE_SCHEMA = (
    "tile bigint, ids array<bigint>, vectors array<float>, cells array<double>"
)
MATCH_SCHEMA = "user_index bigint, item_index bigint, logit double"


def score_pairs(samples: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Add `logit` and `y_pred` for each sample's user and item; null where a vector is missing."""
    joined = SideTable(users.select("user_index", "user_vector"), ["user_index"]).join(
        samples
    )
    joined = SideTable(items.select("item_index", "item_vector"), ["item_index"]).join(
        joined, samples
    )
    logit = lists.dot("user_vector", "item_vector")
    scored = joined.selectExpr(*samples.columns, f"{logit} AS logit")
    return scored.selectExpr("*", f"{numbers.sigmoid('logit')} AS y_pred")


def top_items(
    users: DataFrame,
    items: DataFrame,
    k: int,
    exact: bool = True,
    scored_pairs: Accumulator | None = None,
) -> DataFrame:
    """Return each user's top k items by inner product, breaking ties by smallest `item_index`.

    Approximate search also prunes clusters that could meet a user's threshold only through an
    outlier closely aligned with the user vector. The returned scores are still exact.
    `scored_pairs` accumulates the number of user-item and user-cell pairs scored.
    """
    candidates = items.where("item_vector IS NOT NULL AND item_index != 0")
    # Among items with identical vectors, only the first k can ever be recommended. Sorting by a
    # hash first avoids comparing full vectors.
    hashed = candidates.selectExpr(
        "item_index AS id", "item_vector AS vector", "xxhash64(item_vector) AS digest"
    )
    top_per_vector = top_k_per_group(hashed, ["vector", "digest"], ["id"], k, "copy")
    eligible_items = materialize(top_per_vector.select("id", "vector"))
    n_items, dim = eligible_items.selectExpr("count(*)", "max(size(vector))").collect()[
        0
    ]
    if n_items:
        valid_users = users.where("user_vector IS NOT NULL").select(
            "user_index", "user_vector"
        )
        matches = _search_tiles(
            valid_users, *_index(eligible_items, n_items, dim), k, exact, scored_pairs
        )
    else:
        matches = create_local_df(users.sparkSession, [], MATCH_SCHEMA)
    top_matches = top_k_per_group(
        matches, ["user_index"], ["-logit", "item_index"], k, "item_rank"
    )
    return top_matches.selectExpr(
        "user_index",
        "int(item_rank) AS item_rank",
        "item_index",
        "logit",
        f"{numbers.sigmoid('logit')} AS y_pred",
    )


@dataclass(frozen=True)
class Clusters:
    """Cluster statistics, one row per cluster: size, radius, maximum item norm and centroid."""

    matrix: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return self.matrix[:, 0].astype(np.int64)

    @property
    def centres(self) -> np.ndarray:
        return self.matrix[:, 3:]

    def bounds(self, users: np.ndarray, exact: bool = False) -> np.ndarray:
        """Return an upper bound on each user's score in each cluster, estimated unless `exact`."""
        radius_scale = (
            1.0 if exact else min(1.0, NUM_STD_DEVS / math.sqrt(users.shape[1]))
        )
        (radii, max_norms), user_norms = (
            self.matrix[:, 1:3].T,
            np.linalg.norm(users, axis=1)[:, None],
        )
        return np.minimum(
            users @ self.centres.T + user_norms * radii * radius_scale,
            user_norms * max_norms,
        )


def _find_nearest_centroids(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_sq_norms = (centres**2).sum(axis=1) / 2
    chunks = np.array_split(
        vectors, len(vectors) * len(centres) // MAX_BOUNDS_PER_BATCH + 1
    )
    return np.concatenate(
        [(chunk @ centres.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


def _fit_kmeans(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    centres = vectors[np.random.default_rng(0).permutation(len(vectors))[:n_clusters]]
    for _ in range(KMEANS_ITERATIONS):
        nearest = _find_nearest_centroids(vectors, centres)
        layout = RaggedLayout(np.bincount(nearest, minlength=len(centres)))
        non_empty = layout.lengths > 0
        totals = layout.sum(vectors[np.argsort(nearest, kind="stable")])
        centres[non_empty] = totals[non_empty] / layout.lengths[non_empty, None]
    return centres


def _index(items: DataFrame, n_items: int, dim: int) -> tuple[Clusters, DataFrame]:
    """Build the item index and return its regions and materialized tiles.

    Regions are fitted on a sample, and their number is capped to fit the broadcast limit.
    """
    max_regions = BROADCAST_BYTES.of(items.sparkSession) // (8 * (3 + dim))
    n_regions = max(1, min(math.ceil(math.sqrt(n_items / ITEMS_PER_CELL)), max_regions))
    n_sampled = n_regions * SAMPLES_PER_REGION
    hashed = items.selectExpr("vector", f"pmod(xxhash64(id), {n_items}) AS lot", "id")
    sample = (
        hashed.where(f"lot < {2 * n_sampled}").orderBy("lot", "id").limit(n_sampled)
    )
    centres = _fit_kmeans(to_matrix(sample.toArrow()["vector"], dim), n_regions)

    def assign_regions(batch: pa.Table) -> Columns:
        vectors = to_matrix(batch["vector"], dim)
        nearest = _find_nearest_centroids(vectors, centres)
        return table_to_columns(batch) | {
            "region": nearest,
            "distance": np.linalg.norm(vectors - centres[nearest], axis=1),
            "norm": np.linalg.norm(vectors, axis=1),
        }

    schema = "id bigint, vector array<float>, region int, distance double, norm double"
    assigned = materialize(map_batches(items, assign_regions, schema))
    regions = Clusters(np.hstack([np.zeros((len(centres), 3)), centres]))
    agg_exprs = "count(*)", "max(distance)", "max(norm)"
    for region, *stats in sql.aggregate(assigned, ["region"], *agg_exprs).collect():
        regions.matrix[region, :3] = stats
    tile_layout = _get_tile_layout(regions)
    offsets = sql.literal(tile_layout.offsets.tolist())
    counts = sql.literal(tile_layout.lengths.tolist())
    tile_expr = f"{offsets}[region] + pmod(xxhash64(id), {counts}[region]) AS tile"
    by_tile = assigned.selectExpr("id", "vector", tile_expr).groupBy("tile")
    return regions, materialize(
        by_tile.applyInArrow(lambda group: _build_tile_row(group, dim), TILE_SCHEMA)
    )


def _get_tile_layout(regions: Clusters) -> RaggedLayout:
    return RaggedLayout(np.ceil(regions.sizes / TILE_ITEMS))


def _build_tile_row(items: pa.Table, dim: int) -> pa.Table:
    """Cluster a tile's items into cells and pack them into one row, ordered by cell and id."""
    items = items.sort_by("id")
    vectors = to_matrix(items["vector"], dim)
    centres = _fit_kmeans(vectors, math.ceil(len(vectors) / ITEMS_PER_CELL))
    nearest = _find_nearest_centroids(vectors, centres)
    order, (non_empty, sizes) = np.argsort(nearest, kind="stable"), np.unique_counts(
        nearest
    )
    layout = RaggedLayout(sizes)
    distances = np.linalg.norm(vectors - centres[nearest], axis=1)[order]
    cell_stats = (
        layout.reduce(np.maximum, distances),
        layout.reduce(np.maximum, np.linalg.norm(vectors, axis=1)[order]),
    )
    tile = {
        "tile": items["tile"][:1],
        "ids": [items["id"].to_numpy()[order]],
        "vectors": [vectors[order].astype(np.float32).ravel()],
        "cells": [np.column_stack([sizes, *cell_stats, centres[non_empty]]).ravel()],
    }
    return pa.table(tile)


@dataclass(frozen=True)
class Tile:
    ids: np.ndarray
    vectors: np.ndarray
    cells: Clusters

    @classmethod
    def of(cls, row: pa.Table) -> Tile:
        ids, vectors, cells = (
            row[c][0].values.to_numpy() for c in ("ids", "vectors", "cells")
        )
        vectors = vectors.astype(np.float64).reshape(len(ids), -1)
        return cls(ids, vectors, Clusters(cells.reshape(-1, 3 + vectors.shape[1])))

    def first_cells(self, users: np.ndarray, n_items: int) -> np.ndarray:
        """Return a (user, cell) mask of the highest-bound cells needed to cover `n_items` items."""
        order = np.argsort(-self.cells.bounds(users), axis=1, kind="stable")
        sizes = self.cells.sizes[order]
        mask = np.empty(order.shape, bool)
        np.put_along_axis(mask, order, sizes.cumsum(axis=1) - sizes < n_items, axis=1)
        return mask

    def best(
        self, users: np.ndarray, thresholds: np.ndarray, probe_mask: np.ndarray, k: int
    ) -> tuple:
        """Return the layout, ids and logits of each user's top k items in the probed cells.

        Items that score below the user's threshold are excluded.
        """
        pairs = [np.empty((2, 0), np.int64)]
        offsets = RaggedLayout(self.cells.sizes).offsets
        is_zero = ~users.any(axis=1)
        for cell in np.flatnonzero(probe_mask.any(axis=0)):
            cell_users = np.flatnonzero(probe_mask[:, cell])
            scores = (
                users[cell_users] @ self.vectors[offsets[cell] : offsets[cell + 1]].T
            )
            meets_threshold = scores >= thresholds[cell_users, None]
            # All items tie for a zero user vector, so keep only the first k.
            meets_threshold[is_zero[cell_users], k:] = False
            user_idx, item_idx = np.nonzero(meets_threshold)
            pairs.append([cell_users[user_idx], offsets[cell] + item_idx])
        user_idx, item_idx = np.hstack(pairs)
        # Rescore pairwise so that identical vectors get identical scores at any position in a tile.
        logits = np.einsum("ij,ij->i", users[user_idx], self.vectors[item_idx])
        layout = RaggedLayout(np.bincount(user_idx, minlength=len(users)))
        top_idx = np.lexsort((self.ids[item_idx], -logits, user_idx))[layout.place < k]
        return (
            RaggedLayout(np.minimum(layout.lengths, k)),
            self.ids[item_idx[top_idx]],
            logits[top_idx],
        )


def _search_tiles(
    users: DataFrame,
    regions: Clusters,
    tiles: DataFrame,
    k: int,
    exact: bool,
    scored_pairs: Accumulator | None,
) -> DataFrame:
    """Return up to k top items per user and probed tile that meet the user's score threshold."""
    n_initial = max(k, THRESHOLD_SAMPLE_ITEMS)
    max_norm = regions.matrix[:, 2].max()

    def search_cells(
        tile: Tile, chunk: pa.Table, vectors: np.ndarray, probe_mask: np.ndarray
    ) -> tuple:
        if scored_pairs is not None:
            scored_pairs.add(
                int((probe_mask @ tile.cells.sizes).sum()) + probe_mask.size
            )
        return tile.best(vectors, chunk["floor"].to_numpy(), probe_mask, k)

    def compute_thresholds(tile: Tile, chunk: pa.Table, vectors: np.ndarray) -> Columns:
        layout, _, logits = search_cells(
            tile, chunk, vectors, tile.first_cells(vectors, n_initial)
        )
        thresholds = np.where(
            layout.lengths == k, layout.reduce(np.minimum, logits), -np.inf
        )
        tolerance = TOLERANCE * np.linalg.norm(vectors, axis=1) * max_norm
        return table_to_columns(chunk) | {"floor": thresholds - tolerance}

    def find_matches(tile: Tile, chunk: pa.Table, vectors: np.ndarray) -> Columns:
        bounds = tile.cells.bounds(vectors, exact)
        probe_mask = bounds >= chunk["floor"].to_numpy()[:, None]
        is_home = chunk["is_home"].to_numpy()
        # Always probe the cells that set the threshold, so that k items are found.
        probe_mask[is_home] |= tile.first_cells(vectors[is_home], n_initial)
        layout, ids, logits = search_cells(tile, chunk, vectors, probe_mask)
        user_ids = layout.per_entry(chunk["user_index"].to_numpy())
        return {"user_index": user_ids, "item_index": ids, "logit": logits}

    unbounded = users.selectExpr("*", "double('-inf') AS floor")
    bounded = _cogroup_with_tiles(
        _plan_probes(unbounded, regions, k, None),
        tiles,
        compute_thresholds,
        PROBE_SCHEMA,
    )
    return _cogroup_with_tiles(
        _plan_probes(bounded, regions, k, exact), tiles, find_matches, MATCH_SCHEMA
    )


def _plan_probes(
    users: DataFrame, regions: Clusters, k: int, exact: bool | None
) -> DataFrame:
    """Materialize one row per user and tile to probe.

    If `exact` is None, only the home tile is probed: the first tile of the user's best region.
    """
    broadcast_index = users.sparkSession.sparkContext.broadcast(
        (regions, _get_tile_layout(regions))
    )
    arrow_schema = to_arrow_schema(to_nullable_schema(PROBE_SCHEMA))

    def route_users(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        regions, tile_layout = broadcast_index.value
        for chunk in _iter_user_chunks(batches, len(tile_layout.row)):
            vectors = to_matrix(chunk["user_vector"], regions.centres.shape[1])
            approx_bounds = regions.bounds(vectors)
            is_large = regions.sizes >= min(k, regions.sizes.max())
            home_tiles = tile_layout.offsets[
                np.where(is_large, approx_bounds, -np.inf).argmax(axis=1)
            ]
            probe_mask = home_tiles[:, None] == np.arange(len(tile_layout.row))
            if exact is not None:
                bounds = regions.bounds(vectors, exact) if exact else approx_bounds
                probe_mask |= (
                    bounds[:, tile_layout.row] >= chunk["floor"].to_numpy()[:, None]
                )
            user_idx, tile = np.nonzero(probe_mask)
            probes = table_to_columns(chunk.take(user_idx)) | {
                "tile": tile,
                "is_home": tile == home_tiles[user_idx],
            }
            yield from to_arrow_table(probes, arrow_schema).to_batches(BATCH_ROWS)

    return materialize(users.mapInArrow(route_users, PROBE_SCHEMA))


def _iter_user_chunks(
    batches: Iterator[pa.RecordBatch], n_clusters: int
) -> Iterator[pa.Table]:
    size = max(1, MAX_BOUNDS_PER_BATCH // max(n_clusters, THRESHOLD_SAMPLE_ITEMS))
    for batch in batches:
        yield from (
            pa.table(batch.slice(start, size))
            for start in range(0, batch.num_rows, size)
        )


def _cogroup_with_tiles(
    probes: DataFrame, tiles: DataFrame, compute: Callable, schema: str
) -> DataFrame:
    """Cogroup probes with their tiles and run `compute(tile, chunk, vectors)` on each user chunk.

    To limit skew, probes are salted by user and each tile is replicated once per salt value.
    """
    arrow_schema = to_arrow_schema(to_nullable_schema(schema))
    salt_counts = dict(
        sql.aggregate(probes, ["tile"], f"ceil(count(*) / {TILE_USERS})").collect()
    )
    counts_array = sql.literal(
        [salt_counts.get(tile, 0) for tile in range(max(salt_counts, default=0) + 1)]
    )
    n_salts = f"get({counts_array}, int(tile))"
    salt_expr = f"explode(sequence(0L, {n_salts} - 1)) AS copy"
    replicated_tiles = tiles.where(f"{n_salts} > 0").selectExpr(
        "tile AS held", salt_expr, "* EXCEPT (tile)"
    )
    salted_probes = probes.selectExpr(
        "*", f"pmod(xxhash64(user_index), {n_salts}) AS share"
    )

    def process_group(probe_rows: pa.Table, tile_row: pa.Table) -> pa.Table:
        tile = Tile.of(tile_row)
        chunks = _iter_user_chunks(
            probe_rows.combine_chunks().to_batches(), len(tile.cells.matrix)
        )
        dim = tile.vectors.shape[1]
        results = (
            compute(tile, chunk, to_matrix(chunk["user_vector"], dim))
            for chunk in chunks
        )
        return pa.concat_tables(
            to_arrow_table(columns, arrow_schema) for columns in results
        )

    cogrouped = salted_probes.groupBy("tile", "share").cogroup(
        replicated_tiles.groupBy("held", "copy")
    )
    return cogrouped.applyInArrow(process_group, to_nullable_schema(schema))
