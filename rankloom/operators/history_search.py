"""Exact and locality-sensitive hashing (LSH) search for history entries similar to a target.

Positions are 1-based within the user's full sequence, and ties go to the earlier entry. A target
without a vector is treated as the zero vector.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rankloom.functions import sql
from rankloom.functions.ragged import (
    RaggedLayout,
    table_to_columns,
    from_matrix,
    to_matrix,
)
from rankloom.operators.vector_lists import GatheredChunk, VectorLists
from rankloom.tasks import Columns, map_batches

# A signature must fit in a non-negative bigint.
MAX_BITS = 63


@dataclass(frozen=True, eq=False)
class HashPlanes:
    """Random hyperplanes for SimHash. Bit i of a signature is set when the vector's inner product
    with plane i is positive, so vectors at a small angle have a small Hamming distance.
    """

    matrix: np.ndarray

    @classmethod
    def of(cls, planes: DataFrame) -> HashPlanes:
        """Load the planes from a (bit_no, plane) table with consecutive bit numbers from 0."""
        rows = sorted(planes.select("bit_no", "plane").take(MAX_BITS + 1))
        if not 0 < len(rows) <= MAX_BITS or [row.bit_no for row in rows] != list(
            range(len(rows))
        ):
            raise ValueError(
                f"hash planes must be numbered from 0, and be 1 to {MAX_BITS}"
            )
        return cls(np.array([row.plane for row in rows], np.float64))

    def signatures(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors @ self.matrix.T > 0) @ (1 << np.arange(len(self.matrix)))

    def differences(
        self, chunk: GatheredChunk, queries: np.ndarray | None = None
    ) -> np.ndarray:
        """XOR each entry's signature with that of its row's query, which defaults to the target."""
        item_signatures = chunk.catalogue.derived(self.signatures)
        query_signatures = (
            item_signatures[chunk.target_slots]
            if queries is None
            else self.signatures(queries)
        )
        return item_signatures[chunk.slots] ^ chunk.shape.per_entry(query_signatures)


def with_signature(df: DataFrame, vector_col: str, planes: HashPlanes) -> DataFrame:
    """Replace `vector_col` with its hash `signature`, dropping rows where the vector is null."""

    def compute(batch: pa.Table) -> Columns:
        vectors = to_matrix(batch[vector_col], planes.matrix.shape[1])
        return table_to_columns(batch) | {"signature": planes.signatures(vectors)}

    schema = df.drop(vector_col).schema.add("signature", "long")
    return map_batches(
        df.where(f"{sql.quote(vector_col)} IS NOT NULL"), compute, schema
    )


def _build_selection_columns(
    chunk: GatheredChunk, layout: RaggedLayout, indices: np.ndarray
) -> Columns:
    positions = (
        layout.per_entry(chunk.rows["first_pos"].to_numpy()) + chunk.places[indices]
    )
    return {
        "positions": layout.lists(positions),
        "top_items": layout.lists(chunk.along("entries")[indices]),
    }


def soft_search(histories: VectorLists, k: int) -> DataFrame:
    """Return the top k entries by inner product with the target, highest first, and `pooled`:
    the sum of all history vectors weighted by those products."""

    def compute(chunk: GatheredChunk) -> Columns:
        scores = chunk.target_products()
        layout, indices = chunk.shape.smallest(-scores, k)
        return _build_selection_columns(chunk, layout, indices) | {
            "scores": layout.lists(scores[indices]),
            "pooled": from_matrix(chunk.shape.sum(scores[:, None] * chunk.vectors)),
        }

    return histories.map(
        compute,
        "positions array<int>, top_items array<bigint>, scores array<double>, pooled array<double>",
    )


def hashed_search(histories: VectorLists, planes: HashPlanes, k: int) -> DataFrame:
    """Return the k entries closest to the target by signature Hamming distance, nearest first."""

    def compute(chunk: GatheredChunk) -> Columns:
        distances = np.bitwise_count(planes.differences(chunk))
        layout, indices = chunk.shape.smallest(distances, k)
        return _build_selection_columns(chunk, layout, indices) | {
            "distances": layout.lists(distances[indices])
        }

    return histories.map(
        compute, "positions array<int>, top_items array<bigint>, distances array<int>"
    )


def multi_interest_search(
    histories: VectorLists, planes: HashPlanes, k: int, short_len: int
) -> DataFrame:
    """Run three hashed searches per sample, with results in history order. `interest` names the
    query: the 'target', the sum of the last `short_len` entries ('short'), or of all ('global').
    """
    interests = ("target", "short", "global")

    def compute(chunk: GatheredChunk) -> Columns:
        is_recent = (
            chunk.places >= chunk.shape.per_entry(chunk.whole.lengths) - short_len
        )
        queries = (
            None,
            chunk.shape.sum(chunk.vectors * is_recent[:, None]),
            chunk.shape.sum(chunk.vectors),
        )
        results = {}
        for interest, query in zip(interests, queries):
            distances = np.bitwise_count(planes.differences(chunk, query))
            layout, nearest = chunk.shape.smallest(distances, k)
            indices = np.sort(nearest)
            columns = _build_selection_columns(chunk, layout, indices)
            columns["distances"] = layout.lists(distances[indices])
            results[interest] = pa.StructArray.from_arrays(
                columns.values(), list(columns)
            )
        return results

    result_type = (
        "struct<positions: array<int>, top_items: array<bigint>, distances: array<int>>"
    )
    wide_df = histories.map(
        compute, ", ".join(f"`{name}` {result_type}" for name in interests)
    )
    long_df = wide_df.unpivot(
        list(histories.keys), list(interests), "interest", "found"
    )
    return long_df.select(*histories.keys, "interest", "found.*")


def collision_pooling(
    histories: VectorLists, planes: HashPlanes, n_hashes: int, bits_per_hash: int
) -> DataFrame:
    """Sum the vectors in the target's bucket for each hash, then average over the hashes.

    `collisions` counts those entries per hash. `pooled_unit` L2-normalises each sum first.
    """
    if n_hashes * bits_per_hash > len(planes.matrix):
        raise ValueError(
            f"{n_hashes} hashes of {bits_per_hash} bits need more hash planes"
        )
    masks = [((1 << bits_per_hash) - 1) << (i * bits_per_hash) for i in range(n_hashes)]

    def compute(chunk: GatheredChunk) -> Columns:
        differences = planes.differences(chunk)
        counts, sums = [], []
        for mask in masks:
            collides = (differences & mask) == 0
            layout = chunk.shape.where(collides)
            counts.append(layout.lengths)
            sums.append(layout.sum(chunk.catalogue.matrix[chunk.slots[collides]]))
        norms = np.linalg.norm(sums, axis=2, keepdims=True)
        return {
            "collisions": from_matrix(np.stack(counts, axis=1)),
            "pooled": from_matrix(np.mean(sums, axis=0)),
            "pooled_unit": from_matrix(
                np.mean(sums / np.where(norms > 0, norms, 1), axis=0)
            ),
        }

    return histories.map(
        compute,
        "collisions array<int>, pooled array<double>, pooled_unit array<double>",
    )


def compute_hashed_recall(
    histories: VectorLists, planes: HashPlanes, k: int, bit_counts: Sequence[int]
) -> DataFrame:
    """Compute the mean recall@k of hashed search against exact search for each `hash_bits` value.

    Only samples with a target vector and more than k entries count, as the searches cannot differ
    on the others.
    """

    def compute(chunk: GatheredChunk) -> Columns:
        in_exact_top_k = np.zeros(len(chunk.slots), np.int64)
        in_exact_top_k[chunk.shape.smallest(-chunk.target_products(), k)[1]] = 1
        differences = planes.differences(chunk)
        columns = {"counted": (chunk.shape.lengths > k) & (chunk.target_slots >= 0)}
        for bits in bit_counts:
            layout, nearest = chunk.shape.smallest(
                np.bitwise_count(differences % (1 << bits)), k
            )
            columns[f"found_{bits}"] = layout.sum(in_exact_top_k[nearest])
        return columns

    long_histories = replace(
        histories, rows=histories.rows.where(f"size(entries) > {k}")
    )
    schema = ", ".join(
        ["counted boolean", *(f"found_{bits} int" for bits in bit_counts)]
    )
    recall_exprs = [
        sql.struct(
            hash_bits=str(bits), n_samples="count(*)", recall=f"avg(found_{bits}) / {k}"
        )
        for bits in bit_counts
    ]
    eligible_df = long_histories.map(compute, schema).where("counted")
    return eligible_df.selectExpr(f"{sql.array(recall_exprs)} AS recalls").selectExpr(
        "inline(recalls)"
    )
