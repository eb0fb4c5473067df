"""Pooling operators that reduce a list of vectors to one vector. An empty list yields zeros."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame

from rankloom.functions.numbers import EPSILON
from rankloom.functions.ragged import from_matrix
from rankloom.operators.vector_lists import GatheredChunk, VectorLists
from rankloom.tasks import Columns


def pool_sum_and_mean(vector_lists: VectorLists) -> DataFrame:
    """Compute `n_items`, `sum_vector` and `mean_vector` for each list."""

    def pool_chunk(chunk: GatheredChunk) -> Columns:
        sums = chunk.shape.sum(chunk.vectors)
        return {
            "n_items": chunk.shape.lengths,
            "sum_vector": from_matrix(sums),
            "mean_vector": from_matrix(sums / (chunk.shape.lengths[:, None] + EPSILON)),
        }

    return vector_lists.map(
        pool_chunk, "n_items int, sum_vector array<double>, mean_vector array<double>"
    )


def pool_weighted_sum(vector_lists: VectorLists, weights_col: str) -> DataFrame:
    """Compute `n_items` and `pooled`, the sum weighted by the parallel list `weights_col`.

    Missing and non-finite weights are treated as 0.
    """

    def pool_chunk(chunk: GatheredChunk) -> Columns:
        weights = np.nan_to_num(chunk.along(weights_col), posinf=0, neginf=0)
        pooled = chunk.shape.sum(weights[:, None] * chunk.vectors)
        return {"n_items": chunk.shape.lengths, "pooled": from_matrix(pooled)}

    return vector_lists.map(pool_chunk, "n_items int, pooled array<double>")


def pool_last_and_max(vector_lists: VectorLists, k: int = 1) -> DataFrame:
    """Compute `last_vector` (the last k vectors, concatenated) and the element-wise `max_vector`."""

    def pool_chunk(chunk: GatheredChunk) -> Columns:
        last_k = chunk.shape.padded(chunk.vectors, k, "pre")
        return {
            "last_vector": from_matrix(last_k.reshape(len(last_k), -1)),
            "max_vector": from_matrix(chunk.shape.reduce(np.maximum, chunk.vectors)),
        }

    return vector_lists.map(
        pool_chunk, "last_vector array<float>, max_vector array<float>"
    )


def target_attention(vector_lists: VectorLists, top_k: int | None = None) -> DataFrame:
    """Compute `n_items` and `interest` by scaled dot-product attention, with the target as the
    query. If `top_k` is set, attend only to that many of the highest-scoring items."""
    scale = math.sqrt(vector_lists.dim)

    def pool_chunk(chunk: GatheredChunk) -> Columns:
        shape = chunk.shape
        vectors = chunk.vectors
        scores = chunk.target_products() / scale
        if top_k:
            shape, selected = shape.smallest(-scores, top_k)
            vectors = vectors[selected]
            scores = scores[selected]
        interest = shape.sum(shape.softmax(scores)[:, None] * vectors)
        return {"n_items": shape.lengths, "interest": from_matrix(interest)}

    return vector_lists.map(pool_chunk, "n_items int, interest array<double>")
