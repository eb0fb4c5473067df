"""Word shingle sets and their MinHash half keys for tensored LSH banding."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from rankloom.llm.support import (
    Batches,
    lengths_to_offsets,
    map_stream,
    or_empty,
    slices_by_weight,
)
from rankloom.tasks import Columns

# Number of shingles hashed at a time, small enough to fit in the CPU cache.
SHINGLE_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class TensoredBands:
    """LSH banding with two collections of `halves` half keys, each built from `rows` minhashes.

    Each (left, right) pair of half keys is the key of one hash table (Andoni and Indyk, 2006). The
    defaults give 400 tables of six minhashes from 120 minhashes; standard banding needs 2,400.
    """

    rows: int = 3
    halves: int = 20
    seed: int = 0

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in no table."""
        return 1 - (1 - (1 - similarity**self.rows) ** self.halves) ** 2

    def half_keys(self, hash_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set: its left half keys, then its right ones. Empty sets get zeros."""
        multipliers = (
            np.random.PCG64(self.seed).random_raw(2 * self.halves * self.rows) | 1
        )
        sizes = np.fromiter(map(len, hash_sets), np.int64)
        non_empty = np.flatnonzero(sizes)
        minhashes = np.empty((len(multipliers), len(non_empty)), np.uint64)
        for chunk in slices_by_weight(sizes[non_empty], SHINGLE_BATCH_SIZE):
            hashes = np.concatenate([hash_sets[i] for i in non_empty[chunk]]).view(
                np.uint64
            )
            starts = lengths_to_offsets(sizes[non_empty[chunk]])[:-1]
            permuted = np.empty_like(hashes)
            for row, multiplier in zip(minhashes, multipliers):
                row[chunk] = np.minimum.reduceat(
                    np.multiply(hashes, multiplier, permuted), starts
                )
        combined = np.arange(2 * self.halves, dtype=np.uint64)[:, None]
        for part in np.split(minhashes, self.rows):
            combined = splitmix64(combined + part)
        keys = np.zeros((len(hash_sets), 2 * self.halves), np.int64)
        keys[non_empty] = combined.view(np.int64).T
        return keys


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def shingle_hashes(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct 64-bit hashes of each text's `width`-word shingles, with A-Z lowercased.

    A text with fewer than `width` words yields a single shingle, and one with no words yields none.
    """
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    )
    encoded = pc.dictionary_encode(word_lists.flatten().cast(pa.binary()))
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    word_hashes = vocab_hashes.take(encoded.indices.to_numpy())
    empty_hash = xxhash.xxh3_64_intdigest(b"")
    weights = splitmix64(np.arange(1, width + 1, dtype=np.uint64)) | 1
    n_shingles = max(len(word_hashes) - width + 1, 0)
    shingles = splitmix64(
        sum(
            word_hashes[i : i + n_shingles] * weight for i, weight in enumerate(weights)
        )
    )

    def get_distinct_hashes(start: int, end: int) -> np.ndarray:
        if start == end or word_hashes[start] == empty_hash:
            return word_hashes[:0]
        if end - start < width:
            return splitmix64(
                (word_hashes[start:end] * weights[: end - start]).sum(keepdims=True)
            )
        sorted_hashes = np.sort(shingles[start : end - width + 1])
        return sorted_hashes[
            np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
        ]

    return [
        get_distinct_hashes(*bounds).view(np.int64)
        for bounds in pairwise(word_lists.offsets.to_pylist())
    ]


def compute_minhash_signatures(
    docs: DataFrame, width: int, bands: TensoredBands
) -> DataFrame:
    """Return (doc_id, n_shingles, digest, halves) per row. Equal sets share a 128-bit digest."""

    def compute_signatures(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            hash_sets = shingle_hashes(batch["text"], width)
            keys = bands.half_keys(hash_sets)
            yield {
                "doc_id": batch["doc_id"],
                "n_shingles": list(map(len, hash_sets)),
                "digest": [
                    xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in hash_sets
                ],
                "halves": pa.FixedSizeListArray.from_arrays(
                    keys.ravel(), keys.shape[1]
                ),
            }

    schema = "doc_id long, n_shingles long, digest binary, halves array<long>"
    return map_stream(
        docs.select("doc_id", or_empty("text").alias("text")),
        compute_signatures,
        schema,
    )


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return (doc_id, shingles) per row, where `shingles` holds the distinct shingle hashes."""

    def compute_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            hash_sets = pa.array(
                shingle_hashes(batch["text"], width), pa.list_(pa.int64())
            )
            yield {"doc_id": batch["doc_id"], "shingles": hash_sets}

    texts = docs.select("doc_id", or_empty("text").alias("text"))
    return map_stream(texts, compute_shingles, "doc_id long, shingles array<long>")
