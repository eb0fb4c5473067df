"""Interpolated Kneser-Ney character n-gram models, fit in Spark and held as sorted hash arrays."""

from __future__ import annotations

import itertools
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    left,
    lit,
    right,
    sort_array,
    struct,
    substr,
)
from pyspark.sql.pandas.types import to_arrow_schema

from rankloom.llm.support import (
    Batches,
    Workspace,
    lengths_to_offsets,
    map_stream,
    concat_ranges,
    slices_by_weight,
    store,
)
from rankloom.session import BROADCAST_BYTES
from rankloom.tasks import Columns, to_nullable_schema, to_arrow_table

SPACE = ord(" ")
# Approximate chunk size for processing texts. The n-gram context resets at each chunk boundary.
CHUNK_CHARS = 2**20
# An n-gram's hash is the dot product of its code points, last character first, with these values.
HASH_MULTIPLIERS = np.random.PCG64(0).random_raw(16) | np.uint64(1)
# Upper bound on model size per n-gram: a hash and a value for both the n-gram and its context.
ENTRY_BYTES = 32


@cache
def _build_case_fold_table(size: int) -> np.ndarray:
    """Map code points below `size` to lowercase for letters and marks, and to a space otherwise."""
    chars = (
        c if unicodedata.category(c)[0] in "LM" else " " for c in map(chr, range(size))
    )
    return np.fromiter((ord(c.lower()[0]) for c in chars), np.uint32, size)


def _hashes(grams: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Left-padding with zeros does not change the hash."""
    hashes = np.zeros(len(grams), np.uint64)
    for column, multiplier in zip(grams.T[::-1], HASH_MULTIPLIERS):
        hashes += column * multiplier
    return hashes


def _to_code_points(grams: pa.Array | pa.ChunkedArray, order: int) -> np.ndarray:
    padded = "".join(gram.rjust(order, "\0") for gram in grams.to_pylist())
    return np.frombuffer(padded.encode("utf-32-le"), np.uint32).reshape(-1, order)


def _ngram_context() -> Column:
    return left("gram", F.length("gram") - 1)


@dataclass(frozen=True)
class NgramChunk:
    """A chunk's distinct n-grams, plus the text index and n-gram index of each scored character."""

    grams: np.ndarray
    text_of: np.ndarray
    gram_of: np.ndarray


def extract_ngrams(texts: Sequence[str], order: int) -> Iterator[NgramChunk]:
    """Yield n-gram chunks from texts normalized to lowercase words and left-padded with spaces.

    After normalization, each word is followed by exactly one space.
    """
    splits = [
        (i, pos)
        for i, text in enumerate(texts)
        for pos in range(0, len(text), CHUNK_CHARS)
    ]
    segments = [
        f"{' ' * order}{texts[i][pos : pos + CHUNK_CHARS]} " for i, pos in splits
    ]
    text_ids = np.array([i for i, _ in splits])
    lengths = np.fromiter(map(len, segments), np.int64)
    for chunk_slice in slices_by_weight(lengths, CHUNK_CHARS):
        code_points = np.frombuffer(
            "".join(segments[chunk_slice]).encode("utf-32-le"), np.uint32
        )
        code_points = _build_case_fold_table(
            min(0x110000, 1 << int(code_points.max()).bit_length())
        ).take(code_points)
        starts = lengths_to_offsets(lengths[chunk_slice])[:-1]
        score_mask = code_points != SPACE
        score_mask[1:] |= code_points[:-1] != SPACE
        keep_mask = score_mask.copy()
        keep_mask[concat_ranges(starts, np.full(len(starts), order))] = True
        windows = sliding_window_view(code_points[keep_mask], order)
        is_scored = score_mask[keep_mask][order - 1 :]
        encoded = pc.dictionary_encode(pa.array(_hashes(windows)[is_scored]))
        gram_indices = encoded.indices.to_numpy()
        window_indices = np.empty(len(encoded.dictionary), np.int64)
        window_indices[gram_indices] = np.flatnonzero(is_scored)
        text_indices = np.repeat(
            text_ids[chunk_slice], np.add.reduceat(score_mask, starts, dtype=np.int64)
        )
        yield NgramChunk(windows[window_indices], text_indices, gram_indices)


@dataclass(frozen=True)
class SortedHashTable:
    """Values sorted by hash and looked up with binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of_sums(cls, hashes: np.ndarray, values: np.ndarray) -> SortedHashTable:
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        return cls(unique_hashes, np.bincount(inverse, values))

    def get(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], 0.0)


@dataclass(frozen=True)
class CharNgramModel:
    """`shares` holds each n-gram's discounted conditional probability, and `taken` their sum per
    context. The remaining mass backs off to the next shorter context, and finally to `uniform`.
    """

    shares: SortedHashTable
    taken: SortedHashTable
    uniform: float

    @classmethod
    def of(cls, entries: pa.Table, order: int, alphabet_size: int) -> CharNgramModel:
        grams = _to_code_points(entries["gram"], order)
        discounted_probs = entries["share"].to_numpy()
        return cls(
            SortedHashTable.of_sums(_hashes(grams), discounted_probs),
            SortedHashTable.of_sums(_hashes(grams[:, :-1]), discounted_probs),
            1 / (alphabet_size + 1),
        )

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last character given its context."""
        probability = np.full(len(grams), self.uniform)
        for start in reversed(range(grams.shape[1])):
            backoff_weight = 1 - self.taken.get(_hashes(grams[:, start:-1]))
            probability = (
                self.shares.get(_hashes(grams[:, start:]))
                + backoff_weight * probability
            )
        return -np.log2(probability)


@dataclass(frozen=True)
class DistributedModels:
    """Models too large to broadcast, stored as a DataFrame. Iteration yields their languages.

    `table` has columns (model, is_context, hash, value) and holds the `shares` and `taken` of each
    language's `CharNgramModel`. `model` is the index into `languages`.
    """

    languages: list[str]
    table: DataFrame
    uniform: float

    def __iter__(self) -> Iterator[str]:
        return iter(self.languages)


Models = dict[str, CharNgramModel] | DistributedModels


def cross_entropies(
    texts: Sequence[str], models: Sequence[CharNgramModel], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's scored character count and its bits per character under each model."""
    lengths = np.zeros(len(texts), np.int64)
    bits = np.zeros((len(texts), len(models)))
    for chunk in extract_ngrams(texts, order):
        lengths += np.bincount(chunk.text_of, minlength=len(texts))
        for model_idx, model in enumerate(models):
            surprisals = model.bits(chunk.grams).take(chunk.gram_of)
            bits[:, model_idx] += np.bincount(chunk.text_of, surprisals, len(texts))
    return lengths, bits / np.maximum(lengths, 1)[:, None]


def score_texts(
    texts_df: DataFrame, key_ddl: str, models: Models, order: int
) -> DataFrame:
    """Return the first column, declared by `key_ddl`, and each text's length and cross-entropies."""
    schema = f"{key_ddl}, length long, entropies array<double>"
    if isinstance(models, DistributedModels):
        with Workspace(texts_df.sparkSession, "text-blocks") as workspace:
            blocks_df = workspace.store(
                _assign_blocks(texts_df, key_ddl, len(models.languages))
            )
            return store(
                _score_blocks(blocks_df, models, order, schema), "cross-entropies"
            )
    broadcast_models = texts_df.sparkSession.sparkContext.broadcast(
        list(models.values())
    )

    def score_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield _score_batch(batch, broadcast_models.value, order)

    return map_stream(texts_df, score_batches, schema)


def _score_batch(
    batch: pa.RecordBatch | pa.Table, models: Sequence[CharNgramModel], order: int
) -> Columns:
    lengths, bits = cross_entropies(batch["text"].to_pylist(), models, order)
    entropies = pa.ListArray.from_arrays(
        np.arange(len(bits) + 1) * bits.shape[1], bits.ravel()
    )
    return {batch.column_names[0]: batch[0], "length": lengths, "entropies": entropies}


def _assign_blocks(texts_df: DataFrame, key_ddl: str, n_languages: int) -> DataFrame:
    """Assign whole texts to blocks, which shrink as more languages add entries per n-gram."""
    block_chars = max(1, min(CHUNK_CHARS, 8 * CHUNK_CHARS // n_languages))

    def add_block_ids(batches: Batches) -> Iterator[Columns]:
        block_ids = itertools.count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for block_slice in slices_by_weight(
                pc.utf8_length(batch["text"]).to_numpy(), block_chars
            ):
                rows = batch[block_slice]
                block_col = pa.repeat(next(block_ids), len(rows))
                yield {**dict(zip(rows.column_names, rows.columns)), "block": block_col}

    return map_stream(texts_df, add_block_ids, f"{key_ddl}, text string, block long")


def _score_blocks(
    blocks_df: DataFrame, models: DistributedModels, order: int, schema: str
) -> DataFrame:
    """Join each block by hash to all model entries its texts may need, then score the block."""
    n_models = len(models.languages)
    uniform = models.uniform
    arrow_schema = to_arrow_schema(to_nullable_schema(schema))

    def emit_lookup_keys(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            grouped = pa.table(batch).group_by("block", use_threads=False)
            for group in grouped.aggregate([("text", "list")]).to_pylist():
                hashes = np.empty(0, np.uint64)
                for chunk in extract_ngrams(group["text_list"], order):
                    subgrams = (
                        chunk.grams[:, start:end]
                        for start in range(order)
                        for end in (-1, None)
                    )
                    hashes = np.union1d(
                        hashes, np.concatenate([*map(_hashes, subgrams)])
                    )
                yield {
                    "block": np.full(len(hashes), group["block"]),
                    "hash": hashes.view(np.int64),
                }

    def score_block(texts: pa.Table, entries: pa.Table) -> pa.Table:
        tables = _build_hash_tables(entries, n_models)
        block_models = [
            CharNgramModel(*pair, uniform) for pair in zip(tables[::2], tables[1::2])
        ]
        return to_arrow_table(_score_batch(texts, block_models, order), arrow_schema)

    lookup_keys_df = map_stream(
        blocks_df.select("block", "text"), emit_lookup_keys, "block long, hash long"
    )
    entries_df = lookup_keys_df.join(models.table, "hash")
    return (
        blocks_df.groupBy("block")
        .cogroup(entries_df.groupBy("block"))
        .applyInArrow(score_block, schema)
    )


def _build_hash_tables(entries: pa.Table, n_models: int) -> list[SortedHashTable]:
    """Build the `shares` and `taken` tables of each model, interleaved in model order.

    Entries are deduplicated because a block that spans batches can fetch them more than once.
    """
    table_ids = 2 * entries["model"].to_numpy() + entries["is_context"].to_numpy()
    hashes = entries["hash"].to_numpy().view(np.uint64)
    values = entries["value"].to_numpy()
    offsets = lengths_to_offsets(np.bincount(table_ids, minlength=2 * n_models))
    tables = []
    for rows in np.split(np.argsort(table_ids), offsets[1:-1]):
        unique_hashes, first_indices = np.unique(hashes[rows], return_index=True)
        tables.append(SortedHashTable(unique_hashes, values[rows[first_indices]]))
    return tables


def count_ngrams(texts_df: DataFrame, order: int) -> DataFrame:
    """Aggregate (lang, fold, text) rows to (lang, fold, gram, n), pre-aggregating per chunk."""

    def count_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            grouped = pa.table(batch).group_by(["lang", "fold"], use_threads=False)
            for group in grouped.aggregate([("text", "list")]).to_pylist():
                for chunk in extract_ngrams(group.pop("text_list"), order):
                    grams = np.ascontiguousarray(chunk.grams).view(f"<U{order}").ravel()
                    keys = {
                        name: pa.repeat(key, len(grams)) for name, key in group.items()
                    }
                    yield {**keys, "gram": grams, "n": np.bincount(chunk.gram_of)}

    partial_counts_df = map_stream(
        texts_df, count_batches, "lang string, fold boolean, gram string, n long"
    )
    return partial_counts_df.groupBy("lang", "fold", "gram").agg(F.sum("n").alias("n"))


def estimate_models(
    counts_df: DataFrame,
    order: int,
    workspace: Workspace,
    store_fn: Callable[[DataFrame], DataFrame],
) -> Models:
    """Estimate one model per language, sorted by name, from highest-order (lang, gram, n) counts.

    Lower orders use continuation counts, the number of distinct preceding characters. No n-grams
    are pruned. Models too large to broadcast stay in a DataFrame, materialized by `store_fn`, and
    produce the same scores.
    """
    gram, n = col("gram"), col("n")
    top_order_df = counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    suffixes = array(*(right(gram, lit(length)) for length in range(2, order + 1)))
    suffixes_df = counts_df.select("lang", explode(suffixes).alias("gram")).distinct()
    lower_order_df = suffixes_df.groupBy(
        "lang", substr(gram, lit(2)).alias("gram")
    ).agg(count("*"))
    # Each window partition is bounded by the alphabet size.
    context_window = Window.partitionBy("lang", _ngram_context())
    entries_df = workspace.store(
        top_order_df.union(lower_order_df).withColumns(
            {"length": F.length(gram), "total": F.sum(n).over(context_window)}
        )
    )
    n1 = count_if(n == 1) + 1
    n2 = count_if(n == 2) + 1
    discounts_df = workspace.lookup(
        entries_df.groupBy("lang", "length").agg((n1 / (n1 + 2 * n2)).alias("discount"))
    )
    probs_df = entries_df.join(discounts_df, ["lang", "length"]).select(
        "lang", "gram", ((n - col("discount")) / col("total")).alias("share")
    )
    if ENTRY_BYTES * entries_df.count() > max(
        BROADCAST_BYTES.of(counts_df.sparkSession), 0
    ):
        unigrams_df = entries_df.where("length = 1")
        lang_names, alphabet_size = unigrams_df.agg(
            collect_set("lang"), count_distinct(gram)
        ).first()
        languages = sorted(lang_names)
        model_df = store_fn(_build_model_table(probs_df, languages, order))
        return DistributedModels(languages, model_df, 1 / (alphabet_size + 1))
    table = probs_df.toArrow().sort_by("gram")
    alphabet = pc.unique(
        table["gram"].filter(pc.equal(pc.utf8_length(table["gram"]), 1))
    )
    return {
        lang: CharNgramModel.of(
            table.filter(pc.field("lang") == lang), order, len(alphabet)
        )
        for lang in sorted(pc.unique(table["lang"]).to_pylist())
    }


def _build_model_table(
    probs_df: DataFrame, languages: list[str], order: int
) -> DataFrame:
    """Build the table for `DistributedModels`.

    Each context is summed in sorted n-gram order so that rounding matches `CharNgramModel`.
    """
    sorted_probs = sort_array(collect_list(struct("gram", "share")))["share"]
    context_sums_df = probs_df.groupBy("lang", _ngram_context().alias("context")).agg(
        aggregate(sorted_probs, lit(0.0), lambda acc, prob: acc + prob)
    )
    entries_df = probs_df.withColumn("is_context", lit(False)).union(
        context_sums_df.withColumn("is_context", lit(True))
    )

    def encode_entries(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "model": pc.index_in(batch["lang"], pa.array(languages)),
                "is_context": batch["is_context"],
                "hash": _hashes(_to_code_points(batch["gram"], order)).view(np.int64),
                "value": batch["share"],
            }

    return map_stream(
        entries_df,
        encode_entries,
        "model int, is_context boolean, hash long, value double",
    )
