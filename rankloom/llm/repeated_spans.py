"""Exact substring deduplication with suffix arrays (Lee et al., 2022).

Removes all but the first occurrence of long byte strings. A suffix array and an LCP array are built
for each shard of the corpus to find the duplicates within it. The shards' sorted runs are then
merged by binary search. Merging all pairs of shards would be quadratic, so runs are partitioned by
anchor (minimizer hash): equal strings have equal anchors and are shuffled to the same task. A first
pass over the anchors alone finds those that occur more than once. Only windows with such an anchor
can be duplicates, so only their bytes are sorted and shuffled.

Hashes are used only for partitioning. Every match is verified by comparing the bytes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    greatest,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type

from rankloom.llm import shards
from rankloom.llm.suffix_arrays import MAX_BYTES
from rankloom.llm.support import (
    Workspace,
    map_stream,
    deduplicate_by_id,
    or_empty,
    store,
)
from rankloom.tasks import to_nullable_schema

# Minimum cost of shuffling and sorting a piece, measured in windows, however small the piece is.
PIECE_OVERHEAD = 80

SPAN_SCHEMA = "doc_id long, start int, end int"
SPAN_REMOVAL_SCHEMA = (
    "spans array<struct<start: int, end: int>>, kept binary, text string"
)


def repeated_spans(
    docs: DataFrame,
    window: int = 100,
    shard_bytes: int = 2**18,
    merge_windows: int = 80_000,
) -> DataFrame:
    """Return (doc_id, start, end) byte ranges, possibly overlapping, covering all repeated windows.

    A window of `window` UTF-8 bytes is repeated if it also occurs in a document with a smaller id,
    or earlier in the same document. An anchor whose load exceeds `merge_windows` windows is split
    across several tasks. Neither `merge_windows` nor `shard_bytes` affects the result.
    """
    if not 8 <= window <= shard_bytes <= MAX_BYTES:
        raise ValueError(f"need 8 <= window <= shard_bytes <= {MAX_BYTES}")
    shard_options = {"window": window, "size": shard_bytes}
    texts = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), "text"
    )
    text_bytes = or_empty("text").cast("binary").alias("bytes")
    with Workspace(docs.sparkSession, "repeated-spans") as workspace:
        anchors = map_stream(
            texts.select(
                "doc_id", text_bytes, lit(None).cast("array<int>").alias("shared")
            ),
            partial(shards.list_anchors, **shard_options),
            "route long, doc_id long, start int, recurs boolean",
        )
        n_shards = count("*").over(Window.partitionBy("route"))
        shared_starts = workspace.store(
            anchors.withColumn("n_shards", n_shards)
            .where("recurs OR n_shards > 1")
            .groupBy("doc_id")
            .agg(collect_set("start").alias("shared"))
        )
        candidates = (
            deduplicate_by_id(texts)
            .join(shared_starts, "doc_id")
            .sortWithinPartitions("doc_id")
        )
        shard_output = workspace.store(
            map_stream(
                candidates.select("doc_id", text_bytes, "shared"),
                partial(shards.sort_shards, **shard_options),
                f"{SPAN_SCHEMA}, anchor long, bytes binary, run binary",
            )
        )
        pieces = _partition_by_anchor(
            shard_output.where("end IS NULL").drop("end"),
            window,
            merge_windows,
            workspace,
        )
        cross_shard = map_stream(
            pieces, partial(shards.merge_pieces, window=window), SPAN_SCHEMA
        )
        return store(
            shard_output.where("end IS NOT NULL")
            .select(cross_shard.columns)
            .union(cross_shard),
            "spans",
        )


def _partition_by_anchor(
    pieces: DataFrame, window: int, merge_windows: int, workspace: Workspace
) -> DataFrame:
    """Repartition pieces by anchor and sort them in corpus order, splitting hot anchors into parts."""
    load = F.sum(greatest(length("run"), lit(PIECE_OVERHEAD)))
    n_parts = ceil(load / merge_windows).alias("n_parts")
    hot_anchors = workspace.lookup(
        pieces.groupBy("anchor").agg(n_parts).where("n_parts > 1")
    )
    split_pieces = map_stream(
        pieces.join(hot_anchors, "anchor", "left"),
        partial(shards.split_runs, window=window),
        "anchor long, part long, doc_id long, start int, bytes binary, run binary",
    )
    partitioned = split_pieces.repartition("anchor", "part")
    return partitioned.sortWithinPartitions("anchor", "part", "doc_id", "start")


def remove_repeated_spans(docs: DataFrame, **options) -> DataFrame:
    """Return (doc_id, n_bytes, spans, kept, text) per document, with its `repeated_spans` removed.

    `spans` holds the maximal removed byte ranges and `kept` the remaining bytes. A span boundary
    can fall inside a multi-byte character; `text` is `kept` without such partial characters.

    Null text is treated as empty. Rows with a null id cannot be ordered and are dropped. Rows with
    the same id are deduplicated, keeping the greatest text. Other columns are ignored.
    """
    with_removals = _with_span_removals(
        docs.select("doc_id", or_empty("text").alias("text")), options
    )
    text = col("doc.text")
    return with_removals.select(
        "doc_id",
        octet_length(text).cast("long").alias("n_bytes"),
        coalesce("cut.spans", array()).alias("spans"),
        coalesce("cut.kept", text.cast("binary")).alias("kept"),
        coalesce("cut.text", text).alias("text"),
    )


def deduplicate_substrings(docs: DataFrame, **options) -> DataFrame:
    """Return `docs` with the texts from `remove_repeated_spans`, dropping those it makes blank."""
    retained = _with_span_removals(docs, options).where(
        r"cut.text IS NULL OR cut.text RLIKE r'\S'"
    )
    updated_doc = col("doc").withField("text", coalesce("cut.text", "doc.text"))
    return retained.select(updated_doc.alias("doc")).select("doc.*")


def _with_span_removals(docs: DataFrame, options: dict) -> DataFrame:
    """Return (doc_id, doc, cut), where `cut` is null for a document without repeated spans."""
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    spans = (
        repeated_spans(docs, **options)
        .groupBy("doc_id")
        .agg(sorted_spans.alias("spans"))
    )
    unique_docs = deduplicate_by_id(docs).select("doc_id", struct("*").alias("doc"))
    affected_bytes = when(col("spans").isNotNull(), col("doc.text").cast("binary"))
    removal = _remove_spans_column(affected_bytes, col("spans"))
    return unique_docs.join(spans, "doc_id", "left").select(
        "doc_id", "doc", removal.alias("cut")
    )


def _remove_spans_column(content: Column, spans: Column) -> Column:
    schema = to_nullable_schema(SPAN_REMOVAL_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def remove_spans_udf(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(contents.to_pylist(), span_lists)
        removals = [
            _remove_spans(data, doc_spans.values) if data else None
            for data, doc_spans in rows
        ]
        return pa.array(removals, arrow_type)

    # Mark the UDF nondeterministic, or Catalyst evaluates it twice when its result is filtered on.
    return remove_spans_udf.asNondeterministic()(content, spans)


def _remove_spans(data: bytes, spans: pa.StructArray) -> dict:
    starts = spans.field("start").to_numpy()
    ends = np.maximum.accumulate(spans.field("end").to_numpy())
    has_gap = starts[1:] > ends[:-1]
    starts, ends = (
        starts[np.r_[True, has_gap]].tolist(),
        ends[np.r_[has_gap, True]].tolist(),
    )
    kept_chunks = [
        data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])
    ]
    return {
        "spans": list(zip(starts, ends)),
        "kept": b"".join(kept_chunks),
        "text": "".join(chunk.decode(errors="ignore") for chunk in kept_chunks),
    }
