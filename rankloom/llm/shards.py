"""Text shards and the sorted runs of windows that are shuffled between tasks.

A window is a fixed-length byte string within one document. A piece is a range of consecutive
windows with the same anchor (minimizer hash). A piece is serialized as its bytes and a run: the
offsets of its windows that are first occurrences within their shard, in suffix array order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rankloom.llm.suffix_arrays import (
    compute_lcp_array,
    merge_runs,
    search,
    substring_hashes,
    suffix_array,
    window_anchors,
    window_hashes,
    window_keys,
)
from rankloom.llm.support import Batches, lengths_to_offsets, concat_ranges
from rankloom.tasks import Columns

# Maximum windows per piece, so that an offset within a piece fits in one byte.
PIECE_WINDOWS = 256
MERGE_BATCH_SIZE = 2048
# Per-task caches of emitted anchors and pieces. Evictions add shuffle traffic but keep results exact.
ANCHOR_CACHE_SIZE = 2**20
PIECE_CACHE_SIZE = 2**15


@dataclass
class Shard:
    """Concatenated document segments, each with its document id and offset in that document."""

    data: np.ndarray
    bounds: np.ndarray
    doc_ids: np.ndarray
    offsets: np.ndarray
    window: int

    @cached_property
    def starts_window(self) -> np.ndarray:
        """Boolean mask of the positions whose window fits within a single segment."""
        mask = np.ones(len(self.data), bool)
        tail_length = self.window - 1
        mask[
            concat_ranges(
                self.bounds[1:] - tail_length, np.full(len(self.doc_ids), tail_length)
            )
        ] = False
        return mask

    @cached_property
    def _hashes(self) -> np.ndarray:
        return substring_hashes(self.data, self.window)

    @cached_property
    def _anchors(self) -> np.ndarray:
        return window_anchors(self.data, self.window, self._hashes)

    def locate(self, positions: np.ndarray) -> Columns:
        segments = np.searchsorted(self.bounds, positions, "right") - 1
        starts = positions - self.bounds[segments] + self.offsets[segments]
        return {"doc_id": self.doc_ids[segments], "start": starts}

    def spans(self, is_repeated: np.ndarray) -> Columns:
        """Return the byte ranges covered by the windows flagged in `is_repeated`."""
        edges = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        locations = self.locate(edges[::2])
        return locations | {
            "end": locations["start"] + edges[1::2] - edges[::2] + self.window - 1
        }

    def pieces(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, start position and window count of each piece."""
        anchors = self._anchors
        is_valid = self.starts_window[: len(anchors)]
        is_boundary = (anchors[1:] != anchors[:-1]) | (is_valid[1:] != is_valid[:-1])
        edges = np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
        starts = edges[:-1][is_valid[edges[:-1]]]
        ends = edges[1:][is_valid[edges[:-1]]]
        n_pieces = (ends - starts - 1) // PIECE_WINDOWS + 1
        starts = np.repeat(starts, n_pieces) + PIECE_WINDOWS * concat_ranges(
            0, n_pieces
        )
        return (
            anchors[starts],
            starts,
            np.minimum(np.repeat(ends, n_pieces) - starts, PIECE_WINDOWS),
        )

    def may_repeat_itself(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a mask of the pieces that may contain the same window twice.

        Between two equal windows, the anchor substring must slide out of the front of one window
        while the next window still has the same anchor.
        """
        recurrences = np.flatnonzero(
            self._hashes[: len(self._anchors) - 1] == self._anchors[1:]
        )
        return np.searchsorted(recurrences, starts) < np.searchsorted(
            recurrences, starts + lengths - 1
        )

    def distinct_windows(self, is_candidate: np.ndarray) -> np.ndarray:
        """Return the first position of each distinct candidate window, in suffix array order.

        Only the bytes covered by candidate windows are sorted.
        """
        edges = np.flatnonzero(np.diff(is_candidate, prepend=False, append=False))
        starts = edges[::2]
        ends = edges[1::2] + self.window - 1
        ends[:-1] = np.minimum(ends[:-1], starts[1:])
        covered_positions = concat_ranges(starts, ends - starts)
        data = self.data.take(covered_positions)
        order = suffix_array(data, self.window)
        group_ids = np.cumsum(compute_lcp_array(data, order, self.window) < self.window)
        positions = covered_positions.take(order)
        is_selected = is_candidate.take(positions)
        first_positions = np.full(group_ids[-1] + 1, len(self.data))
        np.minimum.at(first_positions, group_ids[is_selected], positions[is_selected])
        return first_positions[first_positions < len(self.data)]


class SentAnchorCounter:
    """Direct-mapped cache of how often a task has emitted each anchor. Collisions evict entries."""

    def __init__(self, n_slots: int = ANCHOR_CACHE_SIZE):
        self._slots = np.zeros(n_slots, [("anchor", np.int64), ("times", np.int8)])

    def note(self, anchors: np.ndarray) -> np.ndarray:
        """Count the given distinct anchors and return a mask of those already counted twice."""
        slot_indices = (anchors >> 16) % len(self._slots)
        entries = self._slots[slot_indices]
        counts = np.where(entries["anchor"] == anchors, entries["times"], 0)
        entries["anchor"], entries["times"] = anchors, np.minimum(counts + 1, 2)
        self._slots[slot_indices] = entries
        return counts == 2


class SentPieceCache:
    """Cache of the bytes of a task's recently emitted pieces. Frequent pieces are never evicted."""

    def __init__(self, capacity: int = PIECE_CACHE_SIZE):
        self._capacity = capacity
        self._newer = set()
        self._older = set()

    def note(self, content: bytes) -> bool:
        """Add a piece to the cache and return whether it was already present."""
        if content in self._newer:
            return True
        is_cached = content in self._older
        if len(self._newer) == self._capacity:
            self._newer, self._older = set(), self._newer
        self._newer.add(content)
        return is_cached


def read_shards(
    batches: Batches, window: int, size: int
) -> Iterator[tuple[Shard, np.ndarray]]:
    """Pack (doc_id, bytes, shared) rows into shards, yielding each with its `shared` positions.

    A document longer than a shard is split into segments that overlap by `window - 1` bytes.
    """
    segments, shared_starts, n_bytes = [], [], 0

    def build_shard() -> tuple[Shard, np.ndarray]:
        doc_ids, offsets, contents = zip(*segments)
        data = np.frombuffer(b"".join(contents), np.uint8)
        bounds = lengths_to_offsets([*map(len, contents)])
        shared_positions = np.concatenate([np.empty(0, np.int64), *shared_starts])
        return (
            Shard(data, bounds, np.array(doc_ids), np.array(offsets), window),
            shared_positions,
        )

    for batch in batches:
        rows = zip(
            batch["doc_id"].to_pylist(), batch["bytes"].to_pylist(), batch["shared"]
        )
        for doc_id, text, shared in rows:
            for offset in range(0, len(text) - window + 1, size - window + 1):
                content = text[offset : offset + size]
                if n_bytes + len(content) > size:
                    yield build_shard()
                    segments, shared_starts, n_bytes = [], [], 0
                if shared.is_valid:
                    starts = shared.values.to_numpy() - offset
                    shared_starts.append(
                        starts[(starts >= 0) & (starts <= len(content) - window)]
                        + n_bytes
                    )
                segments.append((doc_id, offset, content))
                n_bytes += len(content)
    if segments:
        yield build_shard()


def list_anchors(batches: Batches, window: int, size: int) -> Iterator[Columns]:
    """Yield (route, doc_id, start, recurs) for each piece, where `route` is the shuffle key.

    An anchor is used as the key only once per shard and twice per task. That is enough to establish
    that it recurs, so its remaining pieces get salted keys to avoid skew.
    """
    anchor_counter = SentAnchorCounter()
    for shard, _ in read_shards(batches, window, size):
        anchors, starts, lengths = shard.pieces()
        locations = shard.locate(starts)
        distinct = np.unique_all(anchors)
        sent_twice = anchor_counter.note(distinct.values)
        shuffle_keys = anchors + (locations["doc_id"] << 24) + locations["start"]
        shuffle_keys[distinct.indices[~sent_twice]] = distinct.values[~sent_twice]
        recurs = (sent_twice | (distinct.counts > 1))[distinct.inverse_indices]
        yield locations | {
            "route": shuffle_keys,
            "recurs": recurs | shard.may_repeat_itself(starts, lengths),
        }


def sort_shards(batches: Batches, window: int, size: int) -> Iterator[Columns]:
    """Yield each shard's internally repeated spans and shared pieces. Input must be sorted by id.

    A piece whose bytes the task has already emitted is a full duplicate and is emitted as a span.
    """
    piece_cache = SentPieceCache()
    for shard, shared_positions in read_shards(batches, window, size):
        anchors, starts, lengths = shard.pieces()
        shared_pieces = np.flatnonzero(np.isin(starts, shared_positions))
        if not len(shared_pieces):
            continue
        anchors = anchors[shared_pieces]
        starts = starts[shared_pieces]
        lengths = lengths[shared_pieces]
        window_starts = concat_ranges(starts, lengths)
        is_repeated = np.zeros(len(shard.data), bool)
        is_repeated[window_starts] = True
        distinct_starts = shard.distinct_windows(is_repeated)
        is_repeated[distinct_starts] = False
        spans = shard.spans(is_repeated)
        yield spans | dict.fromkeys(
            ("anchor", "bytes", "run"), pa.nulls(len(spans["end"]))
        )

        # Use the smallest dtype: NumPy radix-sorts integers of up to 16 bits in linear time.
        piece_by_position = np.zeros(
            len(shard.data), np.min_scalar_type(len(shared_pieces))
        )
        piece_by_position[window_starts] = np.repeat(
            np.arange(len(shared_pieces)), lengths
        )
        piece_ids = piece_by_position.take(distinct_starts)
        distinct_starts = distinct_starts.take(np.argsort(piece_ids, kind="stable"))
        n_distinct = np.bincount(piece_ids)
        emitted = np.flatnonzero(n_distinct)
        run_lengths = n_distinct[emitted]
        n_bytes = lengths[emitted] + window - 1
        contents = _to_binary(
            shard.data[concat_ranges(starts[emitted], n_bytes)], n_bytes
        )
        runs = _to_binary(
            distinct_starts - np.repeat(starts[emitted], run_lengths), run_lengths
        )
        is_cached = np.fromiter(
            map(piece_cache.note, contents.to_numpy(zero_copy_only=False)), bool
        )
        locations = shard.locate(starts[emitted])
        yield locations | {
            "end": pa.array(locations["start"] + n_bytes, mask=~is_cached),
            "anchor": pa.array(anchors[emitted], mask=is_cached),
            "bytes": pc.if_else(is_cached, None, contents),
            "run": pc.if_else(is_cached, None, runs),
        }


def split_runs(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Hash-partition each piece's windows by content into `n_parts` parts, if `n_parts` is set."""
    for batch in _split_batches(batches):
        is_hot = batch["n_parts"].is_valid()
        unsplit_pieces = batch.filter(pc.invert(is_hot))
        hot_pieces = batch.filter(is_hot)
        yield unsplit_pieces.append_column(
            "part", pa.repeat(0, unsplit_pieces.num_rows)
        )
        if not hot_pieces.num_rows:
            continue
        data, bounds = _from_binary(hot_pieces["bytes"])
        offsets, run_bounds = _from_binary(hot_pieces["run"])
        piece_ids = np.repeat(np.arange(hot_pieces.num_rows), np.diff(run_bounds))
        hashes = window_hashes(data, bounds[piece_ids] + offsets, window)
        parts = hashes % hot_pieces["n_parts"].to_numpy()[piece_ids]
        run_keys = piece_ids << 32 | parts
        order = np.argsort(run_keys, kind="stable")
        _, run_starts, run_lengths = np.unique(
            run_keys[order], return_index=True, return_counts=True
        )
        split_pieces = hot_pieces.drop_columns("run").take(piece_ids[order[run_starts]])
        split_pieces = split_pieces.append_column(
            "run", _to_binary(offsets[order], run_lengths)
        )
        yield split_pieces.append_column("part", pa.array(parts[order[run_starts]]))


def merge_pieces(batches: Batches, window: int) -> Iterator[Columns]:
    """Yield the spans repeated across shards, given pieces sorted by anchor, part, id and start.

    Only the distinct windows of the last (anchor, part) group are carried over between batches.
    """
    last_group_key, carried_keys = None, None
    for batch in _split_batches(batches):
        group_keys = np.column_stack(
            [batch["anchor"].to_numpy(), batch["part"].to_numpy()]
        )
        groups = lengths_to_offsets((group_keys[1:] != group_keys[:-1]).any(axis=1))
        data, bounds = _from_binary(batch["bytes"])
        offsets, run_bounds = _from_binary(batch["run"])
        piece_ids = np.repeat(np.arange(len(groups)), np.diff(run_bounds))
        is_repeated = np.zeros(len(data), bool)
        is_repeated[bounds[piece_ids] + offsets] = True

        # A piece identical to an earlier one is a full duplicate, so it needs no search.
        content_ids = pc.dictionary_encode(batch["bytes"]).indices.to_numpy()
        is_new = np.zeros(len(groups), bool)
        is_new[np.unique(groups * len(groups) + content_ids, return_index=True)[1]] = (
            True
        )
        piece_ids, offsets = piece_ids[is_new[piece_ids]], offsets[is_new[piece_ids]]
        starts = bounds[piece_ids] + offsets
        runs = (np.cumsum(is_new) - 1)[piece_ids]
        is_seen = merge_runs(data, starts, runs, groups[is_new], window)

        starts = starts[~is_seen]
        window_groups = groups[piece_ids[~is_seen]]
        head_starts = starts[window_groups == 0]
        tail_starts = starts[window_groups == groups[-1]]
        is_repeated[starts] = False
        tail_keys = window_keys(data, tail_starts, window)
        if group_keys[0].tolist() == last_group_key:
            is_repeated[head_starts] = search(
                carried_keys, window_keys(data, head_starts, window)
            )[1]
            if groups[-1] == 0:
                tail_keys = np.concatenate(
                    [carried_keys, tail_keys[~is_repeated[tail_starts]]]
                )
        last_group_key = group_keys[-1].tolist()
        carried_keys = np.sort(tail_keys, kind="stable")
        locations = batch["doc_id"].to_numpy(), batch["start"].to_numpy()
        yield Shard(data, bounds, *locations, window).spans(is_repeated)


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, batch.num_rows, MERGE_BATCH_SIZE):
            yield batch.slice(start, MERGE_BATCH_SIZE)


def _to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffers = lengths_to_offsets(lengths).astype(np.int32), values.astype(np.uint8)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, *map(pa.py_buffer, buffers)]
    )


def _from_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(values.to_numpy(zero_copy_only=False)), np.uint8)
    return data, lengths_to_offsets(pc.binary_length(values).to_numpy())
