"""Per-shard NumPy routines for building suffix arrays and LCP arrays and merging sorted runs."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Two ranks and a position are packed into one integer, so that a single sort refines all groups.
POSITION_BITS = 21
MAX_BYTES = 2**POSITION_BITS - 1
INITIAL_PREFIX_LENGTH = 5
LANE_LENGTH = 32
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _to_uint64_words(data: np.ndarray, byte_order: str, padding: int = 0) -> np.ndarray:
    """Return the eight bytes starting at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, f"{byte_order}u8", padded, strides=(1,))


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions of `data`, sorted by at least the first `depth` bytes of each suffix.

    Uses Larsson and Sadakane's prefix doubling. A suffix's rank is the first slot of its group.
    Each iteration sorts only the groups that are still tied, by the rank `prefix_len` bytes ahead.
    """
    n = len(data)
    if n > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes")
    # The three bits after the prefix encode its length, so shorter suffixes sort before longer ones.
    keys = (
        _to_uint64_words(data, ">") >> 8 * (8 - INITIAL_PREFIX_LENGTH) << 3
    ) | INITIAL_PREFIX_LENGTH
    short_lengths = np.arange(1, min(n + 1, INITIAL_PREFIX_LENGTH))
    keys[n - short_lengths] -= (INITIAL_PREFIX_LENGTH - short_lengths).astype(np.uint64)
    keys = (keys << POSITION_BITS) | np.arange(n, dtype=np.uint64)

    order = np.empty(n, np.int64)
    rank = np.zeros(n + depth, np.uint32)
    slots = np.arange(n, dtype=np.uint32)
    prefix_len = INITIAL_PREFIX_LENGTH
    while len(keys):
        keys.sort()
        positions = (keys & MAX_BYTES).view(np.int64)
        order[slots] = positions
        if prefix_len >= depth:
            break
        keys >>= POSITION_BITS
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_ranks = np.maximum.accumulate(slots * is_group_start[:-1]) + 1
        rank[positions] = group_ranks
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots = slots.take(tied)
        positions = positions.take(tied)
        keys = group_ranks.take(tied).astype(np.uint64) << POSITION_BITS
        keys |= rank[prefix_len:].take(positions)
        keys <<= POSITION_BITS
        keys |= positions.view(np.uint64)
        prefix_len *= 2
    return order


def compute_lcp_array(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor in `order`, capped at `limit`.

    Uses Kasai's algorithm, where each comparison resumes from the previous match length minus one,
    vectorized over many lanes of the text. `order` only needs to be sorted to depth `limit`, so a
    match of that length is reused only if both suffixes advance by one position.
    """
    n = len(data)
    predecessors = np.full(n + -n % LANE_LENGTH, n)
    predecessors[order[1:]] = order[:-1]
    predecessors = np.ascontiguousarray(predecessors.reshape(-1, LANE_LENGTH).T)
    words = _to_uint64_words(data, "<", LANE_LENGTH + 2 * limit + 8).copy()

    def count_matching_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        difference = words.take(left) ^ words.take(right)
        return np.bitwise_count(~difference & (difference - 1)) >> 3

    lcp = np.empty(predecessors.shape, np.min_scalar_type(limit))
    current = np.arange(0, n, LANE_LENGTH)
    match_len = np.zeros(predecessors.shape[1], np.int64)
    for step, previous in enumerate(predecessors):
        match_len -= match_len > 0
        match_len *= (match_len < limit - 1) | (previous == predecessors[step - 1] + 1)
        n_matched = count_matching_bytes(current + match_len, previous + match_len)
        match_len += n_matched
        # The few matches that extend past one 8-byte word are compared up to `limit` in one pass.
        long_lanes = np.flatnonzero((n_matched == 8) & (match_len < limit))
        offsets = match_len[long_lanes, None] + np.arange(0, limit + 8, 8)
        n_matched = count_matching_bytes(
            current[long_lanes, None] + offsets, previous[long_lanes, None] + offsets
        )
        match_len[long_lanes] = np.where(n_matched < 8, offsets + n_matched, limit).min(
            axis=1
        )
        np.minimum(
            match_len, np.maximum(n - np.maximum(current, previous), 0), out=match_len
        )
        lcp[step] = np.minimum(match_len, limit, out=match_len)
        current += 1
    return lcp.T.ravel().take(order)


def substring_hashes(data: np.ndarray, window: int) -> np.ndarray:
    """Hash the anchor-length substring at each position. These hashes are the candidate anchors."""
    hashes = _to_uint64_words(data, "<") * HASH_MULTIPLIER
    hashed_len = 8
    while hashed_len < _anchor_length(window):
        hashes ^= hashes >> 32
        hashes = (
            hashes[:-hashed_len] * HASH_MULTIPLIER + hashes[hashed_len:]
        ) * HASH_MULTIPLIER
        hashed_len *= 2
    return hashes.view(np.int64)


def _anchor_length(window: int) -> int:
    return max(8, 2 ** (window.bit_length() - 2))


def window_anchors(
    data: np.ndarray, window: int, hashes: np.ndarray | None = None
) -> np.ndarray:
    """Return each window's anchor: the minimum hash of its substrings of a third to half its length.

    Equal windows have equal anchors regardless of position, and adjacent windows usually share an
    anchor. These are the minimizers of Schleimer et al. (2003) and Roberts et al. (2004).
    Pass precomputed `substring_hashes` as `hashes` to avoid recomputing them.
    """
    min_hashes = substring_hashes(data, window) if hashes is None else hashes
    n_compared = 1
    while shift := min(n_compared, window - _anchor_length(window) + 1 - n_compared):
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        n_compared += shift
    return min_hashes[: len(data) - window + 1]


def window_hashes(data: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Return a 32-bit hash of the full content of each window at `starts`."""
    words = _to_uint64_words(data, "<")
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, window - 8, 8), window - 8):
        hashes = (hashes + words[starts + offset]) * HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return (hashes * HASH_MULTIPLIER >> 32).view(np.int64)


def window_keys(
    data: np.ndarray, starts: np.ndarray, window: int, tags=0
) -> np.ndarray:
    """Encode windows as fixed-width byte strings that sort by tag, then by content."""
    keys = np.empty(len(starts), [("tag", ">u4"), ("bytes", np.uint8, window)])
    keys["tag"], keys["bytes"] = tags, sliding_window_view(data, window)[starts]
    return keys.view(f"S{4 + window}")


def search(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search `sorted_keys` for `keys`, returning insertion points and a membership mask."""
    insertion_points = np.searchsorted(sorted_keys, keys)
    if not len(sorted_keys):
        return insertion_points, np.zeros(len(keys), bool)
    return insertion_points, sorted_keys.take(insertion_points, mode="clip") == keys


def merge_runs(
    data: np.ndarray,
    starts: np.ndarray,
    runs: np.ndarray,
    groups: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return a mask of the windows at `starts` that also occur in an earlier run of their group.

    `runs` holds each window's run id and `groups` each run's group id, both ascending. The windows
    of a run must be distinct and sorted. Adjacent runs are merged pairwise, by searching the earlier
    run for the windows of the later one, until each group is a single run.
    """
    first_run = np.searchsorted(groups, groups)[runs]
    run_index = runs - first_run
    n_runs = np.bincount(groups)[groups][runs]
    is_repeated = np.zeros(len(starts), bool)
    active = np.arange(len(starts))
    width = 1
    while len(active := active[n_runs[active] > width]):
        is_later = run_index[active] & width > 0
        earlier = active[~is_later]
        later = active[is_later]
        pair_ids = first_run + run_index // (2 * width)
        insertion_points, is_seen = search(
            window_keys(data, starts[earlier], window, pair_ids[earlier]),
            window_keys(data, starts[later], window, pair_ids[later]),
        )
        is_repeated[later[is_seen]] = True
        active = np.insert(earlier, insertion_points[~is_seen], later[~is_seen])
        width = 2 * width
    return is_repeated
