import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankloom.llm import shards
from rankloom.llm.repeated_spans import deduplicate_substrings, remove_repeated_spans
from rankloom.llm.shards import (
    SentAnchorCounter,
    SentPieceCache,
    list_anchors,
    sort_shards,
)
from rankloom.llm.suffix_arrays import compute_lcp_array, suffix_array, window_anchors
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

BYTE_CHUNKS = st.sampled_from([b"\0", b"a", b"\xff", b"aaaaaaaaa"])
REPETITIVE_CHUNK_LISTS = st.lists(BYTE_CHUNKS, min_size=1, max_size=90)


@settings(database=None, deadline=None, max_examples=200)
@given(REPETITIVE_CHUNK_LISTS.map(b"".join), st.sampled_from([8, 10, 20, 33, 1000]))
def test_suffix_and_lcp_arrays_match_naive_sort(text, depth):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, depth)
    prefixes = [text[i : i + depth] for i in order]
    assert sorted(order) == list(range(len(text))) and prefixes == sorted(prefixes)
    expected = [0, *(len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:]))]
    assert compute_lcp_array(data, order, depth).tolist() == expected


@pytest.mark.parametrize("window", [8, 31, 32, 100])
def test_anchor_depends_only_on_its_window(window):
    data = np.frombuffer(generate_text(0, 60).encode(), np.uint8)
    expected = [
        window_anchors(data[i : i + window], window)[0]
        for i in range(len(data) - window + 1)
    ]
    assert window_anchors(data, window).tolist() == expected


def reference_removed_spans(texts, window=100):
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[doc_id] = (
            len(data),
            spans,
            bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
        )
    return results


def assert_removed_spans(result_df, texts, window=100):
    actual = {
        i: (row.n_bytes, row.spans, row.kept)
        for i, row in collect_by_id(result_df).items()
    }
    assert actual == reference_removed_spans(texts, window)


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 3000, "merge_windows": 200}])
def test_removed_spans_match_brute_force(spark, options):
    rng = random.Random(0)
    passage = generate_text(1000, 200, "sch")
    texts = [generate_text(i, rng.randint(1, 100)) for i in range(40)] + [
        generate_text(41, 60)
    ] * 40
    for i in range(120):
        start = rng.randrange(300)
        texts.append(
            generate_text(100 + i, 20)
            + passage[start : start + rng.randint(60, 200)]
            + str(i)
        )
    texts += [
        f"{delimiter}{generate_text(n, 50)[:n]}{delimiter}"
        for n in (99, 100, 101)
        for delimiter in "<>"
    ]
    texts += [
        None,
        "",
        "x" * 99,
        "x" * 100,
        "ab" * 4000,
        "\0" * 300,
        generate_text(42, 3000) * 2,
    ]
    rng.shuffle(texts)
    full_text = generate_text(43, 40)[:120]
    texts = dict(enumerate([*texts, full_text[:60], full_text[60:], full_text], -3))
    docs = with_conflicting_columns(
        documents(spark, texts.items()), "spans cut doc row place start"
    )
    assert_removed_spans(remove_repeated_spans(docs, **options), texts)


def test_handles_skewed_anchor_exceeding_merge_capacity(spark):
    rng = random.Random(1)
    hot_substring = min((f"{i:08}" for i in range(3000)), key=_get_first_anchor)
    contexts = ("".join(rng.choices("abcd", k=16)) for _ in range(9000))
    pieces = [f"{context[:8]}{hot_substring}{context[8:]}" for context in contexts]
    texts = {i: " ".join(pieces[i::300]) for i in range(300)}
    result_df = remove_repeated_spans(
        documents(spark, texts.items()), window=14, shard_bytes=4000
    )
    assert_removed_spans(result_df, texts, 14)


def _get_first_anchor(text):
    return window_anchors(np.frombuffer(text.encode(), np.uint8), 8)[0]


def test_task_emits_passage_shared_by_all_shards_only_once():
    passage = generate_text(0, 100).encode()
    shared_offsets = pa.array([range(len(passage))] * 50, pa.list_(pa.int32()))
    batch = pa.record_batch(
        {"doc_id": range(50), "bytes": [passage] * 50, "shared": shared_offsets}
    )
    anchor_batches = list_anchors([batch], 100, len(passage))
    assert (
        max(
            Counter(
                route for anchors in anchor_batches for route in anchors["route"]
            ).values()
        )
        == 2
    )
    output_batches = sort_shards([batch], 100, len(passage))
    pieces = [
        row
        for output in output_batches
        for row in pa.table(output).to_pylist()
        if row["end"] is None
    ]
    assert {piece["doc_id"] for piece in pieces} == {0}


@settings(database=None, deadline=None)
@given(st.lists(st.sets(st.integers(-4, 4), min_size=1), max_size=20))
def test_cache_eviction_never_causes_false_positives(shard_values):
    anchor_counter = SentAnchorCounter(n_slots=3)
    piece_cache = SentPieceCache(capacity=2)
    sent_counts = Counter()
    seen = set()
    for shard in shard_values:
        values = np.array(sorted(shard)) << 16
        for value, is_suppressed in zip(values, anchor_counter.note(values)):
            assert not is_suppressed or sent_counts[value] >= 2
            assert not piece_cache.note(value.tobytes()) or value in seen
            sent_counts[value] += not is_suppressed
            seen.add(value)


def test_drops_partial_characters_and_handles_duplicate_and_null_ids(spark):
    passage = generate_text(0, 40)
    rows = [
        (1, passage + "é"),
        (1, passage + "é"),
        (2, "a"),
        (2, f"z{passage}è!"),
        (3, passage),
    ]
    rows += [(4, None), (None, passage)]
    docs = with_conflicting_columns(documents(spark, rows), "cut doc spans")
    deduplicated_df = deduplicate_substrings(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (1, passage + "é"),
        (2, "z!"),
        (4, None),
    ]


def test_empty_input_returns_no_spans(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def test_suffix_sort_skips_text_that_cannot_repeat(monkeypatch):
    passage, input_sizes = generate_text(0, 40), []
    text = f"{generate_text(1, 2000)}<{passage}>{generate_text(2, 2000)}[{passage}]".encode()

    def make_batches(shared_offsets):
        shared_column = pa.array([shared_offsets], pa.list_(pa.int32()))
        return [
            pa.record_batch({"doc_id": [0], "bytes": [text], "shared": shared_column})
        ]

    def suffix_array_spy(data, depth):
        input_sizes.append(len(data))
        return suffix_array(data, depth)

    monkeypatch.setattr(shards, "suffix_array", suffix_array_spy)
    [anchors] = list_anchors(make_batches(None), 100, len(text))
    spans, _ = sort_shards(
        make_batches(anchors["start"][anchors["recurs"]].tolist()), 100, len(text)
    )
    assert [*zip(spans["start"], spans["end"])] == reference_removed_spans(
        {0: text.decode()}
    )[0][1]
    assert 0 < sum(input_sizes) < len(text) / 10


def test_detects_short_period_repeats_within_single_piece(spark):
    periods = {n: generate_text(n, 60)[:n] for n in range(1, 140)}
    texts = {n: (period * 200)[: 100 + n + n % 3] for n, period in periods.items()}
    assert_removed_spans(remove_repeated_spans(documents(spark, texts.items())), texts)
