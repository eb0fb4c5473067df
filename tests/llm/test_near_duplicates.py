import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rankloom.llm.components import connected_components
from rankloom.llm.near_duplicates import find_near_duplicate_groups
from rankloom.llm.shingles import TensoredBands, shingle_hashes
from rankloom.llm.support import Workspace
from rankloom.tasks import create_local_df
from tests.llm.support import documents, generate_text, with_conflicting_columns


def reference_shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def reference_connected_components(ids, edges):
    components = {i: {i} for i in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[a], components[a])
    return {i: min(component) for i, component in components.items()}


def reference_duplicate_groups(rows):
    shingle_sets = [(i, reference_shingles(text)) for i, text in rows if i is not None]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if a and 175 * len(a & b) >= 75 * (len(a) + len(b))
    ]
    components = reference_connected_components(dict(shingle_sets), edges)
    shingle_counts = dict(sorted((i, len(shingles)) for i, shingles in shingle_sets))
    return sorted(
        (i, shingle_counts[i], min_id, i == min_id) for i, min_id in components.items()
    )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], ["new"], [words[pos], f"x{rng.random()}"]]
        )
    return " ".join(words)


def test_duplicate_groups_match_brute_force(spark, either_plan):
    rng = random.Random(0)
    texts = [generate_text(i, rng.randint(1, 100)) for i in range(60)] + [
        generate_text(100, 80)
    ] * 100
    texts += [
        apply_random_edits(generate_text(101, 120), rng.randint(1, 6), rng)
        for _ in range(150)
    ]
    texts += [
        generate_text(102, 70) + " " + generate_text(200 + i, rng.randint(2, 60))
        for i in range(150)
    ]
    chain_words = generate_text(103, 500).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 12)]
    unique_words = [f"w{i}" for i in range(104)]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:79]),
        " ".join(unique_words[26:]),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "A b",
        "a\tB\n",
        "a b c",
        "É",
        "é",
        "a\xa0b",
        "go " * 9,
    ]
    texts += ["go " * 5, generate_text(104, 40_000), generate_text(104, 39_000)]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        (3, texts[8]),
        (4, generate_text(0, 500)),
        (None, texts[0]),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "component digest kept other size"
    )
    assert sorted(
        find_near_duplicate_groups(docs_df).collect()
    ) == reference_duplicate_groups(rows)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_half_key_collision_rate_matches_jaccard_prediction():
    words_by_pair = [[f"{pair}-{i}" for i in range(84)] for pair in range(500)]
    texts = pa.array(
        [
            " ".join(window)
            for words in words_by_pair
            for window in (words[:74], words[10:])
        ]
    )
    bands = TensoredBands()
    keys = bands.half_keys(shingle_hashes(texts, 5))
    collisions = keys[::2] == keys[1::2]
    assert collisions.mean() == pytest.approx(0.75**3, abs=0.015)
    assert collisions.sum(axis=1).var() == pytest.approx(
        40 * 0.75**3 * (1 - 0.75**3), rel=0.25
    )
    assert all(half.any(axis=1).all() for half in np.hsplit(collisions, 2))
    assert bands.miss_probability(0.75) < 4e-5


def test_connected_components_merge_across_partitions(spark):
    rng = random.Random(0)
    ids = rng.sample(range(1000), 300)
    edges = [*zip(ids[:79], ids[1:80]), *((ids[80], i) for i in ids[80:200])]
    edges += [tuple(rng.sample(ids[200:], 2)) for _ in range(60)]
    with Workspace(spark, "test") as workspace:
        edges_df = create_local_df(spark, edges, "a long, b long")
        results = connected_components(edges_df, workspace, links_per_task=70).collect()
    expected = reference_connected_components(ids, edges)
    assert sorted(results) == sorted(
        (i, min_id) for i, min_id in expected.items() if i != min_id
    )
