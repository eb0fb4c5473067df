import random
import re
from collections import Counter

from pyspark.sql.functions import col

from rankloom.llm.decision_lists import RuleLearningConfig, first_match
from rankloom.llm.quality import drop_low_quality, evaluate_quality, text_statistics
from rankloom.tasks import create_local_df
from tests.llm.support import (
    assert_no_python_udfs,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def reference_text_stats(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "A", "#😀", " ", " ", " ", "\n", "\r\n", "\v", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(200)]
    texts += [None, "", " \n \n", "a a a a", "a b c a b", generate_text(0, 60_000)]
    stats_df = text_statistics(
        with_conflicting_columns(documents(spark, enumerate(texts)), "words n_words")
    )
    assert_no_python_udfs(stats_df)
    for i, r in collect_by_id(stats_df).items():
        actual = r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words
        assert actual == reference_text_stats(texts[i] or "")


def test_sequential_covering_recovers_true_rules_from_noisy_labels(spark):
    rng = random.Random(1)
    points = [[rng.uniform(1, 10) for _ in range(3)] for _ in range(3000)]
    true_labels = [x > 8 or (y < 3 and z > 5) for x, y, z in points]
    rows = [
        (*p, true_label, true_label != (rng.random() < 0.02))
        for p, true_label in zip(points, true_labels)
    ]
    schema = "x double, y double, z double, truth boolean, label boolean"
    rules = RuleLearningConfig().learn(
        create_local_df(spark, rows[:2000], schema), "xyz", col("label")
    )
    assert 2 <= len(rules) <= 5 and max(len(rule.conditions) for rule in rules) > 1
    holdout_df = create_local_df(spark, rows[2000:], schema)
    assert holdout_df.where(first_match(rules).isNotNull() != col("truth")).count() < 30
    assert (
        holdout_df.where(str(rules[0])).count()
        == holdout_df.where(rules[0].covers()).count()
    )


def test_learned_rules_drop_only_low_quality_documents_including_unlabelled(spark):
    texts = [
        generate_text(i, 80).replace(" ", "## " if i % 4 == 0 else " ")
        for i in range(120)
    ]
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (2, texts[0]),
        (None, texts[3]),
        (None, texts[4]),
    ]
    rows += [
        (200, None),
        (201, ""),
        (202, generate_text(0, 49)),
        (203, "one two three " * 40),
    ]
    labels = [(i, int(i % 4 > 0)) for i in range(60)] + [(1, 0), (70, None), (None, 0)]
    docs = with_conflicting_columns(documents(spark, rows), "kept text_hash quality")
    filtered_df = drop_low_quality(docs, create_local_df(spark, labels, LABEL_SCHEMA))
    assert filtered_df.columns == docs.columns
    expected = [row for row in rows if (row[0] or 0) < 200 and "#" not in row[1]]
    assert Counter((r.doc_id, r.text) for r in filtered_df.collect()) == Counter(
        expected
    )


def test_only_base_rules_apply_without_labels(spark):
    unique_words = [f"w{i}" for i in range(80)]
    half_repeated = unique_words[:75] + unique_words[:25]
    over_half_repeated = unique_words[:74] + unique_words[:26]
    rows = enumerate(
        " ".join(words)
        for words in (
            unique_words[:50],
            unique_words[:49],
            half_repeated,
            over_half_repeated,
        )
    )
    empty_labels_df = create_local_df(spark, [], LABEL_SCHEMA)
    actual = collect_by_id(evaluate_quality(documents(spark, rows), empty_labels_df))
    assert [(actual[i].base_failed, actual[i].kept) for i in range(4)] == [
        (0, 1),
        (1, 0),
    ] * 2
    assert evaluate_quality(documents(spark, []), empty_labels_df).collect() == []
