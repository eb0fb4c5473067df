import math
import random
import string
from collections import Counter

import numpy as np
import pytest

from rankloom.llm.char_models import DistributedModels, cross_entropies
from rankloom.llm.language_id import LanguageIdentifier
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_SETTINGS, session_settings

TRAINING_ROWS = [
    (i, generate_text(i, 40, lang), lang) for i in range(500) for lang in ("ka", "sch")
]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [
        (0, None, "xx"),
        (1, "12 #", "xx"),
        (2, generate_text(0, 50, "vo"), None),
    ]
    labelled_df = with_conflicting_columns(
        documents(spark, TRAINING_ROWS + invalid_rows), "fold gram n"
    )
    return LanguageIdentifier.fit(labelled_df, order=3, false_rejections=0.05)


def extract_trigrams(text):
    padded = f"  {text} "
    return [padded[i : i + 3] for i in range(len(text) + 1)]


def test_models_match_reference_kneser_ney(identifier):
    counts = {
        3: Counter(
            g
            for _, text, lang in TRAINING_ROWS
            if lang == "ka"
            for g in extract_trigrams(text)
        )
    }
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def reference_probability(ngram):
        if not ngram:
            return identifier.models["ka"].uniform
        order_counts = counts[len(ngram)]
        backoff_prob = reference_probability(ngram[1:])
        n1, n2 = (list(order_counts.values()).count(n) + 1 for n in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            n for other, n in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return backoff_prob
        return (
            max(order_counts[ngram] - discount, 0)
            + discount * len(context_counts) * backoff_prob
        ) / sum(context_counts)

    trigrams = extract_trigrams("kamo tuö xyz roro")
    lengths, entropies = cross_entropies(
        ["KAMO, tuÖ 12 xyz\n#roro"], [identifier.models["ka"]], 3
    )
    assert lengths[0] == len(trigrams)
    assert entropies[0, 0] == pytest.approx(
        np.mean([-math.log2(reference_probability(g)) for g in trigrams])
    )


def count_distinct_ngrams(texts, order):
    padded = [f"{' ' * (order - 1)}{text} " for text in texts]
    max_order_ngrams = {
        text[i : i + order] for text in padded for i in range(len(text) - order + 1)
    }
    return len({ngram[start:] for ngram in max_order_ngrams for start in range(order)})


def test_high_cardinality_language_keeps_all_ngrams_among_many_languages(spark):
    # Synthetic data: one language of random letters and many single-word languages.
    random_text = "".join(random.Random(0).choices(string.ascii_lowercase, k=20_000))
    rows = [
        (0, random_text, "rich"),
        *((i, "kaki", f"poor-{i}") for i in range(1, 100)),
    ]
    models = LanguageIdentifier.fit(documents(spark, rows)).models
    assert len(models["rich"].shares.hashes) == count_distinct_ngrams([random_text], 4)


def test_distributed_models_match_broadcast_models(spark, identifier):
    texts = [
        generate_text(i, i % 30, lang)
        for i, lang in enumerate(["ka", "sch", "vo"] * 20)
    ]
    rows = [
        *enumerate([*texts, None, "12 #", generate_text(0, 150_000, "sch")]),
        *[(None, "KAKI!")] * 2,
    ]
    docs_df = documents(spark, rows)
    expected = Counter(identifier.predict(docs_df).collect())
    with session_settings(spark, LARGE_DATA_SETTINGS):
        distributed = LanguageIdentifier.fit(
            documents(spark, TRAINING_ROWS), order=3, false_rejections=0.05
        )
        assert isinstance(distributed.models, DistributedModels)
        assert distributed.calibration == identifier.calibration
        assert Counter(distributed.predict(docs_df).collect()) == expected
        assert (
            distributed.predict(documents(spark, [(1, None)])).first().closest == "und"
        )
        assert distributed.predict(documents(spark, [])).collect() == []


def test_models_keep_all_ngrams_and_sum_to_one(spark):
    models = LanguageIdentifier.fit(
        documents(spark, TRAINING_ROWS[:40]), order=3
    ).models
    for lang, model in models.items():
        lang_texts = [row[1] for row in TRAINING_ROWS[:40] if row[2] == lang]
        assert len(model.shares.hashes) == count_distinct_ngrams(lang_texts, 3)
    alphabet = sorted({c for _, text, _ in TRAINING_ROWS for c in text})
    for model in models.values():
        probs = 2 ** -model.bits(
            np.array([[*map(ord, f"ka{c}")] for c in [*alphabet, "?"]], "u4")
        )
        vocab_size = round(1 / model.uniform)
        assert probs[:-1].sum() + (vocab_size - len(alphabet)) * probs[
            -1
        ] == pytest.approx(1)


def test_identifies_held_out_texts_and_rejects_unknown_languages(spark, identifier):
    rows = [
        (i, generate_text(1000 + i, 30, lang), lang)
        for i, lang in enumerate(["ka", "sch", "vo"] * 60)
    ]
    results = collect_by_id(
        identifier.predict(documents(spark, [row[:2] for row in rows]))
    )
    known_lang_results = [(results[i], lang) for i, _, lang in rows if lang != "vo"]
    assert all(
        row.closest == lang and 0.9 < row.score <= 1 for row, lang in known_lang_results
    )
    assert sum(row.rejected for row, _ in known_lang_results) < 0.15 * len(
        known_lang_results
    )
    assert all(
        results[i].lang == "und" != results[i].closest
        for i, _, lang in rows
        if lang == "vo"
    )


def test_returns_one_result_per_edge_case_row(spark, identifier):
    mixed_lang_text = (
        generate_text(0, 20_000, "ka") + " " + generate_text(0, 150_000, "sch")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ### ́"),
        (4, mixed_lang_text),
        *[(None, "KAKITU!")] * 2,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "length entropies closest score"
    )
    results = sorted(
        identifier.predict(docs_df).collect(), key=lambda row: row.doc_id or 9
    )
    assert [row.closest for row in results] == ["und", "und", "und", "sch", "ka", "ka"]
    assert [row.score for row in results[:3]] == [0, 0, 0]
    assert identifier.predict(documents(spark, [])).collect() == []


def test_ties_break_by_name_and_empty_model_predicts_undetermined(spark):
    docs_df = documents(spark, [(1, "kaki", "b"), (2, "kaki", "a")])
    prediction = LanguageIdentifier.fit(docs_df).predict(docs_df).first()
    assert (prediction.lang, prediction.score) == ("a", pytest.approx(0.5))
    assert (
        LanguageIdentifier.fit(documents(spark, [])).predict(docs_df).first().closest
        == "und"
    )
