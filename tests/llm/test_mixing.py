from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from rankloom.llm.domains import DomainClassifier
from rankloom.llm.mixing import (
    MixtureConfig,
    fit_sampling_rates,
    resample_documents,
    plan_mixture,
    temperature_weights,
)
from rankloom.llm.queries import BALANCED_MIXTURE
from rankloom.llm.support import Workspace
from rankloom.tasks import create_local_df
from tests.llm.support import (
    assert_no_python_udfs,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

LANGUAGES = ["ka"] * 4 + ["sch", "sch", "vo"]
ROWS = [
    (
        i,
        generate_text(i, 20 + i % 40, LANGUAGES[i % 7]),
        LANGUAGES[i % 7],
        "small" if i % 3 else "large",
    )
    for i in range(1500)
]


@pytest.fixture(scope="module")
def classifier(spark):
    docs_df = documents(spark, ROWS)
    labels_df = docs_df.where("doc_id < 700").selectExpr("doc_id", "lang AS domain")
    return DomainClassifier.fit(docs_df, labels_df, examples_per_domain=50)


def solve(spark, token_counts, shares, mixture):
    rows = [
        (i, int(n), dict(zip("abc", doc_shares)))
        for i, (n, doc_shares) in enumerate(zip(token_counts, shares))
    ]
    memberships_df = create_local_df(
        spark, rows, "id long, n_tokens long, shares map<string, double>"
    )
    with Workspace(spark, "test") as workspace:
        rates_df = fit_sampling_rates(
            memberships_df, {"d": (col("shares"), mixture.domains)}, mixture, workspace
        )
        assert_no_python_udfs(rates_df)
        return np.array([row.rate for row in rates_df.orderBy("id").collect()])


def test_posteriors_are_accurate_on_unlabelled_texts_and_soft_on_mixed_texts(
    spark, classifier
):
    rows = [*ROWS[700:], (-1, "ka sch"), (-2, None)]
    predictions_df = classifier.predict(documents(spark, rows))
    assert_no_python_udfs(predictions_df)
    results = collect_by_id(predictions_df)
    assert all(results[i].posteriors[lang] > 0.9 for i, _, lang, _ in ROWS[700:])
    assert min(results[-1].posteriors["ka"], results[-1].posteriors["sch"]) > 0.1
    assert results[-2].n_tokens == 0 and results[-2].posteriors == pytest.approx(
        classifier.priors
    )


def test_sampling_rates_meet_targets_with_soft_memberships(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 500, 400)
    shares = rng.dirichlet([2, 1, 0.5], 400)
    rates = solve(
        spark,
        token_counts,
        shares,
        MixtureConfig({"a": 3, "b": 3, "c": 4}, budget=40_000),
    )
    assert (rates * token_counts) @ shares == pytest.approx(
        [12_000, 12_000, 16_000], rel=0.005
    )
    assert rates.min() == 0 and rates.max() <= 4


def test_caps_rate_for_infeasible_targets_and_drops_unweighted_domains(spark):
    mixture = MixtureConfig({"a": 1, "b": 1, "absent": 5}, budget=1000, max_rate=2)
    rates = solve(spark, [1000, 10, 100, 0], np.eye(3)[[0, 1, 2, 0]], mixture)
    assert rates == pytest.approx([0.5, 2, 0, 0], abs=0.01)


def test_balanced_mixture_upsamples_rare_domain_to_target(spark):
    token_counts = np.array([900_000, 99_000, 1000])
    rates = solve(spark, token_counts, np.eye(3), BALANCED_MIXTURE)
    expected = token_counts**0.5 / (token_counts**0.5).sum() * token_counts.sum()
    assert rates * token_counts == pytest.approx(expected, rel=0.005)


def test_upsamples_rare_source_to_target(spark, classifier):
    rows = [*ROWS, (-1, generate_text(0, 20), "ka", "rare")]
    tokens_by_source = Counter()
    for _, text, _, source in rows:
        tokens_by_source[source] += len(text.split())
    expected_rate = (
        tokens_by_source.total()
        / sum(n**0.5 for n in tokens_by_source.values())
        / tokens_by_source["rare"] ** 0.5
    )
    resampled_df = resample_documents(
        documents(spark, rows), classifier, BALANCED_MIXTURE
    )
    assert resampled_df.where("source = 'rare'").count() == pytest.approx(
        expected_rate, abs=1.1
    )


def test_sample_matches_target_domain_and_source_shares(spark, classifier):
    docs_df = with_conflicting_columns(
        documents(spark, ROWS), "rate n_copies row n_tokens"
    )
    resampled_df = resample_documents(
        docs_df,
        classifier,
        MixtureConfig(temperature_weights(0), {"small": 1, "large": 1}),
    )
    assert resampled_df.columns == docs_df.columns
    token_counts = Counter()
    for row in resampled_df.collect():
        token_counts.update(
            dict.fromkeys((row.lang, row.source), len(row.text.split()))
        )
    budget = sum(len(row[1].split()) for row in ROWS)
    expected = {"ka": 1 / 3, "sch": 1 / 3, "vo": 1 / 3, "small": 0.5, "large": 0.5}
    assert {name: n / budget for name, n in token_counts.items()} == pytest.approx(
        expected, abs=0.03
    )


def test_plan_mixture_handles_edge_case_rows(spark, classifier):
    rows = [
        (1, None),
        (2, ""),
        (3, "ka ki"),
        (3, "ka ki"),
        (None, "sch"),
        (4, generate_text(0, 60_000)),
    ]
    results = collect_by_id(
        plan_mixture(
            documents(spark, rows), classifier, MixtureConfig(temperature_weights(1))
        )
    )
    counts_by_id = {i: (row.n_tokens, row.n_copies) for i, row in results.items()}
    assert counts_by_id == {
        1: (0, 0),
        2: (0, 0),
        3: (4, 1),
        None: (1, 1),
        4: (60_000, 1),
    }
    assert results[1].source == "unknown"


def test_handles_empty_input_and_missing_labels(spark):
    empty_df = documents(spark, [])
    empty_classifier = DomainClassifier.fit(
        empty_df, empty_df.selectExpr("doc_id", "lang AS domain")
    )
    assert (
        resample_documents(
            empty_df, empty_classifier, MixtureConfig(temperature_weights(0.5))
        ).collect()
        == []
    )
    assert (
        resample_documents(
            documents(spark, ROWS[:9]),
            empty_classifier,
            MixtureConfig(temperature_weights(0.5)),
        ).count()
        == 9
    )
