"""Tests for the built-in corpus jobs on the standard tables."""

import hashlib
import html
import re

import pandas as pd
import pytest

from rankloom.llm import queries, queries_sql
from tests.llm.test_repeated_spans import reference_removed_spans
from tests.support import assert_same_table, run_sql, start_jobs


def parametrize_job(job):
    return pytest.mark.parametrize("job", [job], ids=[job.__name__])


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def docs(tables):
    return pd.read_parquet(f"{tables}/documents.parquet")


@pytest.fixture(scope="module")
def corpus_results(request, spark, tables):
    yield from start_jobs(request, spark, tables)


@pytest.fixture
def result(corpus_results, job):
    return corpus_results[job].result()


@pytest.fixture
def per_document(result, docs):
    joined = docs.merge(result.to_pandas(), validate="1:1")
    assert len(joined) == len(docs) == len(result)
    return joined


@parametrize_job(queries.find_near_duplicates)
def test_near_duplicate_groups_match_exact_sql(result, tables):
    assert_same_table(result, run_sql(queries_sql.NEAR_DUPLICATE_GROUPS, tables))


@parametrize_job(queries.remove_repeated_strings)
def test_removed_strings_match_brute_force(per_document):
    expected = reference_removed_spans(
        dict(zip(per_document.doc_id, per_document.text))
    )
    for row in per_document.itertuples():
        n_bytes, spans, retained = expected[row.doc_id]
        assert row[-4:] == (
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )


@parametrize_job(queries.judge_documents)
def test_learned_rules_agree_with_labels(result, tables):
    expected = run_sql(queries_sql.BASE_QUALITY, tables)
    assert_same_table(result.select(expected.column_names), expected)
    labelled = result.to_pandas().merge(pd.read_parquet(f"{tables}/labels.parquet"))
    assert (
        labelled.kept == (labelled.quality == 1) & ~labelled.base_failed
    ).mean() > 0.995


@parametrize_job(queries.identify_languages)
def test_language_identification_is_accurate_on_holdout(per_document):
    holdout = per_document[per_document.held_out]
    assert 0.2 < len(holdout) / len(per_document) < 0.3
    assert (holdout.lang_pred == holdout.lang).mean() > 0.97
    assert per_document.score.between(0, 1).all()


@parametrize_job(queries.balance_mixture)
def test_mixture_shares_are_proportional_to_sqrt_of_token_counts(per_document):
    df = per_document.assign(expected=per_document.rate * per_document.n_tokens)
    for group_col in ("lang", "source"):
        totals = df.groupby(group_col)[["n_tokens", "expected"]].sum()
        target_tokens = (
            totals.n_tokens**0.5 / (totals.n_tokens**0.5).sum() * totals.n_tokens.sum()
        )
        assert totals.expected.tolist() == pytest.approx(
            target_tokens.tolist(), rel=0.02
        )


@parametrize_job(queries.search_embeddings)
def test_nearest_neighbour_recall_is_at_least_90_percent(result, tables):
    exact = run_sql(queries_sql.EXACT_NEIGHBOURS, tables).to_pandas()
    matched = exact.merge(result.to_pandas(), on=["query_id", "vec_id"])
    assert len(result) == len(exact) and len(matched) >= 0.9 * len(exact)
    assert matched.score_x.tolist() == pytest.approx(
        matched.score_y.tolist(), rel=1e-12
    )


@parametrize_job(queries.tokenize_and_decode)
def test_tokenization_round_trip_is_lossless(per_document):
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in per_document.text]
    assert per_document.decoded_sha256.tolist() == digests


@parametrize_job(queries.find_licenses)
def test_detects_licenses(per_document):
    marker_to_license = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "GNU General": "GPL-3.0",
    }
    marker_to_license |= {
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": "All-Rights-Reserved",
    }
    expected = [
        [name for m, name in marker_to_license.items() if m in text]
        for text in per_document.text
    ]
    assert [list(licenses) for licenses in per_document.licenses] == expected and any(
        expected
    )


@parametrize_job(queries.extract_pages)
def test_extracts_article_text_from_pages(result, tables):
    pages = pd.read_parquet(f"{tables}/pages.parquet").merge(result.to_pandas(), "left")
    for page in pages.itertuples():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (page.text, page.n_chars) == (expected, len(expected))
