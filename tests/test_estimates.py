"""Check that hash-based and approximate jobs stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from rankloom.queries import columns, histories, histories_sql, metrics, metrics_sql
from rankloom.queries.raw_log import approx_vocab_sizes
from rankloom.queries.raw_log_sql import WIDE_VOCABULARY
from rankloom.queries.tables import CATEGORICALS, NUMERICALS, table_path
from tests.support import run_sql


@pytest.fixture(params=["large_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def join_with_exact(approx_df, exact_sql, tables, join_keys):
    exact = run_sql(exact_sql, tables).to_pandas()
    joined = approx_df.toPandas().merge(
        exact, "outer", join_keys, suffixes=("", "_exact"), indicator=True
    )
    assert len(joined) == len(exact) and (joined["_merge"] == "both").all()
    return joined


def test_quantile_boundaries_have_small_rank_errors(spark, tables):
    train_samples = run_sql("SELECT * FROM task_samples WHERE split = 'train'", tables)
    boundaries = columns.approx_quantile_boundaries(spark, tables).toPandas()
    assert set(boundaries.feature) == set(NUMERICALS)
    for feature, rows in boundaries.sort_values("k").groupby("feature"):
        values = train_samples[feature].fill_null(0).to_numpy()
        values = np.sort(values[np.isfinite(values)])
        n = len(values)
        assert rows.k.tolist() == list(range(1, 10)) and (rows.n_values == n).all()
        assert (
            values.searchsorted(rows.boundary, "left") <= (rows.k / 10 + 0.001) * n + 1
        ).all()
        assert (
            values.searchsorted(rows.boundary, "right") >= (rows.k / 10 - 0.001) * n - 1
        ).all()


def test_vocabulary_sizes_are_within_five_percent(spark, tables):
    exact_sql = f"""SELECT feature, sum(cnt)::BIGINT AS n_tokens, count(*) AS vocab_size
                FROM ({WIDE_VOCABULARY}) GROUP BY feature"""
    joined = join_with_exact(
        approx_vocab_sizes(spark, tables), exact_sql, tables, ["feature"]
    )
    assert (joined.n_tokens == joined.n_tokens_exact).all()
    np.testing.assert_allclose(joined.vocab_size, joined.vocab_size_exact, rtol=0.05)


def test_approx_auc_is_within_tolerance(spark, tables):
    approx_df = metrics.approx_auc(spark, tables)
    joined = join_with_exact(
        approx_df, metrics_sql.SPLIT_METRICS, tables, ["exp_id", "split"]
    )
    assert (joined.positives == joined.positives_exact).all()
    assert (joined.positives + joined.negatives == joined.n_rows).all()
    np.testing.assert_allclose(joined.auc, joined.auc_exact, rtol=0, atol=0.001)


def test_approx_top_items_recall_is_at_least_ninety_percent(spark, tables):
    approx_df = histories.approx_top_items(spark, tables)
    join_keys = ["user_index", "item_rank"]
    joined = join_with_exact(approx_df, histories_sql.TOP_ITEMS, tables, join_keys)
    assert not joined.duplicated(["user_index", "item_index"]).any()
    top_k_threshold = joined.groupby("user_index").logit_exact.transform("min")
    assert (joined.logit >= top_k_threshold - 1e-9).mean() >= 0.9


def test_hash_buckets_are_deterministic_per_token_and_uniform(spark, tables):
    samples = pd.read_parquet(table_path(tables, "task_samples")).set_index("sample_id")
    buckets = columns.hash_buckets(spark, tables).toPandas().set_index("sample_id")
    assert len(buckets) == len(samples) and buckets.isin(range(10)).all(axis=None)
    for name in CATEGORICALS:
        per_token = buckets[name].groupby(samples[name].fillna(""))
        assert (per_token.nunique() == 1).all()
        if per_token.ngroups >= 1000:
            fractions = np.bincount(per_token.first(), minlength=10) / per_token.ngroups
            assert 0.05 < fractions.min() and fractions.max() < 0.15
