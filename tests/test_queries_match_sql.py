"""Check that every job expressible in SQL matches its reference query."""

import pytest

from rankloom.queries import (
    columns,
    columns_sql,
    datasets,
    datasets_sql,
    histories,
    histories_sql,
    metrics,
    metrics_sql,
    raw_log,
    raw_log_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    vocabularies,
    vocabularies_sql,
)
from tests.support import LARGE_DATA_SETTINGS, assert_same_table, run_sql, start_jobs

JOB_TO_SQL = {
    raw_log.prepare_raw_impressions: raw_log_sql.PREPARED_IMPRESSIONS,
    raw_log.build_wide_dataset: raw_log_sql.WIDE_DATASET,
    raw_log.fit_wide_vocab: raw_log_sql.WIDE_VOCABULARY,
    raw_log.label_distribution: raw_log_sql.LABEL_DISTRIBUTION,
    raw_log.dense_list_profile: raw_log_sql.DENSE_LIST_PROFILE,
    raw_log.audit_paired_lists: raw_log_sql.MISALIGNED_PAIRS,
    raw_log.inspect_user_record: raw_log_sql.BUSIEST_USER_RECORD,
    raw_log.paired_id_weights: raw_log_sql.PAIRED_ID_WEIGHTS,
    raw_log.dense_list_stats: raw_log_sql.DENSE_LIST_STATS,
    raw_log.pad_paired_lists: raw_log_sql.PADDED_PAIRS,
    raw_log.k_max_pooling: raw_log_sql.K_MAX_VALUES,
    datasets.build_dataset_from_csv: datasets_sql.CSV_DATASET,
    datasets.read_rows_per_file: datasets_sql.ROWS_PER_FILE,
    datasets.build_sequence_dataset: datasets_sql.SEQUENCE_DATASET,
    datasets.split_and_build_dataset: datasets_sql.SEQUENTIALLY_SPLIT_DATASET,
    datasets.resume_dataset_build: datasets_sql.ENCODED_CATEGORICALS,
    datasets.register_encoded_dataset: datasets_sql.DECLARED_ID_USAGE,
    datasets.encode_with_saved_state: datasets_sql.ENCODED_HELD_OUT_ROWS,
    datasets.feature_catalogue: datasets_sql.FEATURE_CATALOGUE,
    datasets.write_row_blocks: datasets_sql.ROW_BLOCKS,
    columns.fill_and_derive_columns: columns_sql.FILLED_AND_DERIVED_COLUMNS,
    columns.select_features_by_source: columns_sql.ITEM_AND_USER_FEATURES,
    columns.custom_preprocess_hook: columns_sql.TIME_AND_LAST_CLICK,
    columns.custom_normalizer_hook: columns_sql.SIGNED_LOGARITHMS,
    columns.standard_scale: columns_sql.STANDARD_SCALED,
    columns.min_max_scale: columns_sql.MIN_MAX_SCALED,
    columns.quantile_buckets: columns_sql.DECILE_BUCKETS,
    vocabularies.fit_category_vocab: vocabularies_sql.CATEGORY_VOCABULARIES,
    vocabularies.fit_top_tokens_vocab: vocabularies_sql.TOP_SEARCH_WORDS,
    vocabularies.fit_shared_vocab: vocabularies_sql.SHARED_VOCABULARIES,
    vocabularies.merge_new_tokens_into_vocab: vocabularies_sql.MERGED_VOCABULARIES,
    vocabularies.min_count_sweep: vocabularies_sql.MIN_COUNT_SWEEP,
    vocabularies.encode_sequences_inferred_length: vocabularies_sql.FULL_LENGTH_HISTORY_IDS,
    vocabularies.encode_identity_ids: vocabularies_sql.IDENTITY_IDS,
    vocabularies.encode_group_ids: vocabularies_sql.GROUP_IDS,
    vocabularies.expand_vocab_with_pretrained: vocabularies_sql.EXPANDED_VOCABULARY,
    vocabularies.pretrained_matrix: vocabularies_sql.PRETRAINED_MATRIX,
    vocabularies.pretrained_lookup_masked: vocabularies_sql.PRETRAINED_LOOKUP,
    metrics.evaluate_predictions: metrics_sql.FULL_METRIC_SET,
    metrics.auc_per_group: metrics_sql.GROUP_AUCS,
    metrics.ranking_metrics_per_group: metrics_sql.GROUP_RANKING_METRICS,
    metrics.multitask_metrics: metrics_sql.MULTITASK_METRICS,
    metrics.best_experiment: metrics_sql.BEST_EXPERIMENT,
    metrics.custom_group_metric: metrics_sql.TOP_HIT_AND_SCORE_GAP,
    metrics.append_experiment_results: metrics_sql.EXPERIMENT_RESULTS,
    histories.assemble_long_history_inputs: histories_sql.LONG_HISTORY_INPUTS,
    histories.time_window_mask: histories_sql.TIME_WINDOW_MASKS,
    histories.next_item_pairs: histories_sql.NEXT_ITEM_PAIRS,
    histories.history_pooling: histories_sql.HISTORY_SUMS_AND_MEANS,
    histories.last_and_max_pooling: histories_sql.LAST_AND_MAX_VECTORS,
    histories.short_term_attention: histories_sql.SHORT_TERM_INTERESTS,
    histories.top_k_attention_pooling: histories_sql.TOP_K_INTERESTS,
    histories.pretrained_history_pooling: histories_sql.PRETRAINED_HISTORY_MEANS,
    histories.weighted_sequence_pooling: histories_sql.WEIGHTED_VECTOR_SUMS,
    histories.soft_search_top_k: histories_sql.SOFT_SEARCH_RESULTS,
    histories.lsh_signatures: histories_sql.ITEM_SIGNATURES,
    histories.lsh_top_k: histories_sql.HASHED_SEARCH_RESULTS,
    histories.hash_collision_pooling: histories_sql.COLLISION_POOLS,
    histories.multi_interest_retrieval: histories_sql.MULTI_INTEREST_RESULTS,
    histories.lsh_search_recall: histories_sql.HASHED_SEARCH_RECALL,
    histories.two_tower_scores: histories_sql.TWO_TOWER_SCORES,
    histories.two_tower_top_items: histories_sql.TOP_ITEMS,
    scoring.score_lr: scoring_sql.LINEAR_SCORES,
    scoring.score_fm: scoring_sql.FM_SCORES,
    scoring.score_deep_fm: scoring_sql.DEEP_FM_SCORES,
    scoring.bi_interaction_pooling: scoring_sql.BI_INTERACTIONS,
    scoring.field_pair_products: scoring_sql.FIELD_PAIR_PRODUCTS,
    scoring.evaluate_checkpoint: scoring_sql.CHECKPOINT_METRICS,
    histories.assemble_declared_history_inputs: histories_sql.HISTORY_STARTS_WITH_VECTORS,
    vocabularies.fuse_pretrained_embeddings: vocabularies_sql.FUSED_EMBEDDINGS,
    streams.stream_encode_blocks: streams_sql.ENCODED_BLOCKS,
    streams.stream_token_counts: streams_sql.TRAIN_TOKEN_COUNTS,
    streams.stream_score_blocks: streams_sql.SCORED_BLOCKS,
    streams.stream_evaluate_blocks: metrics_sql.SPLIT_METRICS,
}
parametrize_all_jobs = pytest.mark.parametrize(
    "job", JOB_TO_SQL, ids=lambda job: job.__name__
)


@pytest.fixture(scope="module")
def standard_results(request, spark, small_tables):
    yield from start_jobs(request, spark, small_tables)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_tables):
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_SETTINGS.items():
        large_data_session.conf.set(key, value)
    yield from start_jobs(request, large_data_session, odd_tables)


@parametrize_all_jobs
def test_matches_sql_on_standard_tables(standard_results, small_tables, job):
    assert_same_table(
        standard_results[job].result(), run_sql(JOB_TO_SQL[job], small_tables)
    )


@parametrize_all_jobs
def test_matches_sql_on_edge_cases_with_large_data_plans(odd_results, odd_tables, job):
    assert_same_table(odd_results[job].result(), run_sql(JOB_TO_SQL[job], odd_tables))
