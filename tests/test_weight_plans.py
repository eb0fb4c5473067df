"""Tests for the correctness and data transfer costs of the weight plans."""

import pickle
import tracemalloc
from contextlib import contextmanager
from uuid import uuid4

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql.functions import array, col, lit

from rankloom.models import weight_plans
from rankloom.models.blocks import SampleBlock
from rankloom.storage import materialize
from rankloom.tasks import create_local_df, ship_package
from tests.support import get_stored_bytes

ROWS = np.arange(-2, 58)
WEIGHTS = np.column_stack([ROWS, np.ones(len(ROWS))])
USED_ROWS = [ROWS[::2], ROWS[::3], ROWS[:1], ROWS[40:]]
EXPECTED_SUMS = WEIGHTS * sum(np.isin(ROWS, rows) for rows in USED_ROWS)[:, None]


@pytest.fixture(scope="module")
def keys(spark):
    return spark.range(int(ROWS[0]), int(ROWS[-1]) + 1, 1, 1).toDF("row")


@pytest.fixture(scope="module")
def blocks(spark):
    """Return a two-partition DataFrame with all blocks in one partition and the other empty."""
    ship_package(spark)
    records = [
        (rows.tolist(), pickle.dumps(SampleBlock(rows, None, [], None)), 0)
        for rows in USED_ROWS
    ]
    blocks_df = create_local_df(
        spark, records, "rows array<bigint>, content binary, place int"
    )
    return materialize(blocks_df.repartitionById(2, "place"))


@pytest.fixture(scope="module")
def sharded(keys):
    plan = weight_plans.ShardedWeights(keys, len(ROWS), task_rows=1500)
    return plan, plan.load(
        keys.selectExpr("row", "array(double(row), 1D) AS vector"), 2
    )


def make_partitioned_df(spark, rows_per_block):
    ship_package(spark)
    serialized_blocks = array(
        *(
            lit(pickle.dumps(SampleBlock(rows, None, [], None)))
            for rows in rows_per_block
        )
    )
    ids_df = spark.range(0, len(rows_per_block), 1, len(rows_per_block))
    return materialize(ids_df.select(serialized_blocks[col("id")].alias("content")))


@contextmanager
def stages_by_job(spark):
    sc = spark.sparkContext
    job_group = uuid4().hex
    stage_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stage_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_counts += [
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(job_group)
    ]


@pytest.mark.parametrize("scanned_share", [0, 2], ids=["scanned", "shuffled"])
def test_gather_runs_single_job_without_broadcast(
    spark, sharded, blocks, scanned_share, monkeypatch
):
    monkeypatch.setattr(weight_plans, "SCANNED_SHARE", scanned_share)
    plan, weights = sharded
    samples = plan.attach(blocks)
    with stages_by_job(spark) as stage_counts:
        sums = plan.gather(samples, lambda _, w: w, weights)
    assert np.count_nonzero(stage_counts) == 1
    np.testing.assert_array_equal(
        weight_plans.to_aligned_matrix(plan.table(sums).toArrow(), ROWS, 2),
        EXPECTED_SUMS,
    )


def test_routing_blocks_to_shards_does_not_rewrite_samples(spark, sharded):
    def get_bytes_written():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesWritten() for stats in fs_stats)

    plan, weights = sharded
    labels = np.random.default_rng(0).random((100_000, 1))
    records = [
        (pickle.dumps(SampleBlock(rows, None, [], labels)),) for rows in USED_ROWS
    ]
    blocks_df = materialize(
        create_local_df(spark, records, "content binary").coalesce(2)
    )
    bytes_before = get_bytes_written()
    samples = plan.attach(blocks_df)
    assert 0 < get_bytes_written() - bytes_before < labels.nbytes / 10
    sums = plan.table(
        plan.gather(samples, lambda block, w: w * len(block.labels), weights)
    )
    np.testing.assert_array_equal(
        weight_plans.to_aligned_matrix(sums.toArrow(), ROWS, 2),
        EXPECTED_SUMS * len(labels),
    )


def test_partition_exceeding_weight_limit_is_split(sharded, blocks, monkeypatch):
    plan, weights = sharded
    monkeypatch.setattr(plan, "_task_rows", 30)
    samples = plan.attach(blocks)
    assert sorted(samples.counts) == [1, 1, 2]
    sums = plan.gather(samples, lambda _, w: w, weights)
    np.testing.assert_array_equal(
        weight_plans.to_aligned_matrix(plan.table(sums).toArrow(), ROWS, 2),
        EXPECTED_SUMS,
    )


def test_partition_split_colocates_blocks_that_share_weights(
    spark, sharded, monkeypatch
):
    plan, _ = sharded
    monkeypatch.setattr(plan, "_task_rows", 30)
    rows_per_block = [ROWS[:30]] * 4 + [ROWS[30:]] * 4
    records = [
        (rows.tolist(), pickle.dumps(SampleBlock(rows, None, [], None)))
        for rows in rows_per_block
    ]
    rdd = (
        create_local_df(spark, records, "rows array<bigint>, content binary")
        .coalesce(1)
        .rdd
    )
    assert list(plan.attach(materialize(rdd.union(rdd).toDF())).counts) == [4, 4, 4, 4]


def test_weights_are_aggregated_once_per_core_regardless_of_partition_count(
    spark, keys, sharded
):
    (plan, weights), n_cores = sharded, spark.sparkContext.defaultParallelism
    blocks_df = make_partitioned_df(spark, [ROWS] * 3 * n_cores)
    expected = 3 * n_cores * WEIGHTS
    samples = plan.attach(blocks_df)
    assert samples.routes.map(
        lambda routes: sum(map(len, routes.values()))
    ).sum() == n_cores * len(ROWS)
    sums = plan.table(plan.gather(samples, lambda _, w: w, weights))
    np.testing.assert_array_equal(
        weight_plans.to_aligned_matrix(sums.toArrow(), ROWS, 2), expected
    )

    broadcast_plan = weight_plans.BroadcastWeights(keys)
    samples = broadcast_plan.attach(blocks_df)
    assert samples.getNumPartitions() == n_cores
    np.testing.assert_array_equal(
        broadcast_plan.gather(samples, lambda _, w: w, WEIGHTS), expected
    )


def test_partitions_are_coalesced_only_up_to_task_weight_limit(
    spark, sharded, monkeypatch
):
    plan, weights = sharded
    monkeypatch.setattr(plan, "_task_rows", 20)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    samples = plan.attach(make_partitioned_df(spark, np.split(ROWS, 6)))
    assert list(samples.counts) == [2, 2, 2]
    sums = plan.table(plan.gather(samples, lambda _, w: w, weights))
    np.testing.assert_array_equal(
        weight_plans.to_aligned_matrix(sums.toArrow(), ROWS, 2), WEIGHTS
    )


def test_arithmetic_on_stored_vectors_does_not_shuffle(spark, sharded):
    plan, weights = sharded
    with stages_by_job(spark) as stage_counts:
        doubled = plan.apply(lambda _, a, b: a + b, 2, weights, weights)
        products = plan.total(lambda _, a, b: (a * b).sum(axis=0), weights, doubled)
    assert max(stage_counts) == 1
    np.testing.assert_array_equal(products, 2 * (WEIGHTS**2).sum(axis=0))


def test_apply_and_gather_do_not_write_to_shared_storage(spark, sharded, blocks):
    plan, weights = sharded
    samples = plan.attach(blocks)
    bytes_before = get_stored_bytes(spark)
    doubled = plan.apply(lambda _, w: 2 * w, 2, weights)
    sums = plan.table(plan.gather(samples, lambda _, w: w, doubled))
    np.testing.assert_array_equal(
        weight_plans.to_aligned_matrix(sums.toArrow(), ROWS, 2), 2 * EXPECTED_SUMS
    )
    assert get_stored_bytes(spark) == bytes_before


def test_evicted_vectors_are_recomputed_from_recent_checkpoint(
    sharded, blocks, monkeypatch
):
    monkeypatch.setattr(weight_plans, "MAX_LINEAGE", 2)
    plan, weights = sharded
    samples, lineage = plan.attach(blocks), [weights]
    for _ in range(5):
        lineage.append(plan.gather(samples, lambda _, w: w, lineage[-1]))
    assert [vector.isCheckpointed() for vector in lineage] == [True, False, False] * 2
    for vector in lineage:
        vector.unpersist(blocking=True)
    actual = weight_plans.to_aligned_matrix(plan.table(lineage[-1]).toArrow(), ROWS, 2)
    np.testing.assert_array_equal(actual, WEIGHTS * EXPECTED_SUMS[:, 1:] ** 5)


def test_broadcast_plan_collects_gradient_once_not_per_task(keys, blocks, monkeypatch):
    plan = weight_plans.BroadcastWeights(keys)
    collected_sizes = []
    original_collect = RDD.collect

    def collect_and_record_size(rdd):
        collected = original_collect(rdd)
        collected_sizes.append(len(pickle.dumps(collected)))
        return collected

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    samples = plan.attach(blocks.repartition(4))
    weights = np.tile(WEIGHTS, 5000)
    sums = plan.gather(samples, lambda _, w: w, weights)
    np.testing.assert_array_equal(sums, np.tile(EXPECTED_SUMS, 5000))
    assert weights.nbytes <= sum(collected_sizes) < 1.1 * weights.nbytes


def test_attach_yields_one_rdd_element_per_block(keys, blocks):
    samples = weight_plans.BroadcastWeights(keys).attach(blocks)
    actual = samples.map(lambda block: block.rows.tolist()).collect()
    assert sorted(actual) == sorted(rows.tolist() for rows in USED_ROWS)


def test_block_read_peak_memory_is_at_most_about_twice_block_size(spark, keys):
    ship_package(spark)
    rows = np.random.default_rng(0).integers(0, 2**62, 500_000)
    blocks_df = create_local_df(
        spark, [(pickle.dumps(SampleBlock(rows, None, [], None)),)], "content binary"
    )

    def measure_peak_memory(partition):
        tracemalloc.start()
        next(partition)
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return [peak_bytes]

    samples = weight_plans.BroadcastWeights(keys).attach(
        materialize(blocks_df.coalesce(1))
    )
    assert (
        rows.nbytes
        < samples.mapPartitions(measure_peak_memory).max()
        < 2.5 * rows.nbytes
    )
