import numpy as np
import pytest

from rankloom.llm.cross_polytope import CrossPolytopeTables, hadamard_transform
from rankloom.llm.neighbours import SearchConfig, find_nearest_neighbours, tune
from rankloom.tasks import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import LARGE_DATA_SETTINGS, session_settings

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def clustered(n, dimension, noise):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, dimension))
    points = (
        3
        + centroids[rng.integers(40, size=n)]
        + noise * rng.normal(size=(n, dimension))
    )
    return points.astype(np.float32).astype(np.float64)


def table(spark, points):
    return create_local_df(
        spark, enumerate(points.tolist()), VECTOR_SCHEMA
    ).repartition(3)


def test_hadamard_transform_is_orthogonal():
    matrix = hadamard_transform(np.eye(16))
    assert np.allclose(matrix @ matrix.T, np.eye(16)) and np.allclose(abs(matrix), 0.25)


def test_probe_sequence_starts_at_home_bucket_and_covers_all_buckets():
    points = clustered(20, 6, 1.0)
    hash_tables = CrossPolytopeTables(points.mean(axis=0), bits=7, numbers=range(2))
    all_buckets = hash_tables.buckets(points, 1000)
    assert (np.sort(all_buckets.reshape(20, -1)) == np.arange(256)).all()
    for n_probes in (1, 9):
        assert (
            hash_tables.buckets(points, n_probes) == all_buckets[:, :, :n_probes]
        ).all()


@pytest.mark.parametrize("noise", [0.3, 30.0])
def test_recall_against_brute_force(spark, noise):
    points = clustered(3000, 24, noise)
    vectors_df = table(spark, points)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), SearchConfig(sample_size=30)
    )
    rows, hits = sorted(neighbours_df.collect()), 0
    assert [row[:2] for row in rows] == [
        (q, r) for q in range(0, 3000, 20) for r in range(1, 11)
    ]
    for row in rows:
        distances = np.linalg.norm(points - points[row.query_id], axis=1)
        assert row.distance == pytest.approx(distances[row.vec_id], rel=1e-12)
        hits += row.vec_id in np.argsort(distances)[1:11]
    assert hits >= 0.9 * len(rows)


def test_prunes_most_candidates_on_clustered_data(spark):
    points = clustered(3000, 24, 0.3)
    hash_tables, n_probes = tune(
        table(spark, points), 3000, table(spark, points[:50]), SearchConfig()
    )
    home_buckets = hash_tables.buckets(points)
    probes = hash_tables.buckets(points[:50], n_probes)
    assert (
        np.mean(
            [
                np.isin(home_buckets, query_probes).any(axis=(1, 2)).mean()
                for query_probes in probes
            ]
        )
        < 0.3
    )


def test_large_data_plan_matches_broadcast_plan(spark):
    vectors_df = table(spark, clustered(600, 8, 1.0))
    config = SearchConfig(n_tables=4)
    queries_df = vectors_df.where("vec_id % 10 = 0")
    broadcast_results = sorted(
        find_nearest_neighbours(vectors_df, queries_df, config).collect()
    )
    with session_settings(spark, LARGE_DATA_SETTINGS):
        assert (
            sorted(find_nearest_neighbours(vectors_df, queries_df, config).collect())
            == broadcast_results
        )


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [*enumerate(invalid_vectors), (None, [1.0, 1.0]), (10, [1.0, 1.0])]
    rows += [(i, [1.0, 1.0]) for i in range(10, 200)] + [(200, [1.0, 2.0])]
    vectors_df = with_conflicting_columns(
        create_local_df(spark, rows, VECTOR_SCHEMA), "rank distance place query_id"
    )
    queries_df = vectors_df.where("vec_id <= 10 OR vec_id >= 199 OR vec_id IS NULL")
    results = sorted(
        find_nearest_neighbours(vectors_df, queries_df, SearchConfig(k=2)).collect()
    )
    assert results == [
        (10, 1, 11, 0),
        (10, 2, 12, 0),
        (199, 1, 10, 0),
        (199, 2, 11, 0),
        (200, 1, 10, 1),
        (200, 2, 11, 1),
    ]


@pytest.mark.parametrize("n", [0, 1, 3])
def test_returns_all_neighbours_when_fewer_than_k(spark, n):
    vectors_df = table(spark, clustered(n, 5, 1.0))
    assert find_nearest_neighbours(vectors_df, vectors_df).count() == n * (n - 1)
