"""Test helpers for comparing results and inspecting output files."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from rankloom.session import BLOCK_KEYS, BROADCAST_BYTES, SLICE_ROWS

# Low thresholds that force small tables to use the query plans intended for large ones.
LARGE_DATA_SETTINGS = {
    BROADCAST_BYTES.key: "600",
    BLOCK_KEYS.key: "20000",
    SLICE_ROWS.key: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_stored_bytes(spark: SparkSession) -> int:
    """Return the total bytes a local session has written to tables and checkpoints so far."""
    fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(stats.getBytesWritten() for stats in fs_stats)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start_jobs(
    request, spark: SparkSession, data_dir: str
) -> Iterator[dict[Callable, Future]]:
    """Submit the `job` of each selected test that uses the calling fixture.

    Yields a mapping from each job to a future of its Arrow result. A job on small tables leaves
    most cores idle, so several run concurrently.
    """

    def run_job(job: Callable) -> pa.Table:
        return job(spark, data_dir).toArrow()

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(run_job, job) for job in jobs}
    pool.shutdown(cancel_futures=True)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with a view for each Parquet table in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    assert_same_table(result.toArrow(), run_sql(statement, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Only floats use a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not (pa.types.is_nested(field.type) or pa.types.is_floating(field.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(actual[name], expected[name], name)


def _assert_same_values(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, name: str
) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls of {name}"
    )
    if pa.types.is_list(actual.type):
        _assert_same_values(
            *map(pc.list_value_length, (actual, expected)), f"lengths of {name}"
        )
        _assert_same_values(*map(pc.list_flatten, (actual, expected)), name)
        return
    assert actual.type == expected.type, name
    left = actual.drop_null().to_numpy()
    right = expected.drop_null().to_numpy()
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(left, right, rtol=1e-7, atol=1e-9, err_msg=name)
    else:
        np.testing.assert_array_equal(left, right, name)


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted by the first column."""
    return sorted(map(tuple, df.collect()), key=lambda row: row[0])


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each file under `directory`."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def auc(labels: pd.Series, scores: pd.Series) -> float:
    n_positives = labels.sum()
    u_statistic = scores.rank()[labels == 1].sum() - n_positives * (n_positives + 1) / 2
    return u_statistic / (n_positives * (len(labels) - n_positives))
