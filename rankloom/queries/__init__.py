"""Predefined jobs that run on a directory of the standard click tables.

Each job takes `(spark, data_dir)` and returns a DataFrame. Any files it writes go to a new
directory under `spark.checkpoint.dir`. The `*_sql` modules contain equivalent DuckDB queries,
which the tests use to compute expected results.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

JOB_MODULES = (
    "raw_log",
    "datasets",
    "columns",
    "vocabularies",
    "histories",
    "scoring",
    "metrics",
    "streams",
    "training",
)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's public `(spark, data_dir) -> DataFrame` functions, keyed by name."""
    job_signature = {"spark": "SparkSession", "data_dir": "str", "return": "DataFrame"}
    modules = [importlib.import_module(f"{__name__}.{name}") for name in JOB_MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and function.__annotations__ == job_signature
    }
