import os
from pathlib import Path

import pytest

from rankloom.session import create_local_session
from rankloom.storage import Location
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, session_settings


@pytest.fixture(scope="session")
def spark():
    # The test tables are too small to benefit from the JVM's optimising JIT compiler.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    # Allow one retry per task, so that tests can simulate executor loss.
    session = create_local_session(
        "*,2", {"spark.driver.extraJavaOptions": jvm_options}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def large_tables(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_tables(small_tables, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(Path(small_tables), output_dir)
    return str(output_dir)


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, tmp_path)


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small plans", "large plans"])
def either_plan(request, spark):
    with session_settings(
        spark, LARGE_DATA_SETTINGS if request.param == "large plans" else {}
    ):
        yield
