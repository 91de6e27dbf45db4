import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from haulwatt.session import build_session
from tests.awkward_fleet import generate_edge_case_tables
from tests.support import write_warehouse


@pytest.fixture(scope="session")
def spark():
    """Create a session that allows two attempts per task and runs far from UTC to expose time zone dependencies."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("haulwatt-tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_spark(spark):
    """Create a session with few shuffle partitions, for streams with many small micro-batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(tmp_path_factory):
    """Return a factory that writes a warehouse from the given rows, leaving all other tables empty."""
    return lambda **tables: write_warehouse(
        tmp_path_factory.mktemp("warehouse"), **tables
    )


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def pool():
    executor = ThreadPoolExecutor(6)
    yield executor, {}
    executor.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, pool):
    """Return a runner that calls a function with this test's parameters. Small jobs leave most cores idle, so
    the first case of a parametrized test submits the function to a thread pool for all selected cases.
    """
    executor, futures = pool

    def run(func):
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                futures[item.nodeid] = executor.submit(func, **item.callspec.params)
        return futures[request.node.nodeid].result()

    return run
