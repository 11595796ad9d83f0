import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from holdall.session import build_session
from tests import hostile
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session whose time zone enters DST within the test data, to expose non-UTC logic.

    Failed tasks are retried once, to mimic task retries on a cluster.
    """
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def hostile_tables() -> dict[str, list[dict]]:
    return hostile.tables(seed=7)


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory, hostile_tables) -> str:
    return write_tables(tmp_path_factory.mktemp("hostile"), **hostile_tables)


@pytest.fixture(scope="module")
def background():
    executor = ThreadPoolExecutor(6)
    yield executor, {}
    executor.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, background):
    """Run `check(name)` concurrently for all selected cases of a test, and wait for this case.

    The runtime of small Spark jobs is dominated by query planning, which is single-threaded.
    """
    executor, futures = background

    def run(check):
        for item in request.session.items:
            if (
                getattr(item, "function", None) is request.function
                and item not in futures
            ):
                futures[item] = executor.submit(check, item.callspec.params["name"])
        futures[request.node].result()

    return run
