import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from equilake import Warehouse, build_session

pytest.register_assert_rewrite("tests.expectations")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Query planning dominates on small test inputs, so higher JIT tiers don't pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone far from UTC and with DST to expose any reliance on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample data for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="module")
def run_cases(spark, request):
    """Provide a function that runs all selected cases of a parametrized test concurrently.

    Jobs on small inputs mostly wait, so running them concurrently saves most of the time.
    The function submits `run_case(session, *params)` with a new session for each case, and returns
    the futures keyed by parameter tuple.
    """
    pool = ThreadPoolExecutor(6)

    def submit_cases(test_func, run_case):
        selected = [
            item for item in request.session.items if item.function is test_func
        ]
        cases = [tuple(item.callspec.params.values()) for item in selected]
        return {
            case: pool.submit(run_case, spark.newSession(), *case) for case in cases
        }

    yield submit_cases
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")
