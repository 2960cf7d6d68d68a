import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.awkward_tables import write_edge_case_tables
from tiercraft.session import build_session

_OUTCOME = pytest.StashKey[Future]()


def pytest_configure(config):
    config.addinivalue_line(
        "markers", "side_by_side: run the cases of a parametrised test at the same time"
    )


def pytest_pyfunc_call(pyfuncitem):
    """Run the parametrized cases of a ``side_by_side`` test concurrently.

    Small Spark jobs spend most of their time in query planning, so the cases can share the session's cores. They also
    share fixture instances. The first case runs all of them, and each case then reports its own result.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if _OUTCOME not in pyfuncitem.stash:
        test_func = pyfuncitem.function
        kwargs = {
            name: pyfuncitem.funcargs[name]
            for name in inspect.signature(test_func).parameters
        }
        with ThreadPoolExecutor(max_workers=5) as pool:
            for item in pyfuncitem.session.items:
                if item.function is test_func:
                    item.stash[_OUTCOME] = pool.submit(
                        test_func, **kwargs | item.callspec.params
                    )
    pyfuncitem.stash[_OUTCOME].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
