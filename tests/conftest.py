import datetime as dt
import os

import pytest

from pitlake.session import local_session


def pytest_configure(config):
    config.addinivalue_line("markers", "slow: runs a query over a whole test table")


@pytest.fixture(scope="session")
def spark():
    s = local_session(8, "pitlake-tests")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)
