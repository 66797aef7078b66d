import os
import tempfile

import pytest

from tracecast.session import build_session


def pytest_configure(config):
    config.addinivalue_line("markers", "slow: runs a full job at the smallest scale")


@pytest.fixture(scope="session")
def spark():
    s = build_session(
        "local[4]",
        "tracecast-tests",
        spark__sql__shuffle__partitions="8",
        spark__driver__memory="4g",
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tracecast-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables")
    return path
