import os
import tempfile

import pytest

from clickpulse.session import build_session, checkpoint_root


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (taken from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="clickpulse-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session)
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for one test's streaming input, output and checkpoints."""
    return tempfile.mkdtemp(prefix="clickpulse-test-")


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"
