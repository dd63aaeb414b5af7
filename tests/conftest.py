import os
import tempfile

import pytest

from eventide.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "eventide-tests", shuffle_partitions=4)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventide-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
