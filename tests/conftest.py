import os
import tempfile
import time

import pytest

from quotelake.session import local_session

# Collected Spark timestamps become naive local times; pin them to UTC.
os.environ["TZ"] = "UTC"
time.tzset()


def data_dir(scale: str) -> str:
    """A table folder (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="quotelake-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quotelake-tests-"))
    yield session
    session.stop()
