import os
import tempfile

import pytest

from hivewatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="hivewatch-tests-")
    session = build_session("local[4]", app_name="hivewatch-tests", shuffle_partitions=8,
                            checkpoint_dir=os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture
def scratch(spark):
    """A fresh folder under the session's checkpoint root for one test."""
    from hivewatch.session import work_dir
    return work_dir(spark, "test")
