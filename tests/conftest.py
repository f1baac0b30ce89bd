import os
import tempfile

import pytest

from eventloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    workspace = tempfile.mkdtemp(prefix="eventloom-tests-")
    session = build_session(
        "local[8]", 8,
        extra={"spark.eventloom.workspace": workspace, "spark.sql.warehouse.dir": workspace},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")
