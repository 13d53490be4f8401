import os
import shutil
import tempfile

import pytest

from campuspulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="campuspulse-test-")
    session = build_session(master="local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": folder,
                                   "spark.sql.streaming.schemaInference": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
    shutil.rmtree(folder, ignore_errors=True)


@pytest.fixture(scope="session")
def sf_small():
    from tests.oracle import data_root
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_odd():
    from tests.oracle import data_root
    return os.path.join(data_root(), "odd")
