import os
import tempfile

import pytest

from cartwise.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cartwise-tests-")
    session = build_session(
        "local[4]",
        spark_sql_shuffle_partitions="8",
        spark_sql_warehouse_dir=os.path.join(scratch, "warehouse"),
        spark_checkpoint_dir=os.path.join(scratch, "checkpoints"),
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), os.environ.get("TEST_SCALE", "sf0.001"))
