import os

import pytest

from fundlake.schemas import raw_schema
from fundlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="fundlake-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra_conf={"spark.ui.showConsoleProgress": "false", "spark.sql.autoBroadcastJoinThreshold": "10m"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding the sf0.001, sf0.01, sf0.1 and odd landing folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def raw(spark):
    """Build a raw landed table from tuples in its declared column order."""

    def make(name, rows):
        return spark.createDataFrame(rows, raw_schema(name))

    return make
