import os
from pathlib import Path

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables
from tollbook import settings
from tollbook.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Use a time zone with daylight saving time, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark):
    """A session that forces large-table code paths: no auto-broadcast, low hot-key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(settings.HOT_KEY_ROWS, "1")
    session.conf.set(settings.PERIODS_PER_ACCOUNT, "4")
    return session


@pytest.fixture(scope="session")
def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def book(tmp_path_factory):
    """A factory that writes the given tables to a new source directory, leaving the rest empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("book"), **tables)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
