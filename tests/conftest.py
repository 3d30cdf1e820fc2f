import os

import pytest

from tests.awkward_tables import write_edge_case_tables
from vigilmesh.session import (
    BROADCAST_BYTES,
    INLINE_ENTRIES,
    TRAINING_SEGMENT_ROWS,
    TASK_ROWS,
    build_session,
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # The test tables are too small to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # Use an unusual time zone, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session with low limits, so small tables exercise the large-table code paths."""
    session = spark.newSession()
    limits = {
        INLINE_ENTRIES: 2,
        BROADCAST_BYTES: 0,
        TASK_ROWS: 10,
        TRAINING_SEGMENT_ROWS: 64,
    }
    for limit, value in limits.items():
        session.conf.set(limit.setting, value)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.files.maxPartitionBytes", 1024)
    session.conf.set(
        "spark.sql.files.maxPartitionNum", 2 * spark.sparkContext.defaultParallelism
    )
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    return session


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def small_tables(samples):
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
