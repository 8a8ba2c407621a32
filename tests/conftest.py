from __future__ import annotations

import pytest

from covermill.session import build_session
from tests.awkward_tables import generate_edge_case_rows
from tests.deliveries import write_delivery
from tests.helpers import NO_BROADCAST_SETTINGS, session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "covermill tests",
        "local[*, 2]",
        {
            "spark.driver.memory": "4g",
            # On tiny inputs the JVM's optimizing compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": (
                f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.stream.error.file={base_dir}/derby.log"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def nothing_is_small(spark):
    """Disable broadcasting so that every operator uses its large-table code path."""
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request, spark):
    """Run a test with and without broadcasting to cover the small- and large-table code paths."""
    with session_settings(
        spark, NO_BROADCAST_SETTINGS if request.param == "large" else {}
    ):
        yield


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE partition coalescing so that a test can inspect the row distribution."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def delivery(tmp_path):
    return write_delivery(tmp_path / "inbox")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
