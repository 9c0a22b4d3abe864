"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from flightlake.session import build_session, setting
from flightlake.sources.tables import Lake
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(work_dir / "shared"),
        "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "3",
    }
    # The JVM keeps its initial working directory, and the embedded database writes logs there.
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(work_dir)
        session = build_session(local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Treat every table as too large to broadcast."""
    monkeypatch.setattr("flightlake.operators.joins.MAX_BROADCAST_BYTES", -1)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to a one-year dataset of about 20,000 flights."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return the path to a dataset of a few high-traffic days with every kind of invalid value."""
    return odd_tables.write_folder(
        tmp_path_factory.mktemp("odd"), odd_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return the path to a dataset in which every table is empty."""
    tables = {
        name: table.slice(0, 0) for name, table in odd_tables.build_tables().items()
    }
    return odd_tables.write_folder(tmp_path_factory.mktemp("empty"), tables)
