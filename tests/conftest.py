import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from namesake import build_session
from tests import awkward_data
from tests.support import configured, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a large, fractional UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(tmp_path_factory, spark) -> str:
    """Build a dataset large enough to measure recall and accuracy, plus `awkward_data` rows."""
    sample_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return write_tables(
        tmp_path_factory.mktemp("medium"), awkward_data.TABLES, onto=sample_dir
    )


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, spark, small_dir) -> str:
    """Combine the smallest dataset with the edge-case rows from `awkward_data`."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_data.TABLES, onto=small_dir
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, spark) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def work_dir(tmp_path) -> str:
    return str(tmp_path / "work")


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Lower the size thresholds so that small inputs use the terabyte-scale query plans."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.namesake.hotKeyRows": 8,
        "spark.namesake.tileBytes": 40_000,
        "spark.namesake.finishEdges": 20,
    }
    with configured(spark, overrides):
        yield
