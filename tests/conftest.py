import os
from pathlib import Path

import pytest

from ledgerloom.session import get_session
from ledgerloom.storage.store import TableStore
from tests.support.tables import write_input_tables
from tests.support.worked_example import WORKED_EXAMPLE


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    derby_home = tmp_path_factory.mktemp("derby")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Paris",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={derby_home}",
        "spark.sql.ui.explainMode": "simple",
    }
    # Allow one retry per task, since failed tasks would also be retried on a cluster.
    session = get_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the path to a realistic sample dataset."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    """Return the path to a dataset large enough that sketches give approximate results."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return the path to a dataset of empty input tables."""
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("worked"), **WORKED_EXAMPLE)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))
