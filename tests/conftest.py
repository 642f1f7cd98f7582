import os
from pathlib import Path

import pytest

from caretally.operators.joins import BROADCAST_SETTING
from caretally.session import get_session
from tests import awkward
from tests.builders import settings, write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            # Retry a failed task once, since tasks are also retried on a cluster.
            "spark.master": "local[*,2]",
            "spark.stage.maxConsecutiveAttempts": "200",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a time zone with daylight saving to verify that no result depends on it.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("awkward"), awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def data_dir(request) -> str:
    """Resolve an indirect parameter, such as ``"small"``, to the matching ``*_dir`` fixture."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def no_broadcast(spark):
    """Treat every table as too large to broadcast."""
    with settings(
        spark, {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield
