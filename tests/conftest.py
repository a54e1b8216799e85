import os
from pathlib import Path

import pytest

from tests import awkward_tables
from turnsmith.session import local_session

SETTINGS = {
    # Retry a failed task once to mimic cluster behavior.
    "spark.master": "local[4,2]",
    # Results must not depend on the time zone, so the tests use one with a large UTC offset.
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.driver.memory": "4g",
}


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward_tables.write(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward_tables.TABLES, [])
    )


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
