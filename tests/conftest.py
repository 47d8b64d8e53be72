import os
from pathlib import Path

import pytest

from meterlake.session import build_session
from meterlake.sources.warehouse import Warehouse
from tests import builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Use a time zone with DST to expose accidental use of timezone-aware timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session(cores=4, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def dataset_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return dataset_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return dataset_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return dataset_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return builders.write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    empty_tables = dict.fromkeys(builders.SCHEMAS, ())
    return builders.write_dataset(tmp_path_factory.mktemp("empty"), **empty_tables)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
