import os
from pathlib import Path

import pytest

from moundcast.operators.ordered import BLOCK_ROWS_SETTING
from moundcast.session import build_session, default_setting
from tests.support.awkward import make_edge_case_tables
from tests.support.data import DataSet


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark, data_dir):
    """Return the sample dataset: two seasons of about ten leagues."""
    return DataSet(spark, data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return DataSet.write(
        spark, tmp_path_factory.mktemp("awkward"), make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return DataSet.write(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def small_blocks(spark):
    """Lower the block size so that even small groups are treated as too large for one task."""
    with default_setting(spark, BLOCK_ROWS_SETTING, "20"):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data(request):
    """Parametrize over the sample and edge-case datasets; the latter also splits groups into small blocks."""
    if request.param == "awkward":
        request.getfixturevalue("small_blocks")
    return request.getfixturevalue(request.param)
