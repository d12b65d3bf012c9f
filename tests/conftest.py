import os

import pytest

from jobdeck.session import local_session, scoped_settings
from tests.awkward import generate_edge_case_tables
from tests.helpers import SMALL_BLOCK_SETTINGS, NON_DEFAULT_SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = local_session(
        settings={
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-XX:ReservedCodeCacheSize=768m -Dderby.system.home={temp_dir}",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples():
    """Return the sample data directories, keyed by scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return {
        scale: f"{os.environ['TEST_DATA_DIR']}/{scale}"
        for scale in ("sf0.001", "sf0.01", "sf0.1")
    }


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **{name: [] for name in generate_edge_case_tables(seed=0)},
    )


@pytest.fixture
def tiny_blocks(spark):
    with scoped_settings(spark, SMALL_BLOCK_SETTINGS):
        yield


@pytest.fixture
def unusual_session(spark):
    with scoped_settings(spark, NON_DEFAULT_SETTINGS):
        yield
