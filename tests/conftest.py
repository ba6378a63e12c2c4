"""Shared fixtures for the Spark session and the test feed directories."""

import os
import shutil
from pathlib import Path

import pytest

from brokerlake import Store, build_session
from brokerlake.plans.warehouse.load import publish
from brokerlake.sources.feeds import open_parquet_feeds
from tests.building import write_feeds
from tests.odd_feeds import generate_edge_case_feeds
from tests.small_firm import FEEDS

# One session runs thousands of tiny queries, so use a small page size and retain little execution history.
TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of sample feeds with realistic size and data quality issues."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Directory of small feeds that cover many edge cases."""
    return write_feeds(tmp_path_factory.mktemp("odd"), **generate_edge_case_feeds())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Directory of empty feeds."""
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def small_dir(spark, tmp_path_factory) -> str:
    """Directory of feeds for a firm small enough that expected results can be computed by hand."""
    return write_feeds(tmp_path_factory.mktemp("small"), **FEEDS)


@pytest.fixture(scope="session")
def published_dir(spark, small_dir, tmp_path_factory) -> str:
    """Path to the small firm's warehouse, loaded once per session. Treat it as read-only."""
    store = Store(spark, str(tmp_path_factory.mktemp("published")))
    publish(open_parquet_feeds(spark, small_dir), store)
    return store.root.path


@pytest.fixture
def loaded(spark, published_dir, tmp_path) -> Store:
    """Writable per-test copy of the small firm's warehouse."""
    return Store(spark, shutil.copytree(published_dir, str(tmp_path / "warehouse")))
