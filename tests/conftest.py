import os
import shutil
from pathlib import Path

import pytest

from feedhouse.jobs.feeds import clean_feeds
from feedhouse.session import build_session
from tests.crawls import generate_dirty_feeds, make_example_feeds, write_crawl


@pytest.fixture(scope="session")
def spark():
    test_settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", test_settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample crawls sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config for one test."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_tasks(settings):
    """Disable automatic broadcast joins and partition coalescing so small tables are planned like large ones."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory) -> str:
    return write_crawl(tmp_path_factory.mktemp("example"), **make_example_feeds())


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_crawl(tmp_path_factory.mktemp("awkward"), **generate_dirty_feeds())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_crawl(tmp_path_factory.mktemp("empty"))
