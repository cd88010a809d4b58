import os
from pathlib import Path

import pytest

from spreadscout import Landing, Run, Settings, Warehouse, build_session
from spreadscout.sources import filesystem
from tests.support import LARGE_DATA_CONF, Stopped, session_conf


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # The tests run many tiny jobs, so tune the JVM for fast warm-up.
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            # Use a zone far from UTC to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark):
    with session_conf(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def landing_dir(tmp_path):
    # Include characters that must be escaped in a URI.
    directory = tmp_path / "landing +area"
    directory.mkdir()
    return directory


@pytest.fixture
def run(spark, landing_dir, warehouse):
    return Run("first", Landing(spark, landing_dir), warehouse, Settings())


@pytest.fixture
def stop_before(monkeypatch):
    """`stop_before(text)` injects one failure, just before a path containing `text` is created.

    This covers table manifests and stage markers, so it can simulate a crash between any two steps.
    """
    original_create_text = filesystem.create_text
    failpoints = []

    def create_text_or_fail(spark, path, content):
        if failpoints and failpoints[0] in path:
            raise Stopped(failpoints.pop())
        original_create_text(spark, path, content)

    monkeypatch.setattr(filesystem, "create_text", create_text_or_fail)
    return failpoints.append
