"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from reviewmill.operators import periods
from reviewmill.scale import joins
from tests import awkward

# Tests run many tiny jobs, which benefit from fast JIT compilation, small buffers and no checksum files.
_LIGHTWEIGHT_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=240m -XX:+UseSerialGC -XX:MetaspaceSize=512m "
        "-Xms1500m -Xmn600m -XX:+AlwaysPreTouch"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Results must not depend on the time zone, so the tests use one far from UTC.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config(map=_LIGHTWEIGHT_SPARK_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterward."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(params=["true", "false"], ids=["ansi", "non_ansi"])
def either_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


@pytest.fixture
def as_if_large(monkeypatch, configure):
    """Lower every size threshold so small inputs exercise the code paths for large and skewed data."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(joins, "FILTER_WORDS", 2)
    monkeypatch.setattr(periods, "MAX_BROADCAST_MONTHS", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.optimizer.windowGroupLimitThreshold": "3",
        }
    )


@pytest.fixture
def many_tasks(configure):
    """Disable AQE coalescing of small shuffle partitions."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory of sample datasets at three scale factors. Skip the test if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_data(data_root, tmp_path_factory) -> str:
    """Return a data directory containing the smallest sample plus edge-case rows."""
    return awkward.write_edge_case_datasets(
        tmp_path_factory.mktemp("awkward"), f"{data_root}/sf0.001"
    )


@pytest.fixture(scope="session")
def empty_data(data_root, tmp_path_factory) -> str:
    """Return a data directory in which every dataset is empty."""
    return awkward.write_empty_datasets(
        tmp_path_factory.mktemp("empty"), f"{data_root}/sf0.001"
    )
