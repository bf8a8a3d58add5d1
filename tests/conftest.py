import math
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kerbline.operators import joins
from kerbline.session import build_session
from kerbline.sources.tables import TABLE_SCHEMAS
from kerbline.storage import versioned
from tests import awkward
from tests.support import add_to_table


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        # Avoid truncating paths and filters in printed query plans.
        "spark.sql.maxMetadataStringLength": "5000",
        # Use a zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward.tables().items():
        add_to_table(data_dir, name, rows[::2])
        add_to_table(data_dir, name, rows[1::2])
    return data_dir


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        add_to_table(data_dir, name, [])
    return data_dir


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to simulate a full-size dataset."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def without_adaptive_execution(spark):
    """Disable adaptive query execution so Spark neither coalesces small partitions nor splits skewed ones."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.fixture(params=[math.inf, 0], ids=["changes wait", "always rewritten"])
def compaction_share(request, monkeypatch) -> float:
    """Run a test with both merge-on-read (never compacted) and copy-on-write (always compacted) tables."""
    monkeypatch.setattr(versioned, "COMPACTION_SHARE", request.param)
    return request.param
