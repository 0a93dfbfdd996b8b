import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from orderloom.operators.joins import MAX_BROADCAST_BYTES
from orderloom.operators.skew import HOT_KEY_MIN_ROWS
from orderloom.session import SESSION_DEFAULTS

pytest.register_assert_rewrite("tests.helpers")

# Test runtime is dominated by query compilation rather than execution.
TEST_SPARK_CONF = {
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config(map=SESSION_DEFAULTS | TEST_SPARK_CONF)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def as_if_huge(spark):
    """Return a session that forces small tables through the large-table code paths.

    Broadcast joins are disabled, and any frequent key is treated as a hot key. The session also uses a
    time zone with daylight saving and disables ANSI mode, neither of which should affect results.
    """
    session = spark.newSession()
    conf = {
        MAX_BROADCAST_BYTES: "-1",
        HOT_KEY_MIN_ROWS: "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ansi.enabled": "false",
    }
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "as_if_huge"])
def any_session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def test_data():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture
def target(tmp_path):
    """Return a warehouse path that requires URI escaping."""
    return str(tmp_path / "ware house")
