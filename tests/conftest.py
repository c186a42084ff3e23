import os
from pathlib import Path

import pytest

from wardledger.operators.skew import BROADCAST_ROWS, HOT_KEY_ROWS
from wardledger.session import CHECKPOINT_DIR, build_session

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "wardledger-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Test queries are too short-lived to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "4",
            # Use a zone with DST transitions to verify that results are time zone independent.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def crowded_spark(spark):
    """Return a session with broadcast joins disabled and a low hot-key threshold."""
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS, "0")
    session.conf.set(HOT_KEY_ROWS, "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["spark", "crowded_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(tmp_path):
    return str(tmp_path / "warehouse")
