"""Shared Spark fixtures for the test suite."""

from pathlib import Path

import pytest

from chaintally.session import build_session
from tests.support import cluster_behaviour


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session in an unusual time zone to catch time-zone-dependent results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parent.parent),
            "spark.driver.memory": "4g",
            # Skip the optimizing JIT compiler; the tests' many tiny queries don't benefit from it.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def as_on_a_cluster(spark):
    """Force small test inputs through the code paths used for large datasets."""
    with cluster_behaviour(spark):
        yield
