import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up

# The tests run thousands of tiny jobs, so runtime is dominated by compilation and spawning filesystem commands.
SHORT_JOB_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=vfork"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST and a large UTC offset to expose time zone dependencies."""
    derby_home = tmp_path_factory.mktemp("session")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Dderby.system.home={derby_home} {SHORT_JOB_JVM_OPTIONS}",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def datasets(tmp_path_factory) -> dict[str, str]:
    """Return dataset directories by name: a recorded sample, synthetic edge cases, and empty tables."""
    return {
        "sample": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "awkward": made_up.write_dataset(
            tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
        ),
        "empty": made_up.write_dataset(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins and shuffle partition coalescing to simulate plans for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
