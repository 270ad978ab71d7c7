"""Shared fixtures. ``TEST_DATA_DIR`` must name the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from pricelake.lake import Lake
from pricelake.operators.slicing import HEAVY_ROWS_SETTING
from pricelake.session import get_session
from tests import made_up

# These settings make a few hundred rows exercise the code paths used for billions on a cluster.
LARGE_SCALE_SETTINGS = {
    HEAVY_ROWS_SETTING: "300",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}
# The tests run thousands of tiny jobs, for which the optimising JIT compiler only adds overhead.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving to expose time zone dependencies."""
    session = get_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    for key, value in LARGE_SCALE_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_SCALE_SETTINGS:
        spark.conf.unset(key)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"), asset_buckets=4)


def get_test_data_path(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def sample_tables():
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def larger_tables():
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))
