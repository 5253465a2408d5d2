import os
from pathlib import Path

import pytest

from grouplect.session import build_session
from tests import captures

# The tests run many small plans once each, so the optimizing JIT compiler is not worth its cost.
JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:+UseParallelGC",
    "-XX:ReservedCodeCacheSize=512m",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.buffer.pageSize": "2m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("grouplect-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_capture():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_capture(tmp_path_factory):
    return captures.write_edge_case_capture(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_capture(tmp_path_factory):
    return captures.write_capture(
        tmp_path_factory.mktemp("empty"), targets=[("Ada", "ada")]
    )
