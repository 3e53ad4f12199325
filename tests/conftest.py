import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from layover import session
from layover.sinks.folders import SHARED_FOLDER_SETTING
from tests import odd_lake, support


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session whose time zone is neither UTC nor the transit network's, as results must not depend on it."""
    spark_conf = {
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.maxMetadataStringLength": "1000",
    }
    spark = session.build("layover tests", local_cores=8, **spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get(SHARED_FOLDER_SETTING, None):
        spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return spark


def _generated_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the generated tables sf0.01 and sf0.1",
            returncode=2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a generated transit network dataset with two weeks of feeds."""
    return _generated_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Return the path to a dataset like ``sample`` with ten times as many routes."""
    return _generated_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Write a tiny transit network dataset of edge-case rows and return its path."""
    return support.write_lake(tmp_path_factory.mktemp("odd"), **odd_lake.tables())
