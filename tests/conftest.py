import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kerbline.operators.skew import BROADCAST_BYTES_CONF, MIN_SLICE_ROWS_CONF

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Use a zone with daylight saving time to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/Chicago",
    # The remaining settings reduce planning, compilation and task startup, which dominate tiny jobs.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.leafNodeDefaultParallelism": "2",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = SparkSession.builder.master("local[*]").config(map=SPARK_CONF)
    warehouse_dir = str(tmp_path_factory.mktemp("catalog"))
    session = builder.config("spark.sql.warehouse.dir", warehouse_dir).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_huge(spark):
    """Force the large-input code paths by disabling broadcasts and splitting hot keys."""
    settings = {BROADCAST_BYTES_CONF[0]: "-1", MIN_SLICE_ROWS_CONF[0]: "2"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
