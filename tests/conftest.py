import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    os.environ["TEST_DATA_DIR"]  # the folder holding sf0.001, sf0.01 and sf0.1
    ckpt = tempfile.mkdtemp(prefix="quarry-test-ckpt-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("quarry-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", ckpt)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
