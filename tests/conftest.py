import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[4]")
        .appName("revlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="revlens-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="revlens-test-")
