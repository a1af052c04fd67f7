import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("mercado-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mercado-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
