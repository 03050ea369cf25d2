import tempfile

import pytest
from pyspark.sql import SparkSession

from tests.oracle import data_dir, duck


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="meshlake-test-ckpt-")
    session = (SparkSession.builder.master("local[*]")
               .appName("meshlake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", checkpoints)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck(sf001)


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck(odd)
