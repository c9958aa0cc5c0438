import os
import shutil
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables (TEST_DATA_DIR holds sf0.001, sf0.01 and sf0.1)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("churnforge-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="module")
def feeds(spark):
    """A folder with the odd feeds, each a folder of files, where tests may add rows."""
    from churnforge.schemas import FEEDS

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in FEEDS:
        os.makedirs(os.path.join(folder, f"{name}.parquet"))
        shutil.copy(os.path.join(data_dir("odd"), f"{name}.parquet"), os.path.join(folder, f"{name}.parquet", "first.parquet"))
    return folder
