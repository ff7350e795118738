import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from impressa.session import set_checkpoint_dir_if_unset


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="impressa-tests-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("impressa-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    set_checkpoint_dir_if_unset(session, os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
