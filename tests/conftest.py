import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    # Keyed tables outlive a session, so every run of the tests has a folder of its own.
    root = tempfile.mkdtemp(prefix="tessera-test-")
    session = (SparkSession.builder.master("local[8]")
               .appName("tessera-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.warehouse.dir", os.path.join(root, "warehouse"))
               .config("spark.checkpoint.dir", os.path.join(root, "shared"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    from tests.support import sf_dir
    return sf_dir("sf0.01")
