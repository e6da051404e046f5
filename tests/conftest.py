import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from canteencast.session import DEFAULT_CONF


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("canteencast-tests")
               .config("spark.sql.shuffle.partitions", "8"))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        # Tests run on one machine; the shared folder is a scratch folder here.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="canteencast-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    from tests.support import sf_dir
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    from tests.support import data_root
    return os.path.join(data_root(), "odd")
