import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-ckpt-"))
    session.conf.set("tillwise.tables.dir", tempfile.mkdtemp(prefix="tillwise-tables-"))
    yield session


@pytest.fixture
def tables_dir(spark, tmp_path):
    """A fresh stored-tables folder for one test."""
    old = spark.conf.get("tillwise.tables.dir")
    spark.conf.set("tillwise.tables.dir", str(tmp_path / "tables"))
    yield str(tmp_path / "tables")
    spark.conf.set("tillwise.tables.dir", old)
