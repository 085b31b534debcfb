import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[*]").appName("nextblock-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "America/New_York")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="nextblock-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


LANDED_SCHEMA = "source_file string, line_no bigint, landed_at timestamp_ntz, loaded_at timestamp_ntz, line binary"


def landed_rows(spark, lines, loaded_at=None, source_file="stream/2026/01/01/00/f1"):
    """Build landed-lines rows; ``lines`` are (text or bytes, loaded_at) pairs or plain texts."""
    rows = []
    for i, item in enumerate(lines, start=1):
        text, when = item if isinstance(item, tuple) else (item, loaded_at)
        data = text if isinstance(text, bytes) else text.encode("utf-8")
        rows.append((source_file, i, when, when, bytearray(data)))
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def ts(s):
    return datetime.fromisoformat(s)
