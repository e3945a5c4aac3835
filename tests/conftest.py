import os

import pytest

from eventide.config import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(
        "eventide-tests",
        master="local[4]",
        **{"spark.sql.shuffle.partitions": "4", "spark.default.parallelism": "4"},
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def readings(spark, rows):
    """Rows (sensor_id, ts, vc, seq) as a readings DataFrame."""
    return spark.createDataFrame(rows, "sensor_id string, ts long, vc int, seq long")
