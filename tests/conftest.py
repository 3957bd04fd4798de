import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from playlog.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA

T0 = dt.datetime(2024, 4, 1, 20, 0, 0)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("playlog-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        root = tempfile.mkdtemp(prefix="playlog-tests-")
        session.conf.set("spark.checkpoint.dir", root)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root):
    return f"{data_root}/odd"


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(microseconds=round(seconds * 1_000_000))


def snapshots(spark, rows: list[dict]):
    """Log rows from dicts; unspecified columns are NULL, ``ts`` may be seconds after T0."""
    out = []
    for r in rows:
        r = dict(r)
        if not isinstance(r.get("ts"), dt.datetime):
            r["ts"] = at(r.get("ts", 0))
        for c in ("position", "duration"):
            if r.get(c) is not None:
                r[c] = float(r[c])
        out.append(tuple(r.get(c) for c in SNAPSHOT_COLUMNS))
    return spark.createDataFrame(out, SNAPSHOT_SCHEMA)
