from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from roadlens.schema import POSITION_REPORT


def pytest_configure(config):
    os.environ.setdefault("PYSPARK_PYTHON", "python")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("roadlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


def reports_from_csv(spark, text: str):
    """Reports from headerless lines time,vehicle,speed,highway,lane,direction,segment,position.

    The lane cell is kept only when it is an integer; received_at follows line order,
    one second apart, so arrival order is the order of the lines.
    """
    rows = []
    for i, line in enumerate(l for l in text.strip().splitlines() if l.strip()):
        c = line.split(",")
        lane = int(c[4]) if c[4].lstrip("-").isdigit() else None
        speed = None if c[2] == "" else int(c[2])
        rows.append(
            (int(c[0]), int(c[1]), speed, int(c[3]), lane, int(c[5]), int(c[6]), int(c[7]), i)
        )
    import datetime as dt

    base = dt.datetime(2026, 3, 2, 6, 0, 0)
    rows = [r[:8] + (base + dt.timedelta(seconds=r[8]),) for r in rows]
    return spark.createDataFrame(rows, POSITION_REPORT)


def rows_of(df, columns=None):
    columns = columns or df.columns
    return sorted(tuple(r[c] for c in columns) for r in df.collect())
