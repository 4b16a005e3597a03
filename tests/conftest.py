"""Shared Spark session and small hand-built gauge tables for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

HOURS = [f"HRF{i:02d}" for i in range(1, 25)]
HEADER = ",".join(["year", "month", "date", *HOURS])
DAY_SCHEMA = (
    "station_id string, source_file string, line_no int, year int, month int, date int, "
    + ", ".join(f"{h} double" for h in HOURS)
    + ", remarks string"
)
FILE_SCHEMA = "source_file string, station_id string, header string, size_bytes long, modified_at timestamp"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("hyetos-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="hyetos-test-ckpt-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root


def day_row(station, day: dt.date, values, source=None, line=1):
    """One wide day row; ``values`` is a number for all 24 hours or a list of 24."""
    vals = list(values) if isinstance(values, (list, tuple)) else [values] * 24
    return (station, source or f"{station}.csv", line, day.year, day.month, day.day, *[None if v is None else float(v) for v in vals], None)


def record(station, start: dt.date, n_days: int, value=0.0, source=None):
    """A run of identical days, numbered as consecutive lines of one file."""
    return [day_row(station, start + dt.timedelta(days=i), value, source, i + 1) for i in range(n_days)]


def tables(spark, rows, files=None):
    """gauge_days and gauge_files DataFrames from day rows (files derived when not given)."""
    days = spark.createDataFrame(rows, DAY_SCHEMA)
    if files is None:
        seen = {}
        for r in rows:
            seen.setdefault(r[1], r[0])
        files = [(f, s, HEADER, 100, dt.datetime(2024, 1, 1)) for f, s in seen.items()]
    return days, spark.createDataFrame(files, FILE_SCHEMA)
