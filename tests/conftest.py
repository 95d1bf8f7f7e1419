"""Shared fixtures: one local Spark session and the test table folders.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table folders comes
from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from marketflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("marketflow-tests", master="local[8]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="session")
def small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def envelope_rows(values, topic="goods", start=0, partition=0):
    """Topic records for the given values (bytes, str or None), offsets
    rising from ``start``, one minute apart."""
    rows = []
    for i, value in enumerate(values):
        if isinstance(value, str):
            value = value.encode("utf-8")
        rows.append((None, bytearray(value) if value is not None else None, topic, partition,
                     start + i, T0 + dt.timedelta(minutes=i)))
    return rows


ENVELOPE = ("key binary, value binary, topic string, partition int, offset bigint, "
            "timestamp timestamp")
