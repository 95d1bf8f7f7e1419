"""Tables that are replaced whole by writing a new version beside the old.

Each write goes to ``<root>/version=<stamp>`` and readers take the newest
version that finished (it holds a ``_SUCCESS`` marker). A reader therefore
never sees a half-written table or rows of an older version, and nothing a
previous run wrote is deleted; pruning old versions is left to the operator.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from marketflow.sources import fs


def _stamp() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"-{time.time_ns() % 10**9:09d}-" \
        + uuid.uuid4().hex[:6]


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the newest version of the table at ``root``."""
    path = f"{root.rstrip('/')}/version={_stamp()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest finished version, or None."""
    root = root.rstrip("/")
    for name in reversed(fs.child_dirs(spark, root)):
        if name.startswith("version=") and fs.exists(spark, f"{root}/{name}/_SUCCESS"):
            return f"{root}/{name}"
    return None


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest finished version of the table, or None when there is none."""
    path = latest_version(spark, root)
    return spark.read.parquet(path) if path else None
