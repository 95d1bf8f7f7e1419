"""Session construction and shared working folders.

Jobs that write intermediate topics, tables or streaming checkpoints put them
under the cluster's shared checkpoint folder (``spark.checkpoint.dir`` or the
folder given to ``SparkContext.setCheckpointDir``), never on a machine-local
path, so that any executor or a restarted driver can reach them.
"""

from __future__ import annotations

import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs rely on; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "marketflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Raises when none is configured: intermediate data must live where every
    executor can read it back.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running marketflow jobs")
    return folder.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/marketflow/{name}-{uuid.uuid4().hex[:12]}"


_CONF_LOCK = threading.RLock()


@contextmanager
def json_last_key_wins(spark: SparkSession):
    """Parse JSON objects with a repeated key keeping its last value.

    Spark fixes this choice when an expression is analysed, so DataFrames built
    inside the block keep it after the block ends; the previous session value
    is restored afterwards. A lock keeps threads that build DataFrames at the
    same time (a stream's batch callback and the main thread) from restoring
    the setting under each other.
    """
    key = "spark.sql.variant.allowDuplicateKeys"
    with _CONF_LOCK:
        previous = spark.conf.get(key, "false")
        spark.conf.set(key, "true")
        try:
            yield
        finally:
            spark.conf.set(key, previous)


@contextmanager
def small_files(spark: SparkSession):
    """List and read folders of very many small files with a few tasks for each core.

    By default Spark starts a task for nearly every file it looks up, and one for about 30 files
    it reads; with as many results, the driver takes longer than the work. Settings that the session names stay."""
    cores = spark.sparkContext.defaultParallelism
    wanted = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * cores),
              "spark.sql.files.openCostInBytes": str(1 << 16)}
    with _CONF_LOCK:
        ours = {key: value for key, value in wanted.items() if spark.conf.get(key, None) is None}
        for key, value in ours.items():
            spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in ours:
            spark.conf.unset(key)
