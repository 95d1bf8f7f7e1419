"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.session import work_folder


# Documents that travel to a Python worker together. Spark's own number holds hundreds of megabytes of long texts.
ROWS_TOGETHER = 1000


def keep_batches_small(spark: SparkSession) -> None:
    """Send texts to Python workers in small batches, unless the session says how many rows to send."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, str(ROWS_TOGETHER))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows once and read them back: later steps neither repeat the
    work nor see other values, and a lost executor costs only a read."""
    folder = work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
