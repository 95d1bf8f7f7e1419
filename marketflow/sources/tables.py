"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a table folder, spread over at least the cluster's
    default parallelism (see :func:`spread`)."""
    return spread(spark.read.parquet(table_path(base_dir, name)))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the default parallelism when the scan yields
    fewer than half that many partitions, as a table stored in one Parquet row
    group does; parsing then uses every core. A large table has far more
    splits than cores and is never reshuffled."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table of a table folder as a stream of its files."""
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A file stream source needs a folder or a glob; a one-character class on
    # the last character turns the table's file name into a glob of itself.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
