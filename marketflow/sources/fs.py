"""Small file-system queries through Hadoop's FileSystem API, so they work on
any store Spark can write to (HDFS, object stores, local disk)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; empty when it is absent."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def write_whole(df: DataFrame, folder: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> bool:
    """Write a folder that readers see complete or not at all; True when
    written, False when it was there already.

    Files are written under a hidden sibling folder, which readers skip, and the
    finished folder is then renamed.
    """
    spark = df.sparkSession
    if exists(spark, f"{folder}/_SUCCESS"):
        return False
    parent, name = folder.rstrip("/").rsplit("/", 1)
    staged = f"{parent}/_staged/{name}"
    df.write.mode("overwrite").format(fmt).partitionBy(*partition_by).save(staged)
    fs, source = _fs_and_path(spark, staged)
    if not fs.rename(source, _fs_and_path(spark, folder)[1]):
        raise RuntimeError(f"Cannot publish {folder}")
    return True
