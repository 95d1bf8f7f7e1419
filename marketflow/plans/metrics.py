"""Broker metric jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators import metrics as MET
from marketflow.session import work_folder
from marketflow.sources.tables import read_table, stream_table
from marketflow.streaming import jobs as STREAM


def _samples(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "metric_samples")


def normalize_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Raw samples rewritten into named, typed, labelled series."""
    return MET.normalize_metrics(_samples(spark, tables))


def normalize_metrics_stream(spark: SparkSession, tables: str, folder: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Normalize samples as a checkpointed stream and return the output.
    See :mod:`marketflow.plans` for ``folder`` and ``max_files``."""
    work = folder or work_folder(spark, "metrics_stream")
    STREAM.normalize_stream(stream_table(spark, tables, "metric_samples", max_files), f"{work}/series",
                            f"{work}/checkpoint").awaitTermination()
    return STREAM.read_batches(spark, f"{work}/series",
                               "ts timestamp, instance string, name string, type string, "
                               "labels map<string,string>, value double")


def unmatched_metric_beans(spark: SparkSession, tables: str) -> DataFrame:
    """Beans no rewrite rule matches."""
    return MET.unmatched_beans(_samples(spark, tables))


def metric_series_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Latest value of each series on each broker."""
    return MET.series_latest(normalize_metrics(spark, tables))


def metric_counter_increase(spark: SparkSession, tables: str) -> DataFrame:
    """Total increase of each counter series, allowing for resets."""
    return MET.counter_increase(normalize_metrics(spark, tables))


def hourly_metric_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly values of each series, small enough to keep and chart."""
    return MET.hourly_rollup(normalize_metrics(spark, tables))


def _unmatched_beans_sql() -> str:
    matches = "\n        OR ".join(
        "regexp_full_match(bean, '" + rule.pattern.replace("'", "''") + "')"
        for rule in MET.RULES)
    return f"""
SELECT bean, count(*) AS samples, count(DISTINCT instance) AS instances
FROM metric_samples
WHERE NOT (
        {matches})
GROUP BY bean
"""


# Cross-check SQL (DuckDB): beans that none of the rewrite rules matches.
UNMATCHED_METRIC_BEANS_SQL = _unmatched_beans_sql()
