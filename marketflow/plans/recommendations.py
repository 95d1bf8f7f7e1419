"""Jobs over the recommendations topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators import recommendations as R
from marketflow.session import work_folder
from marketflow.sources.tables import read_table, stream_table
from marketflow.streaming import jobs as STREAM


def latest_recommendation(spark: SparkSession, tables: str) -> DataFrame:
    """The most recently published recommendation, or ''."""
    return R.latest_recommendation(read_table(spark, tables, "recommendations"))


def consume_new(spark: SparkSession, records: DataFrame, consumer_folder: str) -> DataFrame:
    """Records this consumer has not seen yet; ``consumer_folder`` holds the
    consumer's checkpoint and hand-over batches."""
    written = STREAM.consume_new(records, f"{consumer_folder}/delivered",
                                 f"{consumer_folder}/checkpoint")
    schema = "offset bigint, timestamp timestamp, recommendation string"
    if not written:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*written)


def consume_new_recommendations(spark: SparkSession, tables: str, folder: str | None = None,
                                max_files: int | None = None) -> DataFrame:
    """The recommendations that the consumer of ``folder`` has not read yet; without
    one, a first-time consumer's read. See :mod:`marketflow.plans`."""
    return consume_new(spark, stream_table(spark, tables, "recommendations", max_files),
                       folder or work_folder(spark, "consumer"))


def recommendation_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Points in the recommendation log where the published term changed."""
    return R.recommendation_changes(read_table(spark, tables, "recommendations"))


# Cross-check SQL (DuckDB): the latest non-null recommendation, or ''.
LATEST_RECOMMENDATION_SQL = """
SELECT coalesce((SELECT decode(value) FROM recommendations WHERE value IS NOT NULL
                 ORDER BY "offset" DESC LIMIT 1), '') AS recommendation
"""

# Cross-check SQL (DuckDB): records whose term differs from the previous one.
RECOMMENDATION_CHANGES_SQL = """
WITH log AS (
    SELECT "offset", "timestamp", decode(value) AS recommendation,
           lag(decode(value)) OVER (ORDER BY "offset") AS previous
    FROM recommendations
    WHERE value IS NOT NULL
)
SELECT "offset", "timestamp", recommendation, previous
FROM log
WHERE previous IS NULL OR previous <> recommendation
"""
