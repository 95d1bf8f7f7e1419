"""Topic mirroring jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators import mirror as M
from marketflow.session import work_folder
from marketflow.sources.tables import read_table, stream_table
from marketflow.streaming import jobs as STREAM

# The allow-listed topic, matched as a whole name.
MIRROR_PATTERN = "topic-to-mirror"


def mirror_topics(spark: SparkSession, tables: str, pattern: str = MIRROR_PATTERN,
                  folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Copy the allow-listed topic's records with a checkpointed stream and
    return the copy. See :mod:`marketflow.plans` for ``folder`` and ``max_files``."""
    work = folder or work_folder(spark, "mirror")
    STREAM.mirror_stream(stream_table(spark, tables, "mirror_source", max_files), pattern,
                         f"{work}/copy", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/copy")


def mirror_partition_summary(spark: SparkSession, tables: str,
                             topic: str = MIRROR_PATTERN) -> DataFrame:
    """Per-partition counts, offset ranges and value sums of the topic."""
    return M.partition_summary(read_table(spark, tables, "mirror_source"), topic)


# The business topics and the mirrored one.
ARCHIVE_PATTERN = "goods|queries|recommendations|topic-to-mirror"
TOPIC_TABLES = ("goods", "search_events", "recommendations", "mirror_source")


def archive_topics(spark: SparkSession, tables: str, pattern: str = ARCHIVE_PATTERN, folder: str | None = None,
                   max_files: int | None = None) -> DataFrame:
    """Archive the records of all matching topics by topic and day, and return the archive's manifest.
    See :mod:`marketflow.plans` for ``folder`` and ``max_files``."""
    work = folder or work_folder(spark, "archive")
    records = reduce(DataFrame.unionByName, [stream_table(spark, tables, name, max_files) for name in TOPIC_TABLES])
    STREAM.archive_stream(records, pattern, f"{work}/archive", f"{work}/manifest", f"{work}/checkpoint").awaitTermination()
    return STREAM.archive_manifest(spark, f"{work}/manifest")


# Cross-check SQL (DuckDB): what the archive of all matching topics holds.
ARCHIVE_TOPICS_SQL = """
WITH records AS (
    SELECT * FROM goods UNION SELECT * FROM search_events
    UNION SELECT * FROM recommendations UNION SELECT * FROM mirror_source)
SELECT topic, "partition", CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS records,
       min("offset") AS min_offset, max("offset") AS max_offset,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes
FROM records
WHERE regexp_full_match(topic, 'goods|queries|recommendations|topic-to-mirror')
GROUP BY ALL
"""

# Cross-check SQL (DuckDB): per-partition summary of the mirrored topic.
MIRROR_PARTITION_SUMMARY_SQL = """
SELECT "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(CAST(value AS VARCHAR), '[0-9]+')
                              THEN CAST(CAST(value AS VARCHAR) AS HUGEINT) END), 0) AS BIGINT)
           AS value_sum,
       count(*) FILTER (WHERE value IS NULL
                        OR NOT regexp_full_match(CAST(value AS VARCHAR), '[0-9]+')) AS bad_values
FROM mirror_source
WHERE topic = 'topic-to-mirror'
GROUP BY "partition"
"""


def mirror_lag(spark: SparkSession, tables: str, pattern: str = MIRROR_PATTERN) -> DataFrame:
    """Mirror the allow-listed topic with the checkpointed stream, then check
    the copy against its source per partition: what is missing or does not
    belong."""
    work = work_folder(spark, "mirror_lag")
    STREAM.mirror_stream(stream_table(spark, tables, "mirror_source"), pattern,
                         f"{work}/copy", f"{work}/checkpoint").awaitTermination()
    return M.copy_gaps(read_table(spark, tables, "mirror_source"),
                       spark.read.parquet(f"{work}/copy"), pattern)
