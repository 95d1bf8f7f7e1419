"""Topic mirroring: copying the records of allow-listed topics unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.sources.topics import topic_matches


def select_mirrored(records: DataFrame, pattern: str) -> DataFrame:
    """Records of matching topics with ``key``, ``value``, ``topic``,
    ``partition`` copied byte for byte and ``source_offset``."""
    return records.filter(topic_matches(pattern)).select(
        "key", "value", "topic", "partition", F.col("offset").alias("source_offset"))


def partition_summary(records: DataFrame, topic: str, offset_col: str = "offset") -> DataFrame:
    """Per partition of one topic: records, offset range, the sum of values
    that are plain decimal integers (ASCII digits only) and the number of
    other values."""
    text = F.col("value").cast("string")
    digits = F.col("value").isNotNull() & F.is_valid_utf8(F.col("value")) & \
        text.rlike(r"^[0-9]+\z")
    number = F.when(digits, F.coalesce(text.try_cast("decimal(38,0)"), F.raise_error(
        F.concat(F.lit("Value too large to sum: "), text)).cast("decimal(38,0)")))
    return records.filter(F.col("topic") == topic).groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min(offset_col).alias("min_offset"),
        F.max(offset_col).alias("max_offset"),
        F.coalesce(F.sum(number), F.lit(0)).cast("bigint").alias("value_sum"),
        F.count(F.when(~F.coalesce(digits, F.lit(False)), 1)).alias("bad_values"))


def copy_gaps(source: DataFrame, copy: DataFrame, topic: str) -> DataFrame:
    """Per partition of ``topic``: source records, copied records, records
    missing from the copy and copied records the source does not have (or
    whose value differs), matched by (partition, offset)."""
    src = source.filter(F.col("topic") == topic)\
        .select("partition", "offset", F.col("value").alias("source_value"))
    dst = copy.filter(F.col("topic") == topic)\
        .select("partition", F.col("source_offset").alias("offset"),
                F.col("value").alias("copy_value"))
    both = src.withColumn("_in_source", F.lit(True))\
        .join(dst.withColumn("_in_copy", F.lit(True)), ["partition", "offset"], "full_outer")
    in_source = F.coalesce(F.col("_in_source"), F.lit(False))
    in_copy = F.coalesce(F.col("_in_copy"), F.lit(False))
    same = F.col("source_value").eqNullSafe(F.col("copy_value"))
    return both.groupBy("partition").agg(
        F.count(F.when(in_source, 1)).alias("source_records"),
        F.count(F.when(in_copy, 1)).alias("copied_records"),
        F.count(F.when(in_source & ~in_copy, 1)).alias("missing"),
        F.count(F.when(in_copy & (~in_source | ~same), 1)).alias("unexpected"))
