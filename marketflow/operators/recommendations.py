"""The recommendation log: one published search term per record, in offset
order within its single partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Offsets per bucket when finding each record's predecessor; a bucket is the
# unit one task orders.
BUCKET_OFFSETS = 1 << 20


def latest_recommendation(records: DataFrame) -> DataFrame:
    """One row, always: the decoded value of the non-null record with the
    largest offset, or '' when there is none. Timestamps play no part."""
    return records.filter(F.col("value").isNotNull()).agg(
        F.coalesce(F.max_by(F.col("value").cast("string"), F.col("offset")),
                   F.lit("")).alias("recommendation"))


def recommendation_changes(records: DataFrame,
                           bucket_offsets: int = BUCKET_OFFSETS) -> DataFrame:
    """Records whose term differs from the previous non-null record's, plus
    the first one; ``previous`` is the prior term.

    The predecessor of each record is found without ordering the whole log in
    one task: records are bucketed by offset range, ordered within buckets,
    and the last term of each bucket (one row per bucket) is carried into the
    next non-empty bucket by a small ordered window.
    """
    log = records.filter(F.col("value").isNotNull())\
        .select("topic", "partition", "offset", "timestamp",
                F.col("value").cast("string").alias("recommendation"))\
        .withColumn("bucket", F.floor(F.col("offset") / F.lit(bucket_offsets)))
    in_bucket = Window.partitionBy("topic", "partition", "bucket").orderBy("offset")
    log = log.withColumn("previous", F.lag("recommendation").over(in_bucket))\
        .withColumn("first_in_bucket", F.row_number().over(in_bucket) == 1)
    tails = log.groupBy("topic", "partition", "bucket").agg(
        F.max_by("recommendation", "offset").alias("tail"))
    across = Window.partitionBy("topic", "partition").orderBy("bucket")
    carried = tails.withColumn("carried", F.lag("tail").over(across)).drop("tail")
    joined = log.join(carried, ["topic", "partition", "bucket"], "left")
    previous = F.when(F.col("first_in_bucket"), F.col("carried")).otherwise(F.col("previous"))
    return joined.withColumn("previous", previous)\
        .filter(F.col("previous").isNull() | (F.col("previous") != F.col("recommendation")))\
        .select("offset", "timestamp", "recommendation", "previous")
