"""Topics: append-only streams of byte records, in Kafka or in a folder.

Every topic record has the envelope of Spark's Kafka source,
``key, value, topic, partition, offset, timestamp``. A topic can live in
Kafka (pass ``kafka_options`` with at least ``kafka.bootstrap.servers``) or in
a folder of Parquet files. A folder topic receives each append in its own
sub-folder ``batch=<writer>-<sequence>``; a streaming writer names it after
its micro-batch id, so a replayed micro-batch finds its folder already
finished and writes nothing twice.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.sources import fs

ENVELOPE = ("key binary, value binary, topic string, partition int, "
            "offset bigint, timestamp timestamp")
ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


# Delivery of written records, unless the caller's options say otherwise: the leader confirms each one, and a
# failed send is repeated five times.
PRODUCER_DEFAULTS = {"kafka.acks": "1", "kafka.retries": "5"}


def topic_matches(pattern: str) -> Column:
    """True when the whole topic name matches ``pattern`` (case-sensitive).

    A pattern without regular-expression syntax becomes an equality, which
    Spark pushes down to the source."""
    if re.escape(pattern).replace("\\-", "-") == pattern:
        return F.col("topic") == pattern
    return F.col("topic").rlike(f"^(?:{pattern})\\z")


def _subscription(topic: str | None, pattern: str | None) -> dict[str, str]:
    """The Kafka source's option for one topic or for all whose whole name matches."""
    return {"subscribePattern": pattern} if pattern is not None else {"subscribe": topic}


def read_topic(spark: SparkSession, location: str | None, topic: str | None = None,
               streaming: bool = False, starting: str = "earliest",
               kafka_options: dict[str, str] | None = None,
               max_files_per_trigger: int | None = None,
               max_offsets_per_trigger: int | None = None, pattern: str | None = None) -> DataFrame:
    """Read a topic as a batch or streaming DataFrame of envelopes.

    With ``kafka_options`` the location is ignored and ``topic`` is
    subscribed; otherwise ``location`` is a topic folder (or a Parquet file
    pattern) and ``topic``, when given, keeps only that topic's records.
    ``pattern`` takes all topics whose whole name matches it instead.

    A Kafka topic with few partitions (the business topics have one) is still
    read by many tasks: ``minPartitions`` splits each partition's offset range
    over the cluster's default parallelism. ``max_offsets_per_trigger`` bounds
    a micro-batch.
    """
    if kafka_options:
        reader = spark.readStream if streaming else spark.read
        reader = reader.format("kafka").options(**kafka_options)\
            .options(**_subscription(topic, pattern)).option("startingOffsets", starting)
        reader = reader.option("minPartitions",
                               str(spark.sparkContext.defaultParallelism))
        if streaming and max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load().select(*ENVELOPE_COLUMNS)
    if streaming:
        reader = spark.readStream.schema(ENVELOPE).option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = spark.read.schema(ENVELOPE).option("recursiveFileLookup", "true")
    df = reader.parquet(location).select(*ENVELOPE_COLUMNS)
    if pattern is not None:
        return df.filter(topic_matches(pattern))
    return df if topic is None else df.filter(F.col("topic") == topic)


def to_envelope(df: DataFrame, topic: str, value: Column | str = "value",
                key: Column | str | None = None, offset: Column | str | None = None,
                timestamp: Column | str | None = None, partition: int = 0) -> DataFrame:
    """Shape rows as topic records; text values and keys are encoded as UTF-8."""
    def as_col(c):
        return F.col(c) if isinstance(c, str) else c
    def as_binary(c):
        c = as_col(c)
        return c.cast("binary")
    return df.select(
        (as_binary(key) if key is not None else F.lit(None).cast("binary")).alias("key"),
        as_binary(value).alias("value"),
        F.lit(topic).alias("topic"),
        F.lit(partition).cast("int").alias("partition"),
        (as_col(offset).cast("bigint") if offset is not None
         else F.lit(None).cast("bigint")).alias("offset"),
        (as_col(timestamp).cast("timestamp") if timestamp is not None
         else F.current_timestamp()).alias("timestamp"))


def next_offset(spark: SparkSession, location: str, topic: str, partition: int = 0) -> int:
    """The first unused offset of a folder topic's partition."""
    if not fs.exists(spark, location):
        return 0
    row = read_topic(spark, location, topic)\
        .filter(F.col("partition") == partition).agg(F.max("offset")).first()
    return 0 if row is None or row[0] is None else int(row[0]) + 1


def assign_offsets(records: DataFrame, order_by: list[str], base: int) -> DataFrame:
    """Give records without offsets rising offsets (with gaps) in ``order_by``
    order, starting at ``base``. The sort is a distributed range sort."""
    ordered = records.orderBy(*order_by)
    return ordered.withColumn("offset", F.monotonically_increasing_id() + F.lit(base))


def write_topic(records: DataFrame, location: str | None = None,
                kafka_options: dict[str, str] | None = None,
                batch_name: str | None = None) -> str | None:
    """Append envelope rows to a topic.

    Kafka: the rows' ``topic`` column names the target. Folder: the rows go to
    a new ``batch=`` sub-folder of ``location`` (``batch_name`` fixes its name,
    which makes a repeated append of the same batch a no-op). Returns the
    folder written, or None when nothing was written.
    """
    if kafka_options:
        records.select("key", "value", "topic").write.format("kafka")\
            .options(**PRODUCER_DEFAULTS | kafka_options).save()
        return None
    name = batch_name or f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    target = f"{location.rstrip('/')}/batch={name}"
    return target if fs.write_whole(records.select(*ENVELOPE_COLUMNS), target) else None


def kafka_connection(bootstrap_servers: str, **extra: str) -> dict[str, str]:
    """Connection options for the Kafka source and sink; pass security
    settings as further ``kafka.*`` keys."""
    return {"kafka.bootstrap.servers": bootstrap_servers, **extra}
