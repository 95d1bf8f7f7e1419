"""Checkpointed streaming jobs built from the operators.

Each job reads a stream, applies the same operators the batch jobs use and
writes through a sink that survives restarts:

* File sinks keep a ``_spark_metadata`` log, so a restarted query never
  exposes a file twice.
* ``foreachBatch`` sinks write each micro-batch into a folder named after the
  batch id and skip a folder that already finished, so a replayed batch adds
  nothing.

``trigger`` takes the keyword arguments of ``DataStreamWriter.trigger``; the
default processes what is available and stops.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketflow.functions.time import utc_day, utc_hour_start
from marketflow.operators import popularity as POP
from marketflow.operators import products as P
from marketflow.operators import search as S
from marketflow.operators.common import best_by
from marketflow.operators.files import validate_files
from marketflow.operators.metrics import normalize_metrics
from marketflow.operators.mirror import select_mirrored
from marketflow.sources import fs
from marketflow.sources import topics as TOP
from marketflow.streaming.delivery import count_once

AVAILABLE_NOW = {"availableNow": True}


def _writer_id(checkpoint: str) -> str:
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:8]


def batch_folder(location: str, writer: str, batch_id: int) -> str:
    return f"{location.rstrip('/')}/batch={writer}-{batch_id:012d}"


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, output_mode: str = "append",
           batch: Callable[[DataFrame, int], None] | None = None,
           path: str | None = None, fmt: str = "parquet") -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)\
        .trigger(**(trigger or AVAILABLE_NOW))
    if batch is not None:
        return writer.foreachBatch(batch).start()
    return writer.format(fmt).start(path)


def moderate_stream(goods: DataFrame, blocked: DataFrame, filtered_location: str,
                    rejects_location: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Moderate a goods stream into the ``filtered_goods`` topic, keeping the
    source offsets, and write refused records with their reason.

    Stateless: each record is judged on its own."""
    writer = _writer_id(checkpoint)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        judged = P.classify_goods(batch, blocked).persist()
        try:
            allowed = judged.filter(F.col("outcome") == P.ALLOWED)
            records = TOP.to_envelope(allowed, "filtered_goods", value="document",
                                      offset="offset", timestamp="timestamp")
            fs.write_whole(records, batch_folder(filtered_location, writer, batch_id))
            rejects = judged.filter(F.col("outcome") != P.ALLOWED).select(
                "offset", F.col("outcome").alias("reason"), "timestamp", "value")
            fs.write_whole(rejects, batch_folder(rejects_location, writer, batch_id))
        finally:
            judged.unpersist()

    return _start(goods, checkpoint, trigger, batch=per_batch)


def catalog_lines(filtered: DataFrame) -> DataFrame:
    """Each filtered record as one catalog ``line``, with its offset as ``line_no``."""
    return filtered.select(
        F.col("offset").alias("line_no"),
        F.regexp_replace(F.col("value").cast("string"), "[\r\n]", " ").alias("line"))


def append_catalog(filtered: DataFrame, catalog_location: str, checkpoint: str,
                   fmt: str = "parquet", trigger: dict | None = None) -> StreamingQuery:
    """Append each filtered record to the catalog as one line.

    ``fmt="parquet"`` stores ``line_no`` (the source offset) beside ``line``;
    ``fmt="text"`` writes plain JSON-lines files. The file sink's log makes a
    rerun add no line twice."""
    lines = catalog_lines(filtered)
    if fmt == "text":
        lines = lines.select("line")
    return _start(lines, checkpoint, trigger, path=catalog_location, fmt=fmt)


def popularity_stream(events: DataFrame, counts_location: str, leaders_location: str,
                      checkpoint: str, recommendations_location: str | None = None,
                      kafka_options: dict[str, str] | None = None,
                      dedupe: bool = True, trigger: dict | None = None) -> StreamingQuery:
    """Keep all-time counts per exact message and the leader after each
    micro-batch; optionally publish the leader's term to a recommendations
    topic.

    Counts live in the query's checkpointed state, so a restart neither
    recounts nor loses them. The aggregation runs in update mode: each batch
    sees only the messages whose counts changed. Counts only grow, so the new
    leader is the best of the changed rows and the previous leader, which is
    read back from the leaders log. ``dedupe`` counts redelivered records once, by
    a bitmap of the offsets counted (see :mod:`marketflow.streaming.delivery`).
    """
    new = count_once(POP.classify_search_events(events), ["message"]) if dedupe else \
        POP.parse_search_events(events).select("message", F.lit(1).cast("bigint").alias("records"))
    counts = new.groupBy("message").agg(F.sum("records").alias("counter"))
    writer = _writer_id(checkpoint)

    def per_batch(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        counts_folder = batch_folder(counts_location, writer, batch_id)
        fs.write_whole(changed.select("message", "counter"), counts_folder)
        if batch_id % SUMMARY_BATCHES == SUMMARY_BATCHES - 1:
            summary = f"{counts_location}/_summaries/{counts_folder.rsplit('/', 1)[1]}"
            fs.write_whole(final_counts(spark, counts_location), summary)
        # Read back, so that counting runs once for both outputs.
        candidates = spark.read.schema("message string, counter bigint").parquet(counts_folder)
        previous = previous_leader(spark, leaders_location, batch_id, writer)
        if previous is not None:
            candidates = candidates.unionByName(previous)
        best = candidates.agg(best_by(F.col("counter"), F.col("message")).alias("b"))\
            .select(F.col("b.key").alias("message"), (-F.col("b.neg")).alias("counter"))\
            .filter(F.col("message").isNotNull())
        leader = best.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        leader_folder = batch_folder(leaders_location, writer, batch_id)
        fs.write_whole(leader, leader_folder)
        if recommendations_location or kafka_options:
            published = spark.read.parquet(leader_folder)
            records = TOP.to_envelope(published, "recommendations", value="message",
                                      offset="batch_id")
            if kafka_options:
                TOP.write_topic(records, kafka_options=kafka_options)
            else:
                fs.write_whole(records, batch_folder(recommendations_location, writer, batch_id))

    return _start(counts, checkpoint, trigger, output_mode="update", batch=per_batch)


LEADER_SCHEMA = "message string, counter bigint, batch_id bigint"


def previous_leader(spark: SparkSession, leaders_location: str, batch_id: int,
                    writer: str | None = None) -> DataFrame | None:
    """The leader recorded by the latest batch before ``batch_id``.

    Micro-batch ids are consecutive and every batch records a leader (an
    empty one before any valid event), so normally only the previous batch's
    folder is read; the whole log is searched only when that folder is
    missing."""
    if batch_id == 0 or not fs.exists(spark, leaders_location):
        return None
    if writer is not None:
        folder = batch_folder(leaders_location, writer, batch_id - 1)
        if fs.exists(spark, f"{folder}/_SUCCESS"):
            return spark.read.schema(LEADER_SCHEMA).parquet(folder).select("message", "counter")
    leaders = spark.read.schema(LEADER_SCHEMA)\
        .option("recursiveFileLookup", "true").parquet(leaders_location)\
        .filter(F.col("batch_id") < batch_id)
    return leaders.orderBy(F.col("batch_id").desc()).limit(1).select("message", "counter")


# Micro-batches after which the log of changed counts is summed up.
SUMMARY_BATCHES = 100


def final_counts(spark: SparkSession, counts_location: str) -> DataFrame:
    """All-time counts from the changed-count log of one stream: a message's count is the
    largest it reached. Reads the log from its newest summary on."""
    summaries = [name for name in fs.child_dirs(spark, f"{counts_location}/_summaries")
                 if fs.exists(spark, f"{counts_location}/_summaries/{name}/_SUCCESS")]
    newest = max(summaries, default="")
    folders = [f"{counts_location}/{name}" for name in fs.child_dirs(spark, counts_location)
               if name.startswith("batch=") and name > newest]
    folders += [f"{counts_location}/_summaries/{newest}"] if newest else []
    schema = "message string, counter bigint"
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders).groupBy("message").agg(F.max("counter").alias("counter"))


HOURLY_SCHEMA = "hour_start timestamp, message string, events bigint"


def hourly_counts_stream(events: DataFrame, counts_location: str, checkpoint: str,
                         dedupe: bool = True, trigger: dict | None = None) -> StreamingQuery:
    """Count valid search events per UTC hour of their timestamp and exact
    message as they arrive.

    No watermark is set, so a record however late still counts in the hour
    its timestamp names; the counts live in checkpointed state. Each batch
    writes the counts it changed; :func:`final_hourly_counts` reads the log
    back."""
    hourly = lambda rows: rows.withColumn("hour_start", utc_hour_start(F.col("timestamp")))
    new = count_once(hourly(POP.classify_search_events(events)), ["hour_start", "message"]) if dedupe else \
        hourly(POP.parse_search_events(events)).select("hour_start", "message", F.lit(1).cast("bigint").alias("records"))
    counts = new.groupBy("hour_start", "message").agg(F.sum("records").alias("events"))
    writer = _writer_id(checkpoint)

    def per_batch(changed: DataFrame, batch_id: int) -> None:
        fs.write_whole(changed, batch_folder(counts_location, writer, batch_id))

    return _start(counts, checkpoint, trigger, output_mode="update", batch=per_batch)


def final_hourly_counts(spark: SparkSession, counts_location: str) -> DataFrame:
    """Hourly counts from the changed-count log: the largest each reached."""
    return read_batches(spark, counts_location, HOURLY_SCHEMA)\
        .groupBy("hour_start", "message").agg(F.max("events").alias("events"))


def consume_new(records: DataFrame, output_location: str, checkpoint: str) -> list[str]:
    """Hand over the records this consumer has not seen yet, starting at the
    earliest on first use. Each consumer keeps its own checkpoint; one call
    processes what is available and returns the batch folders it wrote."""
    written: list[str] = []
    writer = _writer_id(checkpoint)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        folder = batch_folder(output_location, writer, batch_id)
        decoded = batch.select("offset", "timestamp",
                               F.col("value").cast("string").alias("recommendation"))
        fs.write_whole(decoded, folder)
        written.append(folder)

    query = _start(records, checkpoint, AVAILABLE_NOW, batch=per_batch)
    query.awaitTermination()
    return written


def mirror_stream(records: DataFrame, pattern: str, target_location: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Copy the records of topics whose whole name matches ``pattern``,
    unchanged, with ``source_offset``; the file sink's log makes a rerun copy
    nothing twice."""
    return _start(select_mirrored(records, pattern), checkpoint, trigger,
                  path=target_location)


ARCHIVE_SCHEMA = f"{TOP.ENVELOPE}, day date"
MANIFEST_SCHEMA = ("topic string, partition int, day date, records bigint, min_offset bigint, max_offset bigint, "
                   "value_bytes bigint")


def archive_stream(records: DataFrame, pattern: str, archive_location: str, manifest_location: str,
                   checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Archive the records of topics whose whole name matches ``pattern``, each
    once, in folders by topic and UTC day of the timestamp, with a manifest.

    A record delivered again bears the same topic, partition, offset and
    timestamp, so it is looked up among the archived records of its own topic and day alone: the
    archive is the memory, and the stream needs no state."""
    writer = _writer_id(checkpoint)
    key = ["topic", "day", *(column for column in POP.EVENT_KEY if column != "topic")]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, batch_folder(archive_location, writer, batch_id)
        new = batch.withColumn("day", utc_day(F.col("timestamp"))).dropDuplicates(key)
        if fs.child_dirs(spark, archive_location):
            # One row for each topic and day of the batch.
            touched = batch.select("topic", utc_day(F.col("timestamp")).alias("day")).distinct().collect()
            archived = read_batches(spark, archive_location, ARCHIVE_SCHEMA, partitioned=True)\
                .where(F.col("batch") != folder.rsplit("=", 1)[1])\
                .where(F.col("topic").isin({row.topic for row in touched}) & F.col("day").isin({row.day for row in touched}))
            new = new.join(archived.select(key), key, "left_anti")
        new = new.persist()
        try:
            # Rebalancing joins small files and splits a topic and day that holds most records.
            fs.write_whole(new.hint("rebalance", "topic", "day"), folder, partition_by=("topic", "day"))
            fs.write_whole(new.groupBy("topic", "partition", "day").agg(
                F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"),
                F.max("offset").alias("max_offset"),
                F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("value_bytes")),
                batch_folder(manifest_location, writer, batch_id))
        finally:
            new.unpersist()

    return _start(records.where(TOP.topic_matches(pattern)), checkpoint, trigger, batch=per_batch)


def archive_manifest(spark: SparkSession, manifest_location: str) -> DataFrame:
    """Per topic, partition and day, what the archive must hold."""
    return read_batches(spark, manifest_location, MANIFEST_SCHEMA).groupBy("topic", "partition", "day").agg(
        F.sum("records").alias("records"), F.min("min_offset").alias("min_offset"),
        F.max("max_offset").alias("max_offset"), F.sum("value_bytes").alias("value_bytes"))


def normalize_stream(samples: DataFrame, target_location: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Normalize metric samples as they arrive (stateless). Each micro-batch
    normalizes its distinct beans once and joins them back."""
    writer = _writer_id(checkpoint)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        fs.write_whole(normalize_metrics(batch), batch_folder(target_location, writer, batch_id))

    return _start(samples, checkpoint, trigger, batch=per_batch)


OFFSET_SCHEMA = "next_offset bigint"


def _next_offset(spark: SparkSession, goods_location: str, writer: str, batch_id: int) -> int:
    """The first offset a batch may use: read from the one-row record the
    previous batch left, so no batch scans the topic. Only a first batch (or
    one whose predecessor left no record) finds it from the topic itself."""
    record = f"{goods_location.rstrip('/')}/_offsets/batch={writer}-{batch_id - 1:012d}"
    if batch_id > 0 and fs.exists(spark, f"{record}/_SUCCESS"):
        row = spark.read.schema(OFFSET_SCHEMA).parquet(record).first()
        if row is not None:
            return int(row["next_offset"])
    return TOP.next_offset(spark, goods_location, "goods")


def ingest_stream(files: DataFrame, goods_location: str, quarantine_location: str,
                  checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish each newly arrived valid product file once to the goods topic
    (key: the file path; value: one-line JSON) and quarantine invalid files.

    ``files`` has ``file_path``, ``content`` and ``modified_at``; offsets
    continue the topic's, in modification-time order. Each batch records the
    next free offset in a hidden ``_offsets`` folder of the topic (readers of
    the topic skip it), so offsets are assigned without scanning the topic."""
    writer = _writer_id(checkpoint)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = batch_folder(goods_location, writer, batch_id)
        record = f"{goods_location.rstrip('/')}/_offsets/batch={writer}-{batch_id:012d}"
        if fs.exists(spark, f"{record}/_SUCCESS"):
            return
        checked = validate_files(batch).persist()
        try:
            base = _next_offset(spark, goods_location, writer, batch_id)
            ordered = TOP.assign_offsets(checked.filter(F.col("valid")),
                                         ["modified_at", "file_path"], base).persist()
            records = TOP.to_envelope(ordered, "goods", value="document", key="file_path",
                                      offset="offset")
            fs.write_whole(checked.filter(~F.col("valid"))
                        .select("file_path", "reason", "modified_at", "content"),
                        batch_folder(quarantine_location, writer, batch_id))
            fs.write_whole(records, folder)
            last = ordered.agg(F.max("offset")).first()[0]
            ordered.unpersist()
            next_free = base if last is None else int(last) + 1
            spark.createDataFrame([(next_free,)], OFFSET_SCHEMA).coalesce(1)\
                .write.mode("overwrite").parquet(record)
        finally:
            checked.unpersist()

    return _start(files, checkpoint, trigger, batch=per_batch)


def search_hits_stream(requests: DataFrame, index: S.NameIndex, output_location: str,
                       checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Answer a stream of search requests against a catalog snapshot's name
    index, built once, writing each request's hit count once. A micro-batch
    only splits its own terms into n-grams and joins them to the index."""
    writer = _writer_id(checkpoint)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        fs.write_whole(S.hit_counts(index, batch), batch_folder(output_location, writer, batch_id))

    return _start(requests, checkpoint, trigger, batch=per_batch)


def read_batches(spark: SparkSession, location: str, schema: str, partitioned: bool = False) -> DataFrame:
    """Everything the batch-folder sinks above wrote under ``location``; with ``partitioned``, also the
    columns that name its folders, ``batch`` among them."""
    if partitioned:
        return spark.read.schema(f"{schema}, batch string").parquet(location)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(location)
