"""The search log: decoding search events and ranking searched terms.

A search event is valid when its value is UTF-8 text holding exactly one
standard JSON object whose top-level ``message`` is a string, number or
boolean (a repeated key keeps its last value). The message is the term as
typed; a number or boolean is taken as its JSON text. Terms are compared
exactly, so ``Gear`` and ``gear`` count apart. A record delivered twice keeps
its topic, partition and offset, so counting distinct (topic, partition,
offset) counts each event once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions import json as J
from marketflow.functions.time import utc_day, utc_hour_start
from marketflow.operators.common import best_by
from marketflow.operators.products import BAD_UTF8, DOC, IS_OBJECT, RAW, with_document

EVENT_KEY = ["topic", "partition", "offset"]


def classify_search_events(events: DataFrame) -> DataFrame:
    """Add ``message`` (null when unusable) and ``reason``: null for a valid
    event, else ``null_value``, ``invalid_utf8``, ``malformed_json`` or
    ``no_message`` (missing, null, object or array), the first that applies."""
    docs = with_document(events, "value")
    doc = F.col(DOC)
    kind = J.field_type(doc, "message")
    scalar = kind.isin("STRING", "BIGINT", "DOUBLE", "FLOAT", "BOOLEAN") | \
        kind.startswith("DECIMAL")
    message = F.when(kind == "STRING", F.variant_get(doc, J.json_path("message"), "string"))\
        .when(scalar, F.to_json(J.field(doc, "message")))
    reason = F.when(F.col("value").isNull(), F.lit("null_value"))\
        .when(F.col(BAD_UTF8), F.lit("invalid_utf8"))\
        .when(~F.col(IS_OBJECT), F.lit("malformed_json"))\
        .when(~F.coalesce(scalar, F.lit(False)), F.lit("no_message"))
    return docs.withColumn("reason", reason)\
        .withColumn("message", F.when(F.col("reason").isNull(), message))\
        .drop(RAW, DOC, BAD_UTF8, IS_OBJECT)


def parse_search_events(events: DataFrame) -> DataFrame:
    """Valid events only, with ``message``; other envelope columns kept."""
    return classify_search_events(events).filter(F.col("reason").isNull()).drop("reason")


def search_event_rejects(events: DataFrame) -> DataFrame:
    """Dropped events counted by reason."""
    return classify_search_events(events).filter(F.col("reason").isNotNull())\
        .groupBy("reason").agg(F.count(F.lit(1)).alias("records"))


def distinct_events(valid: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): copies of a redelivered record
    collapse to one. Distributed by the event key, so no term is hot."""
    return valid.select(*EVENT_KEY, "timestamp", "message").dropDuplicates(EVENT_KEY)


def count_searches(valid: DataFrame) -> DataFrame:
    """All-time ``counter`` per exact ``message`` over distinct events."""
    return distinct_events(valid).groupBy("message")\
        .agg(F.count(F.lit(1)).alias("counter"))


def top_searches(counts: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` messages with the highest counter, ties to the smaller
    message in binary order, with ``rank`` 1..k. Planned as a top-k, so the
    counts are never fully sorted."""
    top = counts.orderBy(F.col("counter").desc(), F.col("message").asc()).limit(k)
    ranked = Window.orderBy(F.col("counter").desc(), F.col("message").asc())
    return top.withColumn("rank", F.row_number().over(ranked))


def hourly_search_counts(valid: DataFrame) -> DataFrame:
    """Events per UTC hour of the event timestamp and exact message."""
    return distinct_events(valid)\
        .groupBy(utc_hour_start(F.col("timestamp")).alias("hour_start"), "message")\
        .agg(F.count(F.lit(1)).alias("events"))


def _daily_counts(valid: DataFrame) -> DataFrame:
    return distinct_events(valid)\
        .groupBy(utc_day(F.col("timestamp")).alias("day"), "message")\
        .agg(F.count(F.lit(1)).alias("events"))


def daily_top_searches(valid: DataFrame) -> DataFrame:
    """Per UTC day: the most searched message (ties to the smaller), its
    count, and all valid events of the day."""
    return _daily_counts(valid).groupBy("day").agg(
        best_by(F.col("events"), F.col("message")).alias("best"),
        F.sum("events").alias("total_events"))\
        .select("day", F.col("best.key").alias("top_message"),
                (-F.col("best.neg")).alias("events"), "total_events")


def daily_leaders(valid: DataFrame) -> DataFrame:
    """The cumulative leader after each UTC day with events.

    Counts only grow, so the all-time leader after day D is the best of the
    (message, day) cumulative counts on days up to D. Each message's running
    total is a window over its own days; each day keeps only its best entry
    (a plain aggregate); a running minimum over the days then carries the
    leader forward. Only the per-day rows, one per calendar day, meet in one
    ordered window.
    """
    daily = _daily_counts(valid)
    per_message = Window.partitionBy("message").orderBy("day")\
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = daily.withColumn("total", F.sum("events").over(per_message))
    day_best = cumulative.groupBy("day").agg(
        best_by(F.col("total"), F.col("message")).alias("best"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return day_best.withColumn("leader_best", F.min("best").over(running))\
        .select("day", F.col("leader_best.key").alias("leader"),
                (-F.col("leader_best.neg")).alias("counter"))


def approx_distinct_terms(valid: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """An estimate of the distinct messages (HyperLogLog++ with the given
    relative standard deviation) and the exact number of distinct events."""
    return distinct_events(valid).agg(
        F.approx_count_distinct("message", relative_error).alias("distinct_terms"),
        F.count(F.lit(1)).alias("events"))
