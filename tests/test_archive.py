"""The topic archive across batches, redelivery and restarts; broker options."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from marketflow.plans import mirror
from marketflow.sources import topics

KEY = ["topic", "partition", "offset"]


def _rows(df):
    return sorted(str(row) for row in df.collect())


def test_archive_holds_each_record_once(spark, odd, scratch):
    tables, folder = f"{scratch}/tables", f"{scratch}/work"
    every = {name: spark.read.parquet(f"{odd}/{name}.parquet") for name in mirror.TOPIC_TABLES}
    # Three deliveries; each repeats part of the one before.
    for turn in range(3):
        for name, rows in every.items():
            part = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(6))
            rows.where(part.isin(2 * turn, 2 * turn + 1, (2 * turn + 5) % 6)).coalesce(1)\
                .write.mode("append").parquet(f"{tables}/{name}.parquet")
        result = mirror.archive_topics(spark, tables, folder=folder, max_files=1)
    want = _rows(mirror.archive_topics(spark, odd))
    assert _rows(result) == want
    assert _rows(mirror.archive_topics(spark, tables, folder=folder)) == want

    archived = spark.read.schema(topics.ENVELOPE + ", day date").parquet(f"{folder}/archive")
    source = [rows.where(F.col("topic").rlike(f"^({mirror.ARCHIVE_PATTERN})$")) for rows in every.values()]
    source = source[0].union(source[1]).union(source[2]).union(source[3]).dropDuplicates(KEY)
    columns = topics.ENVELOPE_COLUMNS
    assert _rows(archived.select(columns)) == _rows(source.select(columns))
    batch = next(name for name in os.listdir(f"{folder}/archive") if name.startswith("batch="))
    assert all(name.startswith("topic=") for name in os.listdir(f"{folder}/archive/{batch}") if name[0] not in "._")


def test_patterns_match_whole_topic_names(spark, odd):
    read = lambda pattern: {row.topic for row in topics.read_topic(
        spark, f"{odd}/mirror_source.parquet", pattern=pattern).select("topic").distinct().collect()}
    assert read("topic.to.mirror") == {"topic-to-mirror", "topic_to_mirror"}
    assert read("topic-to-mirror") == {"topic-to-mirror"}


class _Writer:
    """Stands in for a DataFrame and its writer, to see the options that reach the broker."""

    def __init__(self):
        self.seen = {}
        self.write = self

    def select(self, *columns):
        return self

    def format(self, name):
        self.seen["format"] = name
        return self

    def options(self, **options):
        self.seen.update(options)
        return self

    def save(self):
        self.seen["saved"] = True


def test_broker_delivery_settings_can_be_overridden():
    plain, careful = _Writer(), _Writer()
    topics.write_topic(plain, kafka_options=topics.kafka_connection("broker:9092"))
    topics.write_topic(careful, kafka_options=topics.kafka_connection("broker:9092", **{"kafka.acks": "all"}))
    assert plain.seen == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "kafka.acks": "1",
                          "kafka.retries": "5", "saved": True}
    assert careful.seen["kafka.acks"] == "all" and careful.seen["kafka.retries"] == "5"


def test_broker_topics_are_subscribed_by_the_same_pattern():
    assert topics._subscription(None, "a|b") == {"subscribePattern": "a|b"}
    assert topics._subscription("a", None) == {"subscribe": "a"}
