"""Mirroring, the recommendation log and consumers."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq

from marketflow.operators import mirror as MIR
from marketflow.operators import recommendations as R
from marketflow.plans import mirror as MP
from marketflow.plans import recommendations as RP
from marketflow.sources import topics as TOP
from marketflow.streaming import jobs as STREAM
from tests.conftest import ENVELOPE, T0, envelope_rows


def _mirror_source(spark, folder):
    rows = []
    for p in range(10):
        values = [str(v) for v in range(1, 10001) if v % 10 == p]
        rows += envelope_rows(values, "topic-to-mirror", partition=p)
    rows += envelope_rows(["1", "2"], "topic-to-mirror-dlq")
    rows += envelope_rows(["3"], "Topic-to-mirror") + envelope_rows(["4"], "topic_to_mirror")
    spark.createDataFrame(rows, ENVELOPE).write.mode("append").parquet(folder)


def test_mirror_copies_once_and_only_the_topic(spark, scratch):
    _mirror_source(spark, f"{scratch}/src")
    for _ in range(2):
        stream = TOP.read_topic(spark, f"{scratch}/src", streaming=True)
        STREAM.mirror_stream(stream, "topic-to-mirror", f"{scratch}/copy",
                             f"{scratch}/cp").awaitTermination()
    copy = spark.read.parquet(f"{scratch}/copy")
    assert copy.count() == 10000
    assert {r["topic"] for r in copy.select("topic").distinct().collect()} == {"topic-to-mirror"}
    summary = MIR.partition_summary(copy.withColumnRenamed("source_offset", "offset"),
                                    "topic-to-mirror")
    assert sum(r["value_sum"] for r in summary.collect()) == 50005000


def test_mirror_regex_pattern_is_a_whole_match(spark):
    df = spark.createDataFrame(envelope_rows(["1", "2", "3"], "topic-to-mirror-dlq") +
                               envelope_rows(["1"], "topic-to-mirror"), ENVELOPE)
    assert MIR.select_mirrored(df, "topic-to-mirror(-dlq)?").count() == 4
    assert MIR.select_mirrored(df, "topic-to-mirro").count() == 0


def test_partition_summary_values(spark, odd):
    rows = [r for r in pq.read_table(f"{odd}/mirror_source.parquet").to_pylist()
            if r["topic"] == "topic-to-mirror"]
    want = {}
    for r in rows:
        v = r["value"]
        ok = v is not None and bytes(v).isascii() and bytes(v).decode().isdigit()
        rec, lo, hi, total, bad = want.get(r["partition"], (0, None, None, 0, 0))
        want[r["partition"]] = (rec + 1, r["offset"] if lo is None else min(lo, r["offset"]),
                                r["offset"] if hi is None else max(hi, r["offset"]),
                                total + (int(bytes(v)) if ok else 0), bad + (0 if ok else 1))
    got = {r["partition"]: tuple(r)[1:]
           for r in MP.mirror_partition_summary(spark, odd).collect()}
    assert got == want


def test_latest_recommendation_and_changes(spark):
    values = ["a", "a", None, "b", "b", "A", "a"]
    rows = envelope_rows(values, "recommendations")
    # A late timestamp on the last record changes nothing.
    rows[-1] = rows[-1][:5] + (T0 - dt.timedelta(days=3),)
    df = spark.createDataFrame(rows, ENVELOPE)
    assert R.latest_recommendation(df).first()["recommendation"] == "a"
    empty = spark.createDataFrame([], ENVELOPE)
    assert R.latest_recommendation(empty).collect()[0]["recommendation"] == ""
    for bucket in (2, 1 << 20):
        got = [(r["offset"], r["recommendation"], r["previous"])
               for r in R.recommendation_changes(df, bucket_offsets=bucket).orderBy("offset")
               .collect()]
        assert got == [(0, "a", None), (3, "b", "a"), (5, "A", "b"), (6, "a", "A")]


def test_consumer_reads_only_new_records(spark, scratch):
    source = f"{scratch}/rec"
    spark.createDataFrame(envelope_rows(["a", "b"], "recommendations"), ENVELOPE)\
        .write.mode("append").parquet(source)

    def run():
        stream = TOP.read_topic(spark, source, streaming=True)
        return sorted(r["offset"] for r in RP.consume_new(spark, stream, f"{scratch}/me")
                      .collect())

    assert run() == [0, 1]
    spark.createDataFrame(envelope_rows(["c"], "recommendations", start=2), ENVELOPE)\
        .write.mode("append").parquet(source)
    assert run() == [2]
    assert run() == []


def test_copy_gaps_find_missing_and_unexpected_records(spark):
    source = spark.createDataFrame(envelope_rows(["1", "2", "3"], "topic-to-mirror") +
                                   envelope_rows(["9"], "other"), ENVELOPE)
    copy = MIR.select_mirrored(source, "topic-to-mirror").filter("source_offset != 1")
    extra = spark.createDataFrame([(None, bytearray(b"x"), "topic-to-mirror", 0, 7)],
                                  "key binary, value binary, topic string, partition int, "
                                  "source_offset bigint")
    changed = copy.filter("source_offset = 2").withColumn("value", copy.value.substr(1, 0))
    gaps = MIR.copy_gaps(source, copy.filter("source_offset != 2").unionByName(changed)
                         .unionByName(extra), "topic-to-mirror").collect()
    assert [tuple(r) for r in gaps] == [(0, 3, 3, 1, 2)]


def test_mirror_lag_of_a_faithful_copy_is_zero(spark, odd):
    rows = MP.mirror_lag(spark, odd).collect()
    assert rows and all(r["missing"] == 0 and r["unexpected"] == 0 for r in rows)
    assert all(r["source_records"] == r["copied_records"] for r in rows)
