"""Search events, term counts, rankings and the streaming recommender."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

from marketflow.operators import popularity as POP
from marketflow.operators import sketches
from marketflow.plans import popularity as PP
from marketflow.streaming import jobs as STREAM
from marketflow.sources import topics as TOP
from tests import brute
from tests.conftest import ENVELOPE, envelope_rows


def _table(path):
    return pq.read_table(path).to_pylist()


def test_event_decoding_rules(spark):
    values = ['{"message":"Gear"}', '{"message":"gear"}', '{"message":5}', '{"message":true}',
              '{}', '{"message":null}', '{bad', '{"message":{"a":1}}', '{"message":["x"]}',
              None, b"\xfe", '{"message":"a","message":"b"}', '{"message":""}', ""]
    events = spark.createDataFrame(envelope_rows(values, "queries"), ENVELOPE)
    got = {r["offset"]: (r["message"], r["reason"])
           for r in POP.classify_search_events(events).collect()}
    assert [got[i] for i in range(len(values))] == [
        ("Gear", None), ("gear", None), ("5", None), ("true", None), (None, "no_message"),
        (None, "no_message"), (None, "malformed_json"), (None, "no_message"),
        (None, "no_message"), (None, "null_value"), (None, "invalid_utf8"), ("b", None),
        ("", None), (None, "malformed_json")]


def test_counts_and_rankings_match_brute_force(spark, odd):
    events = _table(f"{odd}/search_events.parquet")
    want = brute.counts(events)
    assert {r["message"]: r["counter"] for r in PP.count_searches(spark, odd).collect()} == want
    top = PP.top_searches_k10(spark, odd).collect()
    assert [(r["message"], r["counter"]) for r in top] == brute.ranked(want, 10)
    assert [r["rank"] for r in top] == list(range(1, 11))
    rejects = Counter(brute.search_message(r["value"])[1] for r in events)
    rejects.pop(None, None)
    assert {r["reason"]: r["records"] for r in PP.search_event_rejects(spark, odd).collect()} \
        == dict(rejects)


def test_daily_views_match_brute_force(spark, odd):
    events = _table(f"{odd}/search_events.parquet")
    want = brute.daily_leaders(events)
    got = {r["day"]: (r["leader"], r["counter"]) for r in PP.daily_leaders(spark, odd).collect()}
    assert got == want
    per_day = {}
    for message, ts in brute.distinct_valid_events(events).values():
        per_day.setdefault(ts.date(), Counter())[message] += 1
    got = {r["day"]: (r["top_message"], r["events"], r["total_events"])
           for r in PP.daily_top_searches(spark, odd).collect()}
    assert got == {d: (*brute.ranked(c, 1)[0], sum(c.values())) for d, c in per_day.items()}


def test_heavy_hitters_keep_their_bounds(spark, odd):
    events = _table(f"{odd}/search_events.parquet")
    truth = brute.counts(events)
    n = sum(truth.values())
    phi, eps = 0.01, 0.001
    got = {r["message"]: r["estimated_count"] for r in PP.approx_top_searches(spark, odd).collect()}
    for message, count in truth.items():
        if count >= phi * n:
            assert message in got
        if count < (phi - eps) * n:
            assert message not in got
    for message, estimate in got.items():
        assert abs(estimate - truth[message]) <= eps * n


def test_heavy_hitters_with_few_counters(spark):
    messages = ["a"] * 50 + ["b"] * 30 + [f"r{i}" for i in range(100)] + ["c"] * 20
    df = spark.createDataFrame([(m,) for m in messages], "message string").repartition(4)
    got = {r["message"]: r["estimated_count"]
           for r in sketches.heavy_hitters(df, phi=0.1, eps=0.05).collect()}
    n = len(messages)
    assert {"a", "b"} <= set(got) and all(not m.startswith("r") for m in got)
    for m, est in got.items():
        assert Counter(messages)[m] - 0.05 * n <= est <= Counter(messages)[m]


def test_approx_distinct_within_five_percent(spark, odd):
    truth = brute.counts(_table(f"{odd}/search_events.parquet"))
    row = PP.approx_distinct_search_terms(spark, odd).first()
    assert abs(row["distinct_terms"] - len(truth)) <= 0.05 * len(truth)
    assert row["events"] == sum(truth.values())


BATCHES = [["a", "a", "b"], ["b", "b"], ["c"], ["c", "c", "c"], ["b", "C"]]
LEADERS = [("a", 2), ("b", 3), ("b", 3), ("c", 4), ("b", 4)]


def _write_batch(spark, folder, messages, start):
    import json
    values = [json.dumps({"message": m}) for m in messages]
    spark.createDataFrame(envelope_rows(values, "queries", start), ENVELOPE)\
        .coalesce(1).write.mode("append").parquet(folder)


def _run(spark, source, work):
    stream = TOP.read_topic(spark, source, streaming=True, max_files_per_trigger=1)
    STREAM.popularity_stream(stream, f"{work}/counts", f"{work}/leaders", f"{work}/cp",
                             recommendations_location=f"{work}/rec").awaitTermination()


def test_stream_leaders_per_batch_across_a_restart(spark, scratch):
    source, offset = f"{scratch}/queries", 0
    for messages in BATCHES[:3]:
        _write_batch(spark, source, messages, offset)
        offset += len(messages)
    _run(spark, source, scratch)
    for messages in BATCHES[3:]:
        _write_batch(spark, source, messages, offset)
        offset += len(messages)
    _run(spark, source, scratch)
    leaders = STREAM.read_batches(spark, f"{scratch}/leaders",
                                  "message string, counter bigint, batch_id bigint")
    got = [(r["message"], r["counter"]) for r in leaders.orderBy("batch_id").collect()]
    assert got == LEADERS
    published = TOP.read_topic(spark, f"{scratch}/rec").orderBy("offset").collect()
    assert [bytes(r["value"]).decode() for r in published] == [m for m, _ in LEADERS]
    counts = {r["message"]: r["counter"] for r in STREAM.final_counts(spark, f"{scratch}/counts")
              .collect()}
    assert counts == {"a": 2, "b": 4, "c": 4, "C": 1}


def test_stream_of_only_unusable_events_publishes_nothing(spark, scratch):
    source = f"{scratch}/queries"
    spark.createDataFrame(envelope_rows(['{}', '{"message":null}', '{bad'], "queries"),
                          ENVELOPE).write.parquet(source)
    _run(spark, source, scratch)
    from marketflow.sources import fs
    rec = f"{scratch}/rec"
    assert not fs.exists(spark, rec) or TOP.read_topic(spark, rec).count() == 0


def test_stream_counts_equal_batch_counts(spark, odd):
    got = {r["message"]: r["counter"] for r in PP.popularity_stream(spark, odd).collect()}
    assert got == {r["message"]: r["counter"] for r in PP.count_searches(spark, odd).collect()}
    rec = PP.publish_recommendations(spark, odd).collect()
    assert [r["recommendation"] for r in rec] == [PP.top_searches(spark, odd).first()["message"]]


def test_days_and_hours_are_utc_in_any_session_zone(spark, odd):
    before_hours = sorted(tuple(r) for r in PP.hourly_search_counts(spark, odd).collect())
    before_days = sorted(tuple(r) for r in PP.daily_top_searches(spark, odd).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after_hours = sorted(tuple(r) for r in PP.hourly_search_counts(spark, odd).collect())
        after_days = sorted(tuple(r) for r in PP.daily_top_searches(spark, odd).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert after_hours == before_hours
    assert after_days == before_days


def test_hourly_counts_match_brute_force(spark, odd):
    import datetime as dt
    want = Counter()
    for message, ts in brute.distinct_valid_events(_table(f"{odd}/search_events.parquet")).values():
        hour = ts.astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0,
                                                      tzinfo=None)
        want[(hour, message)] += 1
    got = {(r["hour_start"], r["message"]): r["events"]
           for r in PP.hourly_search_counts(spark, odd).collect()}
    assert got == dict(want)


def test_hourly_stream_equals_batch_across_a_restart(spark, odd, scratch):
    from pyspark.sql import functions as F
    events = spark.read.parquet(f"{odd}/search_events.parquet")
    cut = events.approxQuantile("offset", [0.5], 0.0)[0]
    for part in (events.filter(F.col("offset") <= cut), events.filter(F.col("offset") > cut)):
        part.write.mode("append").parquet(f"{scratch}/queries")
        stream = TOP.read_topic(spark, f"{scratch}/queries", streaming=True)
        STREAM.hourly_counts_stream(stream, f"{scratch}/hourly", f"{scratch}/cp")\
            .awaitTermination()
    got = sorted(tuple(r) for r in STREAM.final_hourly_counts(spark, f"{scratch}/hourly")
                 .collect())
    assert got == sorted(tuple(r) for r in PP.hourly_search_counts(spark, odd).collect())
