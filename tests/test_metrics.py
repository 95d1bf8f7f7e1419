"""Broker metric normalization and series summaries."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest

from marketflow.operators import metrics as MET
from marketflow.plans import metrics as MP
from tests import brute

CASES = [
    ("kafka.server<type=Fetch, name=Lag, clientId=c, topic=t, partition=0><>Value",
     "kafka_server_fetch_lag", "GAUGE", {"clientId": "c", "topic": "t", "partition": "0"}),
    ("kafka.server<type=Fetch, name=Lag, clientId=c, topic=t, partition=><>Value",
     "kafka_server_fetch_lag", "GAUGE", {"clientId": "c", "topic": "t", "partition": ""}),
    ("kafka.server<type=Fetch, name=Lag, clientId=c, brokerHost=h, brokerPort=9><>Value",
     "kafka_server_fetch_lag", "GAUGE", {"clientId": "c", "broker": "h:9"}),
    ("kafka.coordinator.group<type=Meta, name=Groups><>Value",
     "kafka_coordinator_group_meta_groups", "GAUGE", {}),
    ("kafka.server<type=Topic, name=BytesInPerSec, topic=t><>Count",
     "kafka_server_topic_bytesin_total", "COUNTER", {"topic": "t"}),
    ("kafka.server<type=Topic, name=BytesInPerSec><>Count",
     "kafka_server_topic_bytesin_total", "COUNTER", {}),
    ("kafka.server<type=Produce, user=u, client-id=c><>byte-rate",
     "kafka_server_quota_byte_rate", "GAUGE", {"resource": "Produce", "user": "u",
                                               "clientId": "c"}),
    ("kafka.server<type=Fetch, client-id=c><>throttle-time",
     "kafka_server_quota_throttle_time", "GAUGE", {"resource": "Fetch", "clientId": "c"}),
    ("kafka.log<type=Log, name=Size, topic=t, partition=0><>Value",
     "kafka_log_log_size", "GAUGE", {"topic": "t", "partition": "0"}),
    ("kafka.network<type=Req, name=TimeMs, request=Fetch><>Count",
     "kafka_network_req_timems_count", "COUNTER", {"request": "Fetch"}),
    ("kafka.network<type=Req, name=TimeMs, request=Fetch><>999thPercentile",
     "kafka_network_req_timems", "GAUGE", {"request": "Fetch", "quantile": "0.999"}),
    ("kafka.network<type=Req, name=TimeMs, request=, error=NONE><>95thPercentile",
     "kafka_network_req_timems", "GAUGE", {"request": "", "error": "NONE",
                                           "quantile": "0.95"}),
    ("kafka.network<type=Req, name=TimeMs><>50thPercentile",
     "kafka_network_req_timems", "GAUGE", {"quantile": "0.50"}),
    ("kafka.server<type=Pool, name=IdlePercent><>MeanRate",
     "kafka_server_pool_idle_percent", "GAUGE", {}),
    ("kafka.server<type=Pool, name=IdlePercent><>Value",
     "kafka_server_pool_idlepercent", "GAUGE", {}),
    ("kafka.server<type=T, name=N, a=1, a=2><>Value", "kafka_server_t_n", "GAUGE", {"a": "2"}),
]


def test_rule_cases(spark):
    samples = spark.createDataFrame(
        [(None, "b:1", bean, 1.0) for bean, *_ in CASES] + [(None, "b:1", "java.lang<type=Memory><>Used", 1.0)],
        "ts timestamp, instance string, bean string, value double")
    got = MET.normalize_metrics(samples)\
        .collect()
    assert len(got) == len(CASES)
    by_bean = {}
    for row in MET.normalize_metrics(samples).select("name", "type", "labels").collect():
        by_bean.setdefault((row["name"], row["type"]), []).append(dict(row["labels"]))
    for bean, name, kind, labels in CASES:
        assert labels in by_bean[(name, kind)], bean


def test_rules_match_brute_force_on_table(spark, odd):
    rules = [(r.pattern, r.name, r.type, r.labels) for r in MET.RULES]
    samples = pq.read_table(f"{odd}/metric_samples.parquet").to_pylist()
    want = sorted((s["instance"], *brute.normalize_bean(s["bean"], rules)[:2],
                   tuple(sorted(brute.normalize_bean(s["bean"], rules)[2].items())))
                  for s in samples if brute.normalize_bean(s["bean"], rules))
    got = sorted((r["instance"], r["name"], r["type"], tuple(sorted(r["labels"].items())))
                 for r in MP.normalize_metrics(spark, odd).collect())
    assert got == want
    unmatched = {}
    for s in samples:
        if brute.normalize_bean(s["bean"], rules) is None:
            n, inst = unmatched.get(s["bean"], (0, set()))
            unmatched[s["bean"]] = (n + 1, inst | {s["instance"]})
    got = {r["bean"]: (r["samples"], r["instances"])
           for r in MP.unmatched_metric_beans(spark, odd).collect()}
    assert got == {b: (n, len(i)) for b, (n, i) in unmatched.items()}


def _series(rows):
    return sorted(rows)


def test_latest_and_counter_increase(spark):
    import datetime as dt
    t = [dt.datetime(2026, 3, 1, 0, m, tzinfo=dt.timezone.utc) for m in range(6)]
    bean = "kafka.server<type=Topic, name=BytesInPerSec, topic=t><>Count"
    gauge = "kafka.log<type=Log, name=Size, topic=t, partition=0><>Value"
    rows = [(t[0], "b:1", bean, 10.0), (t[1], "b:1", bean, 15.0), (t[1], "b:1", bean, 15.0),
            (t[2], "b:1", bean, 3.0), (t[3], "b:1", bean, 7.0), (t[4], "b:1", bean, None),
            (t[5], "b:1", bean, float("nan")),
            (t[0], "b:1", gauge, 1.0), (t[2], "b:1", gauge, 2.0), (t[2], "b:1", gauge, float("nan")),
            (t[3], "b:1", gauge, None)]
    samples = spark.createDataFrame(rows, "ts timestamp, instance string, bean string, value double")
    series = MET.normalize_metrics(samples)
    inc = MET.counter_increase(series).collect()
    assert len(inc) == 1
    assert inc[0]["labels"] == "topic=t" and inc[0]["samples"] == 4
    assert inc[0]["increase"] == 5.0 + 3.0 + 4.0
    latest = {r["name"]: r for r in MET.series_latest(series).collect()}
    assert math.isnan(latest["kafka_server_topic_bytesin_total"]["value"])
    assert latest["kafka_log_log_size"]["ts"] == t[2].replace(tzinfo=None)
    assert math.isnan(latest["kafka_log_log_size"]["value"])
    assert latest["kafka_log_log_size"]["samples"] == 3
    assert latest["kafka_log_log_size"]["labels"] == "partition=0,topic=t"


def test_counter_increase_is_the_same_for_any_bucket_width(spark, odd):
    series = MP.normalize_metrics(spark, odd)
    whole = sorted(tuple(r) for r in MET.counter_increase(series, bucket_micros=10**15).collect())
    for width in (60_000_000, 3_600_000_000):
        got = MET.counter_increase(series, bucket_micros=width).collect()
        assert len(got) == len(whole)
        for a, b in zip(sorted(tuple(r) for r in got), whole):
            assert a[:6] == b[:6] and abs(a[6] - b[6]) <= 1e-6 * max(1.0, abs(b[6]))


def test_counter_increase_matches_brute_force(spark, odd):
    rules = [(r.pattern, r.name, r.type, r.labels) for r in MET.RULES]
    series = {}
    for s in pq.read_table(f"{odd}/metric_samples.parquet").to_pylist():
        out = brute.normalize_bean(s["bean"], rules)
        if out is None or out[1] != "COUNTER" or s["value"] is None or math.isnan(s["value"]):
            continue
        labels = ",".join(f"{k}={v}" for k, v in sorted(out[2].items()))
        series.setdefault((s["instance"], out[0], labels), set()).add((s["ts"], s["value"]))
    want = {}
    for key, samples in series.items():
        ordered = sorted(samples)
        total = 0.0
        for (_, a), (_, b) in zip(ordered, ordered[1:]):
            total += b - a if b >= a else b
        want[key] = (len(ordered), total)
    got = {(r["instance"], r["name"], r["labels"]): (r["samples"], r["increase"])
           for r in MP.metric_counter_increase(spark, odd).collect()}
    assert got.keys() == want.keys()
    for key, (n, total) in want.items():
        assert got[key][0] == n and abs(got[key][1] - total) <= 1e-6 * max(1.0, abs(total))


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_hourly_rollup_equals_a_plain_model(spark, data_dir, scale):
    series = {}
    for row in MP.normalize_metrics(spark, f"{data_dir}/{scale}").collect():
        if row.value is not None and not math.isnan(row.value):
            labels = ",".join(f"{k}={v}" for k, v in sorted(row.labels.items(), key=lambda kv: kv[0].encode()))
            series.setdefault((row.instance, row.name, row.type, labels), set()).add((row.ts, row.value))
    want = {}
    for key, samples in series.items():
        previous = None
        for ts, value in sorted(samples):
            hour = want.setdefault((ts.replace(minute=0, second=0, microsecond=0), *key), {"values": [], "increase": 0.0})
            hour["values"].append(value)
            if previous is not None:
                hour["increase"] += value - previous if value >= previous else value
            previous = value
    rows = MP.hourly_metric_rollup(spark, f"{data_dir}/{scale}").collect()
    assert len(rows) == len(want)
    for row in rows:
        hour = want[row.hour_start, row.instance, row.name, row.type, row.labels]
        values = hour["values"]
        assert (row.samples, row.min_value, row.max_value, row.last_value) == (len(values), min(values), max(values), values[-1])
        assert row.mean_value == pytest.approx(sum(values) / len(values), rel=1e-9)
        if row.type == "COUNTER":
            assert row.increase == pytest.approx(hour["increase"], rel=1e-9, abs=1e-6)
        else:
            assert row.increase is None


def test_hourly_increases_add_up_to_the_total(spark, small):
    total = {(r.instance, r["name"], r.labels): r.increase for r in MP.metric_counter_increase(spark, small).collect()}
    hours = {}
    for row in MP.hourly_metric_rollup(spark, small).where("type = 'COUNTER'").collect():
        key = row.instance, row["name"], row.labels
        hours[key] = hours.get(key, 0.0) + row.increase
    assert hours.keys() == total.keys()
    assert all(hours[key] == pytest.approx(value, rel=1e-9, abs=1e-6) for key, value in total.items())
