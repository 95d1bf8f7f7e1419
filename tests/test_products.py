"""Moderation, parsing and serialization of product documents."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketflow.operators import products as P
from marketflow.plans import goods as G
from tests import brute
from tests.conftest import ENVELOPE, envelope_rows

# An invented product document of the catalog's shape.
DOCUMENT = {
    "product_id": "701", "name": "Настенные Часы Nord",
    "description": "Тихий ход, дубовый корпус.",
    "price": {"amount": 1890.50, "currency": "RUB"}, "category": "Дом", "brand": "Nord",
    "stock": {"available": 12, "reserved": 3}, "sku": "NORD-701",
    "tags": ["интерьер", "дерево"],
    "images": [{"url": "https://example.org/701.jpg", "alt": "Циферблат"}],
    "specifications": {"diameter": "30cm", "material": "oak"},
    "created_at": "2024-02-01T08:00:00Z", "updated_at": "2024-02-03T09:15:00Z",
    "index": "products", "store_id": "store_042",
}

CASES = [
    (json.dumps(DOCUMENT, ensure_ascii=False, indent=2), "allowed"),
    ('{"category":"Оружие"}', "blocked_category"),
    ('{"category":"Алкоголь"}', "blocked_category"),
    ('{"category":"\\u041e\\u0440\\u0443\\u0436\\u0438\\u0435"}', "blocked_category"),
    ('{"category":"Дом","category":"Оружие"}', "blocked_category"),
    ('{"category":"оружие"}', "allowed"),
    ('{"category":"Оружие "}', "allowed"),
    ('{"category":"Дом","name":"Алкоголь"}', "allowed"),
    ('{"category":null}', "allowed"),
    ('{"category":5}', "allowed"),
    ('{"category":["Оружие"]}', "allowed"),
    ('{"category":"Дом","price":"free","extra":{"a":null}}', "allowed"),
    ('{"name":"x"}', "missing_key"),
    ('{bad', "malformed_json"),
    ("{'category':'Дом'}", "malformed_json"),
    ('{"category":"Дом"} x', "malformed_json"),
    ('{"category":"Дом"}]', "malformed_json"),
    ('[{"category":"Дом"}]', "malformed_json"),
    ("null", "malformed_json"),
    ("", "malformed_json"),
    (None, "malformed_json"),
    ('{"category":"Дом","x":NaN}', "malformed_json"),
    ('﻿{"category":"Дом"}', "malformed_json"),
    ('{"category":"Дом"},', "malformed_json"),
    (b"\xff", "invalid_utf8"),
    (' \r\n{"category":"Дом"}\r\n', "allowed"),
]


@pytest.fixture(scope="module")
def judged(spark):
    goods = spark.createDataFrame(envelope_rows([v for v, _ in CASES]), ENVELOPE)
    blocked = P.blocked_table(spark)
    return {r["offset"]: r for r in P.classify_goods(goods, blocked).collect()}


def test_each_case_gets_its_outcome(judged):
    for offset, (_, expected) in enumerate(CASES):
        assert judged[offset]["outcome"] == expected, CASES[offset][0]


def test_forwarded_documents_keep_every_field(judged):
    assert json.loads(judged[0]["document"]) == DOCUMENT
    assert json.loads(judged[11]["document"]) == {
        "category": "Дом", "price": "free", "extra": {"a": None}}
    assert "\n" not in judged[0]["document"]


def test_repeated_key_appears_once_with_last_value(spark):
    goods = spark.createDataFrame(envelope_rows(['{"a":{"b":1,"b":2},"a2":1,"a2":3}']),
                                  ENVELOPE)
    value = P.serialize_products(goods).first()["document"]
    assert value.count('"b"') == 1 and json.loads(value) == {"a": {"b": 2}, "a2": 3}


def test_typed_fields_only_from_matching_json_types(spark):
    docs = ['{"product_id":7,"name":"A","price":{"amount":"12.5"},"stock":{"available":3.5},'
            '"updated_at":"2024-02-03T09:15:00+03:00"}',
            '{"product_id":"7","price":{"amount":12.5},"stock":{"available":3},"category":"x"}']
    goods = spark.createDataFrame(envelope_rows(docs), ENVELOPE)
    rows = {r["offset"]: r for r in P.parse_products(goods).collect()}
    assert rows[0]["product_id"] is None and rows[0]["price_amount"] is None
    assert rows[0]["stock_available"] is None
    assert rows[0]["updated_at"].isoformat().startswith("2024-02-03T06:15")
    assert rows[1]["product_id"] == "7" and float(rows[1]["price_amount"]) == 12.5
    assert rows[1]["stock_available"] == 3 and rows[1]["error"] is None


def test_split_malformed_treats_null_category_as_present(spark):
    goods = spark.createDataFrame(envelope_rows(['{"category":null}', '{"x":1}', "[]"]),
                                  ENVELOPE)
    _, rejected = P.split_malformed(goods)
    assert {r["offset"]: r["reason"] for r in rejected.collect()} == {
        1: "missing_key", 2: "malformed_json"}


def _table(path):
    return pq.read_table(path).to_pylist()


def test_moderation_matches_brute_force_on_odd_rows(spark, odd):
    expected = brute.moderation(_table(f"{odd}/goods.parquet"))
    got = {r["offset"]: r["outcome"] for r in G._judged(spark, odd).collect()}
    assert got == {o: outcome for o, (outcome, _) in expected.items()}


def test_moderation_outputs_add_up(spark, odd):
    total = spark.read.parquet(f"{odd}/goods.parquet").count()
    forwarded = G.moderate_goods(spark, odd).count()
    rejected = G.moderation_rejects(spark, odd).count()
    assert forwarded + rejected == total
    summary = G.moderation_summary(spark, odd).collect()
    assert sum(r["records"] for r in summary) == total
    assert abs(sum(r["share"] for r in summary) - 1.0) < 1e-9


def test_blocked_goods_by_store_counts_blocked_records(spark, odd):
    expected = brute.moderation(_table(f"{odd}/goods.parquet"))
    want = {}
    for outcome, doc in expected.values():
        if outcome == "blocked_category":
            key = (brute.json_string(doc, "store_id"), doc["category"])
            want[key] = want.get(key, 0) + 1
    got = {(r["store_id"], r["category"]): r["records"]
           for r in G.blocked_goods_by_store(spark, odd).collect()}
    assert got == want


def test_goods_resubmissions_match_brute_force(spark, odd):
    rows = _table(f"{odd}/goods.parquet")
    groups = {}
    for row in rows:
        text, bad = brute.decode(row["value"])
        doc = None if bad else brute.strict_object(text)
        pid = brute.json_string(doc, "product_id")
        if pid is not None:
            groups.setdefault(pid, []).append((row["offset"], brute.canonical(doc)))
    want = {pid: (len(v), len({c for _, c in v}), min(o for o, _ in v), max(o for o, _ in v))
            for pid, v in groups.items() if len(v) >= 2}
    got = {r["product_id"]: (r["records"], r["distinct_values"], r["first_offset"],
                             r["last_offset"])
           for r in G.goods_resubmissions(spark, odd).collect()}
    assert got == want


def test_merge_in_two_offset_ranges_equals_one_merge(spark, odd, scratch):
    goods = spark.read.parquet(f"{odd}/goods.parquet")
    blocked = spark.read.parquet(f"{odd}/blocked_categories.parquet")
    forwarded = G.forwarded_goods(goods, blocked)
    middle = goods.approxQuantile("offset", [0.5], 0.0)[0]
    one = G.merge_products(spark, forwarded, f"{scratch}/one")
    G.merge_products(spark, forwarded.filter(F.col("offset") <= middle), f"{scratch}/two")
    two = G.merge_products(spark, forwarded.filter(F.col("offset") > middle), f"{scratch}/two")
    cols = ["product_id", "offset", "value", "updated_at", "versions"]
    a = sorted(tuple(r) for r in spark.read.parquet(one).select(cols).collect())
    b = sorted(tuple(r) for r in spark.read.parquet(two).select(cols).collect())
    assert a == b and len(a) > 0


def test_store_moderation_rates_add_up(spark, odd):
    expected = brute.moderation(_table(f"{odd}/goods.parquet"))
    rows = G.store_moderation_rates(spark, odd).collect()
    assert sum(r["records"] for r in rows) == len(expected)
    assert sum(r["allowed"] for r in rows) == sum(
        1 for outcome, _ in expected.values() if outcome == "allowed")
    for r in rows:
        refused = r["invalid_utf8"] + r["malformed_json"] + r["missing_key"] + \
            r["blocked_category"]
        assert r["allowed"] + refused == r["records"]
        assert abs(r["refused_share"] - refused / r["records"]) < 1e-12


def test_product_table_matches_brute_force(spark, odd):
    expected = brute.moderation(_table(f"{odd}/goods.parquet"))
    winners, versions = {}, {}
    for offset, (outcome, doc) in expected.items():
        pid = brute.json_string(doc, "product_id")
        if outcome != "allowed" or pid is None:
            continue
        versions[pid] = versions.get(pid, 0) + 1
        if pid not in winners or offset > winners[pid][0]:
            winners[pid] = (offset, doc)
    got = {r["product_id"]: r for r in G.merge_goods_into_products(spark, odd).collect()}
    assert set(got) == set(winners)
    for pid, (offset, doc) in winners.items():
        assert got[pid]["offset"] == offset and got[pid]["versions"] == versions[pid]
        assert json.loads(got[pid]["value"]) == doc


def test_filter_blocked_categories_splits_documents(spark):
    goods = spark.createDataFrame(envelope_rows(['{"category":"Оружие"}', '{"category":"Дом"}',
                                                 '{"category":null}']), ENVELOPE)
    documents, _ = P.split_malformed(goods)
    allowed, blocked = P.filter_blocked_categories(documents, P.blocked_table(spark))
    assert sorted(r["offset"] for r in allowed.collect()) == [1, 2]
    assert [r["offset"] for r in blocked.collect()] == [0]


def test_store_moderation_trend_adds_up_to_rates(spark, odd):
    trend = G.store_moderation_trend(spark, odd).collect()
    rates = {r["store_id"]: r for r in G.store_moderation_rates(spark, odd).collect()}
    totals = {}
    for r in trend:
        t = totals.setdefault(r["store_id"], [0, 0])
        t[0] += r["records"]
        t[1] += r["allowed"]
    assert totals == {s: [r["records"], r["allowed"]] for s, r in rates.items()}


def _json_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    return {str: "string", list: "array", dict: "object"}[type(v)]


def test_field_types_match_brute_force(spark, odd):
    expected = brute.moderation(_table(f"{odd}/goods.parquet"))
    want = {}
    for outcome, doc in expected.values():
        if doc is None:
            continue
        for key, value in doc.items():
            k = (key, _json_type(value))
            want[k] = want.get(k, 0) + 1
    got = {(r["field"], r["json_type"]): r["documents"]
           for r in G.goods_field_type_report(spark, odd).collect()}
    assert got == want
