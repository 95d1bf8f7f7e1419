"""Strict catalog reads and case-folded name search."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from marketflow.operators import catalog as C
from marketflow.operators import search as S
from marketflow.plans import catalog as CP
from marketflow.plans import search as SP
from tests import brute

# An invented catalog: one product three times, two more, one without a name.
WATCH = json.dumps({"product_id": "701", "name": "Настенные Часы Nord",
                    "description": "Тихий ход, дубовый корпус.", "category": "Дом"},
                   ensure_ascii=False)
LINES = [WATCH, WATCH, WATCH,
         json.dumps({"product_id": "702", "name": "100% cotton"}),
         json.dumps({"product_id": "703", "name": "Ёлка"}, ensure_ascii=False),
         json.dumps({"product_id": "704", "name": None}),
         ""]


def _lines(spark, lines):
    return spark.createDataFrame([(i * 10, line) for i, line in enumerate(lines)],
                                 "line_no bigint, line string")


@pytest.fixture(scope="module")
def catalog(spark):
    return C.read_catalog(_lines(spark, LINES)).cache()


@pytest.mark.parametrize("term,hits", [
    ("часы", 3), ("ЧАСЫ", 3), ("сы no", 3), ("дубовый", 0), ("%", 1), (".*", 0),
    ("ёлка", 1), ("елка", 0), ("", 5)])
def test_search_by_name(catalog, term, hits):
    assert S.search_by_name(catalog, term).count() == hits


def test_search_many_equals_single_searches(spark, catalog):
    terms = ["часы", "ЧАСЫ", "сы no", "дубовый", "%", ".*", "ёлка", "елка", "", "o", "Ё"]
    requests = spark.createDataFrame([(i, t, None) for i, t in enumerate(terms)],
                                     "request_id bigint, term string, requested_at timestamp")
    many = Counter(r["term"] for r in S.search_many(catalog, requests).collect())
    for term in terms:
        assert many.get(term, 0) == S.search_by_name(catalog, term).count(), term
    left = S.search_many(catalog, requests, how="left").collect()
    assert {r["term"] for r in left} == set(terms)


@pytest.mark.parametrize("bad", ["   ", '{"name":"x"', "[1]", '{"name":"x"} y'])
def test_strict_read_fails_on_a_malformed_line(spark, bad):
    with pytest.raises(C.MalformedCatalogError):
        C.read_catalog(_lines(spark, LINES + [bad])).filter("line_no < 0").count()


def test_non_string_name_matches_on_its_json_text(spark):
    rows = C.read_catalog(_lines(spark, ['{"name":12345}', '{"name":true}']))
    assert S.search_by_name(rows, "234").count() == 1
    assert S.search_by_name(rows, "TRU").count() == 1


def _table(path):
    return pq.read_table(path).to_pylist()


def test_hit_counts_match_brute_force(spark, odd):
    lines = [(r["line_no"], r["line"]) for r in _table(f"{odd}/catalog_lines.parquet")]
    rows = brute.catalog_rows(lines, strict=True)
    requests = _table(f"{odd}/search_requests.parquet")
    hits = {t: len(brute.hits(rows, t)) for t in {r["term"] for r in requests}}
    got = {r["request_id"]: r["hits"] for r in SP.search_hit_counts(spark, odd).collect()}
    assert got == {r["request_id"]: hits[r["term"]] for r in requests}
    zero = {r["term"]: r["requests"] for r in SP.zero_hit_terms(spark, odd).collect()}
    counts = Counter(r["term"] for r in requests)
    assert zero == {t: counts[t] for t, h in hits.items() if h == 0}


def test_exposure_matches_brute_force(spark, odd):
    lines = [(r["line_no"], r["line"]) for r in _table(f"{odd}/catalog_lines.parquet")]
    rows = brute.catalog_rows(lines, strict=True)
    requests = Counter(r["term"] for r in _table(f"{odd}/search_requests.parquet"))
    want = {}
    for term, n in requests.items():
        for line_no, _ in brute.hits(rows, term):
            req, terms = want.get(line_no, (0, 0))
            want[line_no] = (req + n, terms + 1)
    got = {r["line_no"]: (r["requests"], r["distinct_terms"])
           for r in SP.product_search_exposure(spark, odd).collect()}
    assert got == want


def test_latest_by_product_and_category_counts(spark, odd):
    lines = [(r["line_no"], r["line"]) for r in _table(f"{odd}/catalog_lines.parquet")]
    rows = brute.catalog_rows(lines, strict=False)
    latest, versions = {}, Counter()
    for line_no, doc in rows:
        pid = brute.json_string(doc, "product_id")
        if pid is not None:
            versions[pid] += 1
            if pid not in latest or line_no > latest[pid]:
                latest[pid] = line_no
    got = {r["product_id"]: (r["line_no"], r["versions"])
           for r in CP.catalog_latest_by_product(spark, odd).collect()}
    assert got == {pid: (latest[pid], versions[pid]) for pid in latest}
    cats = {}
    for _, doc in rows:
        cat = brute.json_string(doc, "category")
        n, ids = cats.get(cat, (0, set()))
        pid = brute.json_string(doc, "product_id")
        cats[cat] = (n + 1, ids | ({pid} if pid is not None else set()))
    got = {r["category"]: (r["lines"], r["products"])
           for r in CP.catalog_category_counts(spark, odd).collect()}
    assert got == {c: (n, len(ids)) for c, (n, ids) in cats.items()}


def test_snapshot_replaces_previous_version(spark, scratch):
    first = C.read_catalog(_lines(spark, LINES))
    CP.write_snapshot(first, f"{scratch}/snap")
    second = C.read_catalog(_lines(spark, LINES[3:5]))
    CP.write_snapshot(second, f"{scratch}/snap")
    from marketflow.sources import versioned
    assert versioned.read_latest(spark, f"{scratch}/snap").count() == 2


def test_serve_search_logs_term_after_strict_read(spark, small, scratch):
    rows = SP.serve_search(spark, small, "НаУшНиКи ", queries_location=f"{scratch}/q").count()
    assert rows >= 0
    from marketflow.sources.topics import read_topic
    logged = [json.loads(bytes(r["value"]).decode()) for r in read_topic(spark, f"{scratch}/q")
              .collect()]
    assert logged == [{"message": "НаУшНиКи "}]


def test_term_variants_match_brute_force(spark, odd):
    requests = Counter(r["term"] for r in _table(f"{odd}/search_requests.parquet"))
    groups = {}
    for term, n in requests.items():
        groups.setdefault(term.lower(), []).append((term, n))
    want = {}
    for folded, members in groups.items():
        if len(members) >= 2:
            top = sorted(members, key=lambda m: (-m[1], m[0].encode("utf-8")))[0]
            want[folded] = (len(members), sum(n for _, n in members), top[0], top[1])
    got = {r["term_folded"]: (r["variants"], r["requests"], r["top_variant"],
                              r["top_variant_requests"])
           for r in SP.search_term_variants(spark, odd).collect()}
    assert got == want and len(want) > 0


def test_index_stats_count_grams(spark):
    lines = _lines(spark, [json.dumps({"name": "abca"}), json.dumps({"name": "AB"}), ""])
    rows = {r["gram_length"]: (r["grams"], r["entries"], r["max_names_per_gram"])
            for r in S.index_stats(S.NameIndex.of_catalog(C.read_catalog(lines))).collect()}
    # abca: a b c | ab bc ca | abc bca ; ab: a b | ab
    assert rows == {1: (3, 5, 2), 2: (3, 4, 2), 3: (2, 2, 1)}


def test_read_catalog_fields_match_brute_force(spark, odd):
    from decimal import Decimal
    from marketflow.plans import catalog as CP2
    lines = [(r["line_no"], r["line"]) for r in _table(f"{odd}/catalog_lines.parquet")]
    want = {}
    for line_no, doc in brute.catalog_rows(lines, strict=True):
        price = doc.get("price")
        amount = price.get("amount") if isinstance(price, dict) else None
        if isinstance(amount, bool) or not isinstance(amount, (int, float)):
            amount = None
        want[line_no] = (brute.json_string(doc, "product_id"), brute.json_string(doc, "name"),
                         brute.json_string(doc, "category"), brute.json_string(doc, "store_id"),
                         None if amount is None else round(Decimal(str(amount)), 2))
    got = {r["line_no"]: (r["product_id"], r["name"], r["category"], r["store_id"],
                          r["price_amount"])
           for r in CP2.read_catalog(spark, odd).collect()}
    assert got == want


def test_recommendation_from_requests_matches_brute_force(spark, odd):
    requests = Counter(r["term"] for r in _table(f"{odd}/search_requests.parquet"))
    (term, count), = brute.ranked(requests, 1)
    rows = SP.recommend_from_search_requests(spark, odd).collect()
    assert [(r["recommendation"], r["counter"]) for r in rows] == [(term, count)]
