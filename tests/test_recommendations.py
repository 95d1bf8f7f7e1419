"""Products instead of a bare term, and terms typed in several ways."""

from __future__ import annotations

import unicodedata

import pytest

from marketflow.operators import search
from marketflow.plans import search as jobs
from tests import brute

# What Unicode takes for white space.
SPACE = {chr(code) for code in (*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
                                0x205F, 0x3000)}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_recommended_products_match_the_first_term_that_finds_any(spark, data_dir, scale, monkeypatch):
    read = lambda name: [row.asDict() for row in spark.read.parquet(f"{data_dir}/{scale}/{name}.parquet").collect()]
    products = {}
    for row in sorted(read("catalog_lines"), key=lambda row: row["line_no"]):
        doc = brute.strict_object(row["line"])
        if doc is not None and isinstance(doc.get("product_id"), str):
            products[doc["product_id"]] = row["line_no"], doc
    counts, want = brute.counts(read("search_events")), set()
    for term, count in brute.ranked(counts, None):
        want = {(term, count, product, line, brute.json_string(doc, "name")) for product, (line, doc) in products.items()
                if term.lower() in (brute.name_text(doc) or "\0").lower()}
        if want:
            break
    assert {tuple(row) for row in jobs.recommend_products(spark, f"{data_dir}/{scale}").collect()} == want


def test_unpopular_terms_are_reached(spark, monkeypatch):
    names = spark.createDataFrame([("Red Watch",), ("blue kettle",), (None,)], "name_text string")
    counts = [(f"nothing {i}", 1000 - i) for i in range(60)]
    table = lambda rows: spark.createDataFrame(rows, "message string, counter bigint")
    found = counts + [("KETTLE", 3), ("watch", 3), ("red", 2)]
    monkeypatch.setattr(search, "FIRST_TERMS", 2)
    assert search.first_matching_term(table(found), names) == ("KETTLE", 3)
    monkeypatch.setattr(search, "MOST_TERMS", 20)
    assert search.first_matching_term(table(found), names) == ("KETTLE", 3)
    assert search.first_matching_term(table(counts), names) is None
    assert search.first_matching_term(table([]), names) is None


def _normalized(term):
    text = unicodedata.normalize("NFC", term).lower().replace("ё", "е")
    return " ".join(part for part in "".join(" " if c in SPACE else c for c in text).split(" ") if part)


def test_terms_that_differ_by_chance_are_one(spark):
    terms = ["Ёлка", "елка ", "\u0435\u0308лка", "ЕЛКА", "a  b", "a\u3000b", "a\u2028b", "a b", "ß", "ss", "", " ", "\xa0",
             "\x1c", "Йод", "\u0438\u0306од"]
    requests = spark.createDataFrame([(term,) for term in terms + ["ЕЛКА"]], "term string")
    groups = {}
    for term in terms:
        groups.setdefault(_normalized(term), set()).add(term)
    rows = {row.normalized_term: row for row in search.normalized_terms(requests).collect()}
    assert {key: row.spellings for key, row in rows.items()} == {k: len(v) for k, v in groups.items() if len(v) > 1}
    assert rows["елка"].top_spelling == "ЕЛКА" and rows["елка"].top_requests == 2 and rows["елка"].requests == 5
    assert rows["елка"].folded_spellings == len({term.lower() for term in groups["елка"]})
