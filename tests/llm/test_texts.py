"""Operators on single texts and on pairs, against plain Python versions.

All rows, among them the personal data, are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketflow.llm import jaccard, licenses, repeats
from marketflow.llm.components import components
from marketflow.llm.fingerprints import BITS, _compare, fingerprint_documents, fingerprint_texts, near_fingerprints, with_next_document
from marketflow.llm.html_text import extract_text, page_text
from marketflow.llm.jaccard import similarity_groups
from marketflow.llm.language import identify_language, learn_languages, letter_runs, text_vector
from marketflow.llm.licenses import scan_licenses
from marketflow.llm.personal_data import find_personal_data, redact
from marketflow.llm.repeats import remove_repeats

DOCS = "doc_id long, text string, extra string"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdeé", k=draw.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Originals, exact and near copies, shared passages, and odd rows."""
    rows = {i: " ".join(words(i, 150)) for i in range(12)}
    rows |= {20 + i: rows[i] for i in range(3)}
    for i in range(8):
        edited = rows[4].split()
        edited[10 * i] = "changed"
        rows[30 + i] = " ".join(edited)
    rows |= {50: rows[5][:450] + " x " + rows[6][-430:], 51: "ab " * 400, 52: None, 53: "", 54: " \n", 55: "One Two", 56: "one two",
             57: "x" * 3000}
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, x, "e") for i, x in texts.items()], DOCS)


@pytest.mark.parametrize("most_hot", [1, 20, 1000])
def test_repeated_strings_are_removed(docs, texts, monkeypatch, most_hot):
    monkeypatch.setattr(repeats, "MOST_HOT", most_hot)
    raw = {i: (x or "").encode() for i, x in texts.items()}
    places = Counter(x[i:i + 400] for x in raw.values() for i in range(len(x) - 399))
    for row in remove_repeats(docs).collect():
        data = raw[row.doc_id]
        gone = bytearray(len(data))
        for i in range(len(data) - 399):
            if places[data[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        assert (row.n_bytes, row.n_removed) == (len(data), sum(gone)), row.doc_id
        assert bytes(row.kept) == bytes(b for b, g in zip(data, gone) if not g)
        assert row.n_spans == len(re.findall(b"\1+", gone))


def all_pairs_groups(texts, size, percent):
    """Every text's shingle set, and the smallest id that its links lead to."""
    sets = {}
    for i, x in texts.items():
        w = (x or "").lower().split()
        sets[i] = {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    links = [(a, b) for a in texts for b in texts
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    group = {i: i for i in texts}
    for _ in texts:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return sets, group


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_groups_equal_all_pairs(docs, texts, size, percent):
    sets, group = all_pairs_groups(texts, size, percent)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_groups(docs, size, percent).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in texts}


def test_groups_of_near_copies_that_ask_for_several_matches(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "CHEAP", 20)
    draw, texts, group = random.Random(5), {}, {}
    for family in range(150):
        base, members = [f"w{family}x{i}" for i in range(40)], {}
        for i in range(24):
            text = list(base)
            for _ in range(draw.randint(2, 5)):
                text[draw.randrange(40)] = f"e{family}x{draw.randrange(60)}"
            members[100 * family + i] = " ".join(text)
        texts |= members
        group |= all_pairs_groups(members, 1, 80)[1]
    table = spark.createDataFrame([(i, x, "e") for i, x in texts.items()], DOCS)
    assert {r.doc_id: r.component_id for r in similarity_groups(table, 1, 80).collect()} == group


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 9)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(21), 0) | dict.fromkeys(range(100, 109), 100)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprints_and_their_neighbours(spark, docs, texts):
    rows = fingerprint_documents(docs).collect()
    prints = {r.doc_id: r.fingerprint for r in rows}
    assert prints[0] == prints[20] and int(prints[52], 16) == int(prints[54], 16) == 0 and len(prints) == len(texts)
    some = [f"{random.Random(i).getrandbits(BITS):032x}" for i in range(30)]
    some += [f"{int(x, 16) ^ (1 << i) ^ (7 << 90):032x}" for i, x in enumerate(some[:9])] + some[:2]
    table = spark.createDataFrame([(x,) for x in some] + [(None,)], "fingerprint string")
    near = {(a, b) for a in some for b in some if a < b and (int(a, 16) ^ int(b, 16)).bit_count() <= 4}
    assert {(r.a, r.b) for r in near_fingerprints(table, radius=4).collect()} == near != set()


def test_every_document_meets_its_successor(docs, texts):
    found = {r.doc_id: r for r in with_next_document(docs, 5).mapInArrow(
        _compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double").collect()}
    ids = sorted(texts)
    for i, after in zip(ids, ids[1:] + ids[:1]):
        own, half = texts[i] or "", len(texts[i] or "") // 2
        edited = own[:len(own) - half] + (texts[after] or "")[:half]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].edited_fingerprint == fingerprint_texts(pa.array([edited]))[0]


def test_personal_data_is_found_and_redacted(spark):
    cases = {
        "mail é a@b.c%d@e.fr now": ["email", "email"], "300.1.1.1 and 1.2.3.4": ["ip"], "4111 1111 1111 1111": ["card"],
        "4111 1111 1111 1112": [], "+1 (22) 333 4444": ["phone"], "+12345": [], "ssn 123-45-6789": ["ssn"], "123-45-6789": [],
        "pay DE89 3704 0044 0532 0130 00 today": ["iban"], "DE88 3704 0044 0532 0130 00": [], "": [], None: [],
        "a" * 20_000 + "@" + "b." * 3000 + "c": ["email"]}
    rows = find_personal_data(spark.createDataFrame([(x, 1) for x in cases], "text string, found int")).withColumn(
        "clean", redact(F.col("text"), F.col("found"))).collect()
    assert {r.text: [x.kind for x in r.found] for r in rows} == cases
    clean = {r.text: r.clean for r in rows}
    assert clean["300.1.1.1 and 1.2.3.4"] == "300.1.1.1 and [IP]" and clean[None] is None and clean[""] == ""


def test_licenses_and_overlaps(spark):
    cases = {"Released under the MIT License.": ["mit"], "SPDX-License-Identifier: Apache-2.0": ["apache-2"],
             "GNU Lesser General Public License version 3": ["lgpl-3"], "mit der Zeit": [], None: [], "": []}
    rows = scan_licenses(spark.createDataFrame([(x,) for x in cases], "text string")).collect()
    assert {r.text: [x.label for x in r.detected] for r in rows} == cases
    assert {r.text: [x.word for x in r.base] for r in rows}["Released under the MIT License."] == [1]


def test_license_texts_are_known_without_their_names(spark):
    cases = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": ["mit"],
        "Redistribution and use in source and binary forms, with or without modification, are permitted": ["bsd"],
        "Neither the name of the ACME Corp. nor the names of its contributors may be used to endorse": ["bsd-3-clause"],
        "redistribute it and/or modify it under the terms of the GNU General Public License as published by\n * the Free Software "
        "Foundation; either version 3 of the License": ["gpl-3"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that": ["isc"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.": ["0bsd"],
        "Runs on Apache 2.4 and Apache 2.0.55": [], "Apache 2.0": ["apache-2"], "permission is granted to redistribute": []}
    rows = scan_licenses(spark.createDataFrame([(x,) for x in cases], "text string")).collect()
    assert {r.text: [x.label for x in r.detected] for r in rows} == cases
    assert all(keyword in re.sub(r"\(\?:[^()]*\)[?{]\S*", "", text) for _, keyword, text in licenses.LICENSE_TEXTS)


def test_needed_texts_shut_out_no_license(spark, monkeypatch):
    names = ["MIT", "ISC", "zlib", "PHP", "OpenSSL", "PostgreSQL", "Ruby", "Vim", "W3C", "NCSA", "BSD", "Mulan PSL", "CC BY 4.0",
             "Eclipse Public License", "European Union Public Licence", "GPL v2", "Creative Commons Attribution"]
    texts = [wording.format(x) for x in names for wording in (
        "This project is released under {}", "available under {}", "provided subject to the terms of the {}", "{} licence", "{}")]
    table = spark.createDataFrame([(x,) for x in texts], "text string")
    found = {r.text: r.detected for r in scan_licenses(table).collect()}
    assert all(found[x] for x in texts if "under" in x)
    rules = [(label, "", "", "", *rest) for label, _, _, _, *rest in licenses.signature_rules()]
    monkeypatch.setattr(licenses, "signature_rules", lambda: rules)
    assert found == {r.text: r.detected for r in scan_licenses(table).collect()}


def test_languages_of_unseen_texts(spark):
    letters = {"a": "abcde", "b": "mnopq", "c": "éàçùî"}
    draw = random.Random(1)
    rows = [(label, " ".join("".join(draw.choices(abc, k=5)) for _ in range(20))) for label, abc in letters.items() for _ in range(8)]
    languages = learn_languages(spark.createDataFrame([*rows[::2], (None, "x"), ("z", None)], "lang string, text string"))
    asked = spark.createDataFrame([*rows[1::2], (None, None), (None, "12 !")], "lang string, text string")
    for row in identify_language(asked, languages, ["lang"]).collect():
        assert row.lang_pred == (row.lang or "und") and 0 <= row.score <= 1


def test_every_letter_has_a_vector_of_its_own():
    alphabets = ["бжлрхъяєљ", "äßéóöüñç", "אבגדה", "abcdefg"]
    vectors = [text_vector(x) for x in "".join(alphabets)]
    vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert np.abs(vectors @ vectors.T - np.eye(len(vectors))).max() < 0.3
    assert (text_vector("Ab  c") == text_vector("ab-c")).all() and not text_vector("12 !").any() and not text_vector(None).any()
    many = "".join(chr(0x4E00 + i) for i in range(3000))
    assert len(set(letter_runs(many).tolist())) == 3000


def test_pages_are_laid_out(spark):
    page = ("<title>no</title><p>one  two<p>three<br>four<ul><li>a<li>b<ol><li>c</ol></ul><div hidden>no</div><table><tr><th>aa"
            "<th>b<tr><td>1<td>22</table>end &amp; <script>if(a<b){}</script>")
    text = "one two\n\nthree\nfour\n\n- a\n- b\n  1. c\n\naa | b\n1  | 22\n\nend &"
    assert page_text(page) == text and page_text("<p" * 500) is not None
    pages = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {1: text, 2: "", 3: ""}


@pytest.mark.parametrize("page,text", [
    ("<table><form><tr><td>a<td>b</form></table>", "a | b"), ("<table><td>x</table>", "x"),
    ("<table><tr><td>a</td></tr><td>b</td></table>c", "a\nb\n\nc"), ("<table>one<tr>two<td>a</td><div>three</div></table>", "onetwo\nthree\na"),
    ("<table><div><tr><td>a</div></table>", "a"), ("<table><caption>t<tr><td>a<thead><th>b</table>", "t\na\nb"),
    ("<table><tr><td>a<template><tr><td>no</template>b</table>", "ab"), ("<table><tr><td>a<table><td>b</table>c</table>", "a\n\nb\n\nc"),
    ("<table><table><td>x</table>", "x"), ("<head><title>t</title><p>text", "text"), ("<html><head><meta a=b>text<b>more", "textmore"),
    ("<head><style>x</style>\n<link a=b></head><body>text", "text")])
def test_tags_left_out_lose_no_text(page, text):
    assert page_text(page) == text


@pytest.mark.parametrize("page,text", [
    ('<a title="The hidden cost">a</a> <div data-x="a hidden b">b</div>', "a\nb"), ("<i aria-hidden='true'>x</i>", "x"),
    ("<p data-style='display:none'>a<p style='color:red; display : none'>no<p STYLE=visibility:hidden>no<p id=a hidden>no", "a"),
    ("<math><mi>x</mi><annotation>no</annotation></math> <svg><title>no</title><text>y</text></svg>", "x y"),
    ("<select><option>a<option>b</select>", "a\nb"), ("<textarea>a &lt;\n b</textarea>", "a <\n b"), ("<desc>a</desc>", "a")])
def test_only_hidden_text_is_left_out(page, text):
    assert page_text(page) == text


@pytest.mark.parametrize("page,text", [
    ("<a title=it's>one</a> don't <b>two</b>", "one don't two"), ("<div hidden/>no</div>a", "a"), ("a<!-->b<!-- no --!>c 1 < 2", "abc 1 < 2"),
    ("<p style='visibility:hidden'>no<b style='visibility:visible'>a</b>no", "a"), ("<p hidden style='display:block'>a", "a"),
    ("<table><tr><td><h1>t</h1><p>a<p>b<td><ul><li>c<li>d</ul></table>", "t\n\na\n\nb\n\n- c\n- d"),
    ("<table><tr><td>a<br>b<td>c<tr><td>long<td>d</table>", "a    | c\nb    |\nlong | d"),
    ("<pre>\na <b>x</b>\n  b\n\n\nc</pre>d", "a x\n  b\n\n\nc\n\nd"), ("<b><p>a</b>b</p>c", "ab\n\nc"), ("<ul><li></ul>a", "a"),
    ("a &#" + "9" * 5000 + ";", "a \ufffd")])
def test_layout_and_visibility_of_untidy_pages(page, text):
    assert page_text(page) == text


@pytest.mark.parametrize("part,text", [
    ("<table><tr><td>a<td>", "a"), ("<b>a", "a"), ("<p>a", "a"), ("<ul><li>a", "a"), ("<i>a</b>", "a"), ("<table><td>a", "a"), ('<a b="', "")])
def test_deep_and_unclosed_tags_lose_no_text(part, text):
    assert re.sub(r"[-|\s]", "", page_text(part * 20_000)) == text * 20_000


def test_long_cells_do_not_pad_every_row():
    page = "<table>" + "<tr><td>a<td>b" * 2000 + "<tr><td>" + "x" * 20_000 + "</table>"
    assert page_text(page).startswith("a | b\na | b\n") and len(page_text(page)) < 2 * len(page)
