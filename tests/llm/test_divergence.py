"""Differences between sources against a plain version."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from marketflow.llm import divergence
from marketflow.llm.divergence import audit_sources, undominated


def _plain(rows):
    groups, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups[lang, source].update(terms)
        held[lang].update(set(terms))
    out = []
    for lang, source in groups:
        kept = [term for term, documents in held[lang].items() if documents >= 10]
        same = {s: counts for (other, s), counts in groups.items() if other == lang}
        whole = sum(same.values(), Counter())

        def rates(counts):
            size = sum(counts[term] for term in kept)
            return {term: 1 + 10 ** 9 * (counts[term] + 2) // (size + 2 * len(kept)) for term in kept}

        f = lambda p, q: (p - q) ** 2 // (p + q)
        own, all_of_lang = rates(groups[lang, source]), rates(whole)
        pairs = [(-sum(f(own[t], other[t]) for t in kept), s) for s, other in (
            (s, rates(counts)) for s, counts in same.items() if s != source)]
        terms = [(-f(own[t], all_of_lang[t]), t) for t in kept if groups[lang, source][t] and own[t] > all_of_lang[t]]
        for part, found in (("pair", sorted(pairs, key=lambda x: (x[0], x[1].encode()))),
                            ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:10])):
            out += [(lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(out)


def _documents(draw, n):
    words = [f"{a}{b}" for a in "abcdeé" for b in "xyzЖ9"] + ["The", "THE", "1", "-", "naïve"]
    for _ in range(n):
        source = draw.choice(["one", "one", "two", "three", None, "é"])
        weights = [1 + (hash((source, i)) % 7) for i in range(len(words))] if source else None
        yield draw.choice(["en", "en", "de", None]), source, " ".join(draw.choices(words, weights, k=draw.randint(0, 60)))


def test_audit_equals_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(divergence, "_HELD_TERMS", 50)
    monkeypatch.setattr(divergence, "_PAIRS", 4)
    rows = list(_documents(random.Random(2), 400))
    rows += [("en", "silent", None), ("en", "silent", ""), ("xx", "alone", "a few words"), ("yy", "a", "b"), ("yy", "b", "1")]
    table = spark.createDataFrame([(*row, i, 0) for i, row in enumerate(rows)], "lang string, source string, text string, doc_id long, value int")
    got = [tuple(row) for row in audit_sources(table).collect()]
    assert sorted(got) == _plain(rows)
    assert audit_sources(table.limit(0)).count() == 0


def test_rows_left_out_are_dominated_often_enough():
    draw = np.random.default_rng(3)
    for n, k in ((0, 3), (1, 1), (700, 1), (1500, 4)):
        count, lang_count = draw.integers(0, 40, n), draw.integers(0, 40, n)
        place = draw.permutation(n)
        beats = (count[None] >= count[:, None]) & (lang_count[None] <= lang_count[:, None]) & (place[None] < place[:, None])
        assert set(undominated(count, lang_count, place, k).tolist()) == set(np.flatnonzero(beats.sum(axis=1) < k).tolist())
