"""Language-model scores against a plain version, and their use."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketflow.llm import hash_arrays, perplexity
from marketflow.llm.hash_arrays import pack, unpack
from marketflow.llm.perplexity import discounts, learn_model, score_documents


def _tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def _plain_model(texts):
    """A function that gives a token's log10 probability after another."""
    pairs = Counter()
    for text in texts:
        tokens = _tokens(text)
        pairs.update(zip(["<s>", *tokens], tokens))
    followers, before, total = defaultdict(list), Counter(), Counter()
    for (v, w), n in pairs.items():
        followers[v].append(n)
        before[w] += 1
        total[v] += n
    seldom = lambda counts: [sum(c == i for c in counts) for i in range(1, 5)]
    d2, d1 = discounts(seldom(pairs.values())), discounts(seldom(before.values()))
    off = lambda d, n: d[min(n, 3) - 1] if n else 0.0

    def score(v, w):
        whole = sum(before.values())
        alone = ((before[w] - off(d1, before[w])) / whole if whole else 0) + (
            sum(off(d1, n) for n in before.values()) / whole if whole else 1) / (len(before) + 1)
        if not total[v]:
            return math.log10(alone)
        return math.log10((pairs[v, w] - off(d2, pairs[v, w])) / total[v] + sum(off(d2, n) for n in followers[v]) / total[v] * alone)

    return score, before


def test_scores_equal_a_plain_version(spark, scratch, monkeypatch):
    monkeypatch.setattr(hash_arrays, "SHARD_BYTES", 1000)
    monkeypatch.setattr(perplexity, "CHUNK_WORDS", 300)
    monkeypatch.setattr(perplexity, "SCORED_WORDS", 200)
    draw = random.Random(8)
    words = ["the", "The", "a", "é", "x1", "...", *(f"w{i}" for i in range(60))]
    texts = [" ".join(draw.choices(words, [30, 20, 20] + [1] * 63, k=draw.randint(0, 80))) for _ in range(300)]
    texts += [None, "", " \n ", "unheard of", "the " * 500, "a\x00b a\xa0b"]
    rows = list(enumerate(texts)) + [(0, texts[0]), (None, "the end")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")

    part = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 7
    learnt = [text for i, text in rows if part(i) != 2]
    counts = Counter(token for text in learnt for token in _tokens(text))
    score, _ = _plain_model(learnt)
    size = sum(counts.values())
    want = []
    for i, text in rows:
        tokens = _tokens(text)
        want.append((i, part(i) == 2, len(tokens), sum(counts[t] > 0 for t in tokens), size,
                     sum(math.log10((counts[t] + 1) / (size + len(counts) + 1)) for t in tokens),
                     sum(score(v, w) for v, w in zip(["<s>", *tokens], tokens))))
    key = lambda row: (repr(row[0]), row[2])
    got = sorted((tuple(row) for row in perplexity.document_scores(spark, scratch).collect()), key=key)
    assert len(got) == len(want)
    for one, other in zip(got, sorted(want, key=key)):
        assert one[:5] == other[:5] and one[5:] == pytest.approx(other[5:], rel=1e-9)


def test_probabilities_add_up_to_one(spark):
    texts = ["a b a c", "b b a", "c a b d e", "a a a b"]
    score, before = _plain_model(texts)
    for context in ["<s>", "a", "b", "unknown"]:
        assert sum(10 ** score(context, word) for word in [*before, "never seen"]) == pytest.approx(1)


def test_prose_is_likelier_than_shuffled_words(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang = 'en'").select("text").limit(300).collect()
    draw, rows = random.Random(1), []
    for i, row in enumerate(docs[250:]):
        words = row.text.split()
        rows += [(i, "as written", " ".join(words)), (i, "shuffled", " ".join(draw.sample(words, len(words))))]
    model = learn_model(spark.createDataFrame(docs[:250], "text string"))
    scored = score_documents(spark.createDataFrame(rows, "doc_id long, lm string, text string"), model, ["doc_id", "text"]).collect()
    found = {row.text: row.lm.score for row in scored}
    better = [found[a[2]] >= found[b[2]] for a, b in zip(rows[::2], rows[1::2])]
    assert sum(better) > 0.9 * len(better)


def test_no_texts_and_tiny_corpora(spark):
    docs = spark.createDataFrame([("a",)], "text string")
    empty = learn_model(docs.limit(0))
    assert score_documents(docs, empty, ["text"]).first().lm.score == pytest.approx(0.0)
    assert score_documents(docs.limit(0), empty, ["text"]).count() == 0


def test_blocks_keep_all_numbers():
    draw = np.random.default_rng(1)
    rows = [np.sort(draw.integers(0, 1 << 56, 1000, dtype=np.uint64)), draw.integers(0, 1 << 63, 1000, dtype=np.uint64)]
    assert (unpack(pack(*rows), 2) == np.stack(rows)).all()
    assert unpack(pack(np.zeros(0, np.uint64)), 1).shape == (1, 0)
