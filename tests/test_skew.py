"""Hot keys: a third of all rows on one key must give exact results, with
adaptive skew handling forced on for small data."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from marketflow.operators import catalog as C
from marketflow.operators import popularity as POP
from marketflow.operators import search as S
from tests.conftest import ENVELOPE, T0, envelope_rows

SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture()
def skew(spark):
    previous = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in previous.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


# An invented catalog of product names.
NAMES = ["Наушники Kolibrix", "наушники беспроводные", "Чайник", "Рюкзак городской",
         "Часы настенные", "Лампа", None, "100% cotton"]


def test_hot_term_hit_counts(spark, skew):
    lines = spark.createDataFrame(
        [(i, json.dumps({"product_id": str(i), "name": n}, ensure_ascii=False))
         for i, n in enumerate(NAMES * 5)], "line_no bigint, line string")
    catalog = C.read_catalog(lines)
    terms = ["наушники"] * 3000 + [f"t{i}" for i in range(3000)] + ["часы", "ЧАЙ", "%"] * 1000
    requests = spark.createDataFrame(
        [(i, t, T0 + dt.timedelta(seconds=i)) for i, t in enumerate(terms)],
        "request_id bigint, term string, requested_at timestamp").repartition(8)
    got = Counter()
    for r in S.search_hit_counts(catalog, requests).collect():
        got[(r["term"], r["hits"])] += 1
    lower_names = [n.lower() for n in NAMES * 5 if n is not None]
    want = Counter()
    for t in terms:
        want[(t, sum(t.lower() in n for n in lower_names))] += 1
    assert got == want


def test_record_redelivered_a_third_of_the_time(spark, skew):
    values = [json.dumps({"message": f"m{i % 50}"}) for i in range(4000)]
    rows = envelope_rows(values, "queries")
    hot = rows[7]
    rows += [hot] * 2000
    events = spark.createDataFrame(rows, ENVELOPE).repartition(8)
    counts = {r["message"]: r["counter"]
              for r in POP.count_searches(POP.parse_search_events(events)).collect()}
    assert counts == {f"m{i}": 80 for i in range(50)}


def test_name_index_round_trip(spark, scratch):
    lines = spark.createDataFrame(
        [(i, json.dumps({"name": n}, ensure_ascii=False)) for i, n in enumerate(NAMES)],
        "line_no bigint, line string")
    catalog = C.read_catalog(lines)
    S.NameIndex.of_catalog(catalog).write(f"{scratch}/index")
    index = S.NameIndex.read(spark, f"{scratch}/index")
    requests = spark.createDataFrame([(1, "НАУШ", None), (2, "", None), (3, "zzz", None)],
                                     "request_id bigint, term string, requested_at timestamp")
    got = {r["request_id"]: r["hits"] for r in S.hit_counts(index, requests).collect()}
    assert got == {1: 2, 2: 7, 3: 0}


def test_salted_join_equals_plain_join(spark):
    from marketflow.operators.common import join_small_or_salted
    big = spark.createDataFrame([(i, "hot" if i % 3 == 0 else (None if i % 7 == 0 else f"k{i % 10}"))
                                 for i in range(3000)], "id bigint, key string")
    keyed = spark.createDataFrame([("hot", 1), ("k1", 2), ("k2", 3), ("absent", 4)],
                                  "key string, v int")
    for how in ("inner", "left"):
        salted = join_small_or_salted(big, keyed, "key", how, salt_from=["id"], max_rows=0)
        plain = big.join(keyed, "key", how)
        assert sorted(map(tuple, salted.select("id", "key", "v").collect()), key=repr) == \
            sorted(map(tuple, plain.select("id", "key", "v").collect()), key=repr)
