"""Folder topics show finished batches only, equal numbers, and the name index."""

from pyspark.sql import functions as F

from marketflow.functions import json as J
from marketflow.operators.search import NameIndex, match_terms
from marketflow.sources import fs
from marketflow.sources import topics as TOP


def _records(spark, values):
    return TOP.to_envelope(spark.createDataFrame(list(enumerate(values)), "offset long, value string"),
                           "goods", offset="offset")


def test_readers_skip_a_batch_until_it_is_whole(spark, scratch):
    topic = f"{scratch}/whole"
    TOP.write_topic(_records(spark, ["a", "b"]), topic, batch_name="1")
    # As a stopped writer leaves it: some files, not yet published.
    _records(spark, ["c"]).write.parquet(f"{topic}/_staged/batch=2")
    assert TOP.read_topic(spark, topic).count() == 2
    assert TOP.write_topic(_records(spark, ["c", "d"]), topic, batch_name="2")
    assert TOP.write_topic(_records(spark, ["c", "d"]), topic, batch_name="2") is None
    read = TOP.read_topic(spark, topic).select(F.col("value").cast("string")).collect()
    assert sorted(r[0] for r in read) == ["a", "b", "c", "d"]
    assert not fs.exists(spark, f"{topic}/_staged/batch=2")


def test_equal_numbers_have_one_spelling(spark):
    texts = ['{"a":100,"b":"1e2"}', '{"a":1e2,"b":"1e2"}', '{"a":100.0,"b":"1e2"}',
             '{"a":101,"b":"1e2"}', '{"a":100,"b":"100.0"}', '{"a":1.5E-7,"b":"x\\"1e2"}', '{"a":1.0e10,"b":[-2e0]}']
    got = [r[0] for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").coalesce(1)
           .select(J.same_numbers(J.canonical_json(J.parse_document(F.col("t"))))).collect()]
    assert got[0] == got[1] == got[2] == '{"a":100,"b":"1e2"}'
    assert got[3] == '{"a":101,"b":"1e2"}' and got[4] == '{"a":100,"b":"100.0"}'
    assert got[5] == '{"a":1.5E-7,"b":"x\\"1e2"}' and got[6] == '{"a":10000000000,"b":[-2]}'


def test_equal_fractions_have_one_spelling(spark):
    pairs = [("0.00001", "1e-5"), ("1.50", "15e-1"), ("-0.25", "-2.5E-1"), ("12.5", "1.25e1")]
    odd = ["0.1234567890123456789", "0.1234567890123456788", "0.5"]
    texts = [f'{{"a":{number}}}' for pair in pairs for number in pair] + [f'{{"a":{number}}}' for number in odd]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").coalesce(1)
    got = [r[0] for r in rows.select(J.same_numbers(J.canonical_json(J.parse_document(F.col("t"))))).collect()]
    assert all(got[2 * i] == got[2 * i + 1] for i in range(len(pairs)))
    assert len(set(got)) == len(pairs) + len(odd)


def test_name_index_grows_in_line_with_names(spark):
    """A long name is stored once, not once for each of its n-grams."""
    long_name = "".join(chr(0x4E00 + i) for i in range(8000))
    names = spark.createDataFrame([(long_name,), ("short",), ("short",)], "name_folded string")
    index = NameIndex.of_names(names)
    size = index.grams.agg(F.sum(F.length("name_id") + F.octet_length("gram"))).first()[0]
    assert size <= 3 * 8001 * (16 + 9)
    terms = spark.createDataFrame([(long_name[4000:4010],), ("hor",), ("",), ("none",)], "term_folded string")
    got = {(r.term_folded, r.name_folded, r.lines) for r in match_terms(index, terms).collect()}
    assert got == {(long_name[4000:4010], long_name, 1), ("hor", "short", 2), ("", long_name, 1), ("", "short", 2)}
