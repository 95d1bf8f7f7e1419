"""Values that a rewrite or a loose pattern would change."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketflow.functions.json import iso_timestamp
from marketflow.operators.metrics import _anchored
from marketflow.operators.mirror import partition_summary
from marketflow.operators.products import serialize_products
from tests.conftest import ENVELOPE, envelope_rows

# Documents made up for the test.
LONG = '{"n": 123456789012345678901234567890123456789012345}'
HUGE = '{"n": 1e400}'
LONE = '{"name": "\\ud83d"}'


def test_documents_are_forwarded_as_written(spark):
    rows = spark.createDataFrame(envelope_rows([LONG, HUGE, LONE, '{"a":\r\n 1.50}', '{"a": 1, "a": 2}']), ENVELOPE)
    found = [r.document for r in serialize_products(rows).orderBy("offset").collect()]
    assert found == [LONG, HUGE, LONE, '{"a":  1.50}', '{"a":2}']


def test_timestamps_need_a_full_date(spark):
    texts = ["12:30:00", "2024-02-03T09:15", "2024-02-03", "2024-02-03T09:15:10.5+02:00", "2024-02-03\n", "x"]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, t string")
    found = [r.us for r in rows.select("i", F.unix_micros(iso_timestamp(F.col("t"))).alias("us")).orderBy("i").collect()]
    at = lambda *x: int(dt.datetime(*x, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert found == [None, at(2024, 2, 3, 9, 15), at(2024, 2, 3), at(2024, 2, 3, 7, 15, 10, 500_000), None, None]


def test_digits_end_with_the_value(spark):
    rows = spark.createDataFrame(envelope_rows(["123", "123\n"], topic="t"), ENVELOPE)
    row = partition_summary(rows, "t").first()
    assert (row.value_sum, row.bad_values) == (123, 1)


def test_a_number_too_large_to_sum_fails(spark):
    rows = spark.createDataFrame(envelope_rows(["9" * 39], topic="t"), ENVELOPE)
    with pytest.raises(Exception, match="too large"):
        partition_summary(rows, "t").collect()


def test_patterns_match_whole_beans(spark):
    rows = spark.createDataFrame([("ab",), ("ab\n",)], "bean string")
    assert rows.where(F.col("bean").rlike(_anchored("a."))).count() == 1
