"""Product files, ingest and the checkpointed moderation and catalog streams."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marketflow.operators import files as FILES
from marketflow.operators import products as P
from marketflow.operators import search as S
from marketflow.operators.catalog import read_catalog
from marketflow.plans import goods as G
from marketflow.plans import product_files as PF
from marketflow.plans import search as SP
from marketflow.session import small_files
from marketflow.sources import topics as TOP
from marketflow.streaming import jobs as STREAM
from tests import brute
from tests.conftest import ENVELOPE, envelope_rows

FILE_SCHEMA = "file_path string, content string, modified_at timestamp"
T = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

# Invented file contents: valid, pretty-printed with CRLF, and broken ones.
CONTENTS = {
    "a.json": '{\r\n  "product_id": "1",\r\n  "category": "Дом"\r\n}\r\n',
    "b.json": '{"product_id": "2", "category": "Оружие"}',
    "c.json": '{"product_id": "3", "category": "Дом",}',
    "d.json": '﻿{"product_id": "4"}',
    "e.json": '[{"product_id": "5"}]',
    "f.json": '{"product_id": "6", "price": NaN}',
    "g.json": '{\r\n  "product_id": "1",\r\n  "category": "Дом"\r\n}\r\n',
    "h.json": "",
    "i.json": '{"name": "no id"}',
}


def _files(spark, names=None):
    names = names or sorted(CONTENTS)
    return spark.createDataFrame(
        [(n, CONTENTS[n], T + dt.timedelta(minutes=i)) for i, n in enumerate(names)],
        FILE_SCHEMA)


def test_file_validation(spark):
    got = {r["file_path"]: (r["valid"], r["product_id"])
           for r in FILES.validate_files(_files(spark)).collect()}
    assert got == {"a.json": (True, "1"), "b.json": (True, "2"), "c.json": (False, None),
                   "d.json": (False, None), "e.json": (False, None), "f.json": (False, None),
                   "g.json": (True, "1"), "h.json": (False, None), "i.json": (True, None)}


def test_duplicate_files(spark):
    rows = FILES.duplicate_files(_files(spark)).collect()
    assert len(rows) == 1
    digest = hashlib.sha256(CONTENTS["a.json"].encode()).hexdigest()
    assert (rows[0]["content_sha256"], rows[0]["files"], rows[0]["first_path"]) == \
        (digest, 2, "a.json")


def test_file_table_matches_brute_force(spark, odd):
    rows = pq.read_table(f"{odd}/product_files.parquet").to_pylist()
    want = {r["file_path"]: brute.strict_object(r["content"]) for r in rows}
    got = {r["file_path"]: json.loads(r["value"]) for r in PF.ingest_product_files(spark, odd)
           .collect()}
    assert got == {p: d for p, d in want.items() if d is not None}
    rejects = {r["file_path"] for r in PF.product_file_rejects(spark, odd).collect()}
    assert rejects == {p for p, d in want.items() if d is None}


def test_ingest_stream_publishes_each_file_once_across_a_restart(spark, scratch):
    names = sorted(CONTENTS)
    for part in (names[:4], names[4:]):
        _files(spark, part).coalesce(1).write.mode("append").parquet(f"{scratch}/incoming")
        stream = spark.readStream.schema(FILE_SCHEMA).parquet(f"{scratch}/incoming")
        STREAM.ingest_stream(stream, f"{scratch}/goods", f"{scratch}/quarantine",
                             f"{scratch}/cp").awaitTermination()
    goods = TOP.read_topic(spark, f"{scratch}/goods").collect()
    assert sorted(bytes(r["key"]).decode() for r in goods) == ["a.json", "b.json", "g.json",
                                                              "i.json"]
    offsets = [r["offset"] for r in goods]
    assert len(set(offsets)) == len(offsets)
    quarantined = spark.read.option("recursiveFileLookup", "true")\
        .parquet(f"{scratch}/quarantine").count()
    assert quarantined == 5


def test_moderation_stream_equals_batch_across_a_restart(spark, odd, scratch):
    goods = spark.read.parquet(f"{odd}/goods.parquet")
    blocked = spark.read.parquet(f"{odd}/blocked_categories.parquet")
    cut = goods.approxQuantile("offset", [0.5], 0.0)[0]
    for part in (goods.filter(F.col("offset") <= cut), goods.filter(F.col("offset") > cut)):
        part.write.mode("append").parquet(f"{scratch}/goods")
        stream = TOP.read_topic(spark, f"{scratch}/goods", streaming=True)
        STREAM.moderate_stream(stream, blocked, f"{scratch}/filtered", f"{scratch}/rejects",
                               f"{scratch}/cp").awaitTermination()
    forwarded = TOP.read_topic(spark, f"{scratch}/filtered")
    batch = G.moderate_goods(spark, odd)
    got = sorted((r["offset"], json.loads(bytes(r["value"]).decode()))
                 for r in forwarded.collect())
    want = sorted((r["offset"], json.loads(r["value"])) for r in batch.collect())
    assert got == want
    rejects = STREAM.read_batches(spark, f"{scratch}/rejects",
                                  "offset bigint, reason string, timestamp timestamp")
    assert sorted((r["offset"], r["reason"]) for r in rejects.collect()) == sorted(
        (r["offset"], r["reason"]) for r in G.moderation_rejects(spark, odd).collect())
    # The catalog sink appends each filtered record once, also when rerun.
    for _ in range(2):
        filtered = TOP.read_topic(spark, f"{scratch}/filtered", streaming=True)
        STREAM.append_catalog(filtered, f"{scratch}/catalog", f"{scratch}/catalog_cp")\
            .awaitTermination()
    lines = spark.read.parquet(f"{scratch}/catalog")
    assert lines.count() == len(want)
    assert read_catalog(lines).count() == len(want)


def test_search_stream_equals_batch(spark, odd):
    got = sorted(tuple(r) for r in SP.search_stream_hit_counts(spark, odd).collect())
    want = sorted(tuple(r) for r in SP.search_hit_counts(spark, odd).collect())
    assert got == want


def test_log_searches_keeps_terms_as_typed(spark):
    # Made-up search terms, including odd spacing and escapes.
    terms = ["Наушники ", "a\"b", "\\", "ё", "é"]
    requests = spark.createDataFrame([(i, t) for i, t in enumerate(terms)],
                                     "request_id bigint, term string")
    got = {r["request_id"]: json.loads(r["value"])
           for r in S.search_events(requests).collect()}
    assert got == {i: {"message": t} for i, t in enumerate(terms)}


def test_end_to_end_files_to_catalog(spark, small):
    rows = PF.catalog_from_product_files(spark, small).collect()
    files = pq.read_table(f"{small}/product_files.parquet").to_pylist()
    want = {}
    for f in files:
        doc = brute.strict_object(f["content"])
        if doc is None or "category" not in doc:
            continue
        if isinstance(doc["category"], str) and doc["category"] in brute.BLOCKED:
            continue
        want[f["file_path"]] = doc
    assert {r["file_path"]: json.loads(r["line"]) for r in rows} == want


def test_parse_products_keeps_rows_and_errors(spark, odd):
    parsed = G.parse_products(spark, odd)
    assert parsed.count() == spark.read.parquet(f"{odd}/goods.parquet").count()
    errors = {r["error"] for r in parsed.select("error").distinct().collect()}
    assert errors <= {None, P.INVALID_UTF8, P.MALFORMED_JSON}


def test_read_product_documents_keeps_files_whole(spark, scratch):
    import os
    folder = os.path.join(scratch, "incoming")
    os.makedirs(folder)
    for name in ("a.json", "g.json", "d.json"):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.write(CONTENTS[name])
    rows = {os.path.basename(r["source_file"]): r["raw"]
            for r in FILES.read_product_documents(spark, folder).collect()}
    assert rows == {n: CONTENTS[n] for n in ("a.json", "g.json", "d.json")}


def test_catalog_written_as_json_lines_reads_back(spark, scratch):
    from marketflow.operators.catalog import load_catalog
    records = spark.createDataFrame(envelope_rows(['{"name":"Часы","category":"Дом"}',
                                                   '{"name":"Ёлка"}'], "filtered_goods"),
                                    ENVELOPE)
    TOP.write_topic(records, f"{scratch}/filtered")
    stream = TOP.read_topic(spark, f"{scratch}/filtered", streaming=True)
    STREAM.append_catalog(stream, f"{scratch}/catalog", f"{scratch}/cp", fmt="text")\
        .awaitTermination()
    catalog = load_catalog(spark, f"{scratch}/catalog")
    assert sorted(r["name"] for r in catalog.collect()) == ["Ёлка", "Часы"]
    assert S.search_by_name(catalog, "ЧАС").count() == 1


def test_listing_many_folders_takes_few_tasks(spark, tmp_path):
    for i in range(150):
        (tmp_path / f"store-{i}").mkdir()
        (tmp_path / f"store-{i}" / "product.json").write_text("{}")
    context, tracker = spark.sparkContext, spark.sparkContext.statusTracker()
    context.setJobGroup("listing", "")
    try:
        with small_files(spark):
            assert FILES.read_product_documents(spark, str(tmp_path)).count() == 150
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("listing") for stage in tracker.getJobInfo(job).stageIds]
    assert max(stage.numTasks for stage in stages if stage) <= 4 * context.defaultParallelism
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None
