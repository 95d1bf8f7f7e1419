"""Streams count each record once, and real folders give each file once."""

from __future__ import annotations

import json
import os

import numpy as np
from pyspark.sql import functions as F

from marketflow.plans import popularity, product_files
from marketflow.streaming import delivery, jobs


def test_bitmaps_of_gapless_offsets_stay_small():
    seen = np.zeros(delivery.BITMAP_OFFSETS, bool)
    seen[:40_000:3] = True
    assert (delivery.read_bitmap(delivery.write_bitmap(seen)) == seen).all()
    assert len(delivery.write_bitmap(np.ones(delivery.BITMAP_OFFSETS, bool))) < 64
    assert not delivery.read_bitmap(None).any()


def test_counts_ignore_redelivery_after_a_restart(spark, odd, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "SUMMARY_BATCHES", 2)
    tables, folder = f"{scratch}/tables", f"{scratch}/work"
    events = spark.read.parquet(f"{odd}/search_events.parquet")
    part = F.pmod(F.xxhash64("offset"), F.lit(5))
    for turn in range(5):
        # Every delivery repeats the one before.
        events.where(part.isin(turn, (turn + 4) % 5)).coalesce(1).write.mode("append").parquet(f"{tables}/search_events.parquet")
        counts = popularity.popularity_stream(spark, tables, folder=folder, max_files=1)
    want = {row.message: row.counter for row in popularity.count_searches(spark, odd).collect()}
    assert {row.message: row.counter for row in counts.collect()} == want
    assert len([name for name in os.listdir(f"{folder}/counts/_summaries") if name.startswith("batch=")]) == 2


def test_files_of_a_folder_are_published_once(spark, scratch):
    inbox, folder = f"{scratch}/inbox", f"{scratch}/work"

    def submit(path, content):
        os.makedirs(os.path.dirname(f"{inbox}/{path}"), exist_ok=True)
        with open(f"{inbox}/{path}", "wb") as out:
            out.write(content)

    published = lambda: {row.file_path.rsplit("/", 1)[1]: json.loads(row.value) for row in product_files.ingest_folder(
        spark, inbox, folder).collect()}
    submit("a.json", b'{\r\n "product_id": "1"\r\n}\r\n')
    submit("monday/b.json", b'{"name": "\xff"}')
    submit("monday/c.json", b"")
    assert published() == {"a.json": {"product_id": "1"}}
    assert published() == {"a.json": {"product_id": "1"}}
    submit("tuesday/d.json", '{"name": "Часы"}'.encode())
    assert published() == {"a.json": {"product_id": "1"}, "d.json": {"name": "Часы"}}
    refused = spark.read.option("recursiveFileLookup", "true").parquet(f"{folder}/quarantine").collect()
    assert {row.file_path.rsplit("/", 1)[1] for row in refused} >= {"b.json"}
