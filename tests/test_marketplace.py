"""The marketplace store: weekly runs and changed lists of blocked categories."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest

from marketflow.plans import marketplace
from tests import brute


def _monday(moment):
    return (moment - dt.timedelta(days=moment.weekday())).date()


def _utc(moment):
    return moment.astimezone(dt.timezone.utc)


def _write_files(rows, folder):
    """Submitted files as real ones, each under the Monday of its week."""
    for row in rows:
        path = f"{folder}/week_start={_monday(_utc(row.modified_at))}/{row.file_path}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write(row.content)


def _weekly_model(files, requests):
    """One row per week, computed the slow way."""
    weeks = sorted({_monday(_utc(f.modified_at)) for f in files} | {_monday(_utc(r.requested_at)) for r in requests})
    catalog, counts, out = [], Counter(), []
    for week in weeks:
        new = [f for f in files if _monday(_utc(f.modified_at)) == week]
        valid = [doc for doc in (brute.strict_object(f.content) for f in new) if doc is not None]
        sold = [doc for doc in valid if "category" in doc and not (
            isinstance(doc["category"], str) and doc["category"] in brute.BLOCKED)]
        catalog += [doc["name"] if isinstance(doc.get("name"), str) else json.dumps(doc.get("name"), ensure_ascii=False)
                    for doc in sold if doc.get("name") is not None] + [None] * sum(doc.get("name") is None for doc in sold)
        asked = [r.term for r in requests if _monday(_utc(r.requested_at)) == week]
        counts.update(asked)
        names = [name.lower() for name in catalog if name is not None]
        answered = sum(any(term.lower() in name for name in names) for term in asked)
        leader = min(counts, key=lambda t: (-counts[t], t.encode())) if counts else ""
        out.append((week, len(new), len(valid), len(sold), len(catalog), len(asked), answered, leader))
    return out


@pytest.fixture()
def market(spark, odd):
    read = lambda name: spark.read.parquet(f"{odd}/{name}.parquet")
    return read("product_files").collect(), read("search_requests"), read("blocked_categories")


def _weeks(df):
    return sorted(tuple(row) for row in df.collect())


def _files_under(folder):
    return sorted(os.path.join(a, f) for a, _, names in os.walk(folder) for f in names if not f.startswith("."))


def test_a_week_of_many_folders_takes_few_tasks(spark, tmp_path):
    for i in range(150):
        path = tmp_path / "in" / "week_start=2026-03-02" / f"store-{i}"
        path.mkdir(parents=True)
        (path / "product.json").write_text('{"category": "Дом", "name": "чай"}', encoding="utf-8")
    context, tracker = spark.sparkContext, spark.sparkContext.statusTracker()
    requests = spark.createDataFrame([], "request_id long, term string, requested_at timestamp")
    context.setJobGroup("week", "")
    try:
        row = marketplace.run_weeks(spark, str(tmp_path / "in"), requests, spark.createDataFrame([], "category string"),
                                    str(tmp_path / "store")).first()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert (row.files, row.forwarded) == (150, 150)
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("week") for stage in tracker.getJobInfo(job).stageIds]
    assert max(stage.numTasks for stage in stages if stage) <= 4 * context.defaultParallelism
