"""Stream jobs called again with the same folder go on where they stopped."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketflow.plans import goods, metrics, mirror, popularity, product_files, recommendations, search

# Each job with its table and a column to divide that table by.
JOBS = [
    (mirror.mirror_topics, "mirror_source", "offset"),
    (goods.moderate_goods_stream, "goods", "offset"),
    (metrics.normalize_metrics_stream, "metric_samples", "bean"),
    (popularity.popularity_stream, "search_events", "offset"),
    (product_files.ingest_product_files_stream, "product_files", "file_path"),
    (goods.sink_catalog, "goods", "offset"),
    (search.search_stream_hit_counts, "search_requests", "request_id"),
]


def _parts(spark, small, table, column):
    rows = spark.read.parquet(f"{small}/{table}.parquet")
    part = F.pmod(F.xxhash64(column), F.lit(3))
    return [rows.where(part == i).coalesce(1) for i in range(3)]


def _rows(df):
    return sorted(str(row) for row in df.collect())


@pytest.mark.parametrize("job, table, column", JOBS, ids=[job.__name__ for job, _, _ in JOBS])
def test_second_call_adds_only_new_records(spark, small, scratch, job, table, column):
    tables, folder = f"{scratch}/tables", f"{scratch}/work"
    first, second, last = _parts(spark, small, table, column)
    for part in (first, second):
        part.write.mode("append").parquet(f"{tables}/{table}.parquet")
    for other in {"goods": ["blocked_categories"], "search_requests": ["catalog_lines"]}.get(table, []):
        spark.read.parquet(f"{small}/{other}.parquet").write.parquet(f"{tables}/{other}.parquet")
    before = _rows(job(spark, tables, folder=folder, max_files=1))
    batches = [x for x in os.listdir(f"{folder}/checkpoint/commits") if x.isdigit()]
    assert len(batches) >= 2
    assert _rows(job(spark, tables, folder=folder)) == before
    last.write.mode("append").parquet(f"{tables}/{table}.parquet")
    after = _rows(job(spark, tables, folder=folder))
    assert len(after) > len(before) and after == _rows(job(spark, tables))


def test_consumer_gets_each_recommendation_once(spark, small, scratch):
    tables, folder = f"{scratch}/tables", f"{scratch}/work"
    first, second, last = _parts(spark, small, "recommendations", "offset")
    first.union(second).coalesce(1).write.parquet(f"{tables}/recommendations.parquet")
    read = lambda: recommendations.consume_new_recommendations(spark, tables, folder=folder).count()
    assert read() == first.count() + second.count()
    assert read() == 0
    last.write.mode("append").parquet(f"{tables}/recommendations.parquet")
    assert read() == last.count()


def test_product_table_takes_new_records_only(spark, small, scratch):
    tables, folder = f"{scratch}/tables", f"{scratch}/work"
    spark.read.parquet(f"{small}/blocked_categories.parquet").write.parquet(f"{tables}/blocked_categories.parquet")
    rows = spark.read.parquet(f"{small}/goods.parquet")
    border = rows.agg(F.median("offset").cast("long")).first()[0]
    for part in (F.col("offset") < border, F.col("offset") >= border):
        rows.where(part).write.mode("append").parquet(f"{tables}/goods.parquet")
        merged = _rows(goods.merge_goods_into_products(spark, tables, folder=folder))
        assert merged == _rows(goods.merge_goods_into_products(spark, tables, folder=folder))
    assert merged == _rows(goods.merge_goods_into_products(spark, tables))
