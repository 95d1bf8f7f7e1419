"""Queries compared with their cross-check SQL, run by DuckDB over the same
Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from marketflow.plans import catalog as CP
from marketflow.plans import metrics as MP
from marketflow.plans import mirror as MIR
from marketflow.plans import product_files as PF
from marketflow.plans import recommendations as RP
from marketflow.plans import search as SP

TABLES = ["goods", "search_events", "catalog_lines", "search_requests", "mirror_source", "recommendations",
          "product_files", "metric_samples"]

CASES = [
    (CP.catalog_category_counts, CP.CATALOG_CATEGORY_COUNTS_SQL),
    (CP.catalog_latest_by_product, CP.CATALOG_LATEST_BY_PRODUCT_SQL),
    (SP.search_hit_counts, SP.SEARCH_HIT_COUNTS_SQL),
    (SP.zero_hit_terms, SP.ZERO_HIT_TERMS_SQL),
    (SP.hourly_zero_hit_rate, SP.HOURLY_ZERO_HIT_RATE_SQL),
    (SP.search_many, SP.SEARCH_MANY_SQL),
    (SP.search_many_left, SP.SEARCH_MANY_LEFT_SQL),
    (SP.search_term_variants, SP.SEARCH_TERM_VARIANTS_SQL),
    (SP.log_searches, SP.LOG_SEARCHES_SQL),
    (SP.product_search_exposure, SP.PRODUCT_SEARCH_EXPOSURE_SQL),
    (SP.search_term_normalization_report, SP.SEARCH_TERM_NORMALIZATION_REPORT_SQL),
    (MIR.archive_topics, MIR.ARCHIVE_TOPICS_SQL),
    (MIR.mirror_partition_summary, MIR.MIRROR_PARTITION_SUMMARY_SQL),
    (RP.latest_recommendation, RP.LATEST_RECOMMENDATION_SQL),
    (RP.recommendation_changes, RP.RECOMMENDATION_CHANGES_SQL),
    (PF.duplicate_product_files, PF.DUPLICATE_PRODUCT_FILES_SQL),
    (PF.read_product_documents, PF.READ_PRODUCT_DOCUMENTS_SQL),
    (MP.unmatched_metric_beans, MP.UNMATCHED_METRIC_BEANS_SQL),
]


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if hasattr(value, "is_integer") and not isinstance(value, float):
        return value
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_query_equals_cross_check_sql(spark, data_dir, job, sql, scale):
    tables = f"{data_dir}/{scale}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    want = _rows(con.execute(sql).fetchall())
    got = _rows(tuple(r) for r in job(spark, tables).collect())
    assert got == want
