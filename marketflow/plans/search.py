"""Search jobs: single searches, bulk search, hit statistics and the search log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators import catalog as C
from marketflow.operators import popularity as POP
from marketflow.operators import search as S
from marketflow.plans.catalog import SEARCH_COLUMNS, catalog, write_snapshot
from marketflow.session import work_folder
from marketflow.sources import fs
from marketflow.sources import topics as TOP
from marketflow.sources import versioned
from marketflow.sources.tables import read_table, stream_table
from marketflow.streaming import jobs as STREAM


def _requests(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "search_requests")


def _catalog(spark: SparkSession, tables: str) -> DataFrame:
    """The catalog read strictly, keeping only what search needs."""
    return catalog(spark, tables, columns=SEARCH_COLUMNS)


def search_by_name(spark: SparkSession, tables: str, term: str = "НАУШНИКИ") -> DataFrame:
    """Catalog lines whose name contains ``term``, case folded."""
    return S.search_by_name(_catalog(spark, tables), term)\
        .select("line_no", "product_id", "name")


def serve_search(spark: SparkSession, tables: str, term: str = "наушники",
                 queries_location: str | None = None) -> DataFrame:
    """Answer one search and log its term, as typed, to the queries topic.

    The catalog is read strictly first; when that fails nothing is logged.
    Returns the matching lines."""
    rows = _catalog(spark, tables)
    location = queries_location or f"{work_folder(spark, 'serve_search')}/queries"
    event = spark.range(1).select(F.lit(term).alias("term"))
    logged = S.search_events(event)
    # One writer logs one event per call: the arrival time in microseconds is
    # a rising offset and needs no scan of the topic.
    TOP.write_topic(TOP.to_envelope(logged, "queries",
                                    offset=F.unix_micros(F.current_timestamp())), location)
    return S.search_by_name(rows, term).select("line_no", "product_id", "name")


def search_many(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct searched term against the catalog in one pass."""
    return S.search_many(_catalog(spark, tables), _requests(spark, tables))


def search_many_left(spark: SparkSession, tables: str) -> DataFrame:
    """As search_many, keeping terms with no hit."""
    return S.search_many(_catalog(spark, tables), _requests(spark, tables), how="left")


def search_hit_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Each search request with the number of catalog lines it returns."""
    return S.search_hit_counts(_catalog(spark, tables), _requests(spark, tables))


def zero_hit_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Searched terms that match nothing, with how often and when."""
    return S.zero_hit_terms(_catalog(spark, tables), _requests(spark, tables))


def product_search_exposure(spark: SparkSession, tables: str) -> DataFrame:
    """Per catalog line, the requests and distinct terms that reach it."""
    return S.product_search_exposure(_catalog(spark, tables), _requests(spark, tables))


def hourly_zero_hit_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Share of requests per hour that find nothing."""
    return S.hourly_zero_hit_rate(search_hit_counts(spark, tables))


def search_stream_hit_counts(spark: SparkSession, tables: str, folder: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Answer a stream of search requests against the catalog snapshot that a first call takes.
    See :mod:`marketflow.plans` for ``folder`` and ``max_files``."""
    work = folder or work_folder(spark, "search_stream")
    snapshot = f"{work}/snapshot"
    if versioned.latest_version(spark, snapshot) is None:
        write_snapshot(catalog(spark, tables), snapshot)
    if not fs.exists(spark, f"{work}/index/frequency/_SUCCESS"):
        S.NameIndex.of_catalog(versioned.read_latest(spark, snapshot)).write(f"{work}/index")
    query = STREAM.search_hits_stream(stream_table(spark, tables, "search_requests", max_files),
                                      S.NameIndex.read(spark, f"{work}/index"),
                                      f"{work}/hits", f"{work}/checkpoint")
    query.awaitTermination()
    return STREAM.read_batches(spark, f"{work}/hits",
                               "request_id bigint, term string, requested_at timestamp, "
                               "hits bigint")


def log_search_requests(requests: DataFrame, location: str) -> DataFrame:
    """Append one search event per request to the queries topic at
    ``location``, offsets following request_id order; returns the events."""
    events = S.search_events(requests).select("request_id", "value", "requested_at")
    TOP.write_topic(TOP.to_envelope(events, "queries", offset="request_id",
                                    timestamp="requested_at"), location)
    return events.select("request_id", "value")


def log_searches(spark: SparkSession, tables: str) -> DataFrame:
    """Turn search requests into search events on the queries topic."""
    location = f"{work_folder(spark, 'log_searches')}/queries"
    log_search_requests(_requests(spark, tables), location)
    return TOP.read_topic(spark, location)\
        .select(F.col("offset").alias("request_id"), F.col("value").cast("string").alias("value"))


def recommend_from_search_requests(spark: SparkSession, tables: str) -> DataFrame:
    """End to end: log every request, count terms and publish the leader to
    the recommendations topic; returns what the service would then serve."""
    work = work_folder(spark, "recommend")
    log_search_requests(_requests(spark, tables), f"{work}/queries")
    events = TOP.read_topic(spark, f"{work}/queries")
    counts = POP.count_searches(POP.parse_search_events(events))
    # One row, published and returned: computed once.
    leader = POP.top_searches(counts, 1).checkpoint()
    TOP.write_topic(TOP.to_envelope(leader, "recommendations", value="message",
                                    offset=F.lit(0)), f"{work}/recommendations")
    return leader.select(F.col("message").alias("recommendation"), "counter")


def search_term_normalization_report(spark: SparkSession, tables: str) -> DataFrame:
    """Searched terms that differ only by case, spacing, ё/е or Unicode form, with their requests."""
    return S.normalized_terms(_requests(spark, tables))


def recommend_products(spark: SparkSession, tables: str) -> DataFrame:
    """The current products that match the most searched term which finds any: what to show instead
    of a bare term. No row if no term finds a product."""
    counts = POP.count_searches(POP.parse_search_events(read_table(spark, tables, "search_events"))).checkpoint()
    lines = C.read_catalog(read_table(spark, tables, "catalog_lines"), strict=False)
    last = F.max_by(F.struct("line_no", "name", "name_text"), "line_no").alias("last")
    products = lines.where("product_id is not null").groupBy("product_id").agg(last).select("product_id", "last.*").checkpoint()
    leader = S.first_matching_term(counts, products)
    message, counter = leader or (None, None)
    return S.search_by_name(products, message).select(
        F.lit(message).cast("string").alias("message"), F.lit(counter).cast("bigint").alias("counter"),
        "product_id", "line_no", "name")


# Cross-check SQL (DuckDB, tables as views under their names) for the search
# statistics: the catalog's names as searched, every request's hit count, and
# the views built on it.
_CATALOG_NAMES_SQL = """
catalog AS (
    SELECT line_no,
           CASE WHEN json_extract_string(line, '$.product_id') IS NOT NULL
                 AND json_type(line, '$.product_id') = 'VARCHAR'
                THEN json_extract_string(line, '$.product_id') END AS product_id,
           CASE WHEN json_type(line, '$.name') = 'VARCHAR' THEN json_extract_string(line, '$.name') END
               AS name,
           CASE WHEN json_type(line, '$.name') = 'VARCHAR' THEN json_extract_string(line, '$.name')
                WHEN json_type(line, '$.name') IS NULL OR json_type(line, '$.name') = 'NULL' THEN NULL
                ELSE CAST(json_extract(line, '$.name') AS VARCHAR) END AS name_text
    FROM catalog_lines
    WHERE line <> ''
),
hits AS (
    SELECT r.request_id, count(c.line_no) AS hits
    FROM search_requests r
    LEFT JOIN catalog c ON contains(lower(c.name_text), lower(r.term))
    GROUP BY r.request_id
)"""

SEARCH_HIT_COUNTS_SQL = f"""
WITH {_CATALOG_NAMES_SQL}
SELECT r.request_id, r.term, r.requested_at, h.hits
FROM search_requests r JOIN hits h USING (request_id)
"""

ZERO_HIT_TERMS_SQL = f"""
WITH {_CATALOG_NAMES_SQL}
SELECT r.term, count(*) AS requests, min(r.requested_at) AS first_requested_at,
       max(r.requested_at) AS last_requested_at
FROM search_requests r JOIN hits h USING (request_id)
WHERE h.hits = 0
GROUP BY r.term
"""

HOURLY_ZERO_HIT_RATE_SQL = f"""
WITH {_CATALOG_NAMES_SQL}
SELECT date_trunc('hour', r.requested_at AT TIME ZONE 'UTC') AS hour_start,
       count(*) AS requests, count(*) FILTER (WHERE h.hits = 0) AS zero_hit_requests,
       CAST(count(*) FILTER (WHERE h.hits = 0) AS DOUBLE) / count(*) AS zero_hit_rate
FROM search_requests r JOIN hits h USING (request_id)
GROUP BY 1
"""

SEARCH_MANY_SQL = f"""
WITH {_CATALOG_NAMES_SQL},
terms AS (SELECT term, count(*) AS requests FROM search_requests GROUP BY term)
SELECT t.term, c.line_no, c.product_id, c.name, t.requests
FROM terms t JOIN catalog c ON contains(lower(c.name_text), lower(t.term))
"""

PRODUCT_SEARCH_EXPOSURE_SQL = f"""
WITH {_CATALOG_NAMES_SQL}
SELECT c.line_no, any_value(c.product_id) AS product_id, count(*) AS requests,
       count(DISTINCT r.term) AS distinct_terms
FROM catalog c JOIN search_requests r ON contains(lower(c.name_text), lower(r.term))
GROUP BY c.line_no
"""


def search_term_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Terms searched in several spellings that search treats as one."""
    return S.term_variants(_requests(spark, tables))


def catalog_name_index_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Size of the catalog's name n-gram index, per n-gram length."""
    return S.index_stats(S.NameIndex.of_catalog(_catalog(spark, tables)))

SEARCH_MANY_LEFT_SQL = f"""
WITH {_CATALOG_NAMES_SQL},
terms AS (SELECT term, count(*) AS requests FROM search_requests GROUP BY term)
SELECT t.term, c.line_no, c.product_id, c.name, t.requests
FROM terms t LEFT JOIN catalog c ON contains(lower(c.name_text), lower(t.term))
"""

# Cross-check SQL (DuckDB): typed spellings that fold to the same search.
SEARCH_TERM_VARIANTS_SQL = """
WITH per_term AS (SELECT term, count(*) AS requests FROM search_requests GROUP BY term)
SELECT lower(term) AS term_folded, count(*) AS variants, sum(requests) AS requests,
       first(term ORDER BY requests DESC, term ASC) AS top_variant,
       max(requests) AS top_variant_requests
FROM per_term
GROUP BY lower(term)
HAVING count(*) >= 2
"""

# Cross-check SQL (DuckDB): one search event per request.
LOG_SEARCHES_SQL = """
SELECT request_id, CAST(json_object('message', term) AS VARCHAR) AS value
FROM search_requests
"""

# Cross-check SQL (DuckDB): spellings that differ only by chance.
SEARCH_TERM_NORMALIZATION_REPORT_SQL = """
WITH per_term AS (SELECT term, count(*) AS requests FROM search_requests GROUP BY term),
normalized AS (
    SELECT trim(regexp_replace(replace(lower(nfc_normalize(term)), 'ё', 'е'), '[\\s\\v\\x{85}\\p{Z}]+', ' ', 'g'))
               AS normalized_term, term, requests
    FROM per_term)
SELECT normalized_term, count(*) AS spellings, count(DISTINCT lower(term)) AS folded_spellings,
       sum(requests) AS requests, first(term ORDER BY requests DESC, term) AS top_spelling,
       max(requests) AS top_requests
FROM normalized
GROUP BY normalized_term
HAVING count(*) >= 2
"""
