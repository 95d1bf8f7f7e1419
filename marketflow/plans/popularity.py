"""Jobs over the search log: decoding, counting, ranking and the recommender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators import popularity as POP
from marketflow.operators import sketches
from marketflow.operators.recommendations import latest_recommendation
from marketflow.session import work_folder
from marketflow.sources import fs
from marketflow.sources import topics as TOP
from marketflow.sources.tables import read_table, stream_table
from marketflow.streaming import jobs as STREAM


def _events(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "search_events")


def _valid(spark: SparkSession, tables: str) -> DataFrame:
    return POP.parse_search_events(_events(spark, tables))


def parse_search_events(spark: SparkSession, tables: str) -> DataFrame:
    """Valid search events with their searched term."""
    return _valid(spark, tables).select("offset", "timestamp", "message")


def search_event_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Dropped search events counted by reason."""
    return POP.search_event_rejects(_events(spark, tables))


def count_searches(spark: SparkSession, tables: str) -> DataFrame:
    """All-time count per exact term."""
    return POP.count_searches(_valid(spark, tables))


def top_searches(spark: SparkSession, tables: str) -> DataFrame:
    """The single most searched term, as the recommender publishes it."""
    return POP.top_searches(count_searches(spark, tables), 1).select("message", "counter")


def top_searches_k10(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` most searched terms, ranked."""
    return POP.top_searches(count_searches(spark, tables), k)\
        .select(F.col("rank").cast("int"), "message", "counter")


def _popularity(spark: SparkSession, tables: str, publish: bool, folder: str | None,
                max_files: int | None) -> str:
    work = folder or work_folder(spark, "popularity")
    query = STREAM.popularity_stream(
        stream_table(spark, tables, "search_events", max_files), f"{work}/counts", f"{work}/leaders",
        f"{work}/checkpoint",
        recommendations_location=f"{work}/recommendations" if publish else None)
    query.awaitTermination()
    return work


def popularity_stream(spark: SparkSession, tables: str, folder: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Running all-time counts over the queries stream; returns the counts
    after the whole log has been read. See :mod:`marketflow.plans` for ``folder``
    and ``max_files``."""
    work = _popularity(spark, tables, publish=False, folder=folder, max_files=max_files)
    return STREAM.final_counts(spark, f"{work}/counts")


def publish_recommendations(spark: SparkSession, tables: str, folder: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Publish the leader after each micro-batch; returns the last published
    recommendation (no row when nothing was published).
    See :mod:`marketflow.plans` for ``folder`` and ``max_files``."""
    work = _popularity(spark, tables, publish=True, folder=folder, max_files=max_files)
    location = f"{work}/recommendations"

    if not fs.exists(spark, location):
        return spark.createDataFrame([], "recommendation string")
    published = TOP.read_topic(spark, location)
    # The latest value of no records is "", which may also be a search term.
    return latest_recommendation(published) if not published.isEmpty() else latest_recommendation(published).limit(0)


def daily_leaders(spark: SparkSession, tables: str) -> DataFrame:
    """The cumulative leader after each day."""
    return POP.daily_leaders(_valid(spark, tables))


def hourly_search_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Valid events per event-time hour and exact term."""
    return POP.hourly_search_counts(_valid(spark, tables))


def daily_top_searches(spark: SparkSession, tables: str) -> DataFrame:
    """The most searched term of each day and the day's volume."""
    return POP.daily_top_searches(_valid(spark, tables))


def approx_top_searches(spark: SparkSession, tables: str, phi: float = 0.01,
                        eps: float = 0.001) -> DataFrame:
    """Heavy-hitter terms with bounded memory and guaranteed error bounds."""
    return sketches.heavy_hitters(POP.distinct_events(_valid(spark, tables)), phi, eps)


def approx_distinct_search_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct terms and the exact number of events."""
    return POP.approx_distinct_terms(_valid(spark, tables))
