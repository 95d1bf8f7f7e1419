"""Jobs over submitted product files: reading, ingest, rejects and duplicates."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators import files as FILES
from marketflow.operators import products as P
from marketflow.session import small_files, work_folder
from marketflow.sources import topics as TOP
from marketflow.sources.tables import read_table, stream_table
from marketflow.streaming import jobs as STREAM


def _files(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "product_files")


def read_product_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Submitted files, one row per file with its path and unchanged text."""
    return _files(spark, tables).select(F.col("file_path").alias("source_file"),
                                        F.col("content").alias("raw"))


def publish_files(files: DataFrame, goods_location: str, quarantine_location: str) -> None:
    """Publish valid files to the goods topic (key: path, value: one-line
    JSON), offsets following modification time, and quarantine the rest."""
    checked = FILES.validate_files(files).checkpoint()
    spark = files.sparkSession
    base = TOP.next_offset(spark, goods_location, "goods")
    ordered = TOP.assign_offsets(checked.filter(F.col("valid")),
                                 ["modified_at", "file_path"], base)
    TOP.write_topic(TOP.to_envelope(ordered, "goods", value="document", key="file_path",
                                    offset="offset"), goods_location)
    checked.filter(~F.col("valid")).select("file_path", "reason", "modified_at", "content")\
        .write.parquet(f"{quarantine_location.rstrip('/')}/batch={uuid.uuid4().hex[:12]}")


def ingest_product_files(spark: SparkSession, tables: str) -> DataFrame:
    """Publish every valid product file to goods; returns what was published."""
    work = work_folder(spark, "ingest")
    publish_files(_files(spark, tables), f"{work}/goods", f"{work}/quarantine")
    goods = TOP.read_topic(spark, f"{work}/goods")
    return _published(goods)


def _published(goods: DataFrame) -> DataFrame:
    docs = P.document_ids(goods)
    return docs.select(F.col("key").cast("string").alias("file_path"), "product_id",
                       F.col("value").cast("string").alias("value"))


def product_file_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Files ingest refuses, with the reason."""
    return FILES.validate_files(_files(spark, tables)).filter(~F.col("valid"))\
        .select("file_path", "reason", "modified_at")


def duplicate_product_files(spark: SparkSession, tables: str) -> DataFrame:
    """Identical contents submitted under several paths."""
    return FILES.duplicate_files(_files(spark, tables))


def ingest_product_files_stream(spark: SparkSession, tables: str, folder: str | None = None,
                                max_files: int | None = None) -> DataFrame:
    """Ingest files as a checkpointed stream; returns what reached goods.
    See :mod:`marketflow.plans` for ``folder`` and ``max_files``."""
    work = folder or work_folder(spark, "ingest_stream")
    query = STREAM.ingest_stream(stream_table(spark, tables, "product_files", max_files),
                                 f"{work}/goods", f"{work}/quarantine", f"{work}/checkpoint")
    query.awaitTermination()
    return _published(TOP.read_topic(spark, f"{work}/goods"))


def ingest_folder(spark: SparkSession, submissions: str, folder: str, max_files: int | None = None) -> DataFrame:
    """Publish each file that arrived in ``submissions``, or below it, since the last call, once, and set
    invalid ones aside; returns all that was published to the goods topic in ``folder``.

    Files are known by their path: a file that is written again under the same one is not read again."""
    with small_files(spark):
        arrived = FILES.read_product_documents(spark, submissions, streaming=True, max_files=max_files)
        STREAM.ingest_stream(arrived.withColumnsRenamed({"source_file": "file_path", "raw": "content"}), f"{folder}/goods",
                             f"{folder}/quarantine", f"{folder}/checkpoint").awaitTermination()
    return _published(TOP.read_topic(spark, f"{folder}/goods"))


def catalog_from_product_files(spark: SparkSession, tables: str) -> DataFrame:
    """End to end: files to goods, goods through moderation to
    ``filtered_goods``, and filtered records appended to the catalog.
    Returns each catalog line with the file it came from."""
    work = work_folder(spark, "files_to_catalog")
    publish_files(_files(spark, tables), f"{work}/goods", f"{work}/quarantine")
    goods = TOP.read_topic(spark, f"{work}/goods")
    blocked = read_table(spark, tables, "blocked_categories")
    query = STREAM.moderate_stream(TOP.read_topic(spark, f"{work}/goods", streaming=True),
                                   blocked, f"{work}/filtered_goods", f"{work}/rejects",
                                   f"{work}/moderate_checkpoint")
    query.awaitTermination()
    filtered = TOP.read_topic(spark, f"{work}/filtered_goods", streaming=True)
    STREAM.append_catalog(filtered, f"{work}/catalog", f"{work}/catalog_checkpoint")\
        .awaitTermination()
    lines = spark.read.parquet(f"{work}/catalog")
    sources = goods.select(F.col("offset").alias("line_no"),
                           F.col("key").cast("string").alias("file_path"))
    return P.document_ids(lines.join(sources, "line_no"), column="line", text=True)\
        .select("file_path", "product_id", "line")


# Cross-check SQL (DuckDB): contents submitted under two or more paths.
DUPLICATE_PRODUCT_FILES_SQL = """
SELECT sha256(content) AS content_sha256, count(*) AS files, min(file_path) AS first_path,
       min(modified_at) AS first_modified_at, max(modified_at) AS last_modified_at
FROM product_files
GROUP BY content
HAVING count(*) >= 2
"""

# Cross-check SQL (DuckDB): files read whole, one row per file.
READ_PRODUCT_DOCUMENTS_SQL = """
SELECT file_path AS source_file, content AS raw FROM product_files
"""
