"""Jobs over the goods topic: parsing, moderation and the product table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketflow.functions.time import utc_day
from marketflow.operators import products as P
from marketflow.operators.common import salted_join
from marketflow.session import work_folder
from marketflow.sources import topics as TOP
from marketflow.sources import runs, versioned
from marketflow.sources.tables import read_table, spread, stream_table
from marketflow.streaming import jobs as STREAM


def _goods(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "goods")


def _blocked(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "blocked_categories")


def parse_products(spark: SparkSession, tables: str) -> DataFrame:
    """Goods records as typed product rows with the raw text and an error."""
    return P.parse_products(_goods(spark, tables)).select(
        "offset", "raw", "error", "product_id", "name", "category", "brand", "store_id",
        "price_amount", "stock_available", "updated_at")


def split_malformed(spark: SparkSession, tables: str) -> DataFrame:
    """Goods records refused for their structure, with the first reason."""
    _, rejected = P.split_malformed(_goods(spark, tables), required=("category",))
    return rejected.select("offset", "reason", "timestamp")


def filter_blocked_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Each well-formed goods product marked blocked or allowed."""
    documents, _ = P.split_malformed(_goods(spark, tables), required=("category",))
    return P.mark_blocked(documents, _blocked(spark, tables))\
        .select("offset", "category", "blocked")


def serialize_products(spark: SparkSession, tables: str) -> DataFrame:
    """Each valid goods document as one line of JSON keeping every field."""
    return P.serialize_products(_goods(spark, tables))\
        .select("offset", F.col("document").alias("value"))


def _judged(spark: SparkSession, tables: str) -> DataFrame:
    return P.classify_goods(_goods(spark, tables), _blocked(spark, tables))


def moderate_goods(spark: SparkSession, tables: str) -> DataFrame:
    """Moderate the whole goods topic: forwarded records go to the
    ``filtered_goods`` topic with their source offsets, refused ones to a
    rejects table with their reason. Returns the forwarded records.

    The moderation outcome is computed once and checkpointed to the shared
    folder, then both outputs are written from it."""
    work = work_folder(spark, "moderate_goods")
    judged = _judged(spark, tables).checkpoint()
    allowed = judged.filter(F.col("outcome") == P.ALLOWED)
    TOP.write_topic(TOP.to_envelope(allowed, "filtered_goods", value="document",
                                    offset="offset", timestamp="timestamp"),
                    f"{work}/filtered_goods")
    judged.filter(F.col("outcome") != P.ALLOWED)\
        .select("offset", F.col("outcome").alias("reason"), "timestamp", "value")\
        .write.parquet(f"{work}/rejects")
    return allowed.select("offset", "product_id", F.col("document").alias("value"))


def moderation_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Every goods record moderation does not forward, with one reason."""
    return _judged(spark, tables).filter(F.col("outcome") != P.ALLOWED)\
        .select("offset", F.col("outcome").alias("reason"), "timestamp")


def moderation_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Goods records per moderation outcome, with their share of all."""
    per_outcome = _judged(spark, tables).groupBy("outcome")\
        .agg(F.count(F.lit(1)).alias("records"))
    # At most five outcome rows reach this window.
    total = F.sum("records").over(Window.partitionBy())
    return per_outcome.withColumn("share", F.col("records").cast("double") / total)


def blocked_goods_by_store(spark: SparkSession, tables: str) -> DataFrame:
    """Blocked goods records per store and blocked category."""
    return _judged(spark, tables).filter(F.col("outcome") == P.BLOCKED_CATEGORY)\
        .groupBy("store_id", "category").agg(F.count(F.lit(1)).alias("records"))


def store_moderation_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Per store (null for records without a string store_id): goods records,
    those forwarded, those refused for each reason, and the refused share."""
    judged = _judged(spark, tables)
    counts = [F.count(F.lit(1)).alias("records")]
    for outcome in (P.ALLOWED, P.INVALID_UTF8, P.MALFORMED_JSON, P.MISSING_KEY,
                    P.BLOCKED_CATEGORY):
        counts.append(F.count(F.when(F.col("outcome") == outcome, 1)).alias(outcome))
    return judged.groupBy("store_id").agg(*counts)\
        .withColumn("refused_share",
                    1.0 - F.col(P.ALLOWED).cast("double") / F.col("records"))


def store_moderation_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Per store and UTC day of the record's timestamp: goods records, those
    forwarded, those refused for each reason and the refused share."""
    judged = _judged(spark, tables).withColumn("day", utc_day(F.col("timestamp")))
    counts = [F.count(F.lit(1)).alias("records")]
    for outcome in (P.ALLOWED, P.INVALID_UTF8, P.MALFORMED_JSON, P.MISSING_KEY,
                    P.BLOCKED_CATEGORY):
        counts.append(F.count(F.when(F.col("outcome") == outcome, 1)).alias(outcome))
    return judged.groupBy("store_id", "day").agg(*counts)\
        .withColumn("refused_share",
                    1.0 - F.col(P.ALLOWED).cast("double") / F.col("records"))


def goods_field_type_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per top-level product field and JSON type, the goods documents that
    carry it, to find producers sending mistyped fields (a price as text)."""
    return P.field_types(_goods(spark, tables))


def goods_resubmissions(spark: SparkSession, tables: str) -> DataFrame:
    """Products published to goods more than once: how often, how many
    different documents (compared as parsed JSON) and the offset range."""
    docs = P.document_ids(_goods(spark, tables), canonical=True)\
        .filter(F.col("product_id").isNotNull())
    return docs.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.sha2(F.col("document"), 256)).alias("distinct_values"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))\
        .filter(F.col("records") >= 2)


PRODUCT_TABLE_SCHEMA = "product_id string, offset bigint, value string, " \
    "updated_at timestamp, versions bigint"


MERGE_RUN = "number bigint, next_offset bigint, version string"


def merge_products(spark: SparkSession, forwarded: DataFrame, table_root: str) -> str:
    """Merge forwarded goods into the product table at ``table_root`` (see :func:`merge_versions`). Writes a new version
    of the table and returns its path."""
    return versioned.write_version(merge_versions(forwarded, versioned.read_latest(spark, table_root)), table_root)


def merge_versions(forwarded: DataFrame, current: DataFrame | None) -> DataFrame:
    """Upsert forwarded goods (``offset``, ``product_id``, ``document``,
    ``updated_at``) into the ``current`` product table, keyed by
    product_id, the largest offset winning whole. Merging consecutive offset ranges one after
    another gives the same table as one merge of all."""
    winner = F.max_by(F.struct("offset", "value", "updated_at"), "offset")
    updates = forwarded.filter(F.col("product_id").isNotNull())\
        .select("product_id", "offset", F.col("document").alias("value"), "updated_at")\
        .groupBy("product_id").agg(winner.alias("w"), F.count(F.lit(1)).alias("versions"))
    if current is not None:
        updates = updates.unionByName(
            current.groupBy("product_id").agg(winner.alias("w"),
                                              F.sum("versions").alias("versions")))
        updates = updates.groupBy("product_id").agg(
            F.max_by("w", "w.offset").alias("w"), F.sum("versions").alias("versions"))
    return updates.select("product_id", F.col("w.offset").alias("offset"),
                           F.col("w.value").alias("value"),
                           F.col("w.updated_at").alias("updated_at"),
                           F.col("versions").cast("bigint").alias("versions"))


def forwarded_goods(goods: DataFrame, blocked: DataFrame) -> DataFrame:
    """Records moderation forwards, with ``product_id``, ``document`` and
    ``updated_at``."""
    judged = P.classify_goods(goods, blocked).filter(F.col("outcome") == P.ALLOWED)
    with_time = P.document_ids(judged.select("offset", "value"))
    return with_time.select("offset", "product_id", "document", "updated_at")


def merge_goods_into_products(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Merge forwarded goods into the product table and return it. ``folder`` keeps the table for later calls, which
    merge only records past the last offset merged."""
    work = (folder or work_folder(spark, "products")).rstrip("/")
    last = runs.last_run(spark, work)
    number, first = (last["number"] + 1, last["next_offset"]) if last else (1, 0)
    new = spark.read.parquet(f"{tables.rstrip('/')}/goods.parquet").where(F.col("offset") >= first)
    newest = new.agg(F.max("offset")).first()[0]
    if newest is not None:
        current = spark.read.parquet(last["version"]) if last else None
        merged = merge_versions(forwarded_goods(spread(new.where(F.col("offset") <= newest)), _blocked(spark, tables)), current)
        path = versioned.write_version(merged, f"{work}/products")
        runs.record_run(spark, work, MERGE_RUN, {"number": number, "next_offset": newest + 1, "version": path})
        return spark.read.parquet(path)
    return spark.read.parquet(last["version"]) if last else spark.createDataFrame([], PRODUCT_TABLE_SCHEMA)


def moderate_goods_stream(spark: SparkSession, tables: str, folder: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Moderate goods as a checkpointed stream and return what reached
    ``filtered_goods``. See :mod:`marketflow.plans` for ``folder`` and ``max_files``."""
    work = folder or work_folder(spark, "moderate_goods_stream")
    query = STREAM.moderate_stream(stream_table(spark, tables, "goods", max_files), _blocked(spark, tables),
                                   f"{work}/filtered_goods", f"{work}/rejects",
                                   f"{work}/checkpoint")
    query.awaitTermination()
    forwarded = TOP.read_topic(spark, f"{work}/filtered_goods")
    return P.document_ids(forwarded).select("offset", "product_id",
                                            F.col("value").cast("string").alias("value"))


def sink_catalog(spark: SparkSession, tables: str, folder: str | None = None,
                 max_files: int | None = None) -> DataFrame:
    """Moderate goods into ``filtered_goods``, stream that topic into a
    JSON-lines catalog with a checkpoint, and return the appended lines.
    See :mod:`marketflow.plans` for ``folder`` and ``max_files``."""
    work = folder or work_folder(spark, "sink_catalog")
    STREAM.moderate_stream(stream_table(spark, tables, "goods", max_files), _blocked(spark, tables), f"{work}/filtered_goods",
                           f"{work}/rejects", f"{work}/checkpoint").awaitTermination()
    filtered = TOP.read_topic(spark, f"{work}/filtered_goods", streaming=True)
    STREAM.append_catalog(filtered, f"{work}/catalog", f"{work}/catalog_checkpoint", fmt="text").awaitTermination()
    # Catalog lines carry no offset: a record is in the catalog if its line is
    # there as often as the topic holds it.
    content = F.sha2("line", 256).alias("content")
    records = STREAM.catalog_lines(TOP.read_topic(spark, f"{work}/filtered_goods")).select("*", content)
    appended = spark.read.text(f"{work}/catalog").select(F.col("value").alias("line"))\
        .groupBy(content).count().join(records.groupBy("content").count(), ["content", "count"])
    return salted_join(records, appended, "content", salt_from=["line_no"])\
        .select(F.col("line_no").alias("offset"), "line")
