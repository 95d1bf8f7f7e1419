"""Product documents: parsing, structural checks, moderation, serialization.

A goods record is forwarded by moderation when its value is valid UTF-8, is
exactly one standard JSON object, has a top-level ``category`` key and that
category is not a JSON string equal, code point for code point, to a blocked
category. Everything else is set aside with the first reason that applies:
``invalid_utf8``, ``malformed_json``, ``missing_key`` or ``blocked_category``.
A repeated key uses its last value. Forwarded documents keep every field; they
are re-serialized on one line from the parsed value, never rebuilt from typed
columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions import json as J
from marketflow.operators.common import join_small_or_salted
from marketflow.session import json_last_key_wins

# Categories that may not be sold when no table of them is given: weapons
# and alcohol.
DEFAULT_BLOCKED = ("Оружие", "Алкоголь")

INVALID_UTF8 = "invalid_utf8"
MALFORMED_JSON = "malformed_json"
MISSING_KEY = "missing_key"
BLOCKED_CATEGORY = "blocked_category"
ALLOWED = "allowed"

# Hidden working columns added by with_document.
RAW, DOC, BAD_UTF8, IS_OBJECT = "_raw", "_doc", "_bad_utf8", "_is_object"


def with_document(df: DataFrame, column: str = "value", text: bool = False) -> DataFrame:
    """Add the decoded text ``_raw``, the parsed Variant ``_doc``, and the
    flags ``_bad_utf8`` and ``_is_object``.

    ``column`` holds bytes (a topic value) or, with ``text=True``, a string.
    The document is parsed once; every field is read from ``_doc``.
    """
    with json_last_key_wins(df.sparkSession):
        value = F.col(column)
        if text:
            decoded = df.withColumn(RAW, value).withColumn(BAD_UTF8, F.lit(False))
        else:
            decoded = df.withColumn(RAW, J.decode_utf8(value))\
                .withColumn(BAD_UTF8, J.invalid_utf8(value))
        # The parsed document comes out of a generator: the optimizer cannot
        # substitute a generator's output into a later filter, so the text is
        # parsed once per record, after any repartitioning, instead of once
        # per reference below it.
        parsed = decoded.select(
            "*", F.inline(F.array(F.struct(J.parse_document(F.col(RAW)).alias(DOC)))))
        return parsed.withColumn(IS_OBJECT, J.is_json_object(F.col(RAW), F.col(DOC)))


def structure_error(required: Sequence[str] = ()):
    """The first structural reason a record with document columns is refused,
    or null: ``invalid_utf8``, ``malformed_json``, then ``missing_key``."""
    doc = F.col(DOC)
    reason = F.when(F.col(BAD_UTF8), F.lit(INVALID_UTF8))\
        .when(~F.col(IS_OBJECT), F.lit(MALFORMED_JSON))
    if required:
        present = None
        for key in required:
            check = J.has_key(doc, key)
            present = check if present is None else (present & check)
        reason = reason.when(~present, F.lit(MISSING_KEY))
    return reason


def parse_products(df: DataFrame, column: str = "value", text: bool = False) -> DataFrame:
    """Typed product rows beside the raw text and an error reason.

    Adds ``raw`` (null when the bytes are null or not UTF-8), ``error``
    (``invalid_utf8``, ``malformed_json`` or null), and ``product_id``,
    ``name``, ``category``, ``brand``, ``store_id`` (JSON strings only),
    ``price_amount`` (a JSON number), ``stock_available`` (a JSON integer) and
    ``updated_at`` (ISO-8601 text); typed fields are null on error rows.
    """
    docs = with_document(df, column, text)
    doc = F.col(DOC)
    ok = F.col(IS_OBJECT)
    typed = {
        "product_id": J.string_field(doc, "product_id"),
        "name": J.string_field(doc, "name"),
        "category": J.string_field(doc, "category"),
        "brand": J.string_field(doc, "brand"),
        "store_id": J.string_field(doc, "store_id"),
        "price_amount": J.number_field(doc, "price", "amount"),
        "stock_available": J.integer_field(doc, "stock", "available"),
        "updated_at": J.iso_timestamp(J.string_field(doc, "updated_at")),
    }
    out = docs.withColumn("raw", F.col(RAW)).withColumn("error", structure_error())
    for name, expr in typed.items():
        out = out.withColumn(name, F.when(ok, expr))
    return out.drop(RAW, DOC, BAD_UTF8, IS_OBJECT)


def split_malformed(df: DataFrame, required: Sequence[str] = ("category",),
                    column: str = "value", text: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split records into (well-formed, rejected).

    Rejected rows get ``reason``: ``invalid_utf8``, ``malformed_json`` (null,
    empty or not exactly one standard JSON object) or ``missing_key`` (a key
    of ``required`` is absent; a key holding null is present). Well-formed
    rows keep the document columns for later steps.
    """
    docs = with_document(df, column, text).withColumn("reason", structure_error(required))
    return docs.filter(F.col("reason").isNull()).drop("reason"), \
        docs.filter(F.col("reason").isNotNull()).drop(DOC)


def blocked_table(spark, categories: Sequence[str] = DEFAULT_BLOCKED) -> DataFrame:
    """A blocked-category table from a list of names."""
    return spark.createDataFrame([(c,) for c in categories], "category string")


def mark_blocked(documents: DataFrame, blocked: DataFrame) -> DataFrame:
    """Add ``category`` (the JSON string value, else null) and ``blocked``.

    The match is exact (case, spaces and Unicode form matter). The blocked
    table is deduplicated and broadcast when its size is checked to be small,
    else joined by a salted shuffle, since one category may hold a third of
    all records.
    """
    names = blocked.select("category").filter(F.col("category").isNotNull()).distinct()\
        .withColumn("_blocked", F.lit(True))
    with_cat = documents.withColumn("category", J.string_field(F.col(DOC), "category"))
    joined = join_small_or_salted(with_cat, names, "category", "left",
                                  salt_from=[c for c in ("topic", "partition", "offset")
                                             if c in with_cat.columns] or None)
    return joined.withColumn("blocked", F.coalesce(F.col("_blocked"), F.lit(False)))\
        .drop("_blocked")


def filter_blocked_categories(documents: DataFrame, blocked: DataFrame
                              ) -> tuple[DataFrame, DataFrame]:
    """Split well-formed documents (from :func:`split_malformed`) into
    (allowed, blocked) by exact category match; see :func:`mark_blocked`."""
    marked = mark_blocked(documents, blocked)
    return marked.filter(~F.col("blocked")).drop("blocked"), \
        marked.filter(F.col("blocked")).drop("blocked")


def classify_goods(df: DataFrame, blocked: DataFrame, column: str = "value",
                   text: bool = False, fields: dict[str, Column] | None = None) -> DataFrame:
    """Moderation outcome of every record.

    Adds ``outcome`` (``allowed`` or the reason it is refused), ``category``,
    ``product_id`` and ``store_id`` (JSON strings, else null) and ``document``
    (the one-line JSON forwarded for allowed records). Input columns are kept.
    ``fields`` adds more columns, read from the parsed document ``_doc``.
    """
    docs = with_document(df, column, text).withColumn("_structure", structure_error(["category"]))
    marked = mark_blocked(docs, blocked)
    doc = F.col(DOC)
    outcome = F.coalesce(F.col("_structure"),
                         F.when(F.col("blocked"), F.lit(BLOCKED_CATEGORY)),
                         F.lit(ALLOWED))
    return marked.withColumn("outcome", outcome)\
        .withColumn("category", F.when(F.col("_structure").isNull(), F.col("category")))\
        .withColumn("product_id", F.when(F.col(IS_OBJECT), J.string_field(doc, "product_id")))\
        .withColumn("store_id", F.when(F.col(IS_OBJECT), J.string_field(doc, "store_id")))\
        .withColumn("document", F.when(F.col(IS_OBJECT), J.one_line_json(F.col(RAW), doc)))\
        .withColumns({name: F.when(F.col(IS_OBJECT), value) for name, value in (fields or {}).items()})\
        .drop("_structure", "blocked", RAW, DOC, BAD_UTF8, IS_OBJECT)


def serialize_products(df: DataFrame, column: str = "value", text: bool = False) -> DataFrame:
    """Keep records that are one standard JSON object and add ``document``:
    one line of JSON equal to the parsed input, every field, nested value,
    explicit null and unknown field kept, a repeated key once with its last
    value."""
    docs = with_document(df, column, text).filter(F.col(IS_OBJECT))
    return docs.withColumn("document", J.one_line_json(F.col(RAW), F.col(DOC)))\
        .drop(RAW, DOC, BAD_UTF8, IS_OBJECT)


def document_ids(df: DataFrame, column: str = "value", text: bool = False,
                 canonical: bool = False) -> DataFrame:
    """Keep records that are one standard JSON object; add ``product_id``
    (JSON string, else null), ``document`` (one line of JSON, with ``canonical``
    in one spelling for equal documents) and ``updated_at``."""
    docs = with_document(df, column, text).filter(F.col(IS_OBJECT))
    doc = F.col(DOC)
    return docs.withColumn("product_id", J.string_field(doc, "product_id"))\
        .withColumn("document", J.same_numbers(J.canonical_json(doc)) if canonical else J.one_line_json(F.col(RAW), doc))\
        .withColumn("updated_at", J.iso_timestamp(J.string_field(doc, "updated_at")))\
        .drop(RAW, DOC, BAD_UTF8, IS_OBJECT)


def _json_type(kind):
    """Spark's Variant schema name reduced to the JSON type."""
    return (F.when(kind == "STRING", F.lit("string"))
            .when(kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL"),
                  F.lit("number"))
            .when(kind == "BOOLEAN", F.lit("boolean"))
            .when(kind == "VOID", F.lit("null"))
            .when(kind.startswith("ARRAY"), F.lit("array"))
            .when(kind.startswith("OBJECT"), F.lit("object")))


def field_types(df: DataFrame, column: str = "value", text: bool = False) -> DataFrame:
    """Per top-level field and JSON type: how many valid documents carry the
    field with that type (a repeated key counts once, with its last value).
    Fields are exploded with ``variant_explode`` and counted with a partial
    aggregate, so a field present in every document is no hot spot."""
    docs = with_document(df, column, text).filter(F.col(IS_OBJECT)).select(DOC)
    spark = df.sparkSession
    fields = docs.lateralJoin(spark.tvf.variant_explode(F.col(DOC).outer()))
    return fields.groupBy(F.col("key").alias("field"),
                          _json_type(F.schema_of_variant("value")).alias("json_type"))\
        .agg(F.count(F.lit(1)).alias("documents"))
