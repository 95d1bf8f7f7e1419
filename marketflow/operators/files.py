"""Submitted product files: one document per file, validated whole.

A file is a product document when its whole content is exactly one standard
JSON object (white space, CR and LF included, may surround it; a byte-order
mark, trailing commas or text, NaN, arrays, scalars and null are refused).
No field is required at this stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.functions import json as J
from marketflow.operators.products import DOC, IS_OBJECT, MALFORMED_JSON, RAW, with_document


def validate_files(files: DataFrame, content_col: str = "content") -> DataFrame:
    """Add ``valid``, ``reason`` (``malformed_json`` or null), ``product_id``
    (JSON string, else null) and ``document`` (one-line JSON of a valid
    file). The content is parsed once."""
    docs = with_document(files, content_col, text=True)
    # Text that comes from real files may hold bytes that are not UTF-8.
    ok = F.col(IS_OBJECT) & F.is_valid_utf8(F.col(RAW))
    return docs.select(
        *files.columns,
        ok.alias("valid"),
        F.when(~ok, F.lit(MALFORMED_JSON)).alias("reason"),
        F.when(ok, J.string_field(F.col(DOC), "product_id")).alias("product_id"),
        F.when(ok, J.one_line_json(F.col(RAW), F.col(DOC))).alias("document"))


def content_digests(files: DataFrame, content_col: str = "content") -> DataFrame:
    """Add ``content_sha256``: lower-case hex SHA-256 of the content's UTF-8
    bytes. Grouping by the digest instead of the text keeps shuffled keys
    small however long the files are."""
    return files.withColumn("content_sha256", F.sha2(F.col(content_col).cast("binary"), 256))


def duplicate_files(files: DataFrame) -> DataFrame:
    """Distinct contents found under two or more paths, with the count, the
    smallest path and the modification-time range."""
    return content_digests(files).groupBy("content_sha256").agg(
        F.count(F.lit(1)).alias("files"), F.min("file_path").alias("first_path"),
        F.min("modified_at").alias("first_modified_at"),
        F.max("modified_at").alias("last_modified_at"))\
        .filter(F.col("files") >= 2)


def read_product_documents(spark, path: str, streaming: bool = False, max_files: int | None = None) -> DataFrame:
    """Read product files whole: one row per file with ``source_file`` and the
    unchanged text ``raw``. ``path`` is a folder, read with all folders below
    it, or a glob. As a stream, ``max_files`` bounds a micro-batch."""
    reader = spark.readStream if streaming else spark.read
    if streaming and max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    df = reader.text(path, wholetext=True, recursiveFileLookup=True)
    return df.select(F.col("_metadata.file_path").alias("source_file"),
                     F.col("value").alias("raw"),
                     F.col("_metadata.file_modification_time").alias("modified_at"))

