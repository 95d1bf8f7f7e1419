"""The append-only catalog: one product document per line.

The catalog is a bag. Duplicate lines and repeated product ids are separate
rows; empty lines are skipped. A strict read fails when any other line,
white-space-only lines included, is not exactly one standard JSON object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.functions import json as J
from marketflow.operators.products import DOC, IS_OBJECT, RAW, with_document

CATALOG_COLUMNS = ["line_no", "raw", "product_id", "name", "category", "store_id",
                   "price_amount"]


class MalformedCatalogError(ValueError):
    """A strict catalog read met a line that is not one JSON object."""


def parse_catalog(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse every non-empty line without failing.

    Adds ``raw``, ``valid``, ``product_id``, ``name``, ``category``,
    ``store_id`` (JSON strings), ``price_amount`` (a JSON number) and
    ``name_text``: the name as searched, a string as is, any other non-null
    value as its JSON text, null when missing or null.
    """
    nonempty = lines.filter(F.col(line_col) != "")
    docs = with_document(nonempty, line_col, text=True)
    doc = F.col(DOC)
    ok = F.col(IS_OBJECT)
    return docs.select(
        *[c for c in lines.columns if c != line_col],
        F.col(RAW).alias("raw"),
        ok.alias("valid"),
        F.when(ok, J.string_field(doc, "product_id")).alias("product_id"),
        F.when(ok, J.string_field(doc, "name")).alias("name"),
        F.when(ok, J.string_field(doc, "category")).alias("category"),
        F.when(ok, J.string_field(doc, "store_id")).alias("store_id"),
        F.when(ok, J.number_field(doc, "price", "amount")).alias("price_amount"),
        F.when(ok, J.json_text_field(doc, "name")).alias("name_text"),
    )


def check_catalog(parsed: DataFrame) -> None:
    """Fail when a parsed catalog holds a malformed line.

    One distributed pass that stops at the first bad line it finds. It runs
    before any result is produced, so a later filter or count on the result
    cannot skip it.
    """
    bad = parsed.filter(~F.col("valid")).select("line_no").limit(1).collect()
    if bad:
        raise MalformedCatalogError(
            f"catalog line {bad[0]['line_no']} is not exactly one JSON object")


def read_catalog(lines: DataFrame, strict: bool = True, line_col: str = "line",
                 columns: list[str] | None = None) -> DataFrame:
    """The catalog as typed rows (``line_no``, ``raw``, ``product_id``,
    ``name``, ``category``, ``store_id``, ``price_amount``, ``name_text``, or
    only ``columns``).

    With ``strict`` the whole read fails on a malformed non-empty line;
    otherwise such lines are dropped. Naming ``columns`` keeps the
    checkpoint small: search needs names, not the full document text.
    """
    parsed = parse_catalog(lines, line_col)
    if columns is not None:
        parsed = parsed.select(*columns, "valid")
    if strict:
        # Parse once: the check and every later use read the checkpoint in
        # the shared folder instead of parsing the text again.
        parsed = parsed.checkpoint()
        check_catalog(parsed)
    return parsed.filter(F.col("valid")).drop("valid")


def catalog_lines_from_text(spark, path: str) -> DataFrame:
    """Lines of JSON-lines catalog files with a ``line_no`` that rises in file
    order (unique, with gaps); ``line`` is the text without its line break."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))


def load_catalog(spark, path: str, fmt: str = "jsonl", strict: bool = True) -> DataFrame:
    """Read a catalog stored as JSON-lines text files (``fmt="jsonl"``) or as
    Parquet with ``line_no`` and ``line`` columns (``fmt="parquet"``)."""
    if fmt == "jsonl":
        lines = catalog_lines_from_text(spark, path)
    elif fmt == "parquet":
        lines = spark.read.parquet(path).select("line_no", "line")
    else:
        raise ValueError(f"unsupported catalog format {fmt!r}")
    return read_catalog(lines, strict=strict)
