"""Where a pattern matches within texts, with SQL functions alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:bigint,end:bigint,found:string>>"


def no_spans() -> Column:
    return F.array().cast(SPANS)


def match_spans(text: Column, pattern: str | Column) -> Column:
    """All non-overlapping matches, leftmost first, as an array of ``start``,
    ``end`` (code points, end exclusive) and ``found`` (the matched text). The
    pattern must not match the empty string. A null text has none."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    between = F.split(text, pattern, -1)
    # Both arrays are made once; the text after the last match has no match beside it.
    steps = F.filter(F.zip_with(between, F.regexp_extract_all(text, pattern, F.lit(0)), lambda gap, found: F.struct(
        F.length(gap).cast("long").alias("gap"), F.length(found).cast("long").alias("size"), found.alias("found"))),
        lambda x: x["found"].isNotNull())

    def advance(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        return F.struct((start + x["size"]).alias("at"), F.concat(state["spans"], F.array(F.struct(
            start.alias("start"), (start + x["size"]).alias("end"), x["found"].alias("found")))).alias("spans"))

    located = F.aggregate(steps, F.struct(F.lit(0).cast("long").alias("at"), no_spans().alias("spans")),
                          advance, lambda state: state["spans"])
    return F.when(F.rlike(text, pattern), located).otherwise(no_spans())
