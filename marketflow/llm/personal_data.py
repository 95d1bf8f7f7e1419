"""Personal data in texts: patterns propose, checksums confirm, context weighs.

Every kind has a pattern whose matches are candidates, a check that must hold
(Luhn for card numbers, mod-97 for bank accounts, ranges for addresses), and
words that make a match more credible when they stand nearby. All of it is SQL,
so a scan needs neither a shuffle nor Python.

The patterns use possessive repeats and start only where a run of their
characters starts, or where the last match ended. They find what their plain
forms find, in time that grows with the text even for very long runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.spans import match_spans
from marketflow.sources.tables import table_path

# Characters looked at on either side of a match for context words.
CONTEXT = 40
# Kinds that no checksum confirms need this score, so a context word.
MIN_SCORE = 0.5
FOUND = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _card(found: Column) -> Column:
    digits = _digits(found)
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _account(found: Column) -> Column:
    """ISO 7064 mod 97: the first four characters go last, letters count from
    10, and the number leaves the remainder 1."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    rest = F.aggregate(F.split(moved, ""), F.lit(0), lambda acc, x: F.when(x == "", acc).when(
        x.between("0", "9"), (acc * 10 + F.ascii(x) - 48) % 97).otherwise((acc * 100 + F.ascii(x) - 55) % 97))
    return F.length(plain).between(15, 34) & (rest == 1)


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    words: str
    # Text that must occur for the pattern to match at all.
    needs: str = ""


BASE_KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda x: F.lit(True), 0.9, "mail|contact|write", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
         lambda x: x.rlike(r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|"
                           r"[0-9]{0,2})){3}$"), 0.6, r"\bip\b|address|host|server", "."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _card, 0.8, "card|visa|master|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: F.length(_digits(x)).between(9, 15), 0.7,
         "phone|call|tel|mobile|fax", "+"),
]
EXTRA_KINDS = [
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)"
                 r"(?![A-Za-z0-9])", _account, 0.8, "iban|account|bank|konto|cuenta|compte"),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         lambda x: F.lit(True), 0.3, r"ssn|social security", "-"),
]


def find_kind(text: Column, kind: Kind) -> Column:
    """The confirmed matches of one kind, by start, with their scores."""
    spans = match_spans(text, kind.pattern)
    confirmed = F.filter(spans, lambda x: kind.valid(x["found"]))

    def scored(x: Column) -> Column:
        before = F.greatest(x["start"] - CONTEXT, F.lit(0))
        near = F.lower(F.substring(text, (before + 1).cast("int"), (x["end"] + CONTEXT - before).cast("int")))
        bonus = F.when(near.rlike(kind.words), (1 - kind.score) / 2).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), x["start"].alias("start"), x["end"].alias("end"),
                        (F.lit(kind.score) + bonus).alias("score"))

    found = F.transform(confirmed, scored).cast(FOUND)
    none = F.array().cast(FOUND)
    return F.when(F.contains(text, F.lit(kind.needs)), found).otherwise(none) if kind.needs else F.coalesce(found, none)


def find_personal_data(docs: DataFrame, text: str = "text", column: str = "found") -> DataFrame:
    """Add ``column``: an array of ``kind``, ``start``, ``end`` (code points, end
    exclusive) and ``score`` (0 to 1), by kind in the order of the lists above,
    then start. Kinds may overlap. Null and empty texts give an empty array; an
    existing column of that name is replaced."""
    whole = F.coalesce(F.col(text), F.lit(""))
    base = [find_kind(whole, kind) for kind in BASE_KINDS]
    extra = [F.filter(find_kind(whole, kind), lambda x: x["score"] >= MIN_SCORE) for kind in EXTRA_KINDS]
    return docs.withColumn(column, F.concat(*base, *extra))


def redact(text: Column, found: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping
    spans the first kind is named and the whole stretch goes. A null text stays null."""
    spans = F.array_sort(F.transform(found, lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    merged = F.aggregate(spans, F.array().cast("array<struct<start:bigint,end:bigint,kind:string>>"), lambda acc, x: F.when(
        (F.size(acc) > 0) & (x["start"] < F.element_at(acc, -1)["end"]),
        F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(F.struct(
            F.element_at(acc, -1)["start"].alias("start"), F.greatest(F.element_at(acc, -1)["end"], x["end"]).alias("end"),
            F.element_at(acc, -1)["kind"].alias("kind"))))).otherwise(F.concat(acc, F.array(x))))
    end_before = lambda i: F.coalesce(F.get(merged, i - 1)["end"], F.lit(0))
    pieces = F.transform(merged, lambda x, i: F.concat(
        F.substring(text, (end_before(i) + 1).cast("int"), (x["start"] - end_before(i)).cast("int")),
        F.lit("["), F.upper(x["kind"]), F.lit("]")))
    rest = F.substring(text, (F.element_at(merged, -1)["end"] + 1).cast("int"), F.lit(2 ** 31 - 1))
    return F.when(F.size(found) > 0, F.concat(F.array_join(pieces, ""), rest)).otherwise(text)


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    found = find_personal_data(docs.select("doc_id", "text")).select("doc_id", "found")
    names = [kind.name for kind in BASE_KINDS]
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    base = F.filter("found", lambda x: x["kind"].isin(names))
    return found.select(
        "doc_id", *(_count(name).alias(f"n_{name}") for name in names),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["score"])), F.lit(0.0)).alias("highest_score"))
