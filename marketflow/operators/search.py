"""Case-insensitive name search, for one term or a whole table of terms.

A catalog line matches a term when the term, lower-cased, is a substring of
the lower-cased name. Only the name is searched; a missing or null name never
matches and a non-string name matches on its JSON text.

Many terms are matched against many names without comparing every pair:
distinct folded names are split into 1-, 2- and 3-grams, each term is keyed by
its least frequent 3-gram (or by itself when shorter), and an equi-join on that
key proposes candidates that ``contains`` then checks exactly. Every true match
shares the key, so no match is lost, and the rarest key keeps the candidate
set close to the true matches. The empty term matches every name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.functions import text as T
from marketflow.operators.common import best_by, hot_keys, salted_join, split_join
from marketflow.functions.time import utc_hour_start


def search_by_name(catalog: DataFrame, term: str) -> DataFrame:
    """Catalog rows whose name contains ``term``, case folded."""
    folded = T.fold(F.lit(term))
    return catalog.filter(T.contains_folded(T.fold(F.col("name_text")), folded))


@dataclass(frozen=True)
class NameIndex:
    """What matching needs from a catalog, reusable across searches.

    ``names``: distinct folded names with ``lines``, the catalog lines
    carrying each, and a short ``name_id``; ``grams``: (``name_id``, ``gram``)
    for every 1-, 2- and 3-gram of each name, so that the index grows in line
    with the names' length; ``frequency``: ``names`` per ``gram``.
    """
    names: DataFrame
    grams: DataFrame
    frequency: DataFrame

    @classmethod
    def of_names(cls, names: DataFrame) -> "NameIndex":
        """Index folded names (``name_folded``, optionally ``lines``)."""
        counted = names.filter(F.col("name_folded").isNotNull()).groupBy("name_folded")
        if "lines" in names.columns:
            counted = counted.agg(F.sum("lines").alias("lines"))
        else:
            counted = counted.agg(F.count(F.lit(1)).alias("lines"))
        counted = counted.withColumn("name_id", F.unhex(F.md5("name_folded")))
        grams = counted.select("name_id",
                               F.explode(T.name_grams(F.col("name_folded"))).alias("gram"))
        frequency = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("names"))
        return cls(counted, grams, frequency)

    @classmethod
    def of_catalog(cls, catalog: DataFrame) -> "NameIndex":
        """Index a catalog's searched names (``name_text``)."""
        return cls.of_names(catalog.select(T.fold(F.col("name_text")).alias("name_folded")))

    def write(self, root: str) -> None:
        """Store the index as three Parquet tables under ``root``."""
        for name in ("names", "grams", "frequency"):
            getattr(self, name).write.mode("overwrite").parquet(f"{root}/{name}")

    @classmethod
    def read(cls, spark, root: str) -> "NameIndex":
        return cls(spark.read.parquet(f"{root}/names"), spark.read.parquet(f"{root}/grams"),
                   spark.read.parquet(f"{root}/frequency"))


def match_terms(index: NameIndex, terms: DataFrame) -> DataFrame:
    """All (term_folded, name_folded) pairs where the name contains the term,
    with the name's ``lines``; ``terms`` has a column ``term_folded`` and is
    deduplicated here."""
    terms = terms.select("term_folded").filter(F.col("term_folded").isNotNull()).distinct()
    keyed = terms.filter(F.length("term_folded") > 0)\
        .select("term_folded", F.explode(T.term_grams(F.col("term_folded"))).alias("gram"))
    rarest = keyed.join(index.frequency, "gram", "left")\
        .groupBy("term_folded")\
        .agg(F.min(F.struct(F.coalesce(F.col("names"), F.lit(0)).alias("names"),
                            F.col("gram").alias("gram"))).alias("key"))\
        .filter(F.col("key.names") > 0)\
        .select("term_folded", F.col("key.gram").alias("gram"))
    # A gram that many names share is salted; each term has one row on the right.
    candidates = salted_join(index.grams, rarest, "gram", salt_from=["name_id"])
    matched = candidates.join(index.names, "name_id")\
        .filter(T.contains_folded(F.col("name_folded"), F.col("term_folded")))\
        .select("term_folded", "name_folded", "lines")
    return matched.unionByName(_empty_term_pairs(index.names, terms))


def match_folded(names: DataFrame, terms: DataFrame) -> DataFrame:
    """All (term_folded, name_folded) pairs where the name contains the term.

    ``names`` has a column ``name_folded`` and ``terms`` a column
    ``term_folded``; both are deduplicated here.
    """
    return match_terms(NameIndex.of_names(names.select("name_folded")), terms).drop("lines")


def _empty_term_pairs(names: DataFrame, terms: DataFrame) -> DataFrame:
    """The empty term matches every name: one pair per name when the empty
    term is among the terms (checked by reading at most one row), none
    otherwise."""
    has_empty = not terms.isStreaming and \
        terms.filter(F.col("term_folded") == "").limit(1).count() > 0
    pairs = names.select(F.lit("").alias("term_folded"), "name_folded", "lines")
    return pairs if has_empty else pairs.limit(0)


def term_stats(requests: DataFrame) -> DataFrame:
    """Per distinct term as typed: ``requests``, ``first_requested_at``,
    ``last_requested_at`` and ``term_folded``."""
    return requests.groupBy("term").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"))\
        .withColumn("term_folded", T.fold(F.col("term")))


def folded_matches(catalog: DataFrame, terms: DataFrame) -> DataFrame:
    """Pairs (term_folded, name_folded) for a catalog with ``name_text`` and
    terms with ``term_folded``."""
    names = catalog.select(T.fold(F.col("name_text")).alias("name_folded"))
    return match_folded(names, terms)


def search_many(catalog: DataFrame, requests: DataFrame, how: str = "inner") -> DataFrame:
    """Answer every distinct searched term in one pass.

    One row per (term, matching catalog line): ``term``, ``line_no``,
    ``product_id``, ``name``, ``requests``. With ``how="left"`` a term with no
    hit gives one row with null line fields.
    """
    stats = term_stats(requests)
    pairs = folded_matches(catalog, stats)
    lines = catalog.select("line_no", "product_id", "name",
                           T.fold(F.col("name_text")).alias("name_folded"))
    # Few spellings per folded term on the right; a term with many names is salted.
    hits = salted_join(pairs, stats, "term_folded", salt_from=["name_folded"])
    # A name may have many lines and many terms.
    per_name = lines.where("name_folded is not null").groupBy("name_folded").agg(F.count(F.lit(1)).alias("lines"))
    hits = split_join(lines, hits, "name_folded", hot_keys(per_name, "name_folded", "lines"), ["line_no"])\
        .select("term", "line_no", "product_id", "name", "requests")
    if how == "inner":
        return hits
    if how != "left":
        raise ValueError(f"unsupported join type {how!r}")
    missing = stats.join(pairs.select("term_folded").distinct(), "term_folded", "left_anti")\
        .select("term", F.lit(None).cast("bigint").alias("line_no"),
                F.lit(None).cast("string").alias("product_id"),
                F.lit(None).cast("string").alias("name"), "requests")
    return hits.unionByName(missing)


def hits_per_folded_term(index: NameIndex, terms: DataFrame) -> DataFrame:
    """``term_folded`` and ``hits``: matching catalog lines, duplicates each
    counted; only terms with at least one hit appear."""
    return match_terms(index, terms).groupBy("term_folded")\
        .agg(F.sum("lines").alias("hits"))


def hit_counts(index: NameIndex, requests: DataFrame) -> DataFrame:
    """Each request with ``hits`` against an already built name index."""
    folded = requests.withColumn("term_folded", T.fold(F.col("term")))
    hits = hits_per_folded_term(index, folded.select("term_folded"))
    # One row per term on the right; a hot term on the left is salted.
    return salted_join(folded, hits, "term_folded", "left", salt_from=["request_id"])\
        .select("request_id", "term", "requested_at",
                F.coalesce(F.col("hits"), F.lit(0)).cast("bigint").alias("hits"))


def search_hit_counts(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request with ``hits``: the catalog lines its term returns (0 when
    none). Terms are matched once per distinct folded term."""
    return hit_counts(NameIndex.of_catalog(catalog), requests)


def zero_hit_terms(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct terms as typed that match no catalog line, with how often
    and when they were searched."""
    stats = term_stats(requests)
    pairs = folded_matches(catalog, stats)
    return stats.join(pairs.select("term_folded").distinct(), "term_folded", "left_anti")\
        .select("term", "requests", "first_requested_at", "last_requested_at")


def product_search_exposure(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Per catalog line: how many requests, and how many distinct terms as
    typed, would return it; lines no request reaches are left out."""
    stats = term_stats(requests)
    per_folded = stats.groupBy("term_folded").agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("terms"))
    pairs = folded_matches(catalog, per_folded)
    # One row per term on the right; a short term on the left matches most names.
    per_name = salted_join(pairs, per_folded, "term_folded", salt_from=["name_folded"]).groupBy("name_folded").agg(
        F.sum("requests").alias("requests"), F.sum("terms").alias("distinct_terms"))
    lines = catalog.select("line_no", "product_id",
                           T.fold(F.col("name_text")).alias("name_folded"))
    # One row per name on the right; a name shared by many lines is salted.
    return salted_join(lines, per_name, "name_folded", salt_from=["line_no"])\
        .select("line_no", "product_id", F.col("requests").cast("bigint"),
                F.col("distinct_terms").cast("bigint"))


def hourly_zero_hit_rate(hit_counts: DataFrame) -> DataFrame:
    """Per UTC hour of ``requested_at``: requests, those with no hit, and
    their share."""
    return hit_counts.groupBy(utc_hour_start(F.col("requested_at")).alias("hour_start"))\
        .agg(F.count(F.lit(1)).alias("requests"),
             F.count(F.when(F.col("hits") == 0, 1)).alias("zero_hit_requests"))\
        .withColumn("zero_hit_rate",
                    F.col("zero_hit_requests").cast("double") / F.col("requests"))


def search_events(requests: DataFrame, term_col: str = "term") -> DataFrame:
    """One search event per request: ``value`` is a JSON object whose only
    field, ``message``, holds the term exactly as typed."""
    return requests.withColumn("value", F.to_json(F.struct(F.col(term_col).alias("message"))))


def term_variants(requests: DataFrame) -> DataFrame:
    """Typed terms that search answers alike (equal after lower-casing) but
    popularity counts apart: per folded term with two or more typed
    variants, the number of variants, all their requests, and the most
    requested variant (ties to the smaller) with its requests."""
    per_term = requests.groupBy("term").agg(F.count(F.lit(1)).alias("requests"))
    return per_term.groupBy(T.fold(F.col("term")).alias("term_folded")).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("requests").alias("requests"),
        F.min(F.struct((-F.col("requests")).alias("neg"), F.col("term").alias("key")))
        .alias("top"))\
        .filter(F.col("variants") >= 2)\
        .select("term_folded", "variants", "requests", F.col("top.key").alias("top_variant"),
                (-F.col("top.neg")).alias("top_variant_requests"))


def normalized_terms(requests: DataFrame) -> DataFrame:
    """Terms typed in two or more spellings that differ only by case, spacing, ё/е or Unicode form: per
    ``normalized_term`` the ``spellings``, how many are left after lower-casing (``folded_spellings``), all
    ``requests``, and the most requested spelling (ties to the smaller) with its requests."""
    per_term = requests.groupBy("term").agg(F.count(F.lit(1)).alias("requests"))
    return per_term.groupBy(T.normalize_term(F.col("term")).alias("normalized_term")).agg(
        F.count(F.lit(1)).alias("spellings"), F.count_distinct(T.fold(F.col("term"))).alias("folded_spellings"),
        F.sum("requests").alias("requests"), best_by(F.col("requests"), F.col("term")).alias("top"))\
        .where("spellings >= 2")\
        .select("normalized_term", "spellings", "folded_spellings", "requests", F.col("top.key").alias("top_spelling"),
                (-F.col("top.neg")).alias("top_requests"))


# Terms tried in one pass over the names: the first pass, and the largest.
FIRST_TERMS, MOST_TERMS = 16, 1024


def first_matching_term(counts: DataFrame, names: DataFrame) -> tuple[str, int] | None:
    """The ``message`` with the highest ``counter`` (ties to the smaller) that some ``name_text`` contains, case
    folded, with its counter; None if there is none.

    Terms are tried in order of popularity, a few in the first pass over the names and more in
    each one that follows. The search ends at the first pass with a match, so it
    rarely sees more than the leaders. Terms left after the largest pass are matched together by n-grams."""
    order = [F.col("counter").desc(), F.col("message")]
    folded = names.select(T.fold(F.col("name_text")).alias("name_folded")).where("name_folded is not null")
    size, left = FIRST_TERMS, counts.where(F.col("message").isNotNull())
    while size <= MOST_TERMS:
        terms = left.orderBy(*order).limit(size).collect()
        if not terms:
            return None
        tried = F.array(*[F.lower(F.lit(row.message)) for row in terms])
        places = F.transform(tried, lambda term, i: F.when(F.contains(F.col("name_folded"), term), i))
        best = folded.agg(F.min(F.array_min(places))).first()[0]
        if best is not None:
            return terms[best].message, terms[best].counter
        last = terms[-1]
        left = left.where((F.col("counter") < last.counter) | (
            (F.col("counter") == last.counter) & (F.col("message") > last.message)))
        size *= 8
    left = left.withColumn("term_folded", T.fold(F.col("message")))
    found = match_terms(NameIndex.of_names(folded), left).select("term_folded").distinct()
    best = left.join(found, "term_folded").orderBy(*order).select("message", "counter").first()
    return None if best is None else (best.message, best.counter)


def index_stats(index: NameIndex) -> DataFrame:
    """Per n-gram length: distinct keys, (name, key) entries, and the most
    names any one key covers, to size the bulk-search join and spot keys hot
    enough to need skew handling."""
    return index.frequency.groupBy(F.length("gram").alias("gram_length")).agg(
        F.count(F.lit(1)).alias("grams"), F.sum("names").alias("entries"),
        F.max("names").alias("max_names_per_gram"))
