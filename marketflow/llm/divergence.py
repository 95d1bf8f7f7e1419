"""How a corpus's sources differ from each other and from their language.

Sources of one language are compared by how often they use its terms, with a measure in whole
numbers, so that every run gives the same figures: for smoothed rates p and q of a term, in
billionths, it is (p - q)^2 / (p + q), rounded down.

The terms that set a source apart are found by dominance. A term that is more frequent in the source,
less frequent in the language and earlier in UTF-8 order than another ranks before it whatever the
totals are, so a task can drop each term that as many others dominate as are wanted. What is left of
all tasks is ranked exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketflow.llm.storage import stored
from marketflow.sources.tables import table_path

# Documents of a language that a term must occur in, and the terms reported of a source.
LEAST_DOCUMENTS, TOP_TERMS = 10, 10
# Different terms that a task counts before it hands them on; rows compared at once; pairs summed at once.
_HELD_TERMS, _BLOCK, _PAIRS = 300_000, 512, 1 << 20

# Letters in lower case and all bytes beyond ASCII make up terms; the rest parts them.
_TERM_BYTES = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256)).lower()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each source uses each term, and in how many documents."""
    counts: dict[tuple, Counter] = defaultdict(Counter)
    documents: dict[tuple, Counter] = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            yield pa.record_batch({
                "lang": pa.array([lang] * len(terms), pa.string()), "source": pa.array([source] * len(terms), pa.string()),
                "term": pa.array(list(terms), pa.binary()).cast(pa.string()), "count": pa.array(terms.values(), pa.int64()),
                "documents": pa.array([documents[lang, source][term] for term in terms], pa.int64())})
        counts.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(i) for i in range(3))):
            terms = Counter(text.as_py().encode().translate(_TERM_BYTES).split())
            group = lang.as_py(), source.as_py()
            counts[group].update(terms)
            documents[group].update(terms.keys())
            if sum(map(len, counts.values())) > _HELD_TERMS:
                yield from flush()
    yield from flush()


def term_counts(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``count`` of each ``term`` in each ``lang`` and ``source`` that has it, and ``lang_count``, for the terms
    that at least ``least_documents`` documents of the language hold. ``leads`` marks one row of each term and language."""
    counted = docs.select("lang", "source", "text").mapInArrow(
        _count_terms, "lang string, source string, term string, count bigint, documents bigint")
    of_term = Window.partitionBy("lang", "term")
    return (counted.repartition("lang", "term").groupBy("lang", "source", "term")
            .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
            .withColumn("lang_count", F.sum("count").over(of_term)).withColumn("held_by", F.sum("documents").over(of_term))
            .withColumn("leads", F.col("source") == F.min("source").over(of_term))
            .where(F.col("held_by") >= least_documents).drop("documents", "held_by"))


def rate(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of ``total``, in billionths, from 1. Null where the language keeps no term."""
    whole = lambda x: x.cast("decimal(20,0)")
    return F.call_function("div", F.lit(10 ** 9).cast("decimal(10,0)") * whole(count + 2), F.nullif(
        whole(total + 2 * terms), F.lit(0))).cast("long") + 1


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def undominated(count: np.ndarray, lang_count: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """Rows that fewer than ``k`` others dominate, by higher ``count``, lower ``lang_count`` and earlier ``place``."""
    order = np.lexsort((place, lang_count, -count))
    # Whatever dominates a row comes before it. If k rows do, k of those kept do.
    kept, held, at = np.zeros(len(order), np.int64), np.zeros((2, len(order)), np.int64), 0
    for first in range(0, len(order), _BLOCK):
        rows = order[first:first + _BLOCK]
        before = (held[0, :at] <= lang_count[rows, None]) & (held[1, :at] < place[rows, None])
        for row in rows[before.sum(axis=1) < k]:
            if np.count_nonzero((held[0, :at] <= lang_count[row]) & (held[1, :at] < place[row])) < k:
                kept[at], held[0, at], held[1, at] = row, lang_count[row], place[row]
                at += 1
    return kept[:at]


def leading_terms(terms: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """Rows of :func:`term_counts` among which are the ``k`` first of every group by any measure that rises
    with ``count`` and falls with ``lang_count``, ties going to the earlier term."""
    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands: dict[tuple, pa.Table] = {}
        for batch in batches:
            table = pa.Table.from_batches([batch])
            groups = table.select(["lang", "source"]).group_by(["lang", "source"]).aggregate([]).to_pylist()
            for group in groups:
                key = group["lang"], group["source"]
                rows = table.filter(pc.and_(pc.equal(table["lang"], key[0]), pc.equal(table["source"], key[1])))
                rows = pa.concat_tables([bands[key], rows]) if key in bands else rows
                place = np.empty(len(rows), np.int64)
                place[pc.sort_indices(rows["term"]).to_numpy()] = np.arange(len(rows))
                bands[key] = rows.take(undominated(rows["count"].to_numpy(), rows["lang_count"].to_numpy(), place, k))
        for rows in bands.values():
            yield from rows.combine_chunks().to_batches()

    return terms.select("lang", "source", "term", "count", "lang_count").mapInArrow(
        prune, "lang string, source string, term string, count bigint, lang_count bigint")


def _shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What terms that two sources share add to their difference, beyond what each adds where the other lacks
    it. Rows of a term follow each other; pairs are summed before they leave the task."""
    def sums(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        codes = [rows[name].combine_chunks().dictionary_encode() for name in ("lang", "source", "term")]
        lang, source, term = (x.indices.to_numpy() for x in codes)
        p, zero = rows["p"].to_numpy(), rows["zero"].to_numpy()
        starts = np.flatnonzero((np.diff(lang, prepend=-1) != 0) | (np.diff(term, prepend=-1) != 0))
        sizes = np.diff(starts, append=len(rows))
        begin, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
        cuts = np.append(np.searchsorted(np.cumsum(size), np.arange(0, int(size.sum()), _PAIRS)), len(rows))
        for first, last in zip(cuts, cuts[1:]):
            n = size[first:last]
            a = np.repeat(np.arange(first, last), n)
            b = np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n) + begin[a]
            a, b = a[source[a] != source[b]], b[source[a] != source[b]]
            f = lambda x, y: (x - y) * (x - y) // (x + y)
            more = f(p[a], p[b]) - f(p[a], zero[b]) - f(zero[a], p[b]) + f(zero[a], zero[b])
            width = len(codes[1].dictionary)
            pairs, inverse = np.unique((lang[a].astype(np.int64) * width + source[a]) * width + source[b], return_inverse=True)
            total = np.zeros(len(pairs), np.int64)
            np.add.at(total, inverse, more)
            yield pa.record_batch({
                "lang": codes[0].dictionary.take(pa.array(pairs // width // width)),
                "source": codes[1].dictionary.take(pa.array(pairs // width % width)),
                "item": codes[1].dictionary.take(pa.array(pairs % width)), "value": total})

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= _HELD_TERMS:
            rows = pa.Table.from_batches(waiting)
            last = rows.slice(len(rows) - 1).to_pylist()[0]
            same = pc.and_(pc.equal(rows["lang"], last["lang"]), pc.equal(rows["term"], last["term"])).to_numpy()
            whole = len(rows) - int(np.count_nonzero(same))
            if whole:
                yield from sums(rows.slice(0, whole))
            waiting = rows.slice(whole).to_batches()
    if waiting:
        yield from sums(pa.Table.from_batches(waiting))


def source_differences(groups: DataFrame, rates: DataFrame) -> DataFrame:
    """``value`` of every source of a language against each other one (``item``): the sum over all kept terms.

    ``groups`` has each source's rate of an absent term (``zero``), its number of ``present`` terms and the
    language's number of ``terms``; ``rates`` has the rates ``p`` of the terms a source has. Terms are summed by rate where only
    one of two sources has them, since most terms share their rate with many."""
    other = groups.select("lang", F.col("source").alias("item"), F.col("zero").alias("other_zero"),
                          F.col("present").alias("other_present"))
    apart = F.col("source") != F.col("item")
    absent = groups.join(other, "lang").where(apart).select("lang", "source", "item", F.coalesce(
        (F.col("terms") - F.col("present") - F.col("other_present")) * difference(F.col("zero"), F.col("other_zero")),
        F.lit(0)).alias("value"))
    alone = (rates.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("same")).join(other, "lang").where(apart)
             .groupBy("lang", "source", "item").agg(F.sum(F.col("same") * difference(F.col("p"), F.col("other_zero"))).alias("value")))
    shared = rates.select("lang", "source", "term", "p", "zero").repartition("lang", "term").sortWithinPartitions(
        "lang", "term").mapInArrow(_shared_terms, "lang string, source string, item string, value bigint")
    return (absent.union(alone).union(alone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
            .union(shared).groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def audit_sources(docs: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """For each ``lang`` and ``source``: every other source of the language by falling difference (``part`` pair), and the
    terms that set the source apart from its language (``term``), with ``value`` and ``rank``.

    Null texts, languages and sources count as empty. Repeated rows count each time; other columns are ignored."""
    docs = docs.select(*[F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    terms = stored(term_counts(docs), "terms")
    sizes = terms.groupBy("lang", "source").agg(F.sum("count").alias("size"), F.count(F.lit(1)).alias("present"),
                                                F.count_if("leads").alias("leading"))
    langs = sizes.groupBy("lang").agg(F.sum("size").alias("lang_size"), F.sum("leading").alias("terms"))
    groups = docs.select("lang", "source").distinct().join(sizes.drop("leading"), ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(groups.na.fill(0).withColumn("zero", rate(F.lit(0), F.col("size"), F.col("terms"))), "groups")

    def ranked(rows: DataFrame, part: str, item: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), item)
        return rows.withColumn("rank", F.row_number().over(order)).select(
            "lang", "source", F.lit(part).alias("part"), F.col(item).alias("item"), "value", "rank")

    rates = terms.join(groups, ["lang", "source"]).withColumn("p", rate(F.col("count"), F.col("size"), F.col("terms")))
    own, all_of_lang = (rate(F.col(count), F.col(size), F.col("terms")) for count, size in (("count", "size"), ("lang_count", "lang_size")))
    distinctive = leading_terms(terms, top_terms).join(groups, ["lang", "source"]).withColumns({"p": own, "q": all_of_lang})\
        .where("p > q").withColumn("value", difference(F.col("p"), F.col("q")))
    return ranked(source_differences(groups, rates), "pair", "item").union(
        ranked(distinctive, "term", "term").where(F.col("rank") <= top_terms))


def source_audit(spark: SparkSession, tables: str) -> DataFrame:
    """How the sources of all documents differ."""
    return audit_sources(spark.read.parquet(table_path(tables, "documents")))
