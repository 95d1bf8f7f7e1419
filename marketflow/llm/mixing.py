"""Mixing sources to target weights.

Documents of a source are dealt into blocks. Each source's target says how often
it is read in full and how many blocks of one more pass it gives. A splitting
tree then divides these blocks among output shards: every node draws how many
blocks of each source its left half gets (a multivariate hypergeometric draw, as
a full shuffle would give), from a seed of its own. So each shard finds its own
quotas by walking from the root, no shard needs another's, and the shards' ranges
of a source's permuted blocks are disjoint. Rows are shuffled within shards only.

What reaches the driver is a few numbers per source, never per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketflow.llm.storage import stored
from marketflow.llm.words import text_slices, word_hashes
from marketflow.sources.tables import table_path

# How often a source's words may be repeated at most.
MOST_PASSES = 3
DOCS_PER_BLOCK = 256
MOST_BLOCKS = 4096
BLOCKS_PER_SHARD = 64
SEED = 11


def count_words(docs: DataFrame, text: str = "text", column: str = "size") -> DataFrame:
    """Add the number of words, runs of anything but ASCII white space; a null
    text has none."""
    place, rest = docs.columns.index(text), [c for c in docs.columns if c != column]
    places = [docs.columns.index(c) for c in rest]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.diff(word_hashes(data, offsets)[1]) for _, data, offsets in text_slices(batch.column(place))]
            kept = [batch.column(i) for i in places]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(np.concatenate([*sizes, np.zeros(0, np.int64)]), pa.int64())],
                                             names=[*rest, column])

    fields = [docs.schema[c] for c in rest]
    return docs.mapInArrow(count, T.StructType([*fields, T.StructField(column, T.LongType())]))


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Words each source should give. Sources by name, null last, weigh 1, 2, 3
    and so on again, and share the total size. No target passes ``MOST_PASSES``
    times its source; what is over is shared by the others by weight."""
    names = sorted((x for x in sizes if x is not None)) + [None] * (None in sizes)
    weights = {name: 1 + i % 3 for i, name in enumerate(names)}
    targets, open_names, left = {}, set(names), float(sum(sizes.values()))
    while open_names:
        total = sum(weights[x] for x in open_names)
        over = {x for x in open_names if left * weights[x] / total > MOST_PASSES * sizes[x]}
        if not over:
            return targets | {x: left * weights[x] / total for x in open_names}
        targets |= {x: float(MOST_PASSES * sizes[x]) for x in over}
        left -= sum(targets[x] for x in over)
        open_names -= over
    return targets


def shard_quotas(shard: int, shards: int, blocks: np.ndarray, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """The first block and the number of blocks that a shard takes from each
    source, by walking down the splitting tree."""
    first, left, low, high = np.zeros_like(blocks), blocks.copy(), 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        draw = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(
            left, int(left.sum()) * (middle - low) // (high - low), method="marginals")
        if shard < middle:
            left, high = draw, middle
        else:
            first, left, low = first + draw, left - draw, middle
    return first, left


def _order(*key: str | Column) -> Column:
    return F.xxhash64(F.lit(SEED), *key)


def mix_sources(docs: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``shards`` to documents with
    ``doc_id``, ``source`` and ``size``: the output shard of every copy that the
    mix takes, none if it takes none. Repeated rows with one id are taken alike.
    The rows are read several times; the same rows always give the same mix."""
    spark = docs.sparkSession
    narrow = docs.select("doc_id", "source", "size")
    stats = {r.source: r for r in narrow.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    targets = source_targets({name: row["size"] for name, row in stats.items()})
    names = sorted(stats, key=lambda x: (x is None, x))
    blocks = {x: min(MOST_BLOCKS, -(-stats[x]["n"] // DOCS_PER_BLOCK)) for x in names}
    full = {x: int(targets[x] // stats[x]["size"]) if stats[x]["size"] else 0 for x in names}
    part = {x: targets[x] - full[x] * stats[x]["size"] for x in names}
    sources = spark.createDataFrame(
        [(i, x, stats[x]["size"], targets[x], blocks[x], full[x], part[x]) for i, x in enumerate(names)],
        "number int, source string, source_size long, target double, blocks int, full int, part double")

    def placed(rows: DataFrame) -> DataFrame:
        return (rows.join(F.broadcast(sources.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source")))
                .withColumn("_at", _order("doc_id")).withColumn("block", F.pmod(_order("_at"), F.col("blocks")).cast("int")))

    # How far the last, partial pass goes: whole blocks, then part of one more.
    by_source = Window.partitionBy("number")
    sums = placed(narrow).groupBy("number", "block", "blocks", "full", "part").agg(F.sum("size").alias("words"))
    ranked = stored(sums.withColumns({
        "rank": F.row_number().over(by_source.orderBy(_order("block"), "block")) - 1,
        "before": F.sum("words").over(by_source.orderBy(_order("block"), "block")) - F.col("words")}), "blocks")
    cut = F.broadcast(ranked.where((F.col("before") < F.col("part")) & (F.col("before") + F.col("words") > F.col("part")))
                      .select("number", "block", (F.col("part") - F.col("before")).alias("room")))
    within = by_source.orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    edge = stored(placed(narrow).join(cut, ["number", "block"]).withColumn("through", F.sum("size").over(within))
                  .select("number", "block", "_at", "size", "through", "room"), "edge")
    last = edge.groupBy("number", "block").agg(
        F.max(F.when(F.col("through") <= F.col("room"), F.col("_at"))).alias("until"),
        (F.first("room") - F.coalesce(F.max(F.when(F.col("through") <= F.col("room"), F.col("through"))), F.lit(0))).alias("gap"))
    # One later document fills what is left best, if that comes nearer to the target.
    miss = F.abs(F.col("gap") - F.col("size"))
    filler = (edge.join(F.broadcast(last), ["number", "block"])
              .where((F.col("until").isNull() | (F.col("_at") > F.col("until"))) & (miss < F.col("gap")))
              .groupBy("number", "block").agg(F.min_by("_at", F.struct(miss, "_at")).alias("filler")))
    last = last.join(F.broadcast(filler), ["number", "block"], "left").drop("gap")

    taken = {r.number: r.n for r in ranked.groupBy("number").agg(F.sum(
        F.col("full") + (F.col("before") < F.col("part")).cast("int")).alias("n")).collect()}
    quotas = np.array([taken.get(i, 0) for i in range(len(names))], np.int64)
    shards = max(1, -(-int(quotas.sum()) // BLOCKS_PER_SHARD))

    def divide(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard in frame["id"]:
                first, n = shard_quotas(int(shard), shards, quotas)
                source = np.repeat(np.arange(len(n)), n)
                yield pd.DataFrame({"number": source, "turn": np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                                    + np.repeat(first, n), "shard": shard})

    dealt = spark.range(shards).mapInPandas(divide, "number int, turn long, shard int")
    turns = ranked.select("number", "block", "rank", (F.col("before") < F.col("part")).alias("more"), F.explode(
        F.sequence(F.lit(0), F.col("full") + (F.col("before") < F.col("part")).cast("int"))).alias("round"),
        "blocks", "full").where((F.col("round") < F.col("full")) | (F.col("more") & (F.col("round") == F.col("full"))))
    plan = (turns.withColumn("turn", F.col("round").cast("long") * F.col("blocks") + F.col("rank")).join(dealt, ["number", "turn"])
            .groupBy("number", "block").agg(F.array_sort(F.collect_list(F.struct("round", "shard"))).alias("rounds"))
            .join(F.broadcast(last), ["number", "block"], "left"))
    chosen = F.filter("rounds", lambda x: (x["round"] < F.col("full")) | ~F.col("cut")
                      | (F.col("_at") <= F.col("until")) | (F.col("_at") == F.col("filler")))
    plan = plan.join(cut.select("number", "block", F.lit(True).alias("cut")), ["number", "block"], "left")
    return (placed(docs).join(plan.withColumn("cut", F.coalesce("cut", F.lit(False))), ["number", "block"], "left")
            .select(*docs.columns, "source_size", "target",
                    F.coalesce(F.transform(chosen, lambda x: x["shard"]), F.array().cast("array<int>")).alias("shards")))


def mixed_rows(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """One row for every copy the mix takes, shard by shard in shuffled order."""
    return (mixed.select("*", F.posexplode("shards").alias("_copy", "_shard")).repartition("_shard")
            .sortWithinPartitions("_shard", F.xxhash64(F.lit(SEED), "doc_id", "_copy")).select(*columns))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "source", "text")
    return mix_sources(stored(count_words(docs).drop("text"), "sizes")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")
