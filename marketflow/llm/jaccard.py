"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Shingles are ordered from rare to frequent. Two similar documents then share a
shingle among the first few of each, their prefixes. Where a prefix holds frequent
shingles and so promises many candidates, it is made longer, and a partner must
share as many more of it before the two sets are compared (adaptive multi-match
prefixes).

Groups of thousands of near copies would still give millions of pairs. So every
shingle's documents are first compared with the one that is most central among
them. What this joins needs no comparison any more: only documents of different
groups meet in the full join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.components import components
from marketflow.llm.hash_arrays import BLOCKS, blocks, by_shard, local, look_up, per_shard, save, shard_bits, sums
from marketflow.llm.storage import keep_batches_small, stored
from marketflow.llm.words import mix, shingle_hashes, text_slices, word_hashes
from marketflow.session import work_folder
from marketflow.sources.tables import table_path

# Bits by which shingles are counted, and shingles held at once.
KEY_BITS = 48
HELD_SHINGLES = 1 << 19
MOST_MATCHES = 4
# Expected candidates of a prefix from which it asks for one more match each time they double.
CHEAP = 8000


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Every text's distinct shingle hashes, sorted; empty without words."""
    for _, data, offsets in text_slices(column):
        hashes, bounds = shingle_hashes(*word_hashes(data, offsets), size)
        for a, b in zip(bounds, bounds[1:]):
            yield np.unique(hashes[a:b])


def _set_key(shingles: np.ndarray) -> int:
    """A key that documents share exactly if their shingle sets are equal."""
    return int(mix(np.array([np.add.reduce(mix(shingles)) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _column(df: DataFrame, text: str) -> DataFrame:
    return df.select(F.col(text).alias("text"))


def _counting_keys(shingles: np.ndarray) -> np.ndarray:
    """What shingles are counted by. Should two share a key, both only seem more frequent."""
    return shingles >> np.uint64(64 - KEY_BITS)


def _store_frequencies(docs: DataFrame, size: int, bits: int, folder: str) -> None:
    """Count the documents of every shingle, and keep the counts of those that several hold."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0

        def counted() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            return blocks((keys >> np.uint64(KEY_BITS - bits)).astype(np.int32), keys, counts)

        for batch in batches:
            for shingles in shingle_sets(batch.column(0), size):
                held.append(_counting_keys(shingles))
                total += len(shingles)
                if total >= HELD_SHINGLES:
                    yield counted()
                    held, total = [], 0
        if held:
            yield counted()

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, (keys, counts) in per_shard(batches, 2):
            keys, _, counts = sums(keys, counts)
            if (counts > 1).any():
                save(folder, f"shingles-{shard}", keys[counts > 1])
                save(folder, f"holders-{shard}", counts[counts > 1].astype(np.min_scalar_type(int(counts.max()))))
            yield pa.record_batch({"repeated": pa.array([int((counts > 1).sum())], pa.int64())})

    by_shard(docs.mapInArrow(count, BLOCKS), bits).mapInArrow(keep, "repeated long").agg(F.sum("repeated")).first()


def _prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Every document's set key, set size, number of matches to ask for, and
    prefix (long enough for the most matches anyone may ask for). Of the prefix only the shingles that other
    documents hold too are given, with their places in it."""
    text = _column(docs, "text")
    bits, folder = shard_bits(text), local(work_folder(docs.sparkSession, "shingle-counts"))
    _store_frequencies(text, size, bits, folder)

    def chosen(shingles: np.ndarray, seen: np.ndarray) -> tuple:
        n = len(shingles)
        short = n - -(-percent * n // 100) + 1 if n else 0
        order = np.argsort(seen, kind="stable")[:short + MOST_MATCHES - 1]
        asked = 1 + min(max(int(seen[order[:short]].sum()) // CHEAP, 1).bit_length() - 1, MOST_MATCHES - 1)
        places = np.flatnonzero(seen[order] > 1)
        return (_set_key(shingles), n, min(asked, max(n - short + 1, 1)), short, places, shingles[order[places]].view(np.int64))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish(ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
            keys = _counting_keys(np.concatenate(sets))
            seen = look_up(folder, ("shingles", "holders"), (keys >> np.uint64(KEY_BITS - bits)).astype(np.int32), keys, 1)[0]
            rows = [chosen(*x) for x in zip(sets, np.split(seen, np.cumsum([len(x) for x in sets[:-1]])))]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), *(pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int64()))))],
                names=["doc_id", "node", "n", "asked", "short", "places", "prefix"])

        for batch in batches:
            ids, sets, total = [], [], 0
            for doc_id, shingles in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), size)):
                ids.append(doc_id)
                sets.append(shingles)
                total += len(shingles)
                if total >= HELD_SHINGLES:
                    yield finish(ids, sets)
                    ids, sets, total = [], [], 0
            if ids:
                yield finish(ids, sets)

    return docs.mapInArrow(choose, "doc_id long, node long, n int, asked int, short int, places array<int>, prefix array<long>")


def _similar(pairs: DataFrame, texts: DataFrame, chosen: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs of set keys whose sets are similar enough, compared in full.
    One document of each set is read again; its text travels compressed."""
    codec = "zstd"

    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [(x.as_py() or "").encode() for x in batch.column(1)]
            yield pa.record_batch({"doc_id": batch.column(0), "n_bytes": pa.array(map(len, raw), pa.int64()), "body": pa.array(
                [pa.compress(x, codec, asbytes=True) for x in raw], pa.binary())})

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(pa.array([pa.decompress(x.as_py(), n.as_py(), codec, asbytes=True).decode() for n, x in zip(
                batch.column(0), batch.column(1))], pa.large_string()), size))
            yield pa.record_batch({"node": pa.array([_set_key(x) for x in found], pa.int64()), "shingles": pa.array(
                [(x >> np.uint64(32)).astype(np.uint32).tobytes() for x in found], pa.binary())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (x, y))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                kept.append(100 * common >= percent * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    pairs = stored(pairs, "pairs")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    readers = chosen.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    members = stored(texts.mapInArrow(squeeze, "doc_id long, n_bytes long, body binary").join(readers.distinct(), "doc_id")
                     .select("n_bytes", "body").mapInArrow(sets, "node long, shingles binary"), "sets")
    left, right = (members.select(F.col("node").alias(k), F.col("shingles").alias(f"{k}_set")) for k in "ab")
    return stored(pairs.join(left, "a").join(right, "b").select("a", "b", "a_set", "b_set")
                  .mapInArrow(compare, "a long, b long"), "links")


def similarity_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``: the smallest id among the
    documents that links lead to. Two documents link when their shared shingles
    are at least ``percent`` per cent of all they have together.

    A text with fewer words than a shingle is one shingle; one without words,
    null included, links with nothing. Repeated rows are kept.
    """
    keep_batches_small(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    chosen = stored(_prefixes(texts, size, percent), "prefixes")
    nodes = chosen.where("n > 0").drop("doc_id").dropDuplicates(["node"])
    tokens = nodes.select("node", "n", "asked", "short", F.explode(F.arrays_zip("places", "prefix")).alias("token")).select(
        "node", "n", "asked", "short", F.col("token.places").alias("at"), F.col("token.prefix").alias("shingle"))
    central = tokens.groupBy("shingle").agg(F.count("*").alias("holders"), F.min(F.struct("at", "node", "n")).alias("first"))
    shared = stored(tokens.join(central.where("holders > 1"), "shingle").select(
        tokens["*"], F.col("first.node").alias("centre"), F.col("first.n").alias("centre_n"), F.col("first.at").alias("centre_at")),
        "shared")
    # As many shingles as two similar sets of these sizes share at least.
    needed = lambda x, y: F.ceil(percent * (F.col(x) + F.col(y)) / (100 + percent))
    promising = F.least(F.col("n") - F.col("at"), F.col("centre_n") - F.col("centre_at")) >= needed("n", "centre_n")
    near = _similar(shared.where((F.col("node") != F.col("centre")) & promising).select(
        F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct(), texts, chosen, size, percent)

    group = components(near)
    placed = (shared.join(group, "node", "left").withColumn("own", F.coalesce("component", "node")).drop("component")
              .join(group.select(F.col("node").alias("centre"), F.col("component").alias("of_centre")), "centre", "left")
              .withColumn("of_centre", F.coalesce("of_centre", "centre")))
    # A shingle two groups share is central to one of them at most, so a document outside its centre's group
    # always finds it. Where both are outside, the smaller key does; so every shared shingle counts once.
    x, y = (placed.where("at < short + asked - 1").select("shingle", "of_centre", *(
        F.col(c).alias(f"{side}_{c}") for c in ("node", "n", "at", "short", "asked", "own"))) for side in "xy")
    asked = F.least("x_asked", "y_asked")
    matches = x.where("x_own != of_centre").join(y.drop("of_centre"), "shingle").where(
        (F.col("x_own") != F.col("y_own")) & ((F.col("y_own") == F.col("of_centre")) | (F.col("x_node") < F.col("y_node")))
        & (F.col("x_at") < F.col("x_short") + asked - 1) & (F.col("y_at") < F.col("y_short") + asked - 1)
        & (F.least(F.col("x_n") - F.col("x_at"), F.col("y_n") - F.col("y_at")) + asked - 1 >= needed("x_n", "y_n")))
    rest = matches.groupBy(F.least("x_node", "y_node").alias("a"), F.greatest("x_node", "y_node").alias("b")).agg(
        F.count("*").alias("matches"), F.first(asked).alias("asked")).where("matches >= asked").select("a", "b")
    group = components(near.union(_similar(rest, texts, chosen, size, percent)))

    ids = chosen.groupBy("node").agg(F.min("doc_id").alias("least"))
    least = (ids.join(group, "node", "left").withColumn("component", F.coalesce("component", "node")))
    least = least.join(least.groupBy("component").agg(F.min("least").alias("component_id")), "component").select(
        "node", "component_id")
    return chosen.join(least, "node").select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.when(
        F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share nine in ten of their three-word shingles."""
    return similarity_groups(spark.read.parquet(table_path(tables, "documents")), size=3, percent=90)
