"""Removing passages that occur more than once anywhere in the corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts at
another place, in the same document or another.

Every such string holds a sampled position, the place of its smallest window
hash, and equal strings hold it at the same distance. So only strings around equal
sampled windows can be equal. Neighbouring starts with one sampled position form a
stretch, and most stretches are settled as a whole: their window occurs nowhere
else, or the full stretch does. The others are cut into short stretches, which are
settled likewise by the part that all their strings share, and what is left then is
compared start by start. Texts travel compressed, by a key of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.storage import stored
from marketflow.llm.words import mix, powers, prefix_hashes, text_slices
from marketflow.sources.tables import table_path

LENGTH = 400
# Bytes of the windows whose hashes choose the sampled positions.
WINDOW = 64
# Starts in a short stretch, and then in the last comparison.
CUTS = (16, 1)
# At most so many keys are joined without a shuffle, each with more than this part of all rows.
MOST_HOT = 1000
_PLACE_BITS = np.uint64(28)


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, in time linear in ``x``."""
    blocks = -(-len(x) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(x)] = x
    ahead = np.minimum.accumulate(padded.reshape(blocks, width), axis=1).ravel()
    behind = np.minimum.accumulate(padded.reshape(blocks, width)[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _hashes(sums: np.ndarray, down: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def text_keys(ids: list, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A key for each document, from its id and its whole text."""
    sums, (_, down) = prefix_hashes(data, fold_case=False), powers(len(data) + 1)
    own = np.array([hash(("id", x)) & (2 ** 63 - 1) if x is None else x & (2 ** 64 - 1) for x in ids], np.uint64)
    return mix(_hashes(sums, down, offsets[:-1], offsets[1:]) ^ mix(own + np.uint64(1))).view(np.int64)


def stretches(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """The stretches of all texts: text, first start within it, number of
    starts, distance to the sampled position, hash of the sampled window, hash of
    everything the stretch covers."""
    width = length - WINDOW + 1
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int32, np.int32, np.int32, np.int64, np.int64))
    sums, (_, down) = prefix_hashes(data, fold_case=False), powers(len(data) + 1)
    place = np.arange(len(data) - WINDOW + 1)
    windows = _hashes(sums, down, place, place + WINDOW)
    sampled = _sliding_minimum((windows >> _PLACE_BITS << _PLACE_BITS) | place.astype(np.uint64), width)
    sampled = (sampled & np.uint64((1 << 28) - 1)).astype(np.int64)
    text = np.searchsorted(offsets, place[:len(sampled)], "right") - 1
    valid = place[:len(sampled)] + length <= offsets[text + 1]
    changed = np.ones(len(sampled), bool)
    changed[1:] = (sampled[1:] != sampled[:-1]) | (text[1:] != text[:-1]) | ~valid[:-1]
    first = np.flatnonzero(changed & valid)
    end = np.minimum(np.append(first[1:], len(sampled)), offsets[text[first] + 1] - length + 1)
    at = sampled[first]
    whole = mix(_hashes(sums, down, first, end - 1 + length) + (at - first).astype(np.uint64))
    return (text[first], (first - offsets[text[first]]).astype(np.int32), (end - first).astype(np.int32),
            (at - first).astype(np.int32), windows[at].view(np.int64), whole.view(np.int64))


def _sampled(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_pylist()
        for row, data, offsets in text_slices(batch.column(1)):
            keys = text_keys(ids[row:row + len(offsets) - 1], data, offsets)
            text, first, n, ahead, window, whole = stretches(data, offsets, length)
            yield pa.record_batch({"key": keys[text], "first": first, "n": n, "ahead": ahead, "core": window,
                                   "whole": whole})


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as they travel: id, key, size and compressed bytes."""
    codec = pa.Codec("zstd")
    for batch in batches:
        ids = batch.column(0).to_pylist()
        for row, data, offsets in text_slices(batch.column(1)):
            own = ids[row:row + len(offsets) - 1]
            yield pa.record_batch({
                "doc_id": pa.array(own, pa.int64()), "key": text_keys(own, data, offsets), "n_bytes": np.diff(offsets),
                "body": pa.array([codec.compress(data[a:b].tobytes(), asbytes=True)
                                  for a, b in zip(offsets, offsets[1:])], pa.binary())})


def _bytes(row: dict) -> np.ndarray:
    raw = pa.Codec("zstd").decompress(row["body"], row["n_bytes"], asbytes=True) if row["n_bytes"] else b""
    return np.frombuffer(raw, np.uint8)


def _shorter(batches: Iterator[pa.RecordBatch], length: int, size: int) -> Iterator[pa.RecordBatch]:
    """Stretches cut into ones of at most ``size`` starts, at equal distances from
    the sampled position; their core lies in every string that may start there."""
    for batch in batches:
        for row in batch.to_pylist():
            data = _bytes(row)
            sums, (_, down) = prefix_hashes(data, fold_case=False), powers(len(data) + 1)
            first, n, ahead = (np.array([x[c] for x in row["parts"]], np.int64) for c in ("first", "n", "ahead"))
            part = np.repeat(np.arange(len(n)), n)
            start = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[part]
            sampled = (first + ahead)[part]
            step = (sampled - start) // size
            begins = np.flatnonzero((np.diff(part, prepend=-1) != 0) | (np.diff(step, prepend=-1) != 0))
            ends = np.append(begins[1:], len(start)) - 1
            step, sampled, low, high = step[begins], sampled[begins], start[begins], start[ends]
            core = sampled - size * step
            yield pa.record_batch({
                "key": np.full(len(low), row["key"], np.int64), "first": low.astype(np.int32),
                "n": (high - low + 1).astype(np.int32), "ahead": (sampled - low).astype(np.int32),
                "core": mix(_hashes(sums, down, core, core - size + 1 + length) + step.astype(np.uint64)).view(np.int64),
                "whole": mix(_hashes(sums, down, low, high + length) + (sampled - low).astype(np.uint64)).view(np.int64)})


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Each document without its repeated bytes."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            data = _bytes(row)
            edges = np.zeros(len(data) + 1, np.int32)
            for x in row["parts"] or ():
                edges[x["first"]] += 1
                edges[x["first"] + x["n"] - 1 + length] -= 1
            gone = np.cumsum(edges)[:-1] > 0
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((row["doc_id"], len(data), int(gone.sum()), runs, data[~gone].tobytes()))
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (*[pa.int64()] * 4, pa.binary()))],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


STRETCH = "key long, first int, n int, ahead int, core long, whole long"
PACKED = "doc_id long, key long, n_bytes long, body binary"


def _join_spread(rows: DataFrame, keys: DataFrame, on: list[str], held: str, total: int) -> DataFrame:
    """Join rows with unique keys that say how many of the ``total`` rows they
    hold. Rows of the commonest keys stay where they are: fewer than ``MOST_HOT`` keys
    can hold more than that part of all rows, so these are sent to every task."""
    least = total / MOST_HOT
    hot = F.broadcast(keys.where(F.col(held) > least).drop(held))
    return rows.join(hot, on).unionByName(
        rows.join(hot.select(*on), on, "left_anti").join(keys.where(F.col(held) <= least).drop(held), on))


def _settle(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stretches that occur more than once as a whole, and by text those that
    differ from others with the same core, one for each content."""
    variants = found.groupBy("core", "whole").agg(F.count("*").alias("copies"))
    shared = variants.groupBy("core").agg(F.count("*").alias("variants"), F.sum("copies").alias("places")).where("places > 1")
    total = found.count()
    alike = stored(_join_spread(found, shared, ["core"], "places", total), "alike")
    copies = alike.groupBy("core", "whole").agg(F.count("*").alias("copies"), F.max("variants").alias("variants"), F.min(
        F.struct("key", "first", "n", "ahead")).alias("one"))
    repeated = _join_spread(alike, copies.where("copies > 1").select("core", "whole", "copies"), ["core", "whole"], "copies",
                            total).select("key", "first", "n")
    return repeated, copies.where("variants > 1").select("one.*").groupBy("key").agg(
        F.collect_list(F.struct("first", "n", "ahead")).alias("parts"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes)
    and ``kept`` (the remaining UTF-8 bytes) of every document. Null texts are
    empty; repeated rows count as further documents."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    gone, compare = _settle(stored(texts.mapInArrow(lambda b: _sampled(b, length), STRETCH), "stretches"))
    for size in CUTS:
        cut = texts.mapInArrow(_packed, PACKED).join(compare, "key").mapInArrow(
            lambda b, size=size: _shorter(b, length, size), STRETCH)
        more, compare = _settle(stored(cut, "stretches"))
        gone = gone.union(more)
    gone = gone.groupBy("key").agg(F.collect_set(F.struct("first", "n")).alias("parts"))
    return texts.mapInArrow(_packed, PACKED).join(gone, "key", "left").mapInArrow(
        lambda b: _cut(b, length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document once repeated passages are removed."""
    return remove_repeats(spark.read.parquet(table_path(tables, "documents"))).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
