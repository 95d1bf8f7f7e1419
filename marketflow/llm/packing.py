"""Packing tokenized documents into as few fixed-length sequences as possible.

How documents combine depends only on their lengths, and there are at most as
many lengths as a sequence has tokens. So the plan is made from one count per
length, whatever the number of documents: first the combinations that provably
no other can beat are fixed (Martello and Toth's dominance reduction), then the
rest goes, longest first, where the least room stays. Spark then numbers the
documents of each length and looks up their places in the plan.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketflow.llm.storage import stored
from marketflow.sources.tables import table_path

CAPACITY = 1024
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
# Documents whose ids a task holds at once.
SLICE_ROWS = 256
# Documents of one length that are numbered together.
NUMBERED_TOGETHER = 1000

# The split that byte-level BPE applies before merging; possessive, so that it never steps back.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
# Where white space too long for that split can be cut: before its last character, as the split itself does.
_LONG_SPACE = re.compile(r"(?<=[^\S\x1c-\x1f]{9999})(?=[^\S\x1c-\x1f][\S\x1c-\x1f])")


@lru_cache(maxsize=2)
def _encoder(path: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE vocabulary file."""
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in plain} | {
        chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    ranks = {bytes(shown[c] for c in token): rank for token, rank in tokenizer["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode_text(text: str, path: str) -> bytes:
    """The text's token ids as little-endian unsigned 32-bit numbers. A special
    token's name within the text gives that token, as the vocabulary's own
    tokenizer has it."""
    def encode(part: str) -> bytes:
        return _encoder(path).encode_to_numpy(part, allowed_special="all").astype("<u4", copy=False).tobytes()

    try:
        return encode(text)
    except ValueError:
        return b"".join(encode(part) for part in _LONG_SPACE.split(text))


def tokenize_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                       doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's ids and an end id, cut into pieces that fit a sequence.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length``
    and ``ids`` (little-endian unsigned 32-bit numbers). Only a document longer
    than a sequence is cut; its first piece takes what the full ones leave. A
    null or empty text is the end id alone; repeated rows are repeated.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Small slices, since ids take more room than their text.
        for batch in (whole.slice(at, SLICE_ROWS) for whole in batches for at in range(0, whole.num_rows, SLICE_ROWS)):
            rows = []
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode_text(value.as_py() or "", tokenizer) + np.array([end_id], "<u4").tobytes()
                total = len(ids) // 4
                first = total % capacity or capacity
                starts = [0, *range(first, total, capacity)]
                rows += [(key, i, a, b - a, ids[4 * a:4 * b])
                         for i, (a, b) in enumerate(zip(starts, [*starts[1:], total]))]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[tuple[int, int]]]]:
    """How to combine pieces, given how many have each length: a list of
    (number of sequences, [(length, pieces of it in each)])."""
    left = {length: n for length, n in counts.items() if n}
    groups: list[tuple[int, list[tuple[int, int]]]] = []

    def take(times: int, lengths: list[int]) -> None:
        held = {x: lengths.count(x) for x in lengths}
        groups.append((times, sorted(held.items(), reverse=True)))
        for length, each in held.items():
            left[length] -= times * each
            if not left[length]:
                del left[length]

    # A piece and one that fills the rest exactly: no other choice does better.
    for length in sorted(left, reverse=True):
        other = capacity - length
        if length == capacity:
            take(left[length], [length])
        elif length in left and other in left and (length != other or left[length] > 1):
            take(left[length] // 2 if length == other else min(left[length], left[other]), [length, other])
    # The longest piece with the longest that fits beside it, where no two others fit.
    while left:
        longest, room = max(left), capacity - max(left)
        smallest = min(left)
        if smallest > room:
            take(left[longest], [longest])
            continue
        second = smallest if left[smallest] > 1 + (smallest == longest) else min((x for x in left if x != smallest),
                                                                                  default=capacity)
        if smallest + second <= room:
            break
        partner = max((x for x in left if x <= room and (x != longest or left[x] > 1)), default=longest)
        if partner == longest:
            take(max(left[longest] // 2, 1), [longest] * min(2, left[longest]))
        else:
            take(min(left[longest], left[partner]), [longest, partner])
    # Best fit for the rest: sequences in the same state are handled as one.
    begun: dict[int, list[tuple[int, dict[int, int]]]] = {}
    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            room = min((r for r in begun if r >= length), default=None)
            if room is None:
                each = min(capacity // length, n)
                times = n // each
                begun.setdefault(capacity - each * length, []).append((times, {length: each}))
                n -= times * each
                continue
            times, held = begun[room].pop()
            if not begun[room]:
                del begun[room]
            each = min(room // length, n)
            used = min(times, n // each)
            if used < times:
                begun.setdefault(room, []).append((times - used, held))
            begun.setdefault(room - each * length, []).append((used, held | {length: each}))
            n -= used * each
    return groups + [(times, sorted(held.items(), reverse=True)) for states in begun.values() for times, held in states]


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece``,
    ``start`` and ``length``. The rows are read more than once, so they should
    be stored. What reaches the driver is one count per length."""
    spark = pieces.sparkSession
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places, taken, sequence = [], dict.fromkeys(counts, 0), 0
    for times, held in plan_sequences(counts, capacity):
        offset = 0
        for length, each in held:
            places.append((length, taken[length], taken[length] + times * each, each, sequence, offset))
            taken[length] += times * each
            offset += each * length
        sequence += times
    plan = spark.createDataFrame(places, "length long, first long, last long, each long, sequence long, at long")
    lots = spark.createDataFrame([(length, -(-n // NUMBERED_TOGETHER)) for length, n in counts.items()],
                                 "length long, lots long")

    dealt = (pieces.join(F.broadcast(lots), "length")
             .withColumn("_lot", F.pmod(F.xxhash64("doc_id", "piece"), F.col("lots"))))
    before = (dealt.groupBy("length", "_lot").count().withColumn("_before", F.sum("count").over(
        Window.partitionBy("length").orderBy("_lot")) - F.col("count")).drop("count"))
    order = [c for c in pieces.columns if c not in ("length", "ids")]
    numbered = (dealt.withColumn("_number", F.row_number().over(
        Window.partitionBy("length", "_lot").orderBy(*order)) - 1)
        .join(before, ["length", "_lot"]).withColumn("_number", F.col("_number") + F.col("_before")))
    within = F.col("_number") - F.col("first")
    return numbered.join(F.broadcast(plan), "length").where(
        (F.col("_number") >= F.col("first")) & (F.col("_number") < F.col("last"))).select(
        *pieces.columns, (F.col("sequence") + F.floor(within / F.col("each"))).alias("sequence_id"),
        (F.col("at") + within % F.col("each") * F.col("length")).alias("offset"))


def packed_documents(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences, with a checksum of each piece's ids.
    ``tokenizer`` is a vocabulary file, by default the one in ``TOKENIZER_DIR``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize_documents(spark.read.parquet(table_path(tables, "documents")), path)
    return pack_pieces(stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"))
