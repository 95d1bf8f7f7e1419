"""Document fingerprints that stay close when texts do (SimHash).

Each word and each pair of neighbouring words casts a weighted vote for or
against every bit. Similar texts share most votes and so most bits.
:func:`near_fingerprints` finds all fingerprints within a Hamming radius:
cutting the bits into more blocks than may differ leaves some blocks equal, so
one table per choice of equal blocks, keyed by them, holds every close pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.words import mix, shingle_hashes, text_slices, word_hashes
from marketflow.sources.tables import table_path

BITS = 128
# Votes of a term, by how many words it has.
WEIGHTS = {1: 1, 2: 3}
# Terms whose votes are counted at once.
_BLOCK = 1 << 15
# Ranges of ids that a task compares, so that one with long texts weighs little.
RANGES_PER_TASK = 8
# The eight bits of each byte value, one to a byte.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()


def fingerprint_texts(column: pa.Array) -> list[str]:
    """The fingerprint of every text as lowercase hexadecimal digits. A text
    without words, null included, has the fingerprint zero."""
    out = []
    for _, data, offsets in text_slices(column):
        words, bounds = word_hashes(data, offsets)
        votes = np.zeros((len(offsets) - 1, BITS), np.int64)
        for size, weight in WEIGHTS.items():
            terms, starts = shingle_hashes(words, bounds, size)
            for first in range(0, len(terms), _BLOCK):
                part = terms[first:first + _BLOCK]
                text = np.searchsorted(starts, np.arange(first, first + len(part)), "right") - 1
                # Runs of at most 255 terms of one text, so that eight counts fit in a word.
                edges = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.arange(len(part)) % 255 == 0))
                hashes = np.stack([part, mix(part + np.uint64(1))], axis=1).view(np.uint8)
                ones = np.add.reduceat(_SPREAD[hashes], edges, axis=0).view(np.uint8).astype(np.int64)
                np.add.at(votes, text[edges], weight * (2 * ones - np.diff(edges, append=len(part))[:, None]))
        out += [row.tobytes().hex() for row in np.packbits(votes > 0, axis=1)]
    return out


def likeness(a: str, b: str) -> float:
    """Share of equal bits of two fingerprints, 0 to 1."""
    return 1 - (int(a, 16) ^ int(b, 16)).bit_count() / BITS


def fingerprint_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every document. Equal texts have equal
    fingerprints; repeated rows are kept."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column(0), "fingerprint": pa.array(
                fingerprint_texts(batch.column(1)), pa.string())})

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        add, "doc_id long, fingerprint string")


def near_fingerprints(prints: DataFrame, radius: int = 3, blocks: int | None = None) -> DataFrame:
    """All pairs of different fingerprints that differ in at most ``radius``
    bits: ``a`` < ``b`` and ``distance``. Documents with equal fingerprints
    count once, so copies make no pairs; rows without a fingerprint are left out.

    With ``blocks`` blocks (by default ``radius`` + 2), any close pair agrees on
    ``blocks - radius`` of them, and is found in the table keyed by those.
    """
    digits = BITS // 4
    blocks = blocks or radius + 2
    cuts = [digits * i // blocks for i in range(blocks + 1)]
    parts = [F.substring("print", a + 1, b - a) for a, b in zip(cuts, cuts[1:])]
    tables = [F.concat(F.lit(f"{number}:"), *(parts[i] for i in chosen))
              for number, chosen in enumerate(combinations(range(blocks), blocks - radius))]
    keyed = (prints.select(F.col("fingerprint").alias("print")).dropna().distinct()
             .select("print", F.explode(F.array(*tables)).alias("key")))
    left, right = keyed.withColumnRenamed("print", "a"), keyed.withColumnRenamed("print", "b")
    distance = sum(F.bit_count(_half("a", i).bitwiseXOR(_half("b", i))) for i in range(BITS // 32))
    return (left.join(right, "key").where("a < b").withColumn("distance", distance)
            .where(F.col("distance") <= radius).select("a", "b", "distance").distinct())


def _half(column: str, i: int) -> Column:
    """The i-th 32 bits of a fingerprint as a number."""
    return F.conv(F.substring(column, 8 * i + 1, 8), 16, 10).cast("long")


def with_next_document(docs: DataFrame, ranges: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents cut into ``ranges`` ranges of ids, each in one partition and in
    order, followed by the first document of the next range (``borrowed``), so
    that every document meets its successor there. The last range borrows the
    first document. Equal ids are ordered by a hash of the text, null ids come first."""
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    cuts = rows.agg(F.min("doc_id"), F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.0],
                                                         10_000)).first()
    starts = sorted({x for x in [cuts[0], *(cuts[1] or [])] if x is not None}) or [0]

    @F.pandas_udf("array<int>")
    def ranges_of(ids: pd.Series) -> pd.Series:
        """The range of each id, and the one before if it begins a range."""
        at = np.searchsorted(starts, ids.fillna(starts[0]).astype("int64"), "right") - 1
        begins = ids.isna() | ids.isin(starts)
        return pd.Series([[max(x, 0), (x - 1) % len(starts)] if first else [max(x, 0)] for x, first in zip(at.tolist(), begins)])

    return (rows.select("*", F.posexplode(ranges_of("doc_id")).alias("borrowed", "range"))
            .withColumn("borrowed", F.col("borrowed") == 1).select("doc_id", "text", "range", "borrowed").repartition("range")
            .sortWithinPartitions("range", "borrowed", "doc_id", F.xxhash64("text")))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of each document, of its edited text and of its successor."""
    waiting: list[tuple] = []
    for batch in batches:
        rows = waiting + list(zip(*(batch.column(i).to_pylist() for i in range(4))))
        prints = fingerprint_texts(pa.array([r[1] for r in rows], pa.large_string()))
        pairs = [(i, i + 1) for i in range(len(rows) - 1) if not rows[i][3] and rows[i][2] == rows[i + 1][2]]
        edited = []
        for i, j in pairs:
            own, half = rows[i][1], len(rows[i][1]) // 2
            edited.append(own[:len(own) - half] + rows[j][1][:half])
        after = fingerprint_texts(pa.array(edited, pa.large_string()))
        yield pa.record_batch({
            "doc_id": pa.array([rows[i][0] for i, _ in pairs], pa.int64()),
            "n_chars": pa.array([len(rows[i][1]) for i, _ in pairs], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
            "fingerprint": pa.array([prints[i] for i, _ in pairs], pa.string()),
            "edited_fingerprint": pa.array(after, pa.string()),
            "near_edited": pa.array([likeness(prints[i], x) for (i, _), x in zip(pairs, after)], pa.float64()),
            "near_next": pa.array([likeness(prints[i], prints[j]) for i, j in pairs], pa.float64())})
        waiting = rows[-1:]


def fingerprint_stability(spark: SparkSession, tables: str) -> DataFrame:
    """How far each document's fingerprint moves when the second half of its
    text is replaced by the beginning of the next document, against its distance
    from that next document."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    ranges = RANGES_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return with_next_document(docs, ranges).mapInArrow(
        _compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                  "edited_fingerprint string, near_edited double, near_next double")
