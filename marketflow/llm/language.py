"""Language identification with hyperdimensional letter profiles.

Every letter owns a random vector of +1 and -1. A run of three letters is the
product of their vectors, each rotated by its place in the run; a document is
the sum of its runs, and a language the sum of its documents. The language
whose vector has the largest cosine with a document's is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketflow.llm.words import mix
from marketflow.sources.tables import table_path

DIMENSIONS = 512
UNDETERMINED = "und"
SEED = 7
# Runs whose vectors are added up at once.
SLICE = 512
_POINT_BITS = 21


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Every code point if it is a letter, 0 if not."""
    return np.fromiter((c if chr(c).isalpha() else 0 for c in range(0x110000)), np.uint32)


def _signs(points: np.ndarray) -> np.ndarray:
    """Every code point's vector, drawn by a seeded hash: one bit for each sign."""
    places = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    return mix(mix(points.astype(np.uint64) + np.uint64(SEED << 32))[:, None] + places).view(np.uint8)


def letter_runs(text: str | None) -> np.ndarray:
    """Codes of every run of three letters of a text, where a gap of any length
    between words counts as one letter; empty when the text has no letter."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letters = np.concatenate([[0], _letters()[points], [0]]).astype(np.uint64)
    letters = letters[np.concatenate([[True], (letters[1:] != 0) | (letters[:-1] != 0)])]
    if not letters.any():
        return letters[:0]
    return (letters[:-2] << np.uint64(2 * _POINT_BITS)) | (letters[1:-1] << np.uint64(_POINT_BITS)) | letters[2:]


def text_vector(text: str | None) -> np.ndarray:
    """The sum of the vectors of a text's runs; all 0 when it has no letter. Signs
    multiply as their bits are combined by exclusive or."""
    runs, n = np.unique(letter_runs(text), return_counts=True)
    places = [(runs >> np.uint64(k * _POINT_BITS)) & np.uint64((1 << _POINT_BITS) - 1) for k in (2, 1, 0)]
    points = np.unique(np.concatenate(places))
    signs = _signs(points)
    # Whole bytes are rotated, which sets places apart as well as single bits would.
    first, second, third = (np.roll(signs, turn, axis=1)[np.searchsorted(points, x)] for turn, x in zip((2, 1, 0), places))
    minus, total = first ^ second ^ third, np.zeros(DIMENSIONS)
    for i in range(0, len(runs), SLICE):
        total += n[i:i + SLICE].astype(np.float32) @ np.unpackbits(minus[i:i + SLICE], axis=1).astype(np.float32)
    return n.sum() - 2 * total


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, list[int]]:
    """One vector per language over all labelled texts; rows without text or
    language teach nothing. What reaches the driver is one vector a language."""
    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, value in zip(batch.column(0), batch.column(1)):
                total = totals.setdefault(label.as_py(), np.zeros(DIMENSIONS))
                total += text_vector(value.as_py())
        for label, total in totals.items():
            yield pa.record_batch({"lang": [label] * DIMENSIONS, "place": np.arange(DIMENSIONS, dtype=np.int32),
                                   "part": total.astype(np.int64)})

    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    sums = (labelled.mapInArrow(profiles, "lang string, place int, part bigint")
            .groupBy("lang", "place").agg(F.sum("part").alias("total")))
    vectors: dict[str, list[int]] = {}
    for row in sums.orderBy("lang", "place").collect():
        vectors.setdefault(row.lang, []).append(row.total)
    return vectors


def identify_language(docs: DataFrame, languages: dict[str, list[int]], keep: list[str],
                      text: str = "text") -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and ``score``, the cosine between the document and that
    language (0 to 1). A null text or one without letters is ``und`` with
    score 0; equal cosines go to the first language in code point order."""
    names = sorted(languages)
    vectors = np.array([languages[x] for x in names], np.float64).reshape(len(names), DIMENSIONS)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, scores = [], []
            for value in batch.column(0):
                own = text_vector(value.as_py())
                label, score = UNDETERMINED, 0.0
                if names and own.any():
                    cosines = vectors @ own / max(float(np.linalg.norm(own)), 1e-12)
                    best = int(np.argmax(cosines))
                    label, score = names[best], float(np.clip(cosines[best], 0, 1))
                labels.append(label)
                scores.append(score)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(labels, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names[1:], "lang_pred", "score"])

    kept = docs.select(*keep)
    schema = T.StructType([*kept.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return docs.select(F.col(text).alias("_text"), *keep).mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one in five, by its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's language, learnt from the labelled documents that are
    not held out."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    languages = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs, languages, ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
