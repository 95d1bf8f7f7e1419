"""Language-model scores of documents (interpolated modified Kneser-Ney).

The model is learnt from pairs of neighbouring words, the beginning and end of a text
included. Spark counts the pairs; each shard of them is kept as an array of sorted hashes beside one of
counts, in files that workers map into memory, so that a worker needs no more of the model than its texts touch.
Pairs are dealt out by their first word; the pairs of words that many texts are full of by their second.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketflow.llm.hash_arrays import BLOCKS, blocks, by_shard, local, look_up, pack, per_shard, save, shard_bits, sums, unpack
from marketflow.llm.storage import keep_batches_small, stored
from marketflow.llm.words import mix, text_slices, word_hashes
from marketflow.session import work_folder
from marketflow.sources.tables import table_path

# Words are told apart by 56 bits of their hash, of which one is always set: smaller values stand for the borders of a text.
WORD_BITS = 56
START, END = np.uint64(0), np.uint64(1)
# Words counted at once, and words scored at once.
CHUNK_WORDS, SCORED_WORDS = 1 << 20, 1 << 18
# What is known of a word: how often it occurs and follows another, the different words it follows,
# and those that follow it once, twice and more often.
FACTS = ["count", "followed", "before", "once", "twice", "more"]


def word_pairs(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Every token of the texts with the word before it, and where each text's tokens begin (one more
    entry than texts). Each text ends with an end token."""
    for _, data, offsets in text_slices(column):
        words, bounds = word_hashes(data, offsets)
        words = (words >> np.uint64(64 - WORD_BITS)) | np.uint64(2)
        yield np.insert(words, bounds[:-1], START), np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(mix(before) + word)


@dataclass(frozen=True)
class Shards:
    """How pairs and words are dealt out: by their upper ``bits``, and pairs of ``common`` first words by the second."""
    bits: int
    common: tuple[int, ...]

    def of_words(self, words: np.ndarray) -> np.ndarray:
        return (words >> np.uint64(WORD_BITS - self.bits)).astype(np.int32)

    def of_pairs(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        return self.of_words(np.where(np.isin(before, np.array(self.common, np.uint64)), word, before))


def choose_shards(docs: DataFrame, text: str) -> Shards:
    """As many shards as the texts' size asks for. Common words are those of a first few texts; they decide
    only where pairs are counted, not how."""
    bits = shard_bits(docs, text)
    some = pa.array([row[0] for row in docs.select(F.substring(text, 1, 5000)).limit(1000).collect()], pa.string())
    words, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *(before for before, _, _ in word_pairs(some))]), return_counts=True)
    return Shards(bits, tuple(words[counts * (4 << bits) > counts.sum()].tolist()))


def _count_pairs(shards: Shards) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def counted() -> pa.RecordBatch:
            before, word = (np.concatenate(column) for column in zip(*held))
            held.clear()
            _, first, counts = np.unique(pair_keys(before, word), return_index=True, return_counts=True)
            before, word = before[first], word[first]
            return blocks(shards.of_pairs(before, word), before, word, counts)

        for batch in batches:
            for before, word, _ in word_pairs(batch.column(0)):
                held.append((before, word))
                if sum(len(x) for x, _ in held) >= CHUNK_WORDS:
                    yield counted()
        if held:
            yield counted()

    return count


def _seldom(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].tolist()


def _learn_pairs(folder: str, shards: Shards) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Store the counts of each shard's pairs, and hand on what they say about their words (shard -1: how
    many pairs are seldom)."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, (before, word, counts) in per_shard(batches, 3):
            keys, first, counts = sums(pair_keys(before, word), counts)
            save(folder, f"pairs-{shard}", keys)
            save(folder, f"counts-{shard}", counts.astype(np.min_scalar_type(int(counts.max()))))
            one, none = np.ones(len(keys), np.uint64), np.zeros(len(keys), np.uint64)
            kind = np.minimum(counts, 3)
            ahead = np.stack([none, counts, none, *(kind == i for i in (1, 2, 3))]).astype(np.uint64)
            behind = np.stack([counts, none, one, none, none, none])
            words, _, facts = sums(np.concatenate([before[first], word[first]]), np.concatenate([ahead, behind], axis=1))
            yield blocks(shards.of_words(words), words, *facts)
            yield pa.record_batch({"shard": pa.array([-1], pa.int32()), "block": pa.array(
                [pack(np.arange(4), np.array(_seldom(counts)))], pa.binary())})

    return learn


TOTALS = ["tokens", "words", "followers", *(f"{kind}_{i}" for kind in ("pairs", "words") for i in range(1, 5))]


def _learn_words(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Store what is known of each shard's words; return the corpus's totals in parts."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in per_shard(batches, 1 + len(FACTS)):
            words, _, facts = sums(rows[0], rows[1:])
            save(folder, f"words-{shard}", words)
            save(folder, f"facts-{shard}", facts.astype(np.min_scalar_type(int(facts.max()))))
            count, _, before = facts[:3]
            totals = [int(count.sum()), int(np.count_nonzero(count)), int(before.sum()), 0, 0, 0, 0, *_seldom(before)]
            yield pa.record_batch({name: pa.array([value], pa.int64()) for name, value in zip(TOTALS, totals)})

    return learn


def discounts(seldom: list[int]) -> tuple[float, float, float]:
    """What to take off counts of 1, 2, and 3 or more, from how many counts are 1 to 4. Corpora
    too small to tell take off a half, 1 and 1.5."""
    one, two, three, four = seldom
    if min(one, two, three, four) == 0:
        return 0.5, 1.0, 1.5
    share = one / (one + 2 * two)
    found = 1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three
    return tuple(min(max(value, 0.0), i + 1.0) for i, value in enumerate(found))


@dataclass(frozen=True)
class Model:
    """A learnt model: where its arrays lie, and the corpus's totals."""
    folder: str
    shards: Shards
    totals: dict[str, int]


def learn_model(docs: DataFrame, text: str = "text", folder: str | None = None) -> Model:
    """Learn a model from all texts; null ones count as empty. ``folder`` must be mounted by
    all workers; by default it lies in the shared checkpoint folder. Nothing is left out, so
    the model grows with the corpus."""
    spark, docs = docs.sparkSession, docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    keep_batches_small(spark)
    folder = local(folder or work_folder(spark, "language-model"))
    shards = choose_shards(docs, "text")
    facts = stored(by_shard(docs.mapInArrow(_count_pairs(shards), BLOCKS), shards.bits).mapInArrow(_learn_pairs(folder, shards), BLOCKS), "facts")
    seldom = np.zeros(4, np.int64)
    for row in facts.where("shard = -1").select("block").toLocalIterator():
        seldom += unpack(bytes(row.block), 2)[1].astype(np.int64)
    parts = by_shard(facts.where("shard >= 0"), shards.bits).mapInArrow(_learn_words(folder), ", ".join(f"{name} bigint" for name in TOTALS))
    totals = {name: value or 0 for name, value in parts.agg(*[F.sum(name).alias(name) for name in TOTALS]).first().asDict().items()}
    totals |= {f"pairs_{i + 1}": int(value) for i, value in enumerate(seldom)}
    return Model(folder, shards, totals)


def score_tokens(model: Model, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each token was learnt, and its log10 probability after the word before it."""
    totals = model.totals
    off, off_words = (np.array([0.0, *discounts([totals[f"{kind}_{i}"] for i in range(1, 5)])]) for kind in ("pairs", "words"))
    words, place = np.unique(np.concatenate([before, word]), return_inverse=True)
    facts = look_up(model.folder, ("words", "facts"), model.shards.of_words(words), words, len(FACTS))
    ahead, own = facts[:, place[:len(before)]], facts[:, place[len(before):]]
    keys, first, place = np.unique(pair_keys(before, word), return_index=True, return_inverse=True)
    counts = look_up(model.folder, ("pairs", "counts"), model.shards.of_pairs(before[first], word[first]), keys, 1)[0][place]

    # A word's own probability: by how many different words it follows, mixed with an even one over all words and one unknown.
    followers = max(totals["followers"], 1)
    seldom = [totals[f"words_{i}"] for i in (1, 2)]
    spare = off_words[1:] @ [*seldom, totals["words"] - sum(seldom)] / followers if totals["followers"] else 1.0
    alone = (own[2] - off_words[np.minimum(own[2], 3)]) / followers + spare / (totals["words"] + 1)
    _, followed, _, once, twice, more = ahead
    seen = np.maximum(followed, 1)
    left = np.where(followed > 0, (off[1] * once + off[2] * twice + off[3] * more) / seen, 1.0)
    return own[0], np.log10((counts - off[np.minimum(counts, 3)]) / seen + left * alone)


def score_documents(docs: DataFrame, model: Model, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of all rows with ``lm``, a struct: the text's tokens (its words and an end), those
    that were learnt (``n_known``), and its log10 probability by single words (``base_score``) and by the
    model (``score``). A null text is an empty one, whose only token is the end."""
    tokens, words = model.totals["tokens"], model.totals["words"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, results = [], []

            def finish() -> None:
                before, word = (np.concatenate([x[i] for x in held]) for i in (0, 1))
                lengths = np.concatenate([np.diff(x[2]) for x in held])
                held.clear()
                counts, scores = score_tokens(model, before, word)
                starts = np.cumsum(lengths) - lengths
                base = np.log10((counts + 1) / (tokens + words + 1))
                results.append((lengths, *(np.add.reduceat(x, starts) for x in ((counts > 0).astype(np.int64), base, scores))))

            for part in word_pairs(batch.column(0)):
                held.append(part)
                if sum(len(x[0]) for x in held) >= SCORED_WORDS:
                    finish()
            if held:
                finish()
            columns = [pa.array(np.concatenate(column)) for column in zip(*results)] if results else [
                pa.array([], kind) for kind in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]
            scored = pa.StructArray.from_arrays(columns, ["n_tokens", "n_known", "base_score", "score"])
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], scored], [*batch.schema.names[1:], "lm"])

    kept = docs.select(*keep)
    schema = T.StructType(kept.schema.fields).add("lm", T.StructType.fromDDL(
        "n_tokens bigint, n_known bigint, base_score double, score double"))
    return docs.select(F.col(text).alias("_text"), *keep).mapInArrow(score, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one in seven, by its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 7 == 2


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every text is by a model learnt from the documents that are not held out."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    model = learn_model(docs.where(~held_out(F.col("doc_id"))))
    return score_documents(docs, model, ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lm.n_tokens", "lm.n_known",
        F.lit(model.totals["tokens"]).cast("bigint").alias("train_tokens"), "lm.base_score", "lm.score")
