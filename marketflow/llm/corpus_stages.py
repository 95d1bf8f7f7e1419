"""Steps that turn raw documents into training sequences.

Each takes and returns a table of documents (the last returns their tokens and
the tokens' places in sequences), so that steps can be run, stored and repeated one by one.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.llm.jaccard import similarity_groups
from marketflow.llm.language import UNDETERMINED, identify_language, learn_languages
from marketflow.llm.mixing import count_words, mix_sources, mixed_rows
from marketflow.llm.packing import TOKENIZER_FILE, pack_pieces, tokenize_documents
from marketflow.llm.personal_data import find_personal_data, redact
from marketflow.llm.storage import keep_batches_small, stored

# Texts less like any language than this are not prose. What a text is like by chance
# shows only over its length, so short texts need less, and a few letters nothing.
SHORT_TEXT_SCORE, LONG_TEXT_SCORE, LONG_TEXT = 0.05, 0.17, 1000
FEW_CHARACTERS = 20


def _least_score(text: Column) -> Column:
    share = F.least(F.length(text) / LONG_TEXT, F.lit(1.0))
    return F.when(F.length(text) < FEW_CHARACTERS, 0.0).otherwise(SHORT_TEXT_SCORE + (LONG_TEXT_SCORE - SHORT_TEXT_SCORE) * share)


def _beside(docs: DataFrame, used: tuple[str, ...], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a step that keeps all columns, under names that clash with none of its own but those ``used``."""
    aside = {name: f"_kept_{i}" for i, name in enumerate(docs.columns) if name not in used}
    names = [aside.get(name, name) for name in docs.columns]
    return step(docs.withColumnsRenamed(aside)).select(*[F.col(a).alias(b) for a, b in zip(names, docs.columns)])


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Documents whose language can be told; texts without letters, null and
    empty ones included, go. Where no document has a language label, none can be
    told, and all texts with letters stay."""
    keep_batches_small(docs.sparkSession)
    languages = learn_languages(docs)
    if not languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _beside(docs, ("text",), lambda rows: identify_language(rows, languages, rows.columns).where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= _least_score(F.col("text")))))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group that shares four fifths of its five-word
    shingles: the one with the smallest id. Of repeated rows one stays."""
    extra = similarity_groups(docs).where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    return (docs.join(extra, "doc_id", "left_anti").withColumn("_text", F.xxhash64("text"))
            .dropDuplicates(["doc_id", "_text"]).select(*docs.columns))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Documents with the kind of each piece of personal data in its place, and ``n_chars``, if there is one, to match."""
    redacted = find_personal_data(docs, column="_found").withColumn("text", redact(F.col("text"), F.col("_found")))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted.select(*docs.columns)


def mix_to_targets(docs: DataFrame) -> DataFrame:
    """Documents as often as the source mix takes them, shuffled."""
    keep_batches_small(docs.sparkSession)
    return _beside(docs, ("doc_id", "source", "text"), lambda rows: mixed_rows(
        mix_sources(count_words(rows, column="size")), rows.columns))


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Every document's token ids, in pieces, and the place of each piece in
    sequences of equal length."""
    keep_batches_small(docs.sparkSession)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_pieces(stored(tokenize_documents(docs, path), "pieces"))
