"""From raw documents to packed training sequences, stage by stage.

Every stage is stored as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.llm import corpus_stages
from marketflow.llm.storage import stored


def identify_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return corpus_stages.keep_known_languages(docs)


def join_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return corpus_stages.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return corpus_stages.redact_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return corpus_stages.mix_to_targets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return corpus_stages.pack_documents(docs)


STAGES = [
    ("language", identify_languages),
    ("near_duplicates", join_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{tables.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name)
    return docs
