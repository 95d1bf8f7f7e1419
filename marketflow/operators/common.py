"""Shared join and ordering helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast to every executor.
BROADCAST_MAX_ROWS = 200_000


def best_by(count: Column, key: Column) -> Column:
    """An aggregate picking the row with the largest ``count``, ties going to
    the smallest ``key`` in binary order: the minimum of (-count, key).
    Being a plain min, it aggregates partially before any shuffle."""
    return F.min(F.struct((-count).alias("neg"), key.alias("key")))


# Tasks a hot key's rows are spread over by a salted join.
SALT_BUCKETS = 32


def salted_join(big: DataFrame, keyed: DataFrame, on: str, how: str = "inner",
                salt_from: list[str] | None = None, buckets: int = SALT_BUCKETS) -> DataFrame:
    """Join a large side whose ``on`` key may be hot to a side with few rows
    per key.

    Each large-side row gets a salt in [0, buckets) from a hash of
    ``salt_from`` (or of all its columns), deterministic so a retried task
    sends rows where they went before; the keyed side is copied once per salt.
    A key holding a third of all rows is then handled by ``buckets`` tasks
    instead of one, at the price of ``buckets`` copies of the keyed side.
    """
    columns = salt_from or big.columns
    salted = big.withColumn("_salt", F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int"))
    copies = keyed.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted.join(copies, [on, "_salt"], how).drop("_salt")


def hot_keys(counts: DataFrame, on: str, rows: str, share: int = 1000) -> DataFrame:
    """Keys that hold more than 1/``share`` of all rows, with the number of ``parts`` to split each into.
    There are fewer than ``share`` such keys, so they can be broadcast."""
    total = counts.agg(F.sum(rows)).first()[0] or 0
    limit = max(total // share, 1)
    return counts.where(F.col(rows) > limit).select(on, F.ceil(F.col(rows) / limit).cast("int").alias("parts"))


def split_join(big: DataFrame, other: DataFrame, on: str, hot: DataFrame, salt_from: list[str]) -> DataFrame:
    """Join two sides that may both have many rows for a key. The big side's rows of each key in ``hot`` (from
    :func:`hot_keys`) are split into parts, and only those keys' rows of the other side are copied for each part."""
    hot = F.broadcast(hot)
    parts = F.coalesce(F.col("parts"), F.lit(1))
    salted = big.join(hot, on, "left").withColumn("_part", F.pmod(F.xxhash64(*salt_from), parts).cast("int")).drop("parts")
    copies = other.join(hot, on, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    return salted.join(copies, [on, "_part"]).drop("_part")


def join_small_or_salted(big: DataFrame, keyed: DataFrame, on: str, how: str = "inner",
                         salt_from: list[str] | None = None,
                         max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``keyed`` when a bounded count shows it is small; otherwise a
    salted shuffle join."""
    if not keyed.isStreaming and keyed.limit(max_rows + 1).count() <= max_rows:
        return big.join(F.broadcast(keyed), on, how)
    return salted_join(big, keyed, on, how, salt_from)
