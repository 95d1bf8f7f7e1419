"""Fill-in-the-middle training texts.

A text is cut in three at random token borders, and the middle is moved to the end,
so that a model learns to write what stands between a given beginning and end. A token
is a run of the letters A-Z and a-z, or any other single character.

The borders of a text are kept as a compressed set of positions: one container for every
65,536 positions, stored as a sorted array, a bitmap or runs, whichever is smallest, with the
number of borders before each. The n-th border is found by a search for its container and a selection within it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.sources.tables import table_path

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Texts in a hundred that are rearranged, and those among them that begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20

CONTAINER = 1 << 16


@dataclass(frozen=True)
class ArrayContainer:
    """Few positions, in order."""
    positions: np.ndarray

    def select(self, n: int) -> int:
        return int(self.positions[n])


@dataclass(frozen=True)
class RunContainer:
    """Runs of neighbouring positions: where each starts, and how many positions lie before it."""
    starts: np.ndarray
    before: np.ndarray

    def select(self, n: int) -> int:
        run = int(np.searchsorted(self.before, n, "right")) - 1
        return int(self.starts[run]) + n - int(self.before[run])


@dataclass(frozen=True)
class BitmapContainer:
    """One bit for each position."""
    bits: np.ndarray

    def select(self, n: int) -> int:
        upto = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)
        byte = int(np.searchsorted(upto, n, "right"))
        within = n - (int(upto[byte - 1]) if byte else 0)
        return 8 * byte + int(np.flatnonzero(np.unpackbits(self.bits[byte:byte + 1]))[within])


def container(members: np.ndarray) -> ArrayContainer | RunContainer | BitmapContainer:
    """The smallest container for the positions at which ``members`` is true."""
    positions = np.flatnonzero(members)
    starts = np.flatnonzero(np.diff(positions, prepend=-2) != 1)
    if 4 * len(starts) < min(2 * len(positions), CONTAINER // 8):
        return RunContainer(positions[starts].astype(np.uint16), starts.astype(np.uint16))
    if 2 * len(positions) <= CONTAINER // 8:
        return ArrayContainer(positions.astype(np.uint16))
    return BitmapContainer(np.packbits(members))


class BorderSet:
    """The positions at which a text's tokens begin."""

    def __init__(self, text: str) -> None:
        self.length = len(text)
        self.containers, counts, letter_before = [], [0], False
        for first in range(0, len(text), CONTAINER):
            codes = np.frombuffer(text[first:first + CONTAINER].encode("utf-32-le", "surrogatepass"), "<u4")
            letters = ((codes | 32) >= 97) & ((codes | 32) <= 122)
            begins = ~letters
            begins[1:] |= ~letters[:-1]
            begins[0] |= not letter_before
            self.containers.append(container(begins))
            counts.append(counts[-1] + int(np.count_nonzero(begins)))
            letter_before = bool(letters[-1])
        self.counts = np.array(counts)

    def __len__(self) -> int:
        return int(self.counts[-1])

    def end_of(self, tokens: int) -> int:
        """Where the first ``tokens`` tokens end."""
        if tokens >= len(self):
            return self.length
        at = int(np.searchsorted(self.counts, tokens, "right")) - 1
        return at * CONTAINER + self.containers[at].select(tokens - int(self.counts[at]))


def _cut_texts(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    """Each text's number of tokens, and where it is cut for two random numbers."""
    rows = []
    for text, a, b in zip(texts, one, other):
        borders = BorderSet(text)
        cuts = sorted((int(a) % (len(borders) + 1), int(b) % (len(borders) + 1)))
        rows.append((len(borders), borders.end_of(cuts[0]), borders.end_of(cuts[1])))
    return pd.DataFrame(rows, columns=["n", "first", "second"])


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four random numbers of 32 bits, fixed for a document and seed. A null id draws as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def restore(output: Column, form: Column) -> Column:
    """The text that was rearranged."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    order = F.when(form == "psm", F.array(F.lit(1), F.lit(3), F.lit(2))).otherwise(F.array(F.lit(2), F.lit(3), F.lit(1)))
    return F.when(form == "plain", output).otherwise(F.array_join(F.transform(order, lambda i: F.get(parts, i)), ""))


def fill_in_middle(docs: DataFrame, column: str = "filled", doc_id: str = "doc_id", text: str = "text",
                   seed: int = 1) -> DataFrame:
    """Documents with ``column``, a struct of the text's number of tokens ``n``, its ``form``, the
    characters of prefix and middle, and the ``output``.

    Form ``psm`` is prefix, suffix, middle, and ``spm`` suffix, prefix, middle, each after its marker. A text stays
    ``plain`` by chance, or if it is empty (as null is) or holds a marker; its characters are then null. An
    existing column of that name is replaced; repeated rows each give a row."""
    one, other, rearranged, suffix_first = draws(F.col(doc_id), seed)
    whole = F.coalesce(F.col(text), F.lit(""))
    # Made here, since Spark needs a session to read a schema.
    cut_texts = F.pandas_udf(_cut_texts, "n long, first long, second long")
    cut = docs.withColumn(column, F.struct(
        cut_texts(whole, one, other).alias("at"), whole.alias("text"),
        F.when((F.length(whole) == 0) | whole.rlike(f"{PREFIX}|{SUFFIX}|{MIDDLE}") | (rearranged % 100 >= REARRANGED), "plain")
        .when(suffix_first % 100 < SUFFIX_FIRST, "spm").otherwise("psm").alias("form")))
    at, form, whole = F.col(column)["at"], F.col(column)["form"], F.col(column)["text"]
    first, second = at["first"].cast("int"), at["second"].cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring(whole, F.lit(1), first))
    suffix = F.concat(F.lit(SUFFIX), F.substring(whole, second + 1, F.length(whole)))
    middle = F.concat(F.lit(MIDDLE), F.substring(whole, first + 1, second - first))
    cut_form = form != "plain"
    return cut.withColumn(column, F.struct(
        at["n"].alias("n"), form.alias("form"), F.when(cut_form, at["first"]).alias("prefix_chars"),
        F.when(cut_form, at["second"] - at["first"]).alias("middle_chars"),
        F.when(form == "psm", F.concat(prefix, suffix, middle)).when(form == "spm", F.concat(suffix, prefix, middle))
        .otherwise(whole).alias("output")))


def middle_texts(spark: SparkSession, tables: str) -> DataFrame:
    """How every document is rearranged, with digests of its output and of the text restored from it."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    filled = fill_in_middle(docs).select("doc_id", "filled.*")
    return filled.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                         F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
