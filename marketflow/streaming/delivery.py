"""Counting each delivered record once, however often it is delivered.

Which offsets were counted is kept as one compressed bitmap for every 65,536
offsets of a topic partition. Where offsets have no gaps a full bitmap takes a few
dozen bytes, so the state grows by less than one byte for a thousand records.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Offsets in one bitmap.
BITMAP_OFFSETS = 1 << 16


def read_bitmap(packed: bytes | None) -> np.ndarray:
    if packed is None:
        return np.zeros(BITMAP_OFFSETS, bool)
    return np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8)).view(bool)


def write_bitmap(seen: np.ndarray) -> bytes:
    return zlib.compress(np.packbits(seen).tobytes())


def _count_new(columns: list[str]) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    def count(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = read_bitmap(state.get[0] if state.exists else None)
        for rows in batches:
            at = rows["offset"].to_numpy() % BITMAP_OFFSETS
            _, first = np.unique(at, return_index=True)
            first = first[~seen[at[first]]]
            seen[at[first]] = True
            # Records without a value in a column count for nothing, but were delivered.
            yield rows.iloc[first].groupby(columns, as_index=False).size().rename(columns={"size": "records"})
        state.update((write_bitmap(seen),))

    return count


def count_once(records: DataFrame, columns: list[str]) -> DataFrame:
    """Numbers of ``records`` by ``columns`` that a stream delivers for the first time.

    ``records`` are all of a topic's records with ``topic``, ``partition`` and ``offset``; those with a null in
    one of the columns are not counted. Sum the numbers to get totals."""
    schema = ", ".join(f"`{name}` {records.schema[name].dataType.simpleString()}" for name in columns)
    ranges = records.select("topic", "partition", F.floor(F.col("offset") / BITMAP_OFFSETS).alias("range"), "offset", *columns)
    return ranges.groupBy("topic", "partition", "range").applyInPandasWithState(
        _count_new(columns), f"{schema}, records bigint", "seen binary", "append", GroupStateTimeout.NoTimeout)
