"""Counts for billions of hashes, as arrays that workers map into memory.

Rows of whole numbers travel between tasks as compressed blocks, a few bytes to a row, each for one
shard of the hashes. What a shard adds up to is stored as a sorted array of hashes and one of values, in
files of a folder that all workers have mounted. A worker reads no more of them than it looks up.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = "shard int, block binary"
# Bytes of text whose hashes make up one shard.
SHARD_BYTES = 1 << 24


def shard_bits(docs: DataFrame, text: str = "text") -> int:
    """How many bits tell the shards apart that the texts' size asks for."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(int(size) // SHARD_BYTES, 1).bit_length()


def by_shard(blocks: DataFrame, bits: int) -> DataFrame:
    """Blocks with those of a shard behind each other in one task."""
    return blocks.repartition(1 << bits, "shard").sortWithinPartitions("shard")


def pack(*columns: np.ndarray) -> bytes:
    """Whole numbers from 0, the first column in rising order, as a few bytes a row."""
    first, *others = (column.astype(np.uint64) for column in columns)
    planes = [np.diff(first, prepend=np.uint64(0)), *others]
    raw = b"".join(plane.view(np.uint8).reshape(-1, 8).T.tobytes() for plane in planes)
    return len(first).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def unpack(block: bytes, columns: int) -> np.ndarray:
    """The columns given to :func:`pack`, as rows of an array."""
    size = int.from_bytes(block[:8], "little")
    raw = np.frombuffer(pa.decompress(block[8:], 8 * size * columns, codec="zstd", asbytes=True), np.uint8)
    out = raw.reshape(columns, 8, size).transpose(0, 2, 1).copy("C").view(np.uint64).reshape(columns, size)
    out[0] = np.cumsum(out[0], dtype=np.uint64)
    return out


def blocks(shards: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One block for each shard. Rows are in the order of their shards or not; the first column rises within each."""
    order = np.lexsort((columns[0], shards))
    shards, columns = shards[order], [column[order] for column in columns]
    cuts = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
    return pa.record_batch({"shard": pa.array(shards[cuts[:-1]], pa.int32()), "block": pa.array(
        [pack(*(column[a:b] for column in columns)) for a, b in zip(cuts, cuts[1:])], pa.binary())})


def per_shard(batches: Iterator[pa.RecordBatch], columns: int) -> Iterator[tuple[int, np.ndarray]]:
    """The rows of each shard; blocks of a shard follow each other."""
    held, current = [], None
    for batch in batches:
        for shard, block in zip(batch.column(0).to_pylist(), batch.column(1)):
            if held and shard != current:
                yield current, np.concatenate(held, axis=1)
                held = []
            current = shard
            held.append(unpack(block.as_py(), columns))
    if held:
        yield current, np.concatenate(held, axis=1)


def sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different keys in order, a row of each, and their summed values."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    return keys[order[starts]], order[starts], np.add.reduceat(values[..., order], starts, axis=-1)


def save(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array whole; a repeated task writes the same one again."""
    os.makedirs(folder, exist_ok=True)
    staged = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with open(staged, "wb") as out:
        np.save(out, array)
    os.replace(staged, f"{folder}/{name}.npy")


def local(folder: str) -> str:
    """The path under which workers open a shared folder."""
    path = folder.removeprefix("file:")
    if "://" in path:
        raise ValueError(f"Workers cannot map files of {folder} into memory: name a folder that all of them have mounted")
    return "/" + path.lstrip("/")


@lru_cache(maxsize=4096)
def _mapped(path: str) -> np.ndarray | None:
    return np.load(path, mmap_mode="r") if os.path.exists(path) else None


def look_up(folder: str, names: tuple[str, str], shards: np.ndarray, keys: np.ndarray, rows: int) -> np.ndarray:
    """The values of ``keys``, 0 for unknown ones, from the sorted arrays of their shards."""
    out = np.zeros((rows, len(keys)), np.int64)
    order = np.lexsort((keys, shards))
    cuts = np.flatnonzero(np.diff(shards[order], prepend=-1, append=-1))
    for a, b in zip(cuts, cuts[1:]):
        at, shard = order[a:b], shards[order[a]]
        known = _mapped(f"{folder}/{names[0]}-{shard}.npy")
        if known is not None:
            place = np.minimum(np.searchsorted(known, keys[at]), len(known) - 1)
            found = known[place] == keys[at]
            out[:, at[found]] = _mapped(f"{folder}/{names[1]}-{shard}.npy")[..., place[found]]
    return out
