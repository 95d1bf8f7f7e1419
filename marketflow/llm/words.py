"""Vectorised word and shingle hashing over batches of UTF-8 text.

A batch's texts lie end to end in one byte array, so hashing words is a few
array operations for thousands of documents. Words are runs of bytes other
than ASCII white space, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes hashed at once; a longer text is taken alone.
SLICE_BYTES = 1 << 17

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_SHINGLE = np.uint64(0xD6E8FEB86659FD93)

_CODES = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) \
    + np.uint64(1)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash multiplier's powers and their inverses modulo 2^64."""
    up, down = np.full(size, _MULTIPLIER, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(length, 2 * SLICE_BYTES).bit_length())


def prefix_hashes(data: np.ndarray, fold_case: bool) -> np.ndarray:
    """``h[i]`` is the polynomial hash of ``data[:i]``; differences of two
    entries, scaled by an inverse power, hash the bytes between them."""
    up, _ = powers(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _CODES)[data] * up[:len(data)], out=out[1:])
    return out


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of at most ``limit`` bytes (or one longer text), as
    (first row, bytes, offsets from 0). A null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1, first + 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every word's hash in text order, and where each text's words begin
    (one more entry than texts)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    borders = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    starts[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = prefix_hashes(data, fold_case=True)
    _, down = powers(len(data) + 1)
    return mix((sums[end] - sums[begin]) * down[begin]), np.searchsorted(begin, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and where each
    text's runs begin. A text with fewer words gives all of them as one run;
    one without words gives none."""
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    out_bounds = np.concatenate([[0], np.cumsum(runs)])
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    text = np.repeat(np.arange(len(counts)), runs)
    first = np.arange(out_bounds[-1]) - out_bounds[text] + bounds[text]
    left = np.minimum(counts[text], size)
    out = left.astype(np.uint64)
    for k in range(size):
        out = np.where(k < left, mix(out * _SHINGLE + padded[first + k]), out)
    return out, out_bounds
