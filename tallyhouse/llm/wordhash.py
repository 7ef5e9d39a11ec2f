"""Hashes of all words of many texts at once, without a Python object per word."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 2**64)
BYTES = np.random.default_rng(20240301).integers(1, 2**63, 256, np.uint64)
BYTES[ord("A"):ord("Z") + 1] = BYTES[ord("a"):ord("z") + 1]
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False
LETTERS = np.zeros(256, bool)
LETTERS[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(128, 256)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    steps = np.full(1 << bits, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of an Arrow string column, and where each text starts, with the end as last number."""
    column = column.cast(pa.large_string())
    lengths = pa.compute.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    data = b"".join(x.as_buffer() for x in column if x.is_valid)
    return np.frombuffer(data, np.uint8), starts


def _hashed(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running totals of a polynomial over all bytes, and the factor that makes a part independent of its place."""
    bits = max(21, int(data.size).bit_length())
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[data] * _powers(BASE, bits)[:data.size])])
    return total, _powers(INVERSE, bits)


def runs(data: np.ndarray, starts: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Longest runs of bytes of ``kind``, never over the end of a text: where each begins and ends."""
    inside = kind[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = starts[1:-1][starts[1:-1] < data.size]
    first[borders] = inside[borders]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(data: np.ndarray, starts: np.ndarray, kind: np.ndarray, grams: int = 0) -> tuple[np.ndarray, ...]:
    """First byte and hash of each of the :func:`runs`.

    With ``grams``, also the first byte and hash of every part of so many bytes inside a run. The hashes take A to Z as
    a to z.
    """
    a, b = runs(data, starts, kind)
    total, factor = _hashed(data)
    found = a, mixed((total[b] - total[a]) * factor[a])
    if not grams:
        return found
    lengths = np.maximum(b - a - grams + 1, 0)
    shift = np.cumsum(lengths) - lengths
    part = np.repeat(a - shift, lengths) + np.arange(lengths.sum())
    return *found, part, mixed((total[part + grams] - total[part]) * factor[part] + np.uint64(grams))


def text_of(starts: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Number of the text that holds each byte."""
    return np.searchsorted(starts, at, side="right") - 1
