"""Words of many texts at once, as NumPy arrays over the bytes of an Arrow column.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Words are named by 64-bit hashes: a polynomial
over their bytes, then a bit mix.  Two different words share a hash about once
in 2**64 pairs, so counts by hash equal counts by word for any real corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text that are turned into arrays together; a longer text stands alone.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_STEP = np.uint64(0xD6E8FEB86659FD93)

_BYTE = np.arange(256, dtype=np.uint8)
IS_SPACE = (_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D))
LOWER = np.where((_BYTE >= 0x41) & (_BYTE <= 0x5A), _BYTE + 32, _BYTE).astype(np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (one to one)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: Bytes that end a word of letters and digits; characters beyond ASCII count as letters.
IS_MARK = ~((LOWER >= 0x61) & (LOWER <= 0x7A) | (_BYTE >= 0x30) & (_BYTE <= 0x39) | (_BYTE >= 0x80))


def _letters(lower: bool) -> np.ndarray:
    """One random-looking value per byte."""
    value = mixed(np.arange(1, 257, dtype=np.uint64))
    return value[LOWER] if lower else value


_LETTERS = {True: _letters(True), False: _letters(False)}


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        x = np.full(n, base, dtype=np.uint64)
        x[0] = 1
        both.append(np.multiply.accumulate(x))
    return both[0], both[1]


class Words(NamedTuple):
    """Words of consecutive texts: text i has hashes[bounds[i]:bounds[i + 1]]."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray  # of each word in data
    data: np.ndarray  # the texts' bytes
    offsets: np.ndarray  # of each text in data


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into runs of texts of about `most` bytes: (first row, run)."""
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield at, texts.slice(at, end - at)
        at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column without nulls, and each text's offset in them."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def words(texts: pa.Array, lower: bool = True, between: np.ndarray = IS_SPACE) -> Words:
    """Hash every word of the texts (no nulls); `lower` folds A-Z first, and
    `between` tells which bytes lie between words."""
    data, offsets = text_bytes(texts)
    if not len(data):
        nothing = np.zeros(0, np.int64)
        return Words(nothing.astype(np.uint64), np.zeros(len(texts) + 1, np.int64), nothing, data, offsets)
    inside = ~between[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begin = offsets[:-1][offsets[:-1] < len(data)]
    first[begin] = inside[begin]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), bounds, starts, data, offsets)
    power, inverse = _powers(max(SLICE_BYTES, 1 << (len(data) - 1).bit_length()))
    value = _LETTERS[lower][data]
    value *= power[: len(data)]
    value *= inside
    hashes = np.add.reduceat(value, starts)
    hashes *= inverse[starts]
    return Words(mixed(hashes), bounds, starts, data, offsets)


def sums(of: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of a per-byte or per-word array over each text."""
    total = np.concatenate([[0], np.cumsum(of, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n neighbours, named by its first one."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = hashes[: len(hashes) - n + 1].copy()
    for k in range(1, n):
        out *= _STEP
        out += hashes[k : len(hashes) - n + 1 + k]
    return mixed(out + np.uint64(n))


def distinct(values: np.ndarray) -> np.ndarray:
    """Ascending different values, by sorting: fast on small arrays, and with
    little more memory than the values themselves on large ones."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def find(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted value among ascending ones.  Looking up in order
    keeps to the same part of a large array."""
    order = np.argsort(wanted)
    at = np.empty(len(wanted), np.int64)
    at[order] = np.searchsorted(values, wanted[order])
    return at


def packed(values: np.ndarray) -> bytes:
    """Integers as byte planes: small values and steps leave planes of zeros,
    which shuffles compress to nothing."""
    return np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """Inverse of `packed`."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
