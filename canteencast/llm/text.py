"""Vectorised reading of words from Arrow text columns.

A word is a run of bytes other than the ASCII white space characters (space and
``\\t\\n\\v\\f\\r``).  Words are represented by 64-bit hashes of their UTF-8 bytes, equal on
every machine, so that whole batches of text are handled with numpy and no object per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_HASH_BLOCK = 1 << 17


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_WORD_CODES = np.where(_IS_SPACE, np.uint64(0), _BYTE_CODES)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, at = np.cumsum(lengths, dtype=np.int64), 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all rows of a text or binary column end to end, and the offset of each row (null: empty)."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or len(offsets) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words(NamedTuple):
    """Words of many texts: text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        """The text that each word stands in."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = ~_IS_SPACE[data]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[heads], last[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    """64-bit hash of the bytes from each start to the next: a scrambled polynomial in their codes.

    The bytes are taken in blocks that fit a processor's cache.
    """
    out, ends, a = np.empty(len(starts), np.uint64), np.append(starts[1:], len(data)), 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + _HASH_BLOCK)))
        inner, gaps = starts[a:b] - starts[a], ends[a:b] - starts[a:b]
        terms = codes[data[starts[a]:ends[b - 1]]]
        powers = np.full(int(gaps.max()), _STEP | np.uint64(1))
        powers[0] = 1
        terms *= np.multiply.accumulate(powers)[np.arange(len(terms)) - np.repeat(inner, gaps)]
        out[a:b] = np.add.reduceat(terms, inner)
        a = b
    return mix(out)


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """64-bit hash of each word; the white space after it has no weight."""
    return hash_spans(data, words.starts, _WORD_CODES)


def hash_grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, over text boundaries too."""
    count = max(0, len(hashes) - size + 1)
    out, factor = np.zeros(count, np.uint64), 1
    for i in range(size):
        out += hashes[i:i + count] * np.uint64(factor)
        factor = factor * 0xD6E8FEB86659FD93 % 2 ** 64
    return mix(out)


def gram_places(bounds: np.ndarray, size: int) -> np.ndarray:
    """True for each run of ``size`` words that lies within one text."""
    count = max(0, int(bounds[-1]) - size + 1)
    whole = np.ones(count, bool)
    for i in range(1, size):
        cut = bounds[1:-1] - i
        whole[cut[(cut >= 0) & (cut < count)]] = False
    return whole
