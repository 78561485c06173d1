"""Hashes of words and word sequences, computed with NumPy over Arrow string buffers.

Words are runs of anything but space, tab, line feed, vertical tab, form feed and
carriage return. Every function works on a block of whole documents at once; a
sequence never crosses from one document into the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
SEPARATORS = b" \t\n\v\f\r"


class WordBlock(NamedTuple):
    """Words of some consecutive documents of a batch."""

    first: int            # index of the first document in the batch
    hashes: np.ndarray    # one 64-bit hash per word
    bounds: np.ndarray    # words of document i are hashes[bounds[i]:bounds[i + 1]]
    starts: np.ndarray    # byte position of each word in ``data``
    ends: np.ndarray      # byte position after each word
    data: np.ndarray      # UTF-8 bytes of the documents


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, the finaliser of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


@lru_cache
def _byte_tables(fold_case: bool, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The value of each byte in a hash, and whether it belongs to a word."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        values[65:91] = values[97:123]
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    return np.where(inside, values, np.uint64(0)), inside


_powers: list[np.ndarray] = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, 2 * BLOCK_BYTES)
        for i, base in enumerate((_BASE, _INVERSE)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and document offsets of a string column; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    ends = ends[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw, ends


def word_blocks(texts: pa.Array, fold_case: bool = False, separators: bytes = SEPARATORS) -> Iterator[WordBlock]:
    """Hash every word of a string column, in blocks of about ``BLOCK_BYTES``.

    A block holds at least one whole document, however long. ``fold_case`` treats
    A-Z as a-z.
    """
    if len(texts) == 0:
        return
    raw, ends = text_buffers(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield _hash_block(first, raw[ends[first]:ends[last]],
                          ends[first:last + 1] - ends[first], *_byte_tables(fold_case, separators))
        first = last


def _hash_block(first: int, data: np.ndarray, offsets: np.ndarray,
                values: np.ndarray, is_word: np.ndarray) -> WordBlock:
    n = len(data)
    if n == 0:
        none = np.zeros(0, dtype=np.int64)
        return WordBlock(first, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64),
                         none, none, data)
    inside = is_word[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:n]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:] | edge[1:n]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    bounds = np.searchsorted(starts, offsets)
    if len(starts) == 0:
        return WordBlock(first, np.zeros(0, np.uint64), bounds, starts, ends, data)
    powers, inverses = _power_tables(n)
    sums = np.add.reduceat(values[data] * powers[:n], starts)
    return WordBlock(first, mix(sums * inverses[starts]), bounds, starts, ends, data)


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive words: element i covers words i to i + n - 1.

    Built by doubling, so the cost grows with log2(n). Sequences that cross a
    document boundary are included; callers take those inside their bounds.
    """
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64)
    hashes, width = words, 1
    while width < n:
        step = min(width, n - width)
        hashes = mix(hashes[:-step] * _BASE + hashes[step:] + np.uint64(step))
        width += step
    return hashes
