"""Words of whole Arrow batches as numpy arrays.

Texts of a batch lie in one UTF-8 buffer, so words, their hashes and hashes of
word windows come from a few vector operations over that buffer instead of a
Python loop over words.  A word is a run of bytes other than space, tab, line
feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer document is handled alone and whole.
SLICE_BYTES = 1 << 20

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _rng.integers(1, 2**64, size=256, dtype=np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[32, 9, 10, 11, 12, 13]] = False
_BASE = 0x9E3779B97F4A7C15 | 5


class Words(NamedTuple):
    """``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and ``end`` are byte offsets in ``data``."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def slices(batches: Iterator[pa.RecordBatch], *columns: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with at most ``limit`` bytes of text in ``columns``, or one longer row."""
    for batch in batches:
        sizes = sum(pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)
        ends, begin = np.cumsum(sizes), 0
        while begin < len(sizes):
            before = ends[begin - 1] if begin else 0
            stop = max(begin + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(begin, stop - begin)
            begin = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and the offset of each text's first byte (null: empty), with the total last."""
    texts = pa.concat_arrays([pc.fill_null(texts, "")]).cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    out = []
    for x in (base, pow(base, -1, 1 << 64)):
        p = np.full(size, x, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def span_codes(codes: np.ndarray, start: np.ndarray, end: np.ndarray, base: int = _BASE) -> np.ndarray:
    """A 64-bit hash of each sequence ``codes[start:end]``; equal sequences get equal hashes wherever they lie."""
    size = 1 << max(16, int(len(codes) + 1).bit_length())
    up, down = _powers(base, size)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def words(texts: pa.Array, fold_case: bool = False) -> Words:
    """The words of each text; with ``fold_case``, A-Z hash like a-z."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IS_WORD[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    codes = (_FOLDED_CODES if fold_case else _BYTE_CODES)[data]
    return Words(np.searchsorted(start, offsets), start, end, span_codes(codes, start, end), data)


def window_starts(first: np.ndarray, width: int) -> np.ndarray:
    """Indexes of the words that begin a window of ``width`` words within one text."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    skipped = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(first[:-1] - skipped, counts)
