"""Words of whole texts as numpy arrays, a block of documents at a time.

An Arrow string column keeps its texts in one run of UTF-8 bytes. Working on those bytes finds and
hashes the words of many documents in a few array operations instead of one Python step per word.
Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return;
A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes worked on at once. The arrays made on the way take about 30 times as much.
BLOCK_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: A random odd 64-bit number for each byte value; a capital A-Z has that of its small letter.
_BYTE_CODE = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODE[ord("A") : ord("Z") + 1] = _BYTE_CODE[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a multiply-and-shift finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """base ** 0, base ** 1, ... modulo 2 ** 64, kept for the longest block so far."""

    def __init__(self, base: int):
        self.base, self.values = base, np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.values) < n:
            step = np.uint64(pow(self.base, len(self.values), 1 << 64))
            self.values = np.concatenate([self.values, self.values * step])
        return self.values[:n]


_RISING, _FALLING = _Powers(_BASE), _Powers(_BASE_INVERSE)


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks: (first row, bytes, row boundaries within the bytes).

    A block ends before the row that would take it over ``block_bytes``; a longer text gets a
    block of its own. A null text counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, dtype=np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + block_bytes, side="right")) - 1
        last = min(n, max(first + 1, last))
        yield first, raw[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def word_hashes(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block in reading order, and where each row's words begin.

    A word's hash is a polynomial over its bytes, taken from one running sum over the block.
    """
    n = len(raw)
    if not n:
        return np.empty(0, dtype=np.uint64), np.zeros(len(bounds), dtype=np.int64)
    inside = ~_SPACE[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    row_starts = bounds[:-1][bounds[:-1] < n]
    begins[row_starts] = inside[row_starts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODE[raw] * _RISING.upto(n), out=total[1:])
    hashes = mix((total[end] - total[start]) * _FALLING.upto(n)[start] + (end - start).astype(np.uint64))
    return hashes, np.searchsorted(start, bounds)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct hashes of its runs of ``width`` words) for each row.

    A text with fewer words has its whole sequence as its only run; one without words has none.
    """
    for first, raw, bounds in text_blocks(texts):
        words, at = word_hashes(raw, bounds)
        runs = _fold(words, max(0, len(words) - width + 1), width)
        for i in range(len(bounds) - 1):
            a, b = int(at[i]), int(at[i + 1])
            if b - a >= width:
                own = np.sort(runs[a : b - width + 1])
                yield first + i, own[np.concatenate([_TRUE, own[1:] != own[:-1]])]
            else:
                yield first + i, _fold(words[a:b], min(1, b - a), b - a)


_TRUE = np.ones(1, dtype=bool)


def _fold(words: np.ndarray, n: int, width: int) -> np.ndarray:
    """Hashes of the first n runs of ``width`` words."""
    runs = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        runs = mix(runs * np.uint64(3) + words[k : k + n])
    return runs
