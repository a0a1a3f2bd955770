"""Words of Arrow string columns, found a block of texts at a time.

Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
Every function takes a null text for an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes worked on at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 21


def plain_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column as one array."""
    joined = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return pa.concat_arrays(joined.chunks) if isinstance(joined, pa.ChunkedArray) else joined


def row_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """(first row, row after the last) of blocks of about ``block_bytes``."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    first = 0
    while first < len(ends):
        before = ends[first] - sizes[first]
        last = max(first + 1, int(np.searchsorted(ends, before + block_bytes, side="right")))
        yield first, last
        first = last


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Where each row's words begin (and, last, where all end), and the words of all rows."""
    rows = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, offsets = rows.flatten(), rows.offsets.to_numpy().astype(np.int64)
    full = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    return before[offsets - offsets[0]], words.filter(full)


def number_words(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The number of each word in the array of distinct words that comes second."""
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary
