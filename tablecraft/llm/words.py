r"""Words of text columns as hashes, computed with numpy over whole Arrow batches.

A word is a run of characters other than space and ``\t\n\v\f\r``, with A-Z
lower-cased. Hashes come from prefix sums of a polynomial over the bytes, so
the cost is a few array passes a byte and no Python step a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text in one part; a longer text is a part of its own.
PART_BYTES = 4 << 20
_WINDOW = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    return tuple(np.multiply.accumulate(np.array([1] + [b] * (size - 1), np.uint64))
                 for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


class Words:
    """The words of some consecutive rows.

    ``hashes`` has one entry a word; row i has the words ``splits[i]`` to
    ``splits[i + 1]``. ``starts`` and ``ends`` are byte positions in ``data``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = _LOWER[data]
        solid = ~_BLANK[data]
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1]
        last[:-1] &= ~solid[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        first[edges] |= solid[edges]
        last[edges - 1] |= solid[edges - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.splits = np.searchsorted(self.starts, offsets)
        self.hashes = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(self.starts):
            end = max(at + 1, int(np.searchsorted(self.ends, self.starts[at] + _WINDOW, "right")))
            low, high = self.starts[at], self.ends[end - 1]
            powers, inverse = _powers(max(_WINDOW, 1 << int(high - low).bit_length()))
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum((self.data[low:high].astype(np.uint64) + np.uint64(1)) * powers[:high - low], out=sums[1:])
            start = self.starts[at:end] - low
            self.hashes[at:end] = (sums[self.ends[at:end] - low] - sums[start]) * inverse[start]
            at = end
        self.hashes = mix(self.hashes)


def text_parts(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Parts of a text column: first row, end row, bytes and row offsets. NULL is an empty text."""
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PART_BYTES, "right")) - 1)
        yield at, end, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def word_parts(column: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """The words of a text column, part by part: first row, end row, words."""
    for at, end, data, offsets in text_parts(column):
        yield at, end, Words(data, offsets)
