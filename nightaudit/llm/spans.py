"""Words of many texts at once, as byte ranges of one array.

Numpy then works on thousands of texts in a single call, in slices of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A-Z written as a-z; all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Words:
    """Words of ``count`` texts: word i is ``data[starts[i]:ends[i]]`` and belongs to text ``text[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    count: int


def text_slices(column: pa.Array, limit: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The column in slices of about ``limit`` bytes: first row, bytes, and where each text starts and the last ends.

    A longer text is a slice of its own; null counts as empty.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> Words:
    """Runs of bytes that ``letters`` marks, in lower case; a word never runs on into the next text."""
    inside = np.zeros(len(data) + 2, bool)
    np.take(letters, data, out=inside[1:-1])
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    between = offsets[1:-1]
    between = between[inside[between] & inside[between + 1]]  # one text's last word touches the next text's first
    starts[between] = ends[between] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(LOWER[data], starts, ends, np.searchsorted(offsets, starts, "right") - 1, len(offsets) - 1)
