"""Words of many texts at once, as numpy arrays over an Arrow column.

Texts are read as UTF-8 bytes straight from the Arrow buffers, so finding and
hashing words costs a few array passes and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# White space that parts words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# Texts are handled in slices of about this many bytes; working arrays take some 60 times as much.
SLICE_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MASK64 = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (multiply and shift, one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_BASE = int(_ODD)
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Words:
    """Words of a slice of texts, in order: byte range in ``data``, text number and hash."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    code: np.ndarray
    first: np.ndarray  # index of each text's first word, with the number of words last


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes; yields (row, part)."""
    if len(column) == 0:
        return
    ends = np.cumsum(np.diff(_offsets(column)))
    row = 0
    while row < len(column):
        base = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield row, column.slice(row, stop - row)
        row = stop


def _offsets(column: pa.Array) -> np.ndarray:
    width = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    raw = np.frombuffer(column.buffers()[1], width)
    return raw[column.offset : column.offset + len(column) + 1].astype(np.int64)


def words_of(column: pa.Array, lower: bool = False) -> Words:
    """Find the words of each text; a null text has none. ``lower`` folds A-Z only."""
    offsets = _offsets(column)
    buffer = column.buffers()[2]
    raw = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    data = raw[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    solid = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)  # a text begins here, or the data ends
    edge[offsets] = True
    before = np.concatenate(([False], solid[:-1])) if len(data) else solid
    after = np.concatenate((solid[1:], [False])) if len(data) else solid
    start = np.flatnonzero(solid & (~before | edge[:-1]))
    end = np.flatnonzero(solid & (~after | edge[1:])) + 1
    # Hash of bytes b0 b1 ..: sum of code(b_i) * base^i, taken from running sums and scaled back.
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * _powers(_BASE, len(data)), out=running[1:])
    code = mix((running[end] - running[start]) * _powers(_BASE_INVERSE, len(data) + 1)[start])
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(column)), np.diff(first))
    return Words(data, start, end, text, code, first)


def runs(code: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive word hashes, by position of the first."""
    count = len(code) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(length):
        out = out * _ODD + code[i : i + count]
    return mix(out)
