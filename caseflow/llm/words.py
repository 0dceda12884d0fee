"""Vectorized word hashing over Arrow text columns.

A word is a run of characters other than space, tab, newline, vertical tab, form feed and carriage
return, taken unchanged. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are hashed in chunks of about this many bytes; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words of a run of texts: UTF-8 bytes, word bounds in them, each text's first word, word hashes."""

    first_row: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows in them; null rows are empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.empty(0, np.uint8)
    return data, offsets


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``size`` bytes each."""
    row, n = 0, len(offsets) - 1
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        end = min(n, max(row + 1, end))
        yield row, end
        row = end


def hashed_words(column: pa.Array) -> Iterator[Words]:
    """The words of a text column with 64-bit hashes, a chunk of rows at a time."""
    data, offsets = text_bytes(column)
    separator = np.zeros(256, bool)
    separator[[32, *range(9, 14)]] = True
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    power = inverse = np.empty(0, np.uint64)
    for row, end in chunks(offsets):
        part = data[offsets[row] : offsets[end]]
        at = offsets[row : end + 1] - offsets[row]
        n = len(part)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = ~separator[part]
        begins = inside[1:-1] & ~inside[:-2]
        stops = inside[1:-1] & ~inside[2:]
        edges = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < n)]
        begins[edges] |= inside[edges + 1]
        stops[edges - 1] |= inside[edges]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        if n > len(power):
            power, inverse = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes[part] * power[:n], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
        yield Words(row, part, starts, ends, np.searchsorted(starts, at), hashes)


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words, whatever texts they lie in."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + hashes[i : i + count]
    return mix(out)


def windows_inside(bounds: np.ndarray, n: int) -> np.ndarray:
    """First words of the runs of ``n`` words that lie in one text; ``bounds`` as in :class:`Words`."""
    total = int(bounds[-1]) - n + 1
    inside = np.ones(max(0, total), bool)
    for i in range(1, n):
        cut = bounds[1:-1] - i
        inside[cut[(cut >= 0) & (cut < len(inside))]] = False
    return np.flatnonzero(inside)
