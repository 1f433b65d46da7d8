"""Word hashes of whole Arrow string columns, computed on their bytes with numpy.

Used inside tasks by the operators that need every word of every text: no
Python object is made per word. Letters A-Z count as lower case; words are runs
of bytes other than ASCII white space. Memory beyond the column itself is
bounded by the block of bytes hashed at a time (or the longest single word).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, count: int) -> np.ndarray:
    """The first powers of ``base``; those for one block are kept."""
    known = _KEPT.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, _BLOCK + 1), base, dtype=np.uint64)
        known[0] = 1
        known = np.cumprod(known)
        if count <= 8 * _BLOCK:
            _KEPT[base] = known
    return known[:count]


_KEPT: dict[int, np.ndarray] = {}


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased UTF-8 bytes of all texts, and where each text starts (one more entry ends the last)."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if len(column) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    raw = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return _LOWER[raw], offsets - offsets[0]


def word_bounds(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each text the number of its first word (one more entry ends the last)."""
    gap = _SPACE[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~gap
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    edges = rows[(rows > 0) & (rows < len(data))]
    begin[edges] |= inside[edges]
    finish = np.zeros(len(data) + 1, dtype=bool)
    finish[1:] = inside[:-1] & ~inside[1:]
    finish[edges] |= inside[edges - 1]
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(finish), np.searchsorted(starts, rows)


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes (a polynomial over them, from prefix sums); runs may overlap or be empty."""
    power, inverse = _powers(_BASE, len(data) + 1), _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[:-1], out=total[1:])
    return mixed((total[ends] - total[starts]) * inverse[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word, block by block."""
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + _BLOCK, side="right")))
        out[first:last] = run_hashes(data[low:ends[last - 1]], starts[first:last] - low, ends[first:last] - low)
        first = last
    return out


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column, and for each text the number of its first word."""
    data, rows = text_bytes(column)
    starts, ends, first = word_bounds(data, rows)
    return word_hashes(data, starts, ends), first


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words, in order; of the whole sequence, if it is shorter; none without words."""
    if len(words) == 0:
        return words
    width = min(width, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + words[i:len(words) - width + 1 + i]
    return mixed(total + np.uint64(width))
