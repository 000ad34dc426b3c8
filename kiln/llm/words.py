"""Words of many texts as 64-bit hashes, computed in NumPy over UTF-8 bytes.

A word is a run of anything but ASCII white space, with A-Z read as a-z.  Equal
words have equal hashes; different words differ but for a chance of about one in
2^64 for each pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT = 2 << 20  # bytes hashed at once


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTES[65:91] = _BYTES[97:123]
_BYTES[[9, 10, 11, 12, 13, 32]] = 0
_BASE = np.uint64(0xD1342543DE82EF95)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(n - 1, 0), _BASE)]), dtype=np.uint64)


_SHORT = _powers(256)


def _segment(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word in ``data``."""
    values = _BYTES[data]
    inside = values != 0
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    values = values[inside]
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(values)) - np.repeat(first, sizes)
    longest = int(sizes.max())
    values *= (_SHORT if longest <= len(_SHORT) else _powers(longest))[place]
    return mixed(np.add.reduceat(values, first)), starts


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of all texts in order, and how many each text has.  No text may be null."""
    lines = pc.binary_join_element_wise(texts.cast(pa.large_string()), *(pa.scalar(x, pa.large_string()) for x in ("", "\n")))
    ends = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset + 1:lines.offset + len(lines) + 1]
    data = np.frombuffer(lines.buffers()[2], np.uint8) if len(lines) else np.zeros(0, np.uint8)
    hashes, starts, at, size = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0, int(ends[-1]) if len(ends) else 0
    while at < size:
        to = min(size, at + SEGMENT)
        while to < size and _BYTES[data[to - 1]]:  # go on to the end of a word
            gaps = np.flatnonzero(_BYTES[data[to:to + 4096]] == 0)
            to = to + int(gaps[0]) + 1 if len(gaps) else min(size, to + 4096)
        found, where = _segment(data[at:to])
        hashes.append(found)
        starts.append(where + at)
        at = to
    starts = np.concatenate(starts)
    return np.concatenate(hashes), np.diff(np.searchsorted(starts, ends), prepend=0)
