"""Canonical length-limited Huffman codes over integer symbols, coded and decoded in NumPy.

Codes are written most significant bit first.  A checkpoint holds the bit offset
of every ``LANE``-th symbol, so all lanes of a block decode side by side, one table
look-up for each symbol.
"""

from __future__ import annotations

import numpy as np

LANE = 256


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """The optimal code length of each symbol under a limit of ``longest`` bits; 0 where the count is 0."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols need codes of over {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    levels, items = [np.ones(len(order), bool)], weights
    for _ in range(longest - 1):
        pairs = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        at = np.argsort(both, kind="stable")
        levels.append(at < len(order))
        items = both[at]
    take = 2 * len(order) - 2
    for single in reversed(levels):
        singles = int(single[:take].sum())
        lengths[order[:singles]] += 1
        take = 2 * (take - singles)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    codes = np.zeros(len(lengths), dtype=np.uint64)
    if len(order):
        own = lengths[order]
        steps = (1 << (own.max() - own)).astype(np.uint64)
        codes[order] = (np.cumsum(steps) - steps) >> (own.max() - own).astype(np.uint64)
    return codes


def encode(symbols: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The packed bits of ``symbols``, and the bit offset of every ``LANE``-th of them."""
    own = lengths[symbols]
    ends = np.cumsum(own)
    starts = ends - own
    word = starts >> 5
    high = codes[symbols] << (64 - (starts & 31) - own).astype(np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    joined = np.add.reduceat(high, first) if len(symbols) else np.zeros(0, np.uint64)
    out = np.zeros((int(ends[-1]) + 31 >> 5 if len(symbols) else 0) + 2, dtype=np.uint64)
    out[word[first]] = joined >> np.uint64(32)
    out[word[first] + 1] += joined & np.uint64(0xFFFFFFFF)
    return out.astype(">u4").tobytes(), starts[::LANE]


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For every run of as many bits as the longest code: the symbol it begins with, and that code's length."""
    widest = int(lengths.max(initial=1))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = 1 << (widest - lengths[order])
    symbol, size = np.zeros(1 << widest, np.uint32), np.ones(1 << widest, np.int64)
    symbol[:spans.sum()], size[:spans.sum()] = np.repeat(order, spans), np.repeat(lengths[order], spans)
    return symbol, size, widest


def decode(bits: bytes, marks: np.ndarray, counts: np.ndarray, table: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """The symbols of all lanes in order; lane i starts at bit ``marks[i]`` and holds ``counts[i]`` symbols."""
    symbol, size, widest = table
    windows = np.ndarray((len(bits) - 3,), dtype=">u4", buffer=bits, strides=(1,))
    out = np.zeros((len(marks), LANE), dtype=np.uint32)
    at, live = marks.astype(np.int64), np.arange(len(marks))
    for step in range(int(counts.max(initial=0))):
        if counts[live].min() <= step:
            live = live[counts[live] > step]
        here = at[live]
        seen = windows[here >> 3].astype(np.int64) << (here & 7) & 0xFFFFFFFF
        found = seen >> (32 - widest)
        out[live, step] = symbol[found]
        at[live] = here + size[found]
    return out[np.arange(LANE) < counts[:, None]]
