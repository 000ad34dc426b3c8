"""Packing documents into training sequences of fixed size with little padding.

Texts longer than a sequence are cut into full pieces and a rest.  Pieces are
dealt into groups of bounded size; each group starts from best fit and then
improves by local search: it takes its emptiest bins and moves or exchanges
pieces with fuller ones (one for none, one for one, two for one), always
raising the sum of squared fills, until bins run empty.  Bins that stay
underfull meet those of other groups in a second round.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm import tokens
from kiln.llm.common import text_slices, written


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: each item, largest first, goes where it leaves the least room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: some bin has r left
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[b].append(item)
        else:
            room, b = capacity, len(bins)
            bins.append([item])
        by_room[room - size].append(b)
        rooms |= 1 << (room - size)
    return bins


def _best_exchange(giver: list[int], taker: list[int], room: int) -> tuple[tuple[int, ...], int] | None:
    """The lengths to move that fill ``taker`` most: one or two given, and one taken back or 0.

    Both lists hold the different lengths in a bin, and how often each stands there does
    not matter but for two of one length, which the giver lists twice.  The giver is the
    emptier bin, so the sum of squared fills grows.
    """
    best, move = 0, None
    for i, a in enumerate(giver):
        for back in (0, *taker):
            gain = a - back
            if best < gain <= room:
                best, move = gain, ((a,), back)
            if gain < room:
                for b in giver[i + 1:]:
                    if best < gain + b <= room:
                        best, move = gain + b, ((a, b), back)
        if best == room:
            break
    return move


def _lengths(items: list[int], sizes: list[int], twice: bool) -> tuple[int, ...]:
    counts = Counter(sizes[i] for i in items)
    return tuple(size for size in sorted(counts) for _ in range(min(counts[size], 1 + twice)))


def local_search(bins: list[list[int]], sizes: list[int], capacity: int) -> list[list[int]]:
    """Empty the least filled bins into others until no exchange is left; never uses more bins.

    Each bin may exchange with every fuller one.  ``takes`` tells, for each total of one or
    two lengths, which bins it fills further, for nothing or for one piece back.  A bin
    without an exchange is so passed over without trying the others one by one.
    """
    fill = [sum(sizes[i] for i in items) for items in bins]
    given = [_lengths(items, sizes, True) for items in bins]
    taken = [_lengths(items, sizes, False) for items in bins]
    spare = sum(capacity - f for f in fill if f)  # under one capacity: no bin could be emptied
    changed = True
    while changed and spare >= capacity:
        changed = False
        part = sorted((b for b in range(len(bins)) if 0 < fill[b] < capacity), key=lambda b: (fill[b], b))
        takes = np.zeros((capacity + 1, len(part)), dtype=bool)
        for at, b in enumerate(part):
            _note_totals(takes[:, at], taken[b], capacity - fill[b])
        takers = takes.sum(axis=1)  # how many bins after the current one take each total
        vain: set[tuple] = set()  # lengths of bins that found no exchange since the last one made
        for at, giver in enumerate(part):
            takers -= takes[:, at]
            while bins[giver] and given[giver] not in vain and spare >= capacity:
                totals = np.array(_totals(given[giver]))
                open_totals = totals[takers[totals] > 0]
                if not len(open_totals):
                    vain.add(given[giver])
                    break
                to = at + 1 + int(np.flatnonzero(takes[open_totals.max(), at + 1:])[-1])
                taker = part[to]
                given_up, back = _best_exchange(given[giver], taken[taker], capacity - fill[taker])
                for source, target, lengths in ((giver, taker, given_up), (taker, giver, (back,))):
                    for length in filter(None, lengths):
                        item = next(i for i in bins[source] if sizes[i] == length)
                        bins[source].remove(item)
                        bins[target].append(item)
                for b in (giver, taker):
                    fill[b] = sum(sizes[i] for i in bins[b])
                    given[b], taken[b] = _lengths(bins[b], sizes, True), _lengths(bins[b], sizes, False)
                takers -= takes[:, to]
                _note_totals(takes[:, to], taken[taker], capacity - fill[taker])
                takers += takes[:, to]
                vain.clear()
                changed = True
            if not bins[giver]:
                spare -= capacity
    return [b for b in bins if b]


def _note_totals(takes: np.ndarray, taken: tuple[int, ...], room: int) -> None:
    """Mark the totals that fill a bin with ``room`` further: they are larger than what comes back, by ``room`` at most."""
    takes[:] = False
    for back in (0, *taken):
        takes[back + 1:back + room + 1] = True


def _totals(given: tuple[int, ...]) -> list[int]:
    """The lengths of a bin and the sums of two of them."""
    return list({*given, *(a + b for i, a in enumerate(given) for b in given[i + 1:])})


def _pack_group(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], kind="stable").reset_index(drop=True)
    sizes = rows["length"].tolist()
    if (rows["bin"] >= 0).all():
        bins = [list(x) for _, x in sorted(rows.groupby("bin").indices.items())]
    else:
        bins = best_fit(sizes, capacity)
    bins = local_search(bins, sizes, capacity)
    order = np.array([i for b in bins for i in b], dtype=np.int64)
    number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
    rows = rows.iloc[order].reset_index(drop=True)
    length = rows["length"].to_numpy()
    before = np.cumsum(length) - length
    first = np.flatnonzero(np.diff(number, prepend=-1))
    rows["offset"] = before - np.repeat(before[first], np.diff(np.append(first, len(rows))))
    rows["bin"] = rows["group"].to_numpy() * (1 << 32) + number
    total = np.bincount(number, weights=length)
    rows["full"] = total[number] == capacity
    return rows


_PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Each document's ids with ``end_id`` after them, cut into pieces of at most ``capacity``; null text is empty."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = 4 * capacity
        for batch in batches:
            names = batch.column(0).to_pylist()
            for first, texts in text_slices(batch.column(1)):
                rows = []
                for k, ids in enumerate(tokens.encoder(tokenizer).encode(texts, end_id).to_pylist(), first):
                    rows += [(names[k], p, at // 4, len(ids[at:at + width]) // 4, zlib.crc32(ids[at:at + width]))
                             for p, at in enumerate(range(0, len(ids), width))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), *[pa.int64()] * 3), strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECE)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, group_pieces: int = 20_000) -> DataFrame:
    """Where each piece goes: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``start`` is the piece's place in its document's ids, ``offset`` its place in the
    sequence; a sequence's pieces follow each other without gaps.  A group holds
    about ``group_pieces`` pieces at any corpus size.  Repeated rows are packed as
    often as they come; a null doc_id stays null; an empty table gives no rows.
    """
    schema = _PIECE + ", bin bigint, `group` bigint, offset bigint, full boolean"

    def grouped(rows: DataFrame, key) -> DataFrame:
        groups = rows.count() // group_pieces + 1
        rows = rows.withColumn("group", F.pmod(key, F.lit(groups)))
        return rows.select(*(c for c in ("doc_id", "piece", "start", "length", "ids_crc32", "bin", "group"))).groupBy(
            "group").applyInPandas(lambda g: _pack_group(g, capacity), schema)

    cut = written(pieces(docs, tokenizer, capacity), "pieces")
    once = written(grouped(cut.withColumn("bin", F.lit(-1).cast("bigint")), F.xxhash64("doc_id", "piece", "ids_crc32")), "packed")
    again = grouped(once.where("not full"), F.xxhash64("bin"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return (once.where("full").select(*columns, (F.col("bin") * 2).alias("sequence_id"), "offset")
            .unionByName(again.select(*columns, (F.col("bin") * 2 + 1).alias("sequence_id"), "offset")))
