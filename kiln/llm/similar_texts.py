"""Documents whose sets of word n-grams are similar, by a grouped prefix join.

A document's n-grams are ordered from rare to common.  Two sets with Jaccard
similarity of t or more then share an n-gram among the first few of each, its
prefix.  Documents of equal prefix and size form one group, so an n-gram is
matched between groups; groups that share one are expanded into their distinct
sets, and only set pairs that pass cheap bounds are compared exactly, on the texts.

A family of thousands of near copies would still give millions of pairs.  A first
pass therefore compares each n-gram's sets with a few of them only and joins what
is similar.  The second does so for the sets left over, with more partners each.  The
last pass compares every remaining pair of sets that are not yet connected, so no
component is missed and connected families cost nothing more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.common import text_slices, written
from kiln.llm.components import components
from kiln.llm.words import mixed, word_hashes

ORDER_BITS = 24  # size of the frequency table that orders n-grams: one byte for each of 2^24 hash ranges
SIEVE = 1 << 20  # hash places by which the scan drops most texts that no list names
PARTNERS = 12  # how many others a set of a large family meets in the first pass
TRIES = 200  # about how many others of its list a set left over is held against in the second pass
LOWEST = 16  # n-grams kept with each set to see where a pair first meets
# Packed prefixes keep so many bytes of each number.  Two that become equal only add candidates to compare.
GRAM_BYTES, GROUP_BYTES = 5, 6
_CHUNK = 1 << 16
_FAMILY = 8  # 64-bit words of a set's parity signature
_SIGNS = [f"s{i}" for i in range(_FAMILY)]


def ngram_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct word n-grams as sorted hashes; a shorter text is one n-gram, one without words none."""
    hashes, counts = word_hashes(texts)
    weights = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(len(hashes), np.uint64)
    for k, weight in enumerate(weights[:len(hashes)]):
        runs[:len(hashes) - k] += hashes[k:] * weight
    runs = mixed(runs)
    out = []
    for end, n in zip(np.cumsum(counts).tolist(), counts.tolist(), strict=True):
        if n >= size:
            out.append(np.unique(runs[end - n:end - size + 1]))
        else:
            own = hashes[end - n:end]
            out.append(mixed((own * weights[:n]).sum(keepdims=True) + np.uint64(n)) if n else own)
    return out


def _places(held: list[np.ndarray]) -> np.ndarray:
    at = (np.concatenate(held) >> np.uint64(64 - ORDER_BITS)).astype(np.int64)
    return np.bincount(at, minlength=1 << ORDER_BITS).astype("<u4")


def _frequency(docs: DataFrame, size: int) -> np.ndarray:
    """The order of magnitude of how many documents hold an n-gram of each hash range."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held = np.zeros(1 << ORDER_BITS, "<u4"), [np.zeros(0, np.uint64)]
        for batch in batches:
            for _, texts in text_slices(batch.column(0)):
                held += ngram_sets(texts, size)
                if sum(map(len, held)) > 2_000_000:
                    total += _places(held)
                    held = held[:1]
        total += _places(held)
        chunks = total.reshape(-1, _CHUNK)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(chunks)), pa.int64()),
                                          pa.array([zstandard.compress(c.tobytes(), 1) for c in chunks], pa.binary())],
                                         names=["chunk", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(_CHUNK, np.int64)
        for counts in rows["counts"]:
            total += np.frombuffer(zstandard.decompress(counts), "<u4")
        return pd.DataFrame({"chunk": rows["chunk"].iloc[:1], "level": [np.log2(total + 1).astype(np.uint8).tobytes()]})

    levels = np.zeros((1 << ORDER_BITS, ), np.uint8)
    for r in (docs.select("text").mapInArrow(count, "chunk bigint, counts binary")
              .groupBy("chunk").applyInPandas(add, "chunk bigint, level binary").collect()):
        levels[r.chunk * _CHUNK:(r.chunk + 1) * _CHUNK] = np.frombuffer(r.level, np.uint8)
    return levels


_SETS = ("doc_id bigint, n bigint, own bigint, `group` bigint, " + ", ".join(f"{s} bigint" for s in _SIGNS)
         + ", bucket bigint, grams binary, groups binary")


def _sets(docs: DataFrame, size: int, percent: int, levels: np.ndarray, buckets: int) -> DataFrame:
    """A row for each document (its set's size, hash, group and signature), and packed prefixes by bucket."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, groups = [], []
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                rows = np.zeros((len(texts), 3 + _FAMILY), np.uint64)
                for i, own in enumerate(ngram_sets(texts, size)):
                    if n := len(own):
                        level = levels[(own >> np.uint64(64 - ORDER_BITS)).astype(np.int64)]
                        prefix = own[np.argsort(level, kind="stable")[:n - -(-percent * n // 100) + 1]]
                        group = mixed(np.uint64(n) + mixed(prefix).sum(keepdims=True))[0] >> np.uint64(64 - 8 * GROUP_BYTES)
                        odd = np.bincount((own & np.uint64(64 * _FAMILY - 1)).astype(np.int64), minlength=64 * _FAMILY) & 1
                        rows[i, :3] = n, _set_number(own), group
                        rows[i, 3:] = np.packbits(odd.astype(bool)).view(np.uint64)
                        grams.append(prefix)
                        groups.append(np.full(len(prefix), group))
                rows = rows.view(np.int64)
                nothing = [pa.nulls(len(texts), t) for t in (pa.int64(), pa.binary(), pa.binary())]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), *map(pa.array, rows.T.copy()), *nothing],
                                                 names=names)
            if sum(map(len, grams)) > 1_000_000:
                yield packed(grams, groups)
                grams, groups = [], []
        if grams:
            yield packed(grams, groups)

    def packed(grams: list, groups: list) -> pa.RecordBatch:
        grams, groups = np.concatenate(grams), np.concatenate(groups)
        bucket = (grams % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        some = np.flatnonzero(np.diff(cuts))
        parts = [order[cuts[i]:cuts[i + 1]] for i in some]
        return pa.RecordBatch.from_arrays(
            [*[pa.nulls(len(some), pa.int64())] * (4 + _FAMILY), pa.array(some, pa.int64()),
             pa.array([_shortened(grams[p] >> np.uint64(64 - 8 * GRAM_BYTES), GRAM_BYTES) for p in parts], pa.binary()),
             pa.array([_shortened(groups[p], GROUP_BYTES) for p in parts], pa.binary())],
            names=names)

    names = ["doc_id", "n", "own", "group", *_SIGNS, "bucket", "grams", "groups"]
    return docs.select("doc_id", "text").mapInArrow(describe, _SETS)


def _shortened(numbers: np.ndarray, size: int) -> bytes:
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].tobytes()


def _widened(data: bytes, size: int) -> np.ndarray:
    out = np.zeros((len(data) // size, 8), np.uint8)
    out[:, :size] = np.frombuffer(data, np.uint8).reshape(-1, size)
    return out.view("<u8").ravel()


def _shared(rows: pd.DataFrame) -> pd.DataFrame:
    """The n-grams of a bucket that stand in the prefixes of several groups, with those groups."""
    grams, groups = (_widened(b"".join(rows[c]), n) for c, n in (("grams", GRAM_BYTES), ("groups", GROUP_BYTES)))
    # The bucket completes the number, so that equal rests in different buckets stay apart.
    grams = mixed(grams + (np.uint64(rows["bucket"].iloc[0]) << np.uint64(8 * GRAM_BYTES)))
    order = np.lexsort((groups, grams))
    grams, groups = grams[order], groups[order]
    new = np.concatenate([[True], (grams[1:] != grams[:-1]) | (groups[1:] != groups[:-1])])
    grams, groups = grams[new], groups[new]
    same = np.concatenate([[False], grams[1:] == grams[:-1], [False]])
    several = same[1:] | same[:-1]
    return pd.DataFrame({"gram": grams[several].view(np.int64), "group": groups[several].view(np.int64)})


def _may_link(a: str, b: str, percent: int) -> Column:
    """Bounds that every pair of similar enough sets keeps: on sizes, and on the bits in which signatures differ."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    apart = sum((F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in _SIGNS), F.lit(0))
    return ((F.least(n, m) * 100 >= F.greatest(n, m) * percent)
            & (apart * (100 + percent) <= (n + m) * (100 - percent)))


def _set_number(own: np.ndarray) -> np.uint64:
    return mixed(np.uint64(len(own)) + mixed(own).sum(keepdims=True))[0]


def _packed_texts(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, the number of its set, and the compressed text of every document that has n-grams."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                sets = ngram_sets(texts, size)
                rows = [i for i, own in enumerate(sets) if len(own)]
                numbers = np.array([_set_number(sets[i]) for i in rows], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)).take(pa.array(rows, pa.int64())), pa.array(numbers),
                     pa.array([zstandard.compress(texts[i].as_py().encode()) for i in rows], pa.binary())],
                    names=["doc_id", "own", "text"])

    return docs.select("doc_id", "text").mapInArrow(pack, "doc_id bigint, own bigint, text binary")


def _opened(packed: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts from compressed ones, each with its first row number."""
    for at in range(0, len(packed), 64):
        texts = pa.array([zstandard.decompress(t.as_py()) for t in packed.slice(at, 64)], pa.large_binary())
        for first, part in text_slices(texts.cast(pa.large_string())):
            yield at + first, part


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, compared exactly on their texts."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, own = None, None
        for batch in batches:
            a, b, links = batch.column(0).to_pylist(), batch.column(1).to_pylist(), []
            for first, part in _opened(batch.column(2)):
                for i, grams in enumerate(ngram_sets(part, size), first):
                    if b[i] is None:
                        held, own = a[i], grams
                    elif held == a[i]:
                        both = len(np.intersect1d(own, grams, assume_unique=True))
                        if 100 * both >= percent * (len(own) + len(grams) - both):
                            links.append((a[i], b[i]))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    texts = texts.withColumnRenamed("own", "b")
    left = pairs.select("a").distinct().join(texts.withColumnRenamed("b", "a"), "a")
    right = pairs.join(texts, "b")
    rows = left.select("a", F.lit(None).cast("bigint").alias("b"), "text").unionByName(right.select("a", "b", "text"))
    # A set's own text comes first in its partition, then those of its partners.
    return written(rows.repartition("a").sortWithinPartitions("a", F.asc_nulls_first("b")).mapInArrow(compare, "a bigint, b bigint"), "links")


def _unconnected(lists: DataFrame, wanted: DataFrame, links: DataFrame, percent: int, tries: int | None) -> DataFrame:
    """Pairs (a, b) that share a list, may link and are not yet connected: all, or about ``tries`` for each set.

    One of the two is outside the component that most of their list belongs to.
    """
    known = components(links)
    placed = lists.join(known, lists["own"] == known["node"], "left").drop("node").withColumn(
        "component", F.coalesce("component", "own"))
    most = (placed.groupBy("gram", "component").agg(F.count(F.lit(1)).alias("k"))
            .groupBy("gram").agg(F.max_by("component", F.struct("k", "component")).alias("main"),
                                 F.count(F.lit(1)).alias("parts"), F.sum("k").alias("sets")))
    loose = written(placed.join(most.where("parts > 1").drop("parts"), "gram"), "loose-lists")
    by_gram = Window.partitionBy("own").orderBy("gram")
    lowest = (loose.select("own", "gram").withColumn("rank", F.row_number().over(by_gram)).where(F.col("rank") <= LOWEST)
              .groupBy("own").agg(F.collect_set("gram").alias("lowest")))
    loose = loose.join(wanted.drop("first").join(lowest, "own"), "own")
    x, y = loose.where("component != main").alias("x"), loose.alias("y")
    # Most pairs share many lists; one comes out only where no lower n-gram is known to be common.
    meeting = F.array_min(F.array_intersect("x.lowest", "y.lowest"))
    chosen = F.lit(True) if tries is None else F.pmod(F.col("x.own").bitwiseXOR(F.col("y.own")), F.col("x.sets")) < tries
    return (x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.component") != F.col("y.component"))
                   & ((F.col("y.component") == F.col("y.main")) | (F.col("x.own") < F.col("y.own")))
                   & chosen & _may_link("x", "y", percent) & (F.coalesce(meeting, "x.gram") >= F.col("x.gram")))
            .select(F.least("x.own", "y.own").alias("a"), F.greatest("x.own", "y.own").alias("b")).distinct())


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id reachable by links) of every document.

    Documents link when 100 * |A and B| >= ``percent`` * |A or B| for their sets of
    ``size``-word n-grams.  A text of fewer words is one n-gram of them all; null,
    empty and blank texts have no n-gram and link with nothing.  Documents of equal
    sets are one class and need no pair.  A null doc_id never is the smallest of its
    component, and a component of such rows alone has a null id.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = written(_sets(docs, size, percent, _frequency(docs, size), buckets), "ngram-sets")
    members = sets.where("bucket is null").drop("bucket", "grams", "groups")
    classes = written(members.where("n > 0").groupBy("own").agg(
        F.min("doc_id").alias("first"), *(F.first(c).alias(c) for c in ("n", "group", *_SIGNS))), "ngram-classes")

    shared = (sets.where("bucket is not null").select("bucket", "grams", "groups")
              .groupBy("bucket").applyInPandas(_shared, "gram bigint, `group` bigint"))
    # Sets that differ within one group meet under the group's own number.
    within = classes.groupBy("group").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    met = shared.unionByName(within.select(F.col("group").alias("gram"), "group"))
    sides = met.join(classes.select("own", "group", "n", *_SIGNS), "group").select("gram", "own", "n", *_SIGNS)
    x, y = sides.alias("x"), sides.alias("y")
    lists = written(x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.own") != F.col("y.own"))
                           & _may_link("x", "y", percent), "left_semi").select("gram", "own"), "ngram-lists")

    # Signatures are stored once for each set that some list names, not in every list.
    wanted = written(classes.drop("group").join(lists.select("own").distinct(), "own", "left_semi"), "ngram-wanted")
    # At most SIEVE short rows, so this broadcast is safe; it spares most texts the exact join's shuffle.
    places = wanted.select(F.pmod(F.xxhash64("first"), F.lit(SIEVE)).alias("place")).distinct()
    likely = (docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(SIEVE)).alias("place"))
              .join(F.broadcast(places), "place", "left_semi"))
    # Rows that repeat one doc_id may hold different texts, so a text is matched by its set too.
    texts = (_packed_texts(likely, size).join(wanted.select("own", F.col("first").alias("doc_id")), ["own", "doc_id"])
             .dropDuplicates(["own", "doc_id"]))
    texts = written(texts.select("own", "text"), "ngram-texts")

    # Each list picks heads of its own, and a set in few lists meets more of them, so all sets have several partners.
    in_list = Window.partitionBy("gram").orderBy(F.xxhash64("gram", "own"), "own")
    heads = (lists.withColumn("rank", F.row_number().over(in_list)).where(F.col("rank") <= PARTNERS)
             .select("gram", "rank", F.col("own").alias("head")))
    places = lists.groupBy("own").agg(F.ceil(PARTNERS / F.count(F.lit(1))).cast("int").alias("share"))
    pairs = (lists.join(places, "own").join(heads, "gram").where("rank <= share and own != head")
             .select(F.least("own", "head").alias("a"), F.greatest("own", "head").alias("b")).distinct())
    x, y = wanted.alias("x"), wanted.alias("y")
    pairs = (pairs.join(x, F.col("a") == F.col("x.own")).join(y, F.col("b") == F.col("y.own"))
             .where(_may_link("x", "y", percent)).select("a", "b"))
    pairs = written(pairs, "ngram-pairs")
    links = _verified(pairs, texts, size, percent)

    for tries in (TRIES, None):
        rest = written(_unconnected(lists, wanted, links, percent, tries).join(pairs, ["a", "b"], "left_anti"), "loose-pairs")
        links = links.unionByName(_verified(rest, texts, size, percent))
        pairs = pairs.unionByName(rest)

    named = classes.select("own", "first")
    ends = (links.join(named.toDF("a", "u"), "a").join(named.toDF("b", "v"), "b").select("u", "v"))
    found = components(ends).toDF("first", "component")
    placed = named.join(found, "first", "left").select(F.col("own").alias("__own"), F.coalesce("component", "first").alias("component_id"))
    return (members.join(placed, members["own"] == placed["__own"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
