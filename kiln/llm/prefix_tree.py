"""The tree of all conversation prefixes, with what each prefix is worth sharing.

Equal conversations are merged first.  The rest are dealt to shards by their first
turns, as many turns as it takes until no shard is large, so a common opening is
split further down.  A task packs its shards into double-array tries and walks them
for the nodes.  Below a shard's prefix these are whole.  The upper nodes, which
shards share, are merged over all tasks, and sums over their subtrees are added up
in rounds that double the distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.common import written
from kiln.llm.double_array import DoubleArray

SHARD_PATHS = 256  # a prefix shared by more different conversations is split further down
TASK_TURNS = 100_000  # turns packed into one trie, unless one shard has more

_NODE = ("upper boolean, node string, parent string, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
         "n_children bigint, n_leaves bigint, saved_tokens bigint, chars bigint, ends_sha256 string")
_NAMES = [field.split()[0] for field in _NODE.split(", ")]
_KINDS = [pa.bool_(), pa.string(), pa.string(), *[pa.int64()] * 8, pa.string()]


def turn_key(role: str, text: str) -> Column:
    """A digest that tells turns of different role or text apart; null counts as empty."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))


def _prefix(n: Column) -> Column:
    """The digest of the first ``n`` of a row's turns, as tries compute it."""
    keys = F.transform(F.slice("turns", F.lit(1), n), lambda turn: turn["key"])
    return F.md5(F.array_join(keys, "").cast("binary"))


def _id_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted ids of each path within a batch: path, first id, number and text."""
    for batch in batches:
        rows: list[list] = []
        for path, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not rows or rows[-1][0] != path:
                rows.append([path, conv_id, []])
            rows[-1][2].append(str(conv_id))
        yield pa.RecordBatch.from_pylist([{"path": p, "conv_id": c, "n": len(ids), "ids": ",".join(ids)} for p, c, ids in rows],
                                         schema=pa.schema([("path", pa.string()), ("conv_id", pa.int64()), ("n", pa.int64()), ("ids", pa.string())]))


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each path over its runs in order, of which only one is held at a time."""
    schema = pa.schema([("path", pa.string()), ("conv_id", pa.int64()), ("n", pa.int64()), ("ends_sha256", pa.string())])
    path, first, n, digest = None, None, 0, hashlib.sha256()
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["path"] != path:
                if path is not None:
                    done.append({"path": path, "conv_id": first, "n": n, "ends_sha256": digest.hexdigest()})
                path, first, n, digest = row["path"], row["conv_id"], 0, hashlib.sha256()
            elif n:
                digest.update(b",")
            n += row["n"]
            digest.update(row["ids"].encode())
        yield pa.RecordBatch.from_pylist(done, schema=schema)
    if path is not None:
        yield pa.RecordBatch.from_pylist([{"path": path, "conv_id": first, "n": n, "ends_sha256": digest.hexdigest()}], schema=schema)


def _distinct_paths(conversations: DataFrame) -> DataFrame:
    """One row for each different conversation: its smallest conv_id, turns, n and ends_sha256."""
    keyed = written(conversations.withColumn("path", _prefix(F.size("turns"))), "conversation-paths")
    order = ["path", "conv_id"]
    runs = (keyed.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(_id_runs, "path string, conv_id bigint, n bigint, ids string"))
    ends = (runs.repartition("path").sortWithinPartitions(*order)
            .mapInArrow(_id_digests, "path string, conv_id bigint, n bigint, ends_sha256 string"))
    return keyed.join(ends, order).drop("path")


def _with_shards(paths: DataFrame, most: int) -> DataFrame:
    """Add ``level``, the length of the prefix that a path is dealt by, and that prefix as ``shard``.

    Levels double from 1 until at most ``most`` paths share the prefix.  A path shorter
    than its level is a shard of its own.
    """
    level, left, done = 1, paths, None
    while True:
        keyed = left.withColumn("level", F.lit(level)).withColumn("shard", _prefix(F.lit(level)))
        hot = written(keyed.groupBy("shard").agg(F.count(F.lit(1)).alias("paths")).where(F.col("paths") > most).select("shard"), "hot-prefixes")
        if hot.isEmpty():
            return keyed if done is None else done.unionByName(keyed)
        fine = keyed.join(hot, "shard", "left_anti")
        done = fine if done is None else done.unionByName(fine)
        left = keyed.join(hot, "shard", "left_semi").drop("level", "shard")
        level *= 2


def _nodes(rows: list[dict]) -> Iterator[pa.RecordBatch]:
    """The nodes of the trie of some paths, which hold whole shards."""
    codes = {key: code for code, key in enumerate(sorted({t["key"] for r in rows for t in r["turns"]}), 1)}
    paths = [(tuple(codes[t["key"]] for t in r["turns"]), r) for r in rows]
    paths.sort(key=lambda p: p[0])
    trie = DoubleArray([p for p, _ in paths])

    size = len(trie.check)
    convs, least, chars, depth, upper = [0] * size, [None] * size, [0] * size, [0] * size, bytearray(size)
    ends: dict[int, str] = {}
    for path, row in paths:
        for d, state in enumerate(trie.walk(path)):
            if not convs[state]:
                depth[state], upper[state], chars[state] = d, d < row["level"], row["turns"][d - 1]["chars"] if d else 0
            convs[state] += row["n"]
            least[state] = row["conv_id"] if least[state] is None else min(least[state], row["conv_id"])
        ends[state] = row["ends_sha256"]

    # Upper nodes only take up what lies in whole subtrees below; the rest is added when all tries are merged.
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for state in reversed(trie.states):
        if not upper[state]:
            leaves[state] += not children[state]
            saved[state] += (convs[state] - 1) * chars[state]
            above = trie.check[state]
            children[above] += 1
            leaves[above] += leaves[state]
            saved[above] += saved[state]

    keys, names, out = {code: key for key, code in codes.items()}, {}, []
    nothing = hashlib.sha256().hexdigest()
    for state in trie.states:
        above = trie.check[state]
        if upper[state]:
            names[state] = names[above].copy() if state else hashlib.md5()
            if state:
                names[state].update(keys[state - trie.base[above]].encode())
        known = above in names
        out.append((bool(upper[state]), names[state].hexdigest() if upper[state] else None, names[above].hexdigest() if known else None,
                    least[state], depth[state], None if known or not state else least[above], convs[state], children[state],
                    leaves[state], saved[state], chars[state], ends.get(state, nothing if not upper[state] else None)))
        if len(out) == 10_000:
            yield _batch(out)
            out = []
    if out:
        yield _batch(out)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), _KINDS, strict=True)], names=_NAMES)


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack paths, sorted by shard, into tries that never part a shard."""
    held, turns = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if turns >= TASK_TURNS and row["shard"] != held[-1]["shard"]:
                yield from _nodes(held)
                held, turns = [], 0
            held.append(row)
            turns += len(row["turns"]) + 1
    if held:
        yield from _nodes(held)


def _upper_nodes(parts: DataFrame) -> DataFrame:
    """Merge the shared nodes of all tries and complete their counts and subtree sums."""
    merged = written(parts.where("upper").groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("chars").alias("chars"), F.max("ends_sha256").alias("ends_sha256")), "upper-nodes")
    inner = merged.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("inner"))
    nodes = (merged.join(inner, "node", "left")
             .withColumn("n_children", F.col("n_children") + F.coalesce("inner", F.lit(0)))
             .withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("bigint"))
             .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("chars"))
             .withColumn("above", F.col("parent")).drop("inner", "chars"))

    # Round i adds the sums of the nodes 2^i below, which by then cover 2^i levels themselves.
    deepest, distance = merged.agg(F.max("depth")).first()[0] or 0, 1
    while distance <= deepest:
        nodes = written(nodes, "upper-sums")
        below = (nodes.where("above is not null").groupBy(F.col("above").alias("node"))
                 .agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved")))
        higher = nodes.select(F.col("node").alias("above"), F.col("above").alias("next"))
        nodes = (nodes.join(higher, "above", "left").join(below, "node", "left")
                 .withColumn("n_leaves", F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0)))
                 .withColumn("saved_tokens", F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0)))
                 .drop("above", "more_leaves", "more_saved").withColumnRenamed("next", "above"))
        distance *= 2
    return nodes.drop("above").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)))


def prefix_tree(conversations: DataFrame, shard_paths: int = SHARD_PATHS) -> DataFrame:
    """One row for each different sequence of first turns of some conversation, the empty one included.

    ``conversations`` has one row for each conv_id, which is never null, and its ``turns``
    (key, chars) in order; an empty list counts too.  Columns: conv_id (the smallest whose
    conversation starts so), depth, parent_conv_id, n_convs, n_children, n_leaves and
    saved_tokens (summed over all prefixes that start so, each once: characters of the
    last turn for every conversation but one), and ends_sha256 over the sorted ids of
    the conversations that end there.  No conversations give no rows.  A conversation's
    turns lie in one row, at 32 characters for each.
    """
    paths = written(_distinct_paths(conversations), "distinct-conversations")
    shards = _with_shards(paths, shard_paths).repartition("shard").sortWithinPartitions("shard")
    parts = written(shards.mapInArrow(_tries, _NODE), "trie-nodes")
    upper = written(_upper_nodes(parts), "upper-nodes-whole")
    known = upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_known"))
    lower = parts.where("not upper").drop("upper", "node", "chars")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    rows = lower.unionByName(upper.drop("node").withColumn("parent_conv_id", F.lit(None).cast("bigint")))
    return (rows.join(known, "parent", "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "parent_known")).select(*columns))
