"""The tree of conversation prefixes against a plain version over dictionaries."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from kiln.llm import jobs, prefix_tree
from kiln.llm.double_array import DoubleArray


def plain_tree(turns: dict[int, list[tuple[str, int]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, path in turns.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = []
    for node, convs in members.items():
        below = [node]
        for n in below:
            below.extend(children[n])
        ends = ",".join(str(c) for c in sorted(convs) if len(turns[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                     sum(not children[n] for n in below), sum((len(members[n]) - 1) * n[-1][1] for n in below if n),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("shard_paths", [3, 256])
def test_common_openings_are_split_and_merged(spark, shard_paths):
    rng = random.Random(3)
    turns = {}
    for conv_id in range(-20, 500):
        letters = ["a"] * 3 + rng.choices("abc", k=8)
        turns[conv_id] = [(hashlib.md5(x.encode()).hexdigest(), ord(x) - 90) for x in letters[:rng.choice([0, 1, 2, 4, 6, 11])]]
    rows = [(c, [{"key": k, "chars": n} for k, n in t]) for c, t in turns.items()]
    found = prefix_tree.prefix_tree(spark.createDataFrame(rows, "conv_id bigint, turns array<struct<key:string,chars:int>>"), shard_paths)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == plain_tree(turns)


def test_double_array_finds_stored_paths_only():
    rng = random.Random(2)
    paths = sorted({tuple(rng.choices(range(1, 40), k=rng.randint(0, 6))) for _ in range(400)})
    trie = DoubleArray(paths)
    assert len({tuple(trie.walk(p))[-1] for p in paths}) == len(paths)
    assert len(trie.states) == len({p[:n] for p in paths for n in range(len(p) + 1)})
    with pytest.raises(KeyError):
        list(trie.walk((99,)))


def test_conversations_with_nulls_repeats_and_no_rows(spark, tmp_path):
    # Made-up chat turns.  crc32 of an id's text, modulo 6, says how many turns come from conversation 0.
    rows = [(0, 1, "user", "hi"), (0, None, None, "first"), (0, 2, "user", None), (0, 2, "user", None), (5, 0, "", ""), (7, 0, "user", "own"),
            (7, 1, "user", "words"), (None, 0, "user", "lost"), (150, 3, "user", "alone")]
    schema = "conv_id bigint, turn bigint, role string, text string, depth int"
    spark.createDataFrame([(*r, 1) for r in rows], schema).write.parquet(str(tmp_path / "conversations.parquet"))
    found = {r.depth: r for r in jobs.conversation_tree(spark, str(tmp_path)).orderBy("n_convs").collect()}
    assert found[0].n_convs == 4 and found[0].conv_id == 0 and found[0].parent_conv_id is None
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "none" / "conversations.parquet"))
    assert jobs.conversation_tree(spark, str(tmp_path / "none")).count() == 0
