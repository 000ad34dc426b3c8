"""Food sample jobs against brute-force restatements."""

from __future__ import annotations

import math

from kiln.plans import food


def test_shard_holdout_tail(spark, tables):
    got = {(r.file_id, r.shard): r.role for r in food.shard_holdout_tail(spark, tables).collect()}
    by_shard = {}
    for r in food.shard_rows(spark, tables).collect():
        by_shard.setdefault(r.shard, []).append(r.file_id)
    want = {}
    for shard, ids in by_shard.items():
        ids.sort()
        keep = math.floor(len(ids) * 0.9)
        for i, f in enumerate(ids):
            want[(f, shard)] = "validation" if i + 1 > keep else "train"
    assert got == want


def test_cap_per_class_quota(spark, tables):
    rows = food.cap_per_class(spark, tables).collect()
    counts = {}
    for r in rows:
        counts[(r.split, r.class_name)] = counts.get((r.split, r.class_name), 0) + 1
    for (split, _), n in counts.items():
        assert n <= food.QUOTA[split]
