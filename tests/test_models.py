"""Stored-network jobs against plain loops over the same weight tables."""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pyarrow.parquet as pq

from kiln.functions import network
from kiln.plans import models


def weight_rows(folder):
    rows = pq.read_table(os.path.join(folder, "model_weights.parquet")).to_pylist()
    seen, out = set(), []
    for r in rows:
        key = (r["model_name"], r["layer_ix"], r["param_name"])
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out


def loop_forward(rows, model, img):
    """Explicit per-element loops for conv2d 'same', 2x2 max pooling, flatten and dense layers."""
    layers = {}
    for r in rows:
        if r["model_name"] != model:
            continue
        layer = layers.setdefault(r["layer_ix"], {"type": r["layer_type"], "act": r["activation"],
                                                  "cfg": json.loads(r["config"] or "{}")})
        if r["param_name"]:
            layer[r["param_name"]] = (r["shape"], r["values"])
    t = [[[img[y][x][c] / 255.0 for c in range(3)] for x in range(32)] for y in range(32)]
    for ix in sorted(layers):
        layer = layers[ix]
        kind = layer["type"]
        if kind == "conv2d":
            (kh, kw, ci, co), k = layer["kernel"]
            _, b = layer["bias"]
            h, w = len(t), len(t[0])
            out = [[[0.0] * co for _ in range(w)] for _ in range(h)]
            for y in range(h):
                for x in range(w):
                    for o in range(co):
                        s = b[o]
                        for i in range(kh):
                            for j in range(kw):
                                yy, xx = y + i - 1, x + j - 1
                                if 0 <= yy < h and 0 <= xx < w:
                                    for c in range(ci):
                                        s += t[yy][xx][c] * k[((i * kw + j) * ci + c) * co + o]
                        out[y][x][o] = max(s, 0.0)
            t = out
        elif kind == "max_pool":
            t = [[[max(t[2 * y + a][2 * x + bb][c] for a in range(2) for bb in range(2))
                   for c in range(len(t[0][0]))] for x in range(len(t[0]) // 2)] for y in range(len(t) // 2)]
        elif kind == "flatten":
            t = [v for row in t for px in row for v in px]
        elif kind == "dense":
            (n_in, n_out), k = layer["kernel"]
            _, b = layer["bias"]
            z = [b[o] + sum(t[i] * k[i * n_out + o] for i in range(n_in)) for o in range(n_out)]
            if layer["act"] == "relu":
                t = [max(v, 0.0) for v in z]
            elif layer["act"] == "softmax":
                m = max(z)
                e = [math.exp(v - m) for v in z]
                t = [v / sum(e) for v in e]
            elif layer["act"] == "sigmoid":
                t = [1 / (1 + math.exp(-v)) for v in z]
            else:
                t = z
    return t


def test_numpy_forward_matches_loops(small_tables):
    rows = weight_rows(small_tables)
    layers = network.layers_from_rows([r for r in rows if r["model_name"] == models.FOOD_MODEL])
    rng = np.random.default_rng(3)
    img = rng.integers(0, 256, size=(32, 32, 3), dtype=np.uint8)
    got = network.forward(layers, img[None].astype(np.float64) / 255.0)[0]
    want = loop_forward(rows, models.FOOD_MODEL, img.tolist())
    assert np.allclose(got, want, rtol=1e-5, atol=1e-7)
    assert abs(got.sum() - 1) < 1e-6


def test_network_scores_consistent(spark, small_tables):
    rows = models.network_scores(spark, small_tables).collect()
    assert rows
    for r in rows:
        p = np.asarray(r.probs)
        assert abs(p.sum() - 1) < 1e-4
        assert r.predicted_ix == int(np.argmax(p))


def test_model_summary(spark, small_tables):
    got = {(r.model_name, r.layer_ix): r for r in models.model_summary(spark, small_tables).collect()}
    food_rows = [r for k, r in got.items() if k[0] == models.FOOD_MODEL]
    assert food_rows and all(r.total_params == 20157 for r in food_rows)
    assert got[(models.FOOD_MODEL, 5)].output_shape == [512]
    for r in weight_rows(small_tables):
        assert (r["model_name"], r["layer_ix"]) in got


def test_roundtrip_checksums(spark, small_tables):
    want = {}
    for r in weight_rows(small_tables):
        v = r["values"]
        cs = None if v is None else sum((i + 1) * float(np.float32(x)) for i, x in enumerate(v))
        want[(r["model_name"], r["layer_ix"], r["param_name"])] = (r["shape"], 0 if v is None else len(v), cs)
    got = models.model_save_roundtrip(spark, small_tables).collect()
    assert len(got) == len(want)
    for r in got:
        shape, n, cs = want[(r.model_name, r.layer_ix, r.param_name)]
        assert r.shape == shape and r.n_values == n
        assert (cs is None and r.checksum is None) or abs(r.checksum - cs) <= 1e-9 * max(1.0, abs(cs))


def test_without_top(spark, small_tables):
    got = models.model_load_without_top(spark, small_tables).collect()
    cut = {r["model_name"]: r["layer_ix"] for r in weight_rows(small_tables) if r["layer_type"] == "flatten"}
    want = {(r["model_name"], r["layer_ix"], r["param_name"]) for r in weight_rows(small_tables)
            if r["layer_ix"] <= cut.get(r["model_name"], 1 << 30)}
    assert {(r.model_name, r.layer_ix, r.param_name) for r in got} == want


def test_replica_merge(spark, tables):
    rows = pq.read_table(os.path.join(tables, "replica_weights.parquet")).to_pylist()
    uniq = {}
    for r in rows:
        uniq.setdefault((r["run_id"], r["epoch"], r["layer_name"], r["param_name"], r["shard"]), r)
    shards = {}
    for (run, ep, _, _, sh) in uniq:
        shards.setdefault(run, set()).add(sh)
    by_epoch = {}
    for (run, ep, _, _, sh) in uniq:
        by_epoch.setdefault((run, ep), set()).add(sh)
    want = {}
    for (run, ep, layer, param, sh), r in uniq.items():
        if by_epoch[(run, ep)] != shards[run]:
            continue
        want.setdefault((run, ep, layer, param), []).append(r)
    got = {(r.run_id, r.epoch, r.layer_name, r.param_name): r
           for r in models.replica_weight_average(spark, tables).collect()}
    assert set(got) == set(want)
    for k, parts in want.items():
        n = np.array([p["n_rows"] for p in parts], dtype=np.float64)
        v = np.array([p["values"] for p in parts], dtype=np.float64)
        merged = (n[:, None] * v).sum(axis=0) / n.sum()
        g = got[k]
        assert g.n_shards == len(parts) and g.n_rows == int(n.sum())
        assert np.allclose(np.asarray(g.values, dtype=np.float64), merged.astype(np.float32), rtol=1e-6, atol=1e-7)
        assert np.all(np.asarray(g.values) >= v.min(axis=0).astype(np.float32) - 1e-6)
        assert np.all(np.asarray(g.values) <= v.max(axis=0).astype(np.float32) + 1e-6)


def test_pet_features_non_negative(spark, small_tables):
    rows = models.pet_feature_extraction_job(spark, small_tables).collect()
    assert rows
    for r in rows:
        assert len(r.features) == 512 and min(r.features) >= 0
