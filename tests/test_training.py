"""Network gradients against finite differences, and the training jobs' laws."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from kiln.functions import network
from kiln.plans import training

TINY = [
    {"name": "input", "type": "input", "activation": None, "config": {"shape": [6, 6, 2]}},
    {"name": "conv", "type": "conv2d", "activation": "relu", "config": {"filters": 3, "kernel": [3, 3]}},
    {"name": "pool", "type": "max_pool", "activation": None, "config": {"pool": [2, 2]}},
    {"name": "flat", "type": "flatten", "activation": None, "config": {}},
    {"name": "drop", "type": "dropout", "activation": None, "config": {"rate": 0.0}},
    {"name": "hidden", "type": "dense", "activation": "relu", "config": {"units": 5}},
]


def _net(top_units, top_act, seed=0):
    arch = TINY + [{"name": "top", "type": "dense", "activation": top_act, "config": {"units": top_units}}]
    return network.init_layers(arch, np.random.default_rng(seed))


def _loss(layers, x, y, loss):
    p = network.forward(layers, x)
    last = layers[-1]["activation"]
    return network.loss_and_grad(p, y, loss, last)[0]


@pytest.mark.parametrize("units,act,loss", [(4, "softmax", "categorical"), (4, "softmax", "binary"),
                                            (1, "sigmoid", "binary")])
def test_gradients_match_finite_differences(units, act, loss):
    rng = np.random.default_rng(1)
    layers = _net(units, act)
    x = rng.random((3, 6, 6, 2))
    if units == 1:
        y = rng.integers(0, 2, (3, 1)).astype(float)
    else:
        y = np.eye(units)[rng.integers(0, units, 3)]
    p, caches = network._forward_train(layers, x, rng, dropout_on=False)
    _, dz = network.loss_and_grad(p, y, loss, act)
    grads = network._backward(layers, caches, dz)
    eps = 1e-6
    for k, layer in enumerate(layers):
        if grads[k] is None:
            continue
        for name in ("kernel", "bias"):
            flat = layer[name].reshape(-1)
            for idx in rng.choice(flat.size, size=min(6, flat.size), replace=False):
                old = flat[idx]
                flat[idx] = old + eps
                up = _loss(layers, x, y, loss)
                flat[idx] = old - eps
                down = _loss(layers, x, y, loss)
                flat[idx] = old
                numeric = (up - down) / (2 * eps)
                assert math.isclose(grads[k][name].reshape(-1)[idx], numeric, rel_tol=1e-4, abs_tol=1e-8)


def test_training_lowers_the_loss():
    rng = np.random.default_rng(2)
    layers = _net(1, "sigmoid")
    x = rng.random((64, 6, 6, 2))
    y = (x[:, :3].mean(axis=(1, 2, 3)) > x[:, 3:].mean(axis=(1, 2, 3))).astype(float).reshape(-1, 1)
    before = _loss(layers, x, y, "binary")
    for _ in range(30):
        network.train_batches(layers, x, y, 16, 1e-2, "binary", rng)
    assert _loss(layers, x, y, "binary") < before


def test_pixels_stay_bytes_until_their_batch_is_trained():
    """A shard's images take no more memory than their bytes, and train as scaled floats do."""
    rng = np.random.default_rng(3)
    x = rng.integers(0, 256, (7, 6, 6, 2), dtype=np.uint8)
    y = rng.integers(0, 2, (7, 1)).astype(float)
    held = training._inputs(pd.DataFrame({"height": 6, "width": 6, "channels": 2, "pixels": [i.tobytes() for i in x]}), "pixels")
    assert held.nbytes == x.nbytes
    from_bytes, _, _ = network.train_batches(_net(1, "sigmoid"), held, y, 3, 1e-3, "binary", np.random.default_rng(4),
                                             scale=training.PIXEL_SCALE)
    from_floats, _, _ = network.train_batches(_net(1, "sigmoid"), x * training.PIXEL_SCALE, y, 3, 1e-3, "binary",
                                              np.random.default_rng(4))
    assert from_bytes == from_floats


def test_resume_runs_remaining_epochs(spark, small_tables):
    rows = training.food_training_resume(spark, small_tables).collect()
    epochs = [r.epoch for r in rows]
    assert epochs == sorted(epochs) and epochs[-1] == training.PLANNED_EPOCHS
    assert all(math.isfinite(r.train_loss) and r.train_loss >= 0 for r in rows)


def test_dense_head_laws(spark, small_tables):
    scores = training.pet_dense_head_job(spark, small_tables).collect()
    assert all(0 < r.probability < 1 for r in scores)
    hist = training.training_history(spark, small_tables).collect()
    assert len(hist) == 20
    for r in hist:
        assert math.isfinite(r.loss) and r.loss >= 0 and 0 <= r.accuracy <= 1
