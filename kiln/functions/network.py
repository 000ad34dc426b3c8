"""Small convolutional networks as NumPy arrays: forward pass, gradients and parameter layouts.

A network is a list of layers, each a dict with ``type`` (input, conv2d,
max_pool, flatten, dropout, dense), ``activation`` and its parameters
(``kernel``, ``bias``).  Spark tasks run the same code on Arrow batches of
images, so a batch is a ``(batch, height, width, channels)`` float array.

Layer arithmetic:

* conv2d, 3x3 'same': out[y, x, o] = b[o] + sum_{i, j, c} in[y+i-1, x+j-1, c] K[i, j, c, o],
  zero outside the image;
* max_pool: maximum of each 2x2 block (a trailing odd row or column is dropped);
* flatten: (y, x, c) order; dense: in K + b; dropout: identity at inference;
* activations relu, softmax (exp(t) / sum exp, shifted by the row maximum) and sigmoid.
"""

from __future__ import annotations

import json

import itertools

import numpy as np


def layers_from_rows(rows) -> list[dict]:
    """Build the layer list from stored rows (model_name, layer_ix, layer_name, layer_type,
    activation, config, param_name, shape, values), one row per parameter tensor."""
    by_ix: dict[int, dict] = {}
    for r in rows:
        layer = by_ix.setdefault(int(r["layer_ix"]), {
            "ix": int(r["layer_ix"]), "name": r["layer_name"], "type": r["layer_type"],
            "activation": r["activation"], "config": json.loads(r["config"] or "{}")})
        if r["param_name"] is not None and r["values"] is not None:
            shape = [int(s) for s in r["shape"]]
            layer[r["param_name"]] = np.asarray(r["values"], dtype=np.float32).reshape(shape)
    return [by_ix[k] for k in sorted(by_ix)]


def _activate(t: np.ndarray, activation: str | None) -> np.ndarray:
    if activation == "relu":
        return np.maximum(t, 0.0)
    if activation == "softmax":
        e = np.exp(t - t.max(axis=-1, keepdims=True))
        return e / e.sum(axis=-1, keepdims=True)
    if activation == "sigmoid":
        return 0.5 * (1.0 + np.tanh(0.5 * t))
    return t


def conv2d_same(x: np.ndarray, kernel: np.ndarray, bias: np.ndarray) -> np.ndarray:
    kh, kw = kernel.shape[:2]
    ph, pw = kh // 2, kw // 2
    b, h, w, _ = x.shape
    padded = np.pad(x, ((0, 0), (ph, ph), (pw, pw), (0, 0)))
    out = np.broadcast_to(bias, (b, h, w, kernel.shape[3])).astype(np.float64)
    for i in range(kh):
        for j in range(kw):
            out = out + padded[:, i:i + h, j:j + w, :] @ kernel[i, j]
    return out


def max_pool(x: np.ndarray, size: int = 2) -> np.ndarray:
    b, h, w, c = x.shape
    h2, w2 = h // size, w // size
    x = x[:, :h2 * size, :w2 * size, :]
    return x.reshape(b, h2, size, w2, size, c).max(axis=(2, 4))


def forward(layers: list[dict], x: np.ndarray, upto: str | None = None) -> np.ndarray:
    """Run ``x`` through ``layers``; with ``upto`` stop after the first layer of that type."""
    t = x.astype(np.float64)
    for layer in layers:
        kind = layer["type"]
        if kind == "conv2d":
            t = _activate(conv2d_same(t, layer["kernel"], layer["bias"]), layer["activation"])
        elif kind == "max_pool":
            t = max_pool(t, int(layer["config"].get("pool", [2, 2])[0]))
        elif kind == "flatten":
            t = t.reshape(t.shape[0], -1)
        elif kind == "dense":
            t = _activate(t @ layer["kernel"].astype(np.float64) + layer["bias"], layer["activation"])
        if upto is not None and kind == upto:
            break
    return t


def output_shapes(layers: list[dict]) -> list[list[int]]:
    """Each layer's output shape (without the batch axis)."""
    shapes, cur = [], None
    for layer in layers:
        kind, cfg = layer["type"], layer["config"]
        if kind == "input":
            cur = list(cfg["shape"])
        elif kind == "conv2d":
            cur = [cur[0], cur[1], int(cfg["filters"])]
        elif kind == "max_pool":
            p = cfg.get("pool", [2, 2])
            cur = [cur[0] // int(p[0]), cur[1] // int(p[1]), cur[2]]
        elif kind == "flatten":
            cur = [int(np.prod(cur))]
        elif kind == "dense":
            cur = [int(cfg["units"])]
        shapes.append(list(cur))
    return shapes


# ------------------------------------------------------------ optimiser and metrics

def rmsprop_step(params, grads, state, lr: float, rho: float = 0.9, eps: float = 1e-7) -> None:
    """One RMSprop update in place: a running mean of squared gradients scales each step."""
    for p, g, s in zip(params, grads, state):
        for key in ("kernel", "bias"):
            s[key] = rho * s[key] + (1 - rho) * g[key] ** 2
            p[key] -= lr * g[key] / (np.sqrt(s[key]) + eps)


def binary_metrics(p: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Mean binary log loss (p clipped to [1e-7, 1 - 1e-7]) and accuracy at 0.5."""
    q = np.clip(p.reshape(-1), 1e-7, 1 - 1e-7)
    y = y.reshape(-1)
    loss = float(np.mean(-(y * np.log(q) + (1 - y) * np.log(1 - q))))
    acc = float(np.mean((q > 0.5) == (y > 0.5)))
    return loss, acc


# ------------------------------------------------------------ training any layer stack

def init_layers(layers: list[dict], rng: np.random.Generator) -> list[dict]:
    """Fresh weights for an architecture: Glorot-uniform kernels, zero biases."""
    out = []
    shapes = output_shapes(layers)
    prev = None
    for layer, shape in zip(layers, shapes):
        new = {k: v for k, v in layer.items() if k not in ("kernel", "bias")}
        if layer["type"] == "conv2d":
            kh, kw = layer["config"].get("kernel", [3, 3])
            cin, cout = prev[-1], int(layer["config"]["filters"])
            limit = np.sqrt(6.0 / (kh * kw * (cin + cout)))
            new["kernel"] = rng.uniform(-limit, limit, (kh, kw, cin, cout))
            new["bias"] = np.zeros(cout)
        elif layer["type"] == "dense":
            n_in, n_out = prev[0], int(layer["config"]["units"])
            limit = np.sqrt(6.0 / (n_in + n_out))
            new["kernel"] = rng.uniform(-limit, limit, (n_in, n_out))
            new["bias"] = np.zeros(n_out)
        out.append(new)
        prev = shape
    return out


def _forward_train(layers, x, rng, dropout_on: bool):
    caches, t = [], x.astype(np.float64)
    for layer in layers:
        kind = layer["type"]
        cache = {"in": t}
        if kind == "conv2d":
            z = conv2d_same(t, layer["kernel"], layer["bias"])
            t = _activate(z, layer["activation"])
        elif kind == "max_pool":
            t = max_pool(t, 2)
        elif kind == "flatten":
            cache["shape"] = t.shape
            t = t.reshape(t.shape[0], -1)
        elif kind == "dropout":
            rate = float(layer["config"].get("rate", 0.0))
            if dropout_on and rate > 0:
                cache["mask"] = (rng.random(t.shape) >= rate) / (1.0 - rate)
                t = t * cache["mask"]
        elif kind == "dense":
            z = t @ layer["kernel"] + layer["bias"]
            t = _activate(z, layer["activation"])
        cache["out"] = t
        caches.append(cache)
    return t, caches


def _activation_grad(layer, cache, d):
    act = layer.get("activation")
    if act == "relu":
        return d * (cache["out"] > 0)
    return d


def loss_and_grad(p: np.ndarray, y: np.ndarray, loss: str, last_activation: str):
    """Mean loss over rows and the gradient with respect to the last layer's pre-activation.

    ``categorical``: -ln p[true] with softmax outputs.  ``binary``: the mean
    over outputs of -(y ln p + (1 - y) ln(1 - p)), on sigmoid or softmax outputs.
    """
    n = p.shape[0]
    q = np.clip(p, 1e-7, 1 - 1e-7)
    if loss == "categorical":
        value = float(np.mean(-np.log(np.sum(q * y, axis=1))))
        return value, (p - y) / n
    value = float(np.mean(-(y * np.log(q) + (1 - y) * np.log(1 - q))))
    if last_activation == "sigmoid":
        return value, (p - y) / (n * p.shape[1])
    dp = (q - y) / (q * (1 - q)) / (n * p.shape[1])
    return value, p * (dp - np.sum(dp * p, axis=1, keepdims=True))


def _backward(layers, caches, dz_last):
    grads = [None] * len(layers)
    d = None
    for k in range(len(layers) - 1, -1, -1):
        layer, cache = layers[k], caches[k]
        kind = layer["type"]
        if kind in ("dense", "conv2d"):
            dz = dz_last if d is None else _activation_grad(layer, cache, d)
            x = cache["in"]
            if kind == "dense":
                grads[k] = {"kernel": x.T @ dz, "bias": dz.sum(axis=0)}
                d = dz @ layer["kernel"].T
            else:
                kh, kw = layer["kernel"].shape[:2]
                b, h, w, _ = x.shape
                padded = np.pad(x, ((0, 0), (kh // 2, kh // 2), (kw // 2, kw // 2), (0, 0)))
                dk = np.zeros_like(layer["kernel"])
                dpad = np.zeros_like(padded)
                for i in range(kh):
                    for j in range(kw):
                        patch = padded[:, i:i + h, j:j + w, :]
                        dk[i, j] = np.tensordot(patch, dz, axes=([0, 1, 2], [0, 1, 2]))
                        dpad[:, i:i + h, j:j + w, :] += dz @ layer["kernel"][i, j].T
                grads[k] = {"kernel": dk, "bias": dz.sum(axis=(0, 1, 2))}
                d = dpad[:, kh // 2:kh // 2 + h, kw // 2:kw // 2 + w, :]
        elif kind == "max_pool":
            x = cache["in"]
            b, h, w, c = x.shape
            h2, w2 = h // 2, w // 2
            xs = x[:, :h2 * 2, :w2 * 2, :].reshape(b, h2, 2, w2, 2, c)
            mx = cache["out"][:, :, None, :, None, :]
            mask = (xs == mx)
            mask = mask / np.maximum(mask.sum(axis=(2, 4), keepdims=True), 1)
            dx = np.zeros_like(x)
            dx[:, :h2 * 2, :w2 * 2, :] = (mask * d[:, :, None, :, None, :]).reshape(b, h2 * 2, w2 * 2, c)
            d = dx
        elif kind == "flatten":
            d = d.reshape(cache["shape"])
        elif kind == "dropout" and "mask" in cache:
            d = d * cache["mask"]
    return grads


def new_optimizer_state(layers: list[dict]) -> list[dict | None]:
    return [{"kernel": np.zeros_like(l["kernel"]), "bias": np.zeros_like(l["bias"])} if "kernel" in l else None
            for l in layers]


def train_batches(layers: list[dict], x: np.ndarray, y: np.ndarray, batch_size: int, lr: float, loss: str,
                  rng: np.random.Generator, state=None, steps: np.ndarray | None = None, scale: float | None = None):
    """RMSprop over consecutive batches of (x, y) in the given order; returns per-batch losses and accuracies.

    With ``steps``, each run of rows of one step is a batch, whatever its size.  With ``scale``, inputs are
    multiplied by it batch by batch, so pixels can stay bytes until they are used.
    """
    state = state or new_optimizer_state(layers)
    last = [l for l in layers if l["type"] == "dense"][-1]["activation"]
    losses, accs = [], []
    cuts = range(batch_size, x.shape[0], batch_size) if steps is None else np.flatnonzero(np.diff(steps)) + 1
    for start, end in itertools.pairwise([0, *cuts, x.shape[0]]):
        xb, yb = x[start:end], y[start:end]
        if scale is not None:
            xb = xb.astype(np.float64) * scale
        p, caches = _forward_train(layers, xb, rng, dropout_on=True)
        value, dz = loss_and_grad(p, yb, loss, last)
        grads = _backward(layers, caches, dz)
        pairs = [(l, g, s) for l, g, s in zip(layers, grads, state) if g is not None]
        rmsprop_step([l for l, _, _ in pairs], [g for _, g, _ in pairs], [s for _, _, s in pairs], lr)
        losses.append(value)
        if p.shape[1] == 1:
            accs.append(float(np.mean((p[:, 0] > 0.5) == (yb[:, 0] > 0.5))))
        else:
            accs.append(float(np.mean(np.argmax(p, axis=1) == np.argmax(yb, axis=1))))
    return losses, accs, state
