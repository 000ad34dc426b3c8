"""Pixel kernels on (height, width, channels) uint8 arrays, run inside Spark tasks.

Every geometric transform is an output-to-source index map followed by one
gather, so a chain of transforms resamples once:

* ``resize_nearest``  -- source index floor((i + 0.5) * in / out) per axis.
* ``affine_sample``   -- source (y, x) = centre + M (y - cy, x - cx) + t with
  round(t) = floor(t + 0.5) and indices clamped into the image, which fills
  points outside the source from the nearest edge.

Transform matrices are built from parameters rounded to multiples of 2^-16,
which keeps the index arithmetic exact in double precision and therefore
identical on every executor.
"""

from __future__ import annotations

import math

import numpy as np

GRID = 65536.0


def checksum(pixels: np.ndarray) -> int:
    """Sum over values v of (offset + 1) * v, offset the row-major position (y, x, c)."""
    flat = pixels.reshape(-1).astype(np.int64)
    return int(np.dot(np.arange(1, flat.size + 1, dtype=np.int64), flat))


def to_rgb(pixels: np.ndarray) -> np.ndarray:
    """Gray g -> (g, g, g); RGBA drops alpha; RGB unchanged."""
    c = pixels.shape[2]
    if c == 3:
        return pixels
    if c == 1:
        return np.repeat(pixels, 3, axis=2)
    return np.ascontiguousarray(pixels[:, :, :3])


def nearest_index(n_in: int, n_out: int) -> np.ndarray:
    """Source positions floor((i + 0.5) * n_in / n_out), in exact integer arithmetic."""
    i = np.arange(n_out, dtype=np.int64)
    return ((2 * i + 1) * n_in) // (2 * n_out)


def resize_nearest(pixels: np.ndarray, height: int, width: int) -> np.ndarray:
    h, w = pixels.shape[:2]
    if (h, w) == (height, width):
        return pixels
    return pixels[nearest_index(h, height)][:, nearest_index(w, width)]


def on_grid(t: float) -> float:
    """Round to the nearest multiple of 2^-16 (halves up)."""
    return math.floor(t * GRID + 0.5) / GRID


def rotation(theta_deg: float) -> np.ndarray:
    c, s = on_grid(math.cos(math.radians(theta_deg))), on_grid(math.sin(math.radians(theta_deg)))
    return np.array([[c, -s, 0.0], [s, c, 0.0], [0.0, 0.0, 1.0]])


def shift(dy: float, dx: float) -> np.ndarray:
    return np.array([[1.0, 0.0, dy], [0.0, 1.0, dx], [0.0, 0.0, 1.0]])


def shear(s_deg: float) -> np.ndarray:
    c, s = on_grid(math.cos(math.radians(s_deg))), on_grid(math.sin(math.radians(s_deg)))
    return np.array([[1.0, -s, 0.0], [0.0, c, 0.0], [0.0, 0.0, 1.0]])


def zoom(zy: float, zx: float) -> np.ndarray:
    return np.array([[on_grid(zy), 0.0, 0.0], [0.0, on_grid(zx), 0.0], [0.0, 0.0, 1.0]])


def affine_sample(pixels: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Gather source pixels through a 3x3 output-to-source map in centred coordinates."""
    h, w = pixels.shape[:2]
    cy, cx = (h - 1) / 2.0, (w - 1) / 2.0
    u = np.arange(h, dtype=np.float64)[:, None] - cy
    v = np.arange(w, dtype=np.float64)[None, :] - cx
    sy = cy + matrix[0, 0] * u + matrix[0, 1] * v + matrix[0, 2]
    sx = cx + matrix[1, 0] * u + matrix[1, 1] * v + matrix[1, 2]
    iy = np.clip(np.floor(sy + 0.5), 0, h - 1).astype(np.int64)
    ix = np.clip(np.floor(sx + 0.5), 0, w - 1).astype(np.int64)
    return pixels[iy, ix]


def flip_left_right(pixels: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(pixels[:, ::-1])


def augment(pixels: np.ndarray, theta: float, dy: float, dx: float, s: float,
            zy: float, zx: float, flipped: bool) -> np.ndarray:
    """Rotation after shift after shear after zoom in one resampling, then an optional flip."""
    matrix = rotation(theta) @ shift(dy, dx) @ shear(s) @ zoom(zy, zx)
    out = affine_sample(pixels, matrix)
    return flip_left_right(out) if flipped else out


def range_scale(values: np.ndarray) -> np.ndarray:
    """floor(255 (t - lo) / (hi - lo)) per value; a constant array becomes zeros."""
    lo, hi = float(values.min()), float(values.max())
    if hi == lo:
        return np.zeros(values.shape, dtype=np.int64)
    scaled = np.floor(255.0 * (values.astype(np.float64) - lo) / (hi - lo)).astype(np.int64)
    return np.clip(scaled, 0, 255)
