"""Image table operators: decode, resize, convert, transform and summarise pixels.

An image table carries ``height``, ``width``, ``channels`` and ``pixels`` (the
raw row-major uint8 bytes, y then x then channel) beside any key columns.
Decoding happens once, right after the scan, so the compressed file bytes
never cross a shuffle; later steps exchange only the compact pixel buffers.

Each operator is one ``mapInArrow`` pass: Spark schedules the partitions and
ships Arrow batches, NumPy does the per-image arithmetic.  Images are taken
from a batch one by one and handed on in parts of bounded size, so the memory
of a task does not grow with the number of images it is given.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, FloatType, IntegerType, LongType, StringType,
                               StructField, StructType)

from kiln.functions import pixels as px
from kiln.functions import png

IMAGE_FIELDS = [
    StructField("height", IntegerType()),
    StructField("width", IntegerType()),
    StructField("channels", IntegerType()),
    StructField("pixels", BinaryType()),
]


OUTPUT_BYTES = 4 << 20  # pixels that a task gathers before it hands them to Spark


def _schema_without(df: DataFrame, drop: set[str], extra: list[StructField]) -> StructType:
    kept = [f for f in df.schema.fields if f.name not in drop and f.name not in {e.name for e in extra}]
    return StructType(kept + extra)


def as_array(row_pixels, height, width, channels) -> np.ndarray:
    return np.frombuffer(row_pixels, dtype=np.uint8).reshape(int(height), int(width), int(channels))


def decode_images(df: DataFrame, content: str = "content") -> DataFrame:
    """Decode the PNG bytes in ``content`` into an image table with a status column.

    status is 'ok', 'empty' (zero bytes) or 'undecodable'; the pixel columns and
    ``checksum`` are null unless the status is 'ok'.  ``content`` is dropped.
    """
    extra = [StructField("status", StringType())] + IMAGE_FIELDS + [StructField("checksum", LongType())]
    schema = _schema_without(df, {content}, extra)
    names = [f.name for f in schema.fields]

    def run(batches):
        for batch in batches:
            decoded = (png.try_decode(data.as_py()) for data in batch.column(content))
            for part, found in _bounded(batch, decoded, lambda pair: pair[1]):
                status = pa.array([status for status, _ in found], pa.string())
                yield _with_columns(part, names, status=status, **_pixel_columns([pix for _, pix in found]))

    return df.mapInArrow(run, schema)


def _bounded(rows: pa.RecordBatch | pd.DataFrame, results: Iterable, pixels: Callable) -> Iterator[tuple]:
    """Rows with their results, cut whenever about ``OUTPUT_BYTES`` of pixels have gathered.

    Results are made one by one as they are taken, so a task holds that much and one
    image more, however many images Spark hands it at once.
    """
    first, held, size = 0, [], 0
    for at, result in enumerate(results, 1):
        held.append(result)
        size += getattr(pixels(result), "nbytes", 0)
        if size >= OUTPUT_BYTES:
            yield rows[first:at], held
            first, held, size = at, [], 0
    if held:
        yield rows[first:], held


def _with_columns(batch: pa.RecordBatch, names: list[str], **new: pa.Array) -> pa.RecordBatch:
    """The columns ``names``: new ones where given, all others as they are in ``batch``."""
    return pa.RecordBatch.from_arrays([new[n] if n in new else batch.column(n) for n in names], names=names)


def _pixel_columns(arrays: list[np.ndarray | None]) -> dict[str, pa.Array]:
    """The shape, bytes and checksum of each row's image; all are null where there is none."""
    shapes = [(None,) * 3 if a is None else a.shape for a in arrays]
    return {
        **{name: pa.array([shape[i] for shape in shapes], pa.int32()) for i, name in enumerate(("height", "width", "channels"))},
        "pixels": pa.array([None if a is None else a.tobytes() for a in arrays], pa.binary()),
        "checksum": pa.array([None if a is None else px.checksum(a) for a in arrays], pa.int64())}


def float_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Flat values as one list of floats per row, of the given lengths."""
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.float32()))


def map_pixels(df: DataFrame, fn: Callable[[np.ndarray, dict], np.ndarray],
               params: tuple[str, ...] = ()) -> DataFrame:
    """Replace each image with ``fn(pixels, row)`` and refresh its shape and checksum.

    ``params`` names the columns ``fn`` reads from the row (for example the
    drawn augmentation parameters).  Rows without pixels pass through unchanged.
    """
    extra = IMAGE_FIELDS + [StructField("checksum", LongType())]
    schema = _schema_without(df, set(), extra)
    names = [f.name for f in schema.fields]

    def run(batches):
        for batch in batches:
            drawn = batch.select(list(params)).to_pylist() if params else [{}] * batch.num_rows
            images = zip(*(batch.column(name) for name in ("pixels", "height", "width", "channels")), drawn, strict=True)
            changed = (fn(as_array(data.as_buffer(), *(n.as_py() for n in shape)), row) if data.is_valid else None
                       for data, *shape, row in images)
            for part, arrays in _bounded(batch, changed, lambda array: array):
                yield _with_columns(part, names, **_pixel_columns(arrays))

    return df.mapInArrow(run, schema)


def resize_images(df: DataFrame, height: int, width: int) -> DataFrame:
    """Nearest-sample resize to height x width, ignoring aspect ratio; channels kept."""
    return map_pixels(df, lambda p, _row: px.resize_nearest(p, height, width))


def to_rgb(df: DataFrame) -> DataFrame:
    """Gray to three equal channels, RGBA without alpha."""
    return map_pixels(df, lambda p, _row: px.to_rgb(p))


def flip_images(df: DataFrame, when: str | None = None) -> DataFrame:
    """Mirror left to right; with ``when``, only rows where that boolean column is true."""
    if when is None:
        return map_pixels(df, lambda p, _row: px.flip_left_right(p))
    return map_pixels(df, lambda p, row: px.flip_left_right(p) if row[when] else p, (when,))


def rotate_images(df: DataFrame, degrees: float) -> DataFrame:
    m = px.rotation(degrees)
    return map_pixels(df, lambda p, _row: px.affine_sample(p, m))


def shift_images(df: DataFrame, dy: int, dx: int) -> DataFrame:
    m = px.shift(dy, dx)
    return map_pixels(df, lambda p, _row: px.affine_sample(p, m))


def shear_images(df: DataFrame, degrees: float) -> DataFrame:
    m = px.shear(degrees)
    return map_pixels(df, lambda p, _row: px.affine_sample(p, m))


def zoom_images(df: DataFrame, zy: float, zx: float) -> DataFrame:
    m = px.zoom(zy, zx)
    return map_pixels(df, lambda p, _row: px.affine_sample(p, m))


AUGMENT_PARAMS = ("theta", "dy", "dx", "s", "zy", "zx", "flipped")


def apply_augmentation(df: DataFrame) -> DataFrame:
    """Resample each image once with its own parameter columns (see ``augment_parameters``)."""
    def fn(p, row):
        return px.augment(p, float(row["theta"]), float(row["dy"]), float(row["dx"]), float(row["s"]),
                          float(row["zy"]), float(row["zx"]), bool(row["flipped"]))
    return map_pixels(df, fn, AUGMENT_PARAMS)


def tensor_values(df: DataFrame, scale: float | None = None) -> DataFrame:
    """Pixels as ``shape`` [h, w, c] and ``values`` array<float>, optionally times ``scale``."""
    schema = _schema_without(df, {"pixels", "height", "width", "channels", "checksum"}, [
        StructField("shape", ArrayType(IntegerType())),
        StructField("values", ArrayType(FloatType())),
    ])
    names = [f.name for f in schema.fields]
    factor = np.float32(scale) if scale is not None else None

    def run(batches):
        for batch in batches:
            floats = (np.frombuffer(data.as_buffer(), dtype=np.uint8).astype(np.float32) for data in batch.column("pixels"))
            for part, values in _bounded(batch, floats if factor is None else (v * factor for v in floats), lambda v: v):
                sides = [part.column(name).to_pylist() for name in ("height", "width", "channels")]
                yield _with_columns(part, names, shape=pa.array([list(s) for s in zip(*sides, strict=True)], pa.list_(pa.int32())),
                                    values=float_lists(np.concatenate(values), np.array([len(v) for v in values])))

    return df.where(F.col("pixels").isNotNull()).mapInArrow(run, schema)


def range_preview(df: DataFrame) -> DataFrame:
    """Rescale by 1/255, then stretch each image back to 0..255 by its own value range.

    Adds ``checksum`` of the stretched values and ``n_zero``, the count of zeros.
    """
    schema = _schema_without(df, {"pixels", "checksum"}, [
        StructField("checksum", LongType()), StructField("n_zero", LongType())])
    names = [f.name for f in schema.fields]

    def run(batches):
        for batch in batches:
            sums, zeros = [], []
            for data in batch.column("pixels"):
                # The factor 1/255 cancels out of the stretch, and whole numbers keep it exact.
                out = px.range_scale(np.frombuffer(data.as_buffer(), dtype=np.uint8))
                sums.append(px.checksum(out)); zeros.append(int((out == 0).sum()))
            yield _with_columns(batch, names, checksum=pa.array(sums, pa.int64()), n_zero=pa.array(zeros, pa.int64()))

    return df.where(F.col("pixels").isNotNull()).mapInArrow(run, schema)


def augment_parameters(df: DataFrame, keys: list[str], seed: int, height_col: str = "height",
                       width_col: str = "width", rotation_range: float = 40.0, shift_range: float = 0.2,
                       shear_range: float = 0.2, zoom_range: float = 0.2, flip: bool = True,
                       tag: str = "augment") -> DataFrame:
    """Draw augmentation parameters as ordinary columns, keyed on the row's identity.

    theta ~ U[-rotation_range, rotation_range] degrees; dy, dx whole pixels within
    ``shift_range`` of each side; s ~ U[-shear_range, shear_range] degrees;
    zy, zx ~ U[1 - zoom_range, 1 + zoom_range]; flipped with probability 0.5.
    Draws are hashes of (seed, parameter, keys), so the same seed gives the same
    parameters under any partitioning.
    """
    from kiln.functions.keys import key_uniform

    def u(name):
        return key_uniform(keys, seed, f"{tag}:{name}")

    max_dy = F.floor(F.col(height_col) * F.lit(shift_range))
    max_dx = F.floor(F.col(width_col) * F.lit(shift_range))
    return (df
            .withColumn("theta", (u("theta") * 2 - 1) * F.lit(rotation_range))
            .withColumn("dy", (F.floor(u("dy") * (2 * max_dy + 1)) - max_dy).cast("int"))
            .withColumn("dx", (F.floor(u("dx") * (2 * max_dx + 1)) - max_dx).cast("int"))
            .withColumn("s", (u("shear") * 2 - 1) * F.lit(shear_range))
            .withColumn("zy", F.lit(1.0 - zoom_range) + u("zy") * F.lit(2 * zoom_range))
            .withColumn("zx", F.lit(1.0 - zoom_range) + u("zx") * F.lit(2 * zoom_range))
            .withColumn("flipped", (u("flip") < 0.5) if flip else F.lit(False)))

