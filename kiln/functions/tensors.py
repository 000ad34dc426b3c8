"""Tensors as columns: nested arrays from flat ones and back, in row-major order."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def reshaped(values: Column, shape: tuple[int, ...]) -> Column:
    """A flat array as nested arrays of the given shape; the job fails on any other number of values."""
    wrong = F.concat(F.lit(f"a tensor of shape {shape} was expected, not "), F.size(values).cast("string"), F.lit(" values"))
    return F.when(F.size(values) != math.prod(shape), F.raise_error(wrong)).otherwise(_nested(values, shape))


def _nested(values: Column, shape: tuple[int, ...]) -> Column:
    if len(shape) == 1:
        return values
    size = math.prod(shape[1:])
    return F.transform(F.sequence(F.lit(0), F.lit(shape[0] - 1)), lambda i: _nested(F.slice(values, i * size + 1, F.lit(size)), shape[1:]))


def flat(tensor: Column, dimensions: int) -> Column:
    """The values of nested arrays in one array."""
    for _ in range(dimensions - 1):
        tensor = F.flatten(tensor)
    return tensor
