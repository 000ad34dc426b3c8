"""Repeatable randomness keyed on row identity.

Spark's ``rand`` and ``sample`` depend on how rows are partitioned.  Every
random draw here is instead a hash of a seed, a purpose tag and the row's key,
so the same seed gives the same rows under any partitioning:

* ``key_hash``    -- the first 8 hex digits of md5('<seed>:<tag>:<key>') as a
  bigint in [0, 2^32).
* ``key_uniform`` -- ``key_hash / 2^32``, a uniform draw in [0, 1).

The same values can be computed in SQL engines that offer md5, which makes
sampled results checkable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296.0


def _key_text(seed: int, tag: str | None, keys) -> Column:
    parts = [F.lit(str(seed))]
    if tag:
        parts.append(F.lit(tag))
    parts.extend(F.coalesce(F.col(k).cast("string"), F.lit("")) if isinstance(k, str)
                 else F.coalesce(k.cast("string"), F.lit("")) for k in keys)
    return F.concat_ws(":", *parts)


def key_hash(keys, seed: int, tag: str | None = None) -> Column:
    """Deterministic 32-bit hash of ``keys`` (column names or Columns)."""
    if isinstance(keys, (str, Column)):
        keys = [keys]
    text = _key_text(seed, tag, keys)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def key_uniform(keys, seed: int, tag: str | None = None) -> Column:
    """Deterministic uniform draw in [0, 1) for each row."""
    return key_hash(keys, seed, tag) / F.lit(TWO_32)


def key_hash_sql(key_sql: str, seed: int, tag: str | None = None) -> str:
    """The same hash written as DuckDB SQL over an expression."""
    prefix = f"{seed}:{tag}:" if tag else f"{seed}:"
    return f"('0x' || substr(md5('{prefix}' || CAST({key_sql} AS VARCHAR)), 1, 8))::BIGINT"
