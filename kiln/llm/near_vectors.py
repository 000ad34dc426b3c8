"""Near-duplicate embeddings within a label, by comparing all vectors of a label.

The vectors of a label are dealt into parts, and one task compares two parts
tile by tile.  It hands back how many links each vector has there and the
smallest vector it is connected to, never the links themselves, so a large
family of copies makes no more rows than single vectors do.  Joining these
connections over all tasks gives the components.  The comparisons grow with the
square of a label's size, the rows handed around with its power of 1.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.common import written
from kiln.llm.components import components

TILE = 1024


def _unit(vectors: list[bytes]) -> np.ndarray:
    """Rows of unit length in double precision."""
    rows = np.frombuffer(b"".join(vectors), "<f4").reshape(len(vectors), -1).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # first to a safe range, so squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, kind (label and length) and vector bytes of all vectors that can link."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vec_id, label, vector in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if vector and None not in vector:
                    data = np.array(vector, "<f4")
                    if np.isfinite(data).all() and data.any():
                        rows.append((vec_id, f"{label}:{len(data)}", data.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(
                (pa.int64(), pa.string(), pa.binary()))], names=["vec_id", "kind", "vector"])

    return (vectors.where("vec_id is not null and label is not null").select("vec_id", "label", "embedding")
            .mapInArrow(pack, "vec_id bigint, kind string, vector binary"))


def _connect(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of each pair of ``a`` and ``b``; a group is named by its smallest member."""
    while (group[a] != group[b]).any():
        np.minimum.at(group, np.maximum(group[a], group[b]), np.minimum(group[a], group[b]))
        while (group != group[group]).any():
            group = group[group]
    return group


def _compare(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Each vector's number of links between two parts, or within one, and the smallest vector it is connected to."""
    rows = rows.sort_values("vec_id")
    unit, ids, part = _unit(rows["vector"].tolist()), rows["vec_id"].to_numpy(), rows["part"].to_numpy()
    low, high = rows["low"].iloc[0], rows["high"].iloc[0]
    links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
    first, second = np.flatnonzero(part == low), np.flatnonzero(part == high)
    for a in (first[i:i + TILE] for i in range(0, len(first), TILE)):
        for b in (second[i:i + TILE] for i in range(0, len(second), TILE)):
            near = (unit[a] @ unit[b].T >= least) & (a[:, None] != b)
            links[a] += near.sum(axis=1)
            if low != high:
                links[b] += near.sum(axis=0)
            while near.any():
                linked = near.any(axis=1)
                group = _connect(group, a[linked], b[near[linked].argmax(axis=1)])
                near &= group[a][:, None] != group[b]
    return pd.DataFrame({"vec_id": ids, "links": links, "least_id": ids[group]})


def _links(nodes: DataFrame, least: float) -> DataFrame:
    """vec_id, links and least_id of every vector, once for each part that its own part is compared with."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return _compare(rows, least)

    parts = nodes.groupBy("kind").agg(F.ceil(F.sqrt(F.count(F.lit(1))) / 16).alias("parts"))
    placed = (nodes.join(parts, "kind").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")))
    return (placed.select("kind", "low", "high", "part", "vec_id", "vector").groupBy("kind", "low", "high")
            .applyInPandas(compare, "vec_id bigint, links bigint, least_id bigint"))


def near_duplicates(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id and kept for every vector.

    Vectors link when their labels are equal and not null and their cosine is at
    least ``least``.  Vectors that are null, zero, or hold null or non-finite
    components link with nothing, nor do vectors of different length.  Rows with the
    same vec_id count as one vector, the first by label and components.
    """
    vectors = vectors.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("x")).select("vec_id", "x.*")
    links = written(_links(written(usable(vectors), "vectors"), least), "vector-links")
    found = components(links.where("links > 0").select("vec_id", "least_id"))
    counted = links.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    return (vectors.select("vec_id").join(found.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .join(counted, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
