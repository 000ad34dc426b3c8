"""File-landing events to the current file per path.

A landing table holds one row per file event: repeated deliveries (the same
``file_id``) and re-uploads (the same ``path`` with a later ``modified_at``).
The current version of a path is its latest modification; ties go to the
later listing, then to the larger ``file_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions.text import class_from_path, file_from_path

VERSION_ORDER = ("modified_at", "listed_at", "file_id")


def current_files(events: DataFrame) -> DataFrame:
    """One row per path: the latest version, with repeated events collapsed.

    An aggregation on ``path`` keeping the row with the largest version
    (``max_by``): the partial aggregate runs before the shuffle, so a path
    with very many versions or repeats sends one row per map task across
    the shuffle, not all of its events to one task.  Identical repeated
    events tie on every version key, and any one of them stands for all.
    """
    version = F.struct(*[F.col(c) for c in VERSION_ORDER])
    payload = [c for c in events.columns if c != "path"]
    best = events.groupBy("path").agg(F.max_by(F.struct(*payload), version).alias("_current"))
    return best.select("path", *[F.col(f"_current.{c}").alias(c) for c in payload]).select(*events.columns)


def with_names(files: DataFrame) -> DataFrame:
    """Add ``class_name`` (the folder, second-to-last segment) and ``file_name`` (last segment)."""
    return files.withColumn("class_name", class_from_path("path")).withColumn("file_name", file_from_path("path"))


def file_listing(events: DataFrame) -> DataFrame:
    """Current files by folder and name, without their bytes."""
    cur = current_files(events.select("file_id", "path", "length", "modified_at", "listed_at"))
    return with_names(cur).select("file_id", "path", "class_name", "file_name", "length", "modified_at")
