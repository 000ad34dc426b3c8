"""Shared steps of the corpus jobs: reading tables, written intermediates, fold flags and row ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import fresh_dir
from kiln.sources.tables import read_table


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    Later plans start from the written files, so a lost executor costs one scan
    and not the work that made the table.
    """
    path = fresh_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the key's text leaves remainder ``fold``; a null key is in no fold."""
    crc = F.crc32(F.col(key).cast("string").cast("binary"))
    return F.coalesce(F.pmod(crc, F.lit(folds)) == fold, F.lit(False))


def with_row_id(docs: DataFrame, name: str) -> DataFrame:
    """Add a column that tells apart all rows of different doc_id or text.

    It is the doc_id where no other row has it.  Rows with a null or repeated doc_id
    get a number from 2^62 on, made from doc_id and text.
    """
    repeated = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = written(repeated.select(F.col("doc_id").alias("__repeated")), "repeated-ids")
    made = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    own = F.when(F.col("doc_id").isNull() | F.col("__repeated").isNotNull(), made).otherwise(F.col("doc_id"))
    return docs.join(repeated, docs["doc_id"] == repeated["__repeated"], "left").withColumn(name, own).drop("__repeated")


def text_slices(column: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string column into runs of whole rows of about ``max_bytes``, nulls as empty text.

    Yields each run's first row number and its values.  A longer text is a run
    of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    sizes = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(column):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
        yield first, column.slice(first, last - first)
        first = last
