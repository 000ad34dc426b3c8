"""Exact duplicates by a tree merge of digest runs, in DataFrame operations only.

Documents are dealt into runs by a hash of their id, and each run keeps one row
per text digest: its smallest doc_id and how many documents hold the text.  Runs
then merge ``fan_in`` at a time, round by round, until one logical run is left.
Every round groups by run and digest, so it is spread over the cluster, and a
text copied into a third of all documents brings at most ``fan_in`` rows to a
group in any round.  The smallest id travels back through the first runs, never
by a join of all copies on one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.common import written

# Runs of white space other than one plain space; each becomes one plain space.
WIDE_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

DIGEST = ["sha", "size", "check"]


def normal_text(text: str) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WIDE_SPACE, " ")


def exact_copies(docs: DataFrame, text: str = "text", runs: int = 4096, fan_in: int = 16) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256, n_rows.

    ``keep_id`` is the smallest doc_id among documents of equal normalised text.
    A digest only matches together with the text's length and a second hash, which
    verifies it at every level.  Null text equals empty text.  Rows repeated with
    the same doc_id and text are one document, counted in ``n_rows``.  A null
    doc_id is kept only when no other document has its text.  An empty table gives
    no rows, and other columns of ``docs`` are not read.
    """
    normal = docs.select("doc_id", normal_text(text).alias("normal"))
    digests = (normal.select("doc_id", F.unhex(F.sha2("normal", 256)).alias("sha"),
                             F.length("normal").alias("size"), F.xxhash64("normal").alias("check"))
               .groupBy("doc_id", *DIGEST).agg(F.count(F.lit(1)).alias("n_rows"))
               .withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(runs)).cast("int")))
    digests = written(digests, "digest-runs")

    first = (digests.groupBy("run", *DIGEST)
             .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    merged, left = first, runs
    while left > 1:
        left = -(-left // fan_in)
        merged = (merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                  .groupBy("run", *DIGEST)
                  .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))

    known = first.select("run", *DIGEST).join(merged.drop("run"), DIGEST)
    return (digests.join(known, ["run", *DIGEST])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("sha")).alias("text_sha256"), "n_rows"))


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay after exact deduplication, one row each, with all columns of ``docs``.

    Different texts under one doc_id, or under none, are different documents.
    """
    stays = exact_copies(docs).where("kept").select(
        F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__sha"), F.col("n_rows").alias("__n"))
    found = docs.join(stays, docs["doc_id"].eqNullSafe(stays["__id"]) & (F.sha2(normal_text("text"), 256) == stays["__sha"]))
    once = found.where("__n = 1").select(*(docs[c] for c in docs.columns))
    again = (found.where("__n > 1").select(*(docs[c] for c in docs.columns), "__sha")
             .dropDuplicates(["doc_id", "__sha"]).drop("__sha"))
    return once.unionByName(again)
