"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes all documents that the one before it kept, as a table read back
from Parquet, and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import copies, languages, mixing, packing, similar_texts
from kiln.llm.common import documents, with_row_id, written
from kiln.llm.tokens import tokenizer_file


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in which no language can be recognised, such as those without letters."""
    return languages.recognised(docs, languages.fit_profiles(docs))


def one_of_equal(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first of all documents with equal text."""
    return copies.without_copies(docs)


def one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first of all documents that share most of their five-word sequences."""
    rows = with_row_id(docs, "__row")
    groups = similar_texts.similar_groups(rows.select(F.col("__row").alias("doc_id"), "text"))
    return rows.join(groups.where("doc_id = component_id").select(F.col("doc_id").alias("__row")), "__row", "left_semi").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Draw documents so that sources, languages and topics meet their target shares of tokens."""
    measured = written(mixing.measure(docs), "mix-measures")
    rows = mixing.measure(docs, F.struct(*docs.columns).alias("document"))
    return mixing.draw(rows, mixing.fit_mix(measured, rate=mixing.RATE)).where("selected").select("document.*")


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Say where each piece of each document goes in sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_file())


STAGES = [("language", known_language), ("exact copies", one_of_equal), ("near copies", one_of_similar),
          ("mixing", mixed), ("packing", packed)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs
