"""CSV files with a header that give back exactly the table they were written from.

Quotes, separators, line breaks and edge spaces survive, and empty text stays
apart from null: null is nothing between two commas, empty text is ``""``.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# Spark reads "" as null by default, so it is read as this character, which Unicode keeps out of texts.
_EMPTY = "﷐"


def write_csv(df: DataFrame, path: str) -> None:
    """Write flat columns as CSV files, one for each partition."""
    df.write.options(**_FORMAT).csv(path)


def inferred_types(spark: SparkSession, path: str) -> StructType:
    """The columns that the header names, with the narrowest types that fit all values."""
    return spark.read.options(**_FORMAT, multiLine=True, inferSchema=True).csv(path).schema


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns of ``schema`` by the names in the header, in any order there.

    Values are read as text first, so text that looks like a number keeps its form.  A
    missing column or a value that does not fit its type is an error.  A file may hold
    line breaks within quotes, so one task reads it whole.
    """
    raw = spark.read.options(**_FORMAT, multiLine=True, emptyValue=_EMPTY).csv(path)
    text = {f.name: F.when(F.col(f"`{f.name}`") == _EMPTY, "").otherwise(F.col(f"`{f.name}`")) for f in StructType.fromDDL(schema)}
    return raw.select(*((text[f.name] if isinstance(f.dataType, StringType) else text[f.name].cast(f.dataType)).alias(f.name)
                        for f in StructType.fromDDL(schema)))


def type_differences(spark: SparkSession, schemas: dict[str, StructType]) -> DataFrame:
    """Columns whose type or presence differs between files: column_name, and each file's type or null."""
    types = {source: {f.name: f.dataType.simpleString() for f in schema} for source, schema in schemas.items()}
    names = dict.fromkeys(name for known in types.values() for name in known)
    rows = [(name, *(known.get(name) for known in types.values())) for name in names]
    fields = ", ".join(f"`{source}` string" for source in types)
    return spark.createDataFrame([r for r in rows if len(set(r[1:])) > 1], f"column_name string, {fields}")


def load_exports(spark: SparkSession, paths: dict[str, str], schema: str, reports: str) -> DataFrame:
    """Rows of several CSV exports of one kind, with the name of each row's export as ``source``.

    The types inferred from each export, and the columns where exports differ, are
    written to ``types`` and ``differences`` in the folder ``reports``.
    """
    found = {source: inferred_types(spark, path) for source, path in paths.items()}
    types = [(source, at + 1, f.name, f.dataType.simpleString()) for source, fields in found.items() for at, f in enumerate(fields)]
    spark.createDataFrame(types, "source string, position int, column_name string, data_type string").write.parquet(f"{reports}/types")
    type_differences(spark, found).write.parquet(f"{reports}/differences")
    return functools.reduce(DataFrame.unionByName, (
        read_csv(spark, path, schema).select(F.lit(source).alias("source"), "*") for source, path in paths.items()))
