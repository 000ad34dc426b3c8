"""Reading the input tables with declared schemas.

Declaring the schema avoids an inference pass and pins the column types the
jobs rely on; parquet still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CHURN_SCHEMA = (
    "account_id bigint, state string, account_length int, area_code int, "
    "international_plan string, voice_mail_plan string, number_vmail_messages int, "
    "total_day_minutes double, total_day_calls int, total_day_charge double, "
    "total_eve_minutes double, total_eve_calls int, total_eve_charge double, "
    "total_night_minutes double, total_night_calls int, total_night_charge double, "
    "total_intl_minutes double, total_intl_calls int, total_intl_charge double, "
    "customer_service_calls int, churn boolean"
)

IMAGE_FILES_SCHEMA = (
    "file_id bigint, path string, length bigint, modified_at timestamp, "
    "listed_at timestamp, content binary"
)

MANIFEST_SCHEMA = "listed_in string, line_no bigint, line string"

CLASS_LIST_SCHEMA = "line_no int, line string"

PET_ARCHIVES_SCHEMA = "archive_id bigint, path string, length bigint, modified_at timestamp, content binary"

MODEL_WEIGHTS_SCHEMA = (
    "model_name string, layer_ix int, layer_name string, layer_type string, activation string, "
    "config string, param_name string, shape array<int>, values array<float>"
)

REPLICA_WEIGHTS_SCHEMA = (
    "run_id string, epoch int, shard int, n_rows bigint, layer_name string, param_name string, "
    "written_at timestamp, values array<float>"
)

SCHEMAS = {
    "churn_train": CHURN_SCHEMA,
    "churn_test": CHURN_SCHEMA,
    "image_files": IMAGE_FILES_SCHEMA,
    "manifest_lines": MANIFEST_SCHEMA,
    "class_list": CLASS_LIST_SCHEMA,
    "pet_archives": PET_ARCHIVES_SCHEMA,
    "model_weights": MODEL_WEIGHTS_SCHEMA,
    "replica_weights": REPLICA_WEIGHTS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows of table ``name`` as a stream of its files, which may be a single file or a folder that more are added to."""
    # Spark takes a plain path of a stream to be a folder, but a pattern may name a file.
    return spark.readStream.schema(SCHEMAS[name]).parquet(table_path(root, f"{{{name}}}"))


def stored_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` with the columns and types that its own files state."""
    return spark.read.parquet(table_path(root, name))

