"""ZIP archives held as binary rows: list and extract their members on the executors.

An archive row is the unit of work: one task reads one archive's central
directory and emits one row per entry.  Extraction emits the member bytes and
is followed by a repartition, so the members of a large archive spread over
the cluster for the decoding that follows.
"""

from __future__ import annotations

import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, BooleanType, LongType, StringType, StructField, StructType

MEMBER_SCHEMA = StructType([
    StructField("archive_id", LongType()),
    StructField("member", StringType()),
    StructField("is_dir", BooleanType()),
    StructField("length", LongType()),
    StructField("crc32", LongType()),
])

CONTENT_SCHEMA = StructType(MEMBER_SCHEMA.fields + [StructField("content", BinaryType())])


MEMBER_TYPES = [pa.int64(), pa.string(), pa.bool_(), pa.int64(), pa.int64()]


def _entries(batch: pa.RecordBatch):
    """Every entry of a batch's archives, which are read where they lie and not copied."""
    for archive_id, data in zip(batch.column("archive_id").to_pylist(), batch.column("content"), strict=True):
        with zipfile.ZipFile(pa.BufferReader(data.as_buffer())) as zf:
            for info in zf.infolist():
                yield archive_id, zf, info


def _batch(rows: list[tuple], schema: StructType, types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=schema.names)


def archive_members(archives: DataFrame) -> DataFrame:
    """One row per central-directory entry: name as stored, folder flag, size and stored CRC-32."""
    def run(batches):
        for batch in batches:
            rows = [(archive_id, info.filename, info.filename.endswith("/"), info.file_size, info.CRC)
                    for archive_id, _, info in _entries(batch)]
            yield _batch(rows, MEMBER_SCHEMA, MEMBER_TYPES)
    return archives.select("archive_id", "content").mapInArrow(run, MEMBER_SCHEMA)


# Extracted bytes are handed back to Spark in batches of about this size, so a
# task never holds more than one archive plus one batch of its members.
BATCH_BYTES = 4 << 20


def extract_members(archives: DataFrame, keep=None) -> DataFrame:
    """Member rows with their extracted bytes; ``keep(name)`` selects which members to read.

    A member whose bytes cannot be read back (a damaged entry) keeps a null
    ``content``; skipping the read for unwanted members keeps tasks cheap.
    """
    types = [*MEMBER_TYPES, pa.binary()]

    def run(batches):
        for batch in batches:
            rows, size = [], 0
            for archive_id, zf, info in _entries(batch):
                if info.filename.endswith("/") or (keep is not None and not keep(info.filename)):
                    continue
                try:
                    body = zf.read(info)
                except (zipfile.BadZipFile, OSError, ValueError):
                    body = None
                rows.append((archive_id, info.filename, False, info.file_size, info.CRC, body))
                size += len(body or b"")
                if size >= BATCH_BYTES:
                    yield _batch(rows, CONTENT_SCHEMA, types)
                    rows, size = [], 0
            yield _batch(rows, CONTENT_SCHEMA, types)
    return archives.select("archive_id", "content").mapInArrow(run, CONTENT_SCHEMA)
