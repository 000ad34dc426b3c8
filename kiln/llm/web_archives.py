"""WARC archives of web pages in which every payload is stored once.

Headers alone (digest, size, id, address) are shuffled to find the record that
keeps each payload.  All other records of that payload become revisits, which
name it and hold no bytes.  Archives are written by Spark's text writer and read
by its binary reader, so they may lie on any file system that Spark knows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import written

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HOT_PARTS = 1024  # a payload's records are dealt to so many groups, however many there are

_RECORD = ("record_id string, record_type string, uri string, refers_to string, payload_digest string, "
           "payload_bytes bigint, payload binary")
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base32, as WARC headers give it."""
    sha = F.sha1(payload)
    fives = [F.lpad(F.conv(F.substring(sha, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(records: DataFrame, order: str, least_bytes: int = 0) -> DataFrame:
    """Say for every record whether it keeps its payload or refers to another record that does.

    ``records`` has record_id, uri, payload (binary), payload_digest and payload_bytes.
    Of records with equal digest and size, the one with the largest ``order`` and then
    record_id is the ``response``.  The others are ``revisit`` records, lose their
    payload and get ``refers_to`` and ``refers_to_uri``.  Payloads under ``least_bytes``
    are always kept.  A record without payload, such as a revisit of an older archive,
    never keeps one; if no record has its payload, it refers to nothing.  Rows repeated
    with one record_id are all of one type.  An empty table gives no rows.
    """
    records = records.withColumn("__part", F.pmod(F.xxhash64("record_id"), F.lit(HOT_PARTS)))
    content = ["payload_digest", "payload_bytes"]
    holder = F.max(F.when(F.col("payload").isNotNull(), F.struct(F.col(order).alias("rank"), "record_id", "uri")))
    parts = written(records.where(F.col("payload_bytes") >= least_bytes)
                    .groupBy("__part", *content).agg(holder.alias("__kept")), "archive-headers")
    kept = parts.groupBy(*content).agg(F.max("__kept").alias("__kept"))
    known = parts.select("__part", *content).join(kept, content)
    keeps = F.col("payload").isNotNull() & (F.col("__kept").isNull() | F.col("record_id").eqNullSafe(F.col("__kept.record_id")))
    other = {name: F.when(~keeps, F.col(f"__kept.{source}")) for name, source in (("refers_to", "record_id"), ("refers_to_uri", "uri"))}
    return (records.join(known, ["__part", *content], "left")
            .withColumns({"record_type": F.when(keeps, "response").otherwise("revisit"), **other,
                          "payload": F.when(keeps, F.col("payload"))})
            .drop("__part", "__kept"))


def _lines(**fields: Column | str) -> Column:
    """Header lines that end in CR LF; a field whose value is null has no line."""
    named = [F.concat(F.lit(name.replace("_", "-") + ": "), value if isinstance(value, Column) else F.lit(value)) for name, value in fields.items()]
    return F.concat_ws("\r\n", *named, F.lit(""))


def _zipped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member of its own, without its last byte.

    That byte is zero for records under 16 MB, and an empty member follows larger
    ones.  The writer puts the zero back as its line end, so files hold plain members.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            members = []
            for record in batch.column(0).slice(at, 256):
                member = gzip.compress(record.as_buffer(), 6, mtime=0)
                members.append((member if member[-1] == 0 else member + _EMPTY_MEMBER)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["value"])


def write_archives(records: DataFrame, path: str, date: str) -> None:
    """Write resolved records as gzipped WARC 1.1 files, one member for each record.

    Takes what ``resolve_revisits`` returns.  ``date`` (UTC, such as 2026-01-31T00:00:00Z)
    becomes every record's date.  Control characters and spaces in an address become %20.
    """
    def address(column: str) -> Column:
        return F.regexp_replace(column, r"[\x00-\x20\x7F]", "%20")

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _lines(Content_Type="text/html; charset=utf-8", Content_Length=F.col("payload_bytes").cast("string")), F.lit("\r\n"))
    revisit = F.col("record_type") == "revisit"
    block = F.concat(http.cast("binary"), F.coalesce("payload", F.lit(b"")))
    head = F.concat(F.lit("WARC/1.1\r\n"), _lines(
        WARC_Type=F.col("record_type"), WARC_Record_ID=F.concat(F.lit("<"), "record_id", F.lit(">")), WARC_Date=date,
        WARC_Target_URI=address("uri"), WARC_Payload_Digest=F.concat(F.lit("sha1:"), "payload_digest"),
        WARC_Profile=F.when(revisit, PROFILE), WARC_Refers_To=F.concat(F.lit("<"), "refers_to", F.lit(">")),
        WARC_Refers_To_Target_URI=address("refers_to_uri"), Content_Type="application/http; msgtype=response",
        Content_Length=F.octet_length(block).cast("string")), F.lit("\r\n"))
    whole = F.concat(head.cast("binary"), block, F.lit(b"\r\n\r\n"))
    members = records.select(whole.alias("record")).mapInArrow(_zipped, "value binary")
    members.select(F.col("value").cast("string")).write.option("lineSep", "\0").text(path)


def _parsed(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of one archive, in order, as rows of ``_RECORD``."""
    def headers() -> dict[str, str]:
        found = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            found[name.strip().lower()] = value.strip()
        return found

    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a WARC record was expected, not {version[:40]!r}")
        head = headers()
        block = stream.read(int(head["content-length"]))
        http, payload = {}, block
        if head.get("content-type", "").startswith("application/http"):
            first, _, payload = block.partition(b"\r\n\r\n")
            http = dict(line.decode("latin-1").lower().split(": ", 1) for line in first.split(b"\r\n")[1:] if b": " in line)
        kind, digest, size = head["warc-type"], head.get("warc-payload-digest", "").removeprefix("sha1:") or None, len(payload)
        if kind == "revisit":
            payload, size = None, int(http["content-length"]) if "content-length" in http else None
        else:
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield (head["warc-record-id"].strip("<>"), kind, head.get("warc-target-uri"), head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
               digest, size, payload)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the WARC files at ``path``, plain or gzipped: record_id, record_type, uri,
    refers_to, payload_digest, payload_bytes and payload.

    Digest and size of a response come from its payload as read, those of a revisit
    from its headers.  ``payloads=False`` leaves the payload column null.  One task
    reads one file, which Spark's binary reader limits to 2 GB.
    """
    names = [field.split()[0] for field in _RECORD.split(", ")]
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for content in files.column(0):
                data = pa.BufferReader(content.as_buffer())
                zipped = content.as_buffer()[:2].to_pybytes() == b"\x1f\x8b"
                rows, held = [], 0
                for row in _parsed(io.BufferedReader(gzip.GzipFile(fileobj=data) if zipped else data)):
                    held += len(row[-1] or b"") if payloads else 0
                    rows.append(row if payloads else (*row[:-1], None))
                    if held > 16 << 20 or len(rows) == 10_000:
                        yield batch(rows)
                        rows, held = [], 0
                if rows:
                    yield batch(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, _RECORD)


def page_records(pages: DataFrame, prefix: str = "urn:page:") -> DataFrame:
    """A record for each row of a page table (page_id, url, html); html that is null is an empty payload.

    A page without page_id gets the record id ``prefix`` alone.  Other columns are not read.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    return pages.select("page_id", F.concat(F.lit(prefix), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
                        F.col("url").alias("uri"), body.alias("payload"), payload_digest(body).alias("payload_digest"),
                        F.octet_length(body).cast("bigint").alias("payload_bytes"))
