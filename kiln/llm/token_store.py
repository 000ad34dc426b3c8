"""Token ids of a corpus as compressed binary files, in order of doc_id.

Ids are Huffman-coded with one canonical code, built from the counts of all ids
in the corpus.  A file row is a block of whole documents: their doc_ids and
lengths, the coded bits, and checkpoints that let a reader start inside it.
Every block decodes by itself, given the code lengths in ``lengths``.

Layout of a store: ``blocks`` (part, first, doc_ids, n_tokens, marks, bits),
``lengths`` (id, bits) and ``parts`` (part, start: ids in all earlier parts).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import huffman, tokens
from kiln.llm.common import text_slices, written
from kiln.session import fresh_dir

BLOCK_IDS = 1 << 16
LONGEST_CODE = 18

_BLOCKS = "part int, first bigint, doc_ids array<bigint>, n_tokens array<bigint>, marks binary, bits binary"


def _squeezed(ids: np.ndarray) -> bytes:
    narrow = ids.max(initial=0) < 1 << 16
    return bytes([2 if narrow else 4]) + zstandard.compress(ids.astype("<u2" if narrow else "<u4").tobytes(), 1)


def _opened(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data[1:]), dtype=f"<u{data[0]}")


def encode_texts(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """doc_id and squeezed ids of every whole text with ``end_id`` after it; null text is empty."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                ids = [_squeezed(np.frombuffer(c.as_buffer(), np.uint32)) for c in tokens.encoder(path).encode(texts, end_id)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(ids, pa.binary())],
                                                 names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids binary")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column(0):
            n = np.bincount(_opened(ids.as_py()), minlength=len(total))
            n[:len(total)] += total
            total = n
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])


def write_store(docs: DataFrame, tokenizer: str, end_id: int = 1) -> str:
    """Write the store of all texts of ``docs`` to a new folder and return its path.

    Repeated rows are written as often as they come, in any order; a null doc_id
    comes first.  An empty table gives a store without blocks.  Only doc_id and
    text are read.  The counts that reach the driver have a row for each id of
    the tokenizer's vocabulary at most.
    """
    spark = docs.sparkSession
    coded = written(encode_texts(docs, tokenizer, end_id), "token-ids")
    counted = coded.select("ids").mapInArrow(_count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in counted), default=0) + 1, np.int64)
    counts[[r.id for r in counted]] = [r.n for r in counted]
    lengths = huffman.code_lengths(counts, LONGEST_CODE)
    codes = huffman.canonical_codes(lengths)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, size, held, names = TaskContext.get().partitionId(), 0, 0, [], []

        def block():
            ids = np.concatenate(held)
            bits, marks = huffman.encode(ids, lengths, codes)
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([first]), pa.array([names], pa.list_(pa.int64())),
                pa.array([[len(h) for h in held]], pa.list_(pa.int64())),
                pa.array([marks.astype("<i8").tobytes()], pa.binary()), pa.array([bits], pa.binary())],
                names=["part", "first", "doc_ids", "n_tokens", "marks", "bits"])

        for batch in batches:
            for doc_id, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                held.append(_opened(data.as_py()))
                names.append(doc_id)
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    first, size, held, names = first + size, 0, [], []
        if held:
            yield block()

    path = fresh_dir(spark, "token-store")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = coded.repartitionByRange(ranges, "doc_id").sortWithinPartitions("doc_id")
    in_order.mapInArrow(blocks, _BLOCKS).write.option("compression", "uncompressed").parquet(f"{path}/blocks")

    sizes = (spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
             .groupBy("part").agg(F.sum(F.expr("aggregate(n_tokens, 0L, (a, b) -> a + b)")).alias("n"))
             .orderBy("part").collect())
    starts = np.cumsum([0] + [r.n for r in sizes])
    parts = [(r.part, int(s)) for r, s in zip(sizes, starts, strict=False)]
    spark.createDataFrame(parts, "part int, start bigint").coalesce(1).write.parquet(f"{path}/parts")
    used = np.flatnonzero(lengths)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "id bigint, bits int").coalesce(1).write.parquet(f"{path}/lengths")
    return path


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids (unsigned 32-bit, little-endian) of every document in a store."""
    known = spark.read.schema("id bigint, bits int").parquet(f"{path}/lengths").collect()
    lengths = np.zeros(max((r.id for r in known), default=0) + 1, np.int64)
    lengths[[r.id for r in known]] = [r.bits for r in known]
    starts = {r.part: r.start for r in spark.read.schema("part int, start bigint").parquet(f"{path}/parts").collect()}

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = huffman.decoding_table(lengths)
        for batch in batches:
            for at in range(0, batch.num_rows, 32):
                yield from _decoded(batch.slice(at, 32), table, starts)

    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    return blocks.mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def _decoded(batch: pa.RecordBatch, table, starts: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """Decode the lanes of several blocks at once, then cut the ids into documents."""
    rows = batch.to_pylist()
    bits, marks, counts, names, sizes, begins, offset = [], [], [], [], [], [], 0
    for r in rows:
        n = np.array(r["n_tokens"], np.int64)
        own = np.frombuffer(r["marks"], "<i8")
        marks.append(own + 8 * offset)
        left = int(n.sum()) - huffman.LANE * np.arange(len(own))
        counts.append(np.minimum(left, huffman.LANE))
        begins.append(starts[r["part"]] + r["first"] + np.cumsum(n) - n)
        names += r["doc_ids"]
        sizes.append(n)
        bits.append(r["bits"])
        offset += len(r["bits"])
    if rows:
        ids = huffman.decode(b"".join(bits), np.concatenate(marks), np.concatenate(counts), table).astype("<u4").tobytes()
        sizes = np.concatenate(sizes)
        ends = np.cumsum(sizes) * 4
        yield pa.RecordBatch.from_arrays([
            pa.array(names, pa.int64()), pa.array(np.concatenate(begins)), pa.array(sizes),
            pa.array([ids[e - 4 * n:e] for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)], pa.binary())],
            names=["doc_id", "start", "n_tokens", "ids"])


def with_checksum(stored: DataFrame) -> DataFrame:
    """``read_store``'s rows with ``ids_crc32`` in place of the ids."""
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
