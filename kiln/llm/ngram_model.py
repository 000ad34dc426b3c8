"""An interpolated modified Kneser-Ney bigram model, counted in Spark and memory-mapped for scoring.

The model lies in files of sorted arrays in the shared folder.  The vocabulary is
the sorted hashes of all training tokens with their counts; a token's id is its
place there.  Bigrams are sorted pairs of ids with their counts.  Workers map the
files and look tokens up by binary search, so a worker's own memory stays small
whatever the corpus.  A document's tokens are its words and one end token.
"""

from __future__ import annotations

import functools
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.common import text_slices
from kiln.llm.words import word_hashes
from kiln.session import fresh_dir
from kiln.sources.folders import resolve, write_bytes

END = np.uint64(0x5851F42D4C957F2D)
HELD = 3_000_000  # tokens that a task gathers before it sorts and hands them on
RANGE_BITS = 20  # word statistics lie in files of 2^20 ids


@functools.lru_cache(maxsize=4096)
def _mapped(uri: str, dtype: str) -> np.ndarray:
    """Map a file of numbers; one on remote storage is copied to an unnamed local file first.

    A part of the model without entries has no file and maps as an empty array.
    """
    filesystem, path = resolve(uri)
    if not filesystem.get_file_info(path).size:
        return np.zeros(0, dtype)
    if isinstance(filesystem, pafs.LocalFileSystem):
        return np.memmap(path, dtype, mode="r")
    with tempfile.TemporaryFile() as local, filesystem.open_input_stream(path) as remote:
        while chunk := remote.read(16 << 20):
            local.write(chunk)
        local.flush()
        return np.memmap(local, dtype, mode="r")


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts in order, and the place of each text's first token."""
    hashes, counts = word_hashes(texts)
    return np.insert(hashes, np.cumsum(counts), END), np.cumsum(counts + 1) - (counts + 1)


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, with the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], *(np.add.reduceat(v[order], first) if len(first) else v[:0] for v in values)


@dataclass
class NgramModel:
    """Where the model's files lie, and the totals and discounts that go with them."""

    folder: str
    hash_bits: int
    starts: list[int] = field(default_factory=list)  # vocabulary: ids before each hash range
    n_tokens: int = 0
    n_words: int = 0
    id_parts: int = 1
    follower_parts: int = 4
    discounts: tuple = (0.0, 0.0, 0.0, 0.0)
    low_discounts: tuple = (0.0, 0.0, 0.0, 0.0)
    n_pairs: int = 0
    low_rest: float = 1.0
    end_id: int = 0

    def ids(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Id and training count of each token; unknown ones have id ``n_words`` and count 0."""
        known, back = np.unique(hashes, return_inverse=True)
        ids, counts = np.full(len(known), self.n_words, np.int64), np.zeros(len(known), np.int64)
        cuts = np.searchsorted(known >> np.uint64(64 - self.hash_bits), np.arange((1 << self.hash_bits) + 1))
        for part in np.flatnonzero(np.diff(cuts)):
            own = slice(cuts[part], cuts[part + 1])
            there = _mapped(f"{self.folder}/words-{part}", "<u8")
            if len(there):
                at = np.minimum(np.searchsorted(there, known[own]), len(there) - 1)
                same = there[at] == known[own]
                ids[own] = np.where(same, at + self.starts[part], self.n_words)
                counts[own] = np.where(same, _mapped(f"{self.folder}/counts-{part}", "<i8")[at], 0)
        return ids[back], counts[back]

    def shard(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first % self.id_parts * self.follower_parts + second % self.follower_parts

    def pair_counts(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Training count of each pair of ids."""
        keys, shards = first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64), self.shard(first, second)
        order = np.lexsort((keys, shards))
        keys, found = keys[order], np.zeros(len(keys), np.int64)
        cuts = np.searchsorted(shards[order], np.arange(self.id_parts * self.follower_parts + 1))
        for shard in np.flatnonzero(np.diff(cuts)):
            own = slice(cuts[shard], cuts[shard + 1])
            there = _mapped(f"{self.folder}/pairs-{shard}", "<u8")
            if len(there):
                at = np.minimum(np.searchsorted(there, keys[own]), len(there) - 1)
                found[own] = np.where(there[at] == keys[own], _mapped(f"{self.folder}/pair-counts-{shard}", "<i8")[at], 0)
        out = np.empty_like(found)
        out[order] = found
        return out

    def word_numbers(self, ids: np.ndarray) -> np.ndarray:
        """For each id: count as context, its followers seen once, twice and more often, and distinct words before it."""
        known, back = np.unique(ids, return_inverse=True)
        out = np.zeros((len(known), 5), np.int64)
        cuts = np.searchsorted(known >> RANGE_BITS, np.arange((self.n_words >> RANGE_BITS) + 2))
        for part in np.flatnonzero(np.diff(cuts)):
            own = known[cuts[part]:cuts[part + 1]]
            numbers = _mapped(f"{self.folder}/numbers-{part}", "<i8").reshape(-1, 5)
            inside = own < self.n_words
            out[cuts[part]:cuts[part + 1]][inside] = numbers[own[inside] & (1 << RANGE_BITS) - 1]
        return out[back]

    def log10(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        """log10 probability of each token after the one before it; ``first`` marks where texts begin."""
        before = np.concatenate([[0], ids[:-1]])
        before[first] = self.end_id  # the end token also stands before a text's first word
        context, own = self.word_numbers(before), self.word_numbers(ids)[:, 4]
        low = np.full(len(ids), self.low_rest / (self.n_words + 1))
        if self.n_pairs:
            low += (own - np.take(self.low_discounts, np.minimum(own, 3))) / self.n_pairs
        pairs = np.zeros(len(ids), np.int64)
        some = ids < self.n_words
        pairs[some] = self.pair_counts(before[some], ids[some])
        total = np.maximum(context[:, 0], 1)
        rest = np.where(context[:, 0] > 0, context[:, 1:4] @ np.array(self.discounts[1:]) / total, 1.0)
        return np.log10((pairs - np.take(self.discounts, np.minimum(pairs, 3))) / total + rest * low)


def _discounts(n: list[int]) -> tuple:
    """Discounts for counts 0, 1, 2 and 3 or more, from the number of items counted 1 to 4 times."""
    n1, n2, n3, n4 = (max(int(x), 0) for x in n)
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    rough = [1 - 2 * y * n2 / n1 if n1 else 0.5, 2 - 3 * y * n3 / n2 if n2 else 1.0, 3 - 4 * y * n4 / n3 if n3 else 1.5]
    return (0.0, *(min(max(d, 0.1), k - 0.1) for k, d in enumerate(rough, 1)))


def fit_ngrams(docs: DataFrame) -> NgramModel:
    """Count all texts of ``docs`` and write the model to a new folder.

    Null and empty texts count as one end token each; repeated rows count as often
    as they come.  The driver gets one row of totals from each group of words or
    pairs.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    model = NgramModel(fresh_dir(spark, "ngram-model"), max(1, (partitions - 1).bit_length()))
    texts = docs.select("text")
    _count_words(texts, model)
    _count_pairs(texts, model)
    return model


def _held(batches: Iterator[pa.RecordBatch], of) -> Iterator[list]:
    """Gather what ``of`` makes of each run of texts until HELD tokens have met."""
    parts, n = [], 0
    for batch in batches:
        for _, texts in text_slices(batch.column(0)):
            parts.append(of(texts))
            n += len(parts[-1][0])
            if n >= HELD:
                yield parts
                parts, n = [], 0
    if parts:
        yield parts


def _count_words(texts: DataFrame, model: NgramModel) -> None:
    folder, shift = model.folder, np.uint64(64 - model.hash_bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in _held(batches, lambda t: np.unique(_tokens(t)[0], return_counts=True)):
            words, counts = _summed(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
            cuts = np.searchsorted(words >> shift, np.arange((1 << int(64 - shift)) + 1))
            own = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_arrays([
                pa.array(own, pa.int64()), pa.array([words[cuts[i]:cuts[i + 1]].tobytes() for i in own], pa.binary()),
                pa.array([counts[cuts[i]:cuts[i + 1]].astype("<u4").tobytes() for i in own], pa.binary())],
                names=["part", "words", "counts"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        words, counts = _summed(np.frombuffer(b"".join(rows["words"]), "<u8"),
                                np.frombuffer(b"".join(rows["counts"]), "<u4").astype(np.int64))
        part = int(rows["part"].iloc[0])
        write_bytes(f"{folder}/words-{part}", words.tobytes())
        write_bytes(f"{folder}/counts-{part}", counts.tobytes())
        return pd.DataFrame({"part": [part], "words": [len(words)], "tokens": [int(counts.sum())]})

    totals = (texts.mapInArrow(count, "part bigint, words binary, counts binary")
              .groupBy("part").applyInPandas(merge, "part bigint, words bigint, tokens bigint").collect())
    sizes = np.zeros(1 << model.hash_bits, np.int64)
    sizes[[r.part for r in totals]] = [r.words for r in totals]
    model.starts = (np.cumsum(sizes) - sizes).tolist()
    model.n_words, model.n_tokens = int(sizes.sum()), sum(r.tokens for r in totals)
    if model.n_words >= 1 << 32:
        raise ValueError("more than 2^32 distinct words: pairs of ids no longer fit 64 bits")
    model.id_parts = 1 + model.n_tokens // 16_000_000
    model.end_id = int(model.ids(np.array([END]))[0][0])


def _count_pairs(texts: DataFrame, model: NgramModel) -> None:
    folder, ranges = model.folder, (model.n_words >> RANGE_BITS) + 1

    def pairs_of(texts: pa.Array) -> tuple[np.ndarray]:
        hashes, first = _tokens(texts)
        ids = model.ids(hashes)[0]
        before = np.concatenate([[0], ids[:-1]])
        before[first] = model.end_id
        return (before.astype(np.uint64) << np.uint64(32) | ids.astype(np.uint64),)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in _held(batches, pairs_of):
            pairs, counts = np.unique(np.concatenate([p[0] for p in parts]), return_counts=True)
            shards = model.shard((pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64))
            order = np.argsort(shards, kind="stable")
            cuts = np.searchsorted(shards[order], np.arange(model.id_parts * model.follower_parts + 1))
            for i in np.flatnonzero(np.diff(cuts)):
                own = order[cuts[i]:cuts[i + 1]]
                # In order, the high halves are small steps, which the shuffle's compression removes.
                steps = np.diff(pairs[own] >> np.uint64(32), prepend=np.uint64(0))
                yield pa.RecordBatch.from_arrays([
                    pa.array([i], pa.int64()), pa.array([steps.astype("<u4").tobytes()], pa.binary()),
                    pa.array([pairs[own].astype("<u4").tobytes()], pa.binary()),
                    pa.array([counts[own].astype("<u4").tobytes()], pa.binary())],
                    names=["shard", "steps", "seconds", "counts"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [np.cumsum(np.frombuffer(s, "<u4").astype(np.uint64), dtype=np.uint64) << np.uint64(32)
                | np.frombuffer(v, "<u4").astype(np.uint64) for s, v in zip(rows["steps"], rows["seconds"], strict=True)]
        pairs, counts = _summed(np.concatenate(keys), np.frombuffer(b"".join(rows["counts"]), "<u4").astype(np.int64))
        shard = int(rows["shard"].iloc[0])
        write_bytes(f"{folder}/pairs-{shard}", pairs.tobytes())
        write_bytes(f"{folder}/pair-counts-{shard}", counts.tobytes())
        ones = np.ones(len(pairs), np.int64)
        contexts = _summed(pairs >> np.uint64(32), counts, *(c.astype(np.int64) for c in (counts == 1, counts == 2, counts >= 3)))
        words, befores = _summed(pairs & np.uint64(0xFFFFFFFF), ones)
        ids = np.concatenate([contexts[0], words]).astype(np.int64)
        numbers = np.zeros((len(ids), 5), "<i8")
        numbers[:len(contexts[0]), :4] = np.column_stack(contexts[1:])
        numbers[len(contexts[0]):, 4] = befores
        order = np.argsort(ids, kind="stable")
        cuts = np.searchsorted(ids[order] >> RANGE_BITS, np.arange(ranges + 1))
        often = [int((counts == k).sum()) for k in (1, 2, 3, 4)]
        out = []
        for part in range(ranges):
            own = order[cuts[part]:cuts[part + 1]]
            if len(own) or part == 0:
                out.append((part, ids[own].astype("<u4").tobytes(), numbers[own].T.tobytes(),
                            often if part == 0 else [0] * 4, len(pairs) if part == 0 else 0))
        return pd.DataFrame(out, columns=["part", "ids", "numbers", "often", "pairs"])

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["part"].iloc[0])
        total = np.zeros((min(1 << RANGE_BITS, model.n_words - (part << RANGE_BITS)), 5), np.int64)
        for ids, numbers in zip(rows["ids"], rows["numbers"], strict=True):
            at = np.frombuffer(ids, "<u4") & np.uint32((1 << RANGE_BITS) - 1)
            np.add.at(total, at, np.frombuffer(numbers, "<i8").reshape(5, -1).T)
        write_bytes(f"{folder}/numbers-{part}", total.tobytes())
        low = [int((total[:, 4] == k).sum()) for k in (1, 2, 3, 4)] + [int((total[:, 4] >= 3).sum())]
        return pd.DataFrame({"often": [np.sum(rows["often"].tolist(), axis=0).tolist()], "low": [low], "pairs": [int(rows["pairs"].sum())]})

    totals = (texts.mapInArrow(count, "shard bigint, steps binary, seconds binary, counts binary")
              .groupBy("shard").applyInPandas(merge, "part bigint, ids binary, numbers binary, often array<bigint>, pairs bigint")
              .groupBy("part").applyInPandas(finish, "often array<bigint>, low array<bigint>, pairs bigint").collect())
    if not totals:
        return
    model.discounts = _discounts(np.sum([r.often for r in totals], axis=0).tolist())
    low = np.sum([r.low for r in totals], axis=0).tolist()
    model.low_discounts = _discounts(low[:4])
    model.n_pairs = sum(r.pairs for r in totals)
    model.low_rest = float(np.dot(model.low_discounts[1:], [low[0], low[1], low[4]]) / model.n_pairs)


_SCORES = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Per document: n_tokens, n_known, base_score (add-one unigrams) and score, both log10 probabilities.

    Perplexity is 10 ** (-score / n_tokens).  Null text is empty, that is one end
    token.  A word that training never met gets the share kept for unknown words.
    Repeated rows repeat; an empty table gives no rows.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                hashes, first = _tokens(texts)
                ids, counts = model.ids(hashes)
                base = np.log10((counts + 1) / (model.n_tokens + model.n_words + 1))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(texts)), pa.array(np.diff(np.append(first, len(ids)))),
                    pa.array(np.add.reduceat((counts > 0).astype(np.int64), first)), pa.array(np.add.reduceat(base, first)),
                    pa.array(np.add.reduceat(model.log10(ids, first), first))],
                    names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, _SCORES).withColumn("train_tokens", F.lit(model.n_tokens).cast("bigint"))
