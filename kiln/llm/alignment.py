"""Alignment of two tokenizers' tokens over the same texts, and how often their ids meet.

Both token rows cover the same bytes.  Wherever a token of each ends at the same
byte, the two are linked, and the links cut the rows into groups.  Ends are found
along diagonals: while both rows go on in step, the difference of their indices
stays the same, and a whole stretch is compared at once (``common_ends``).
"""

from __future__ import annotations

import array
import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.common import text_slices
from kiln.llm.tokens import byte_ranks

# How byte-level vocabularies split text before merging bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_TEXT = 100_000  # characters; the faster encoder's pattern can run out of stack on long white space
TEXT_AT_ONCE = 1 << 20  # bytes of texts that are aligned together; arrays over their tokens take some fifty times that
LINKS_AT_ONCE = 1 << 19  # links that are counted or looked up together


class ByteTokens:
    """A byte-level BPE file of the tokenizers library; special tokens in a text are plain text.

    Texts are encoded with the file's vocabulary as merge ranks, which gives the
    same ids in a third of the time.  Long texts go to the tokenizers library,
    which is only loaded for them.
    """

    def __init__(self, path: str):
        import tiktoken

        self.path = path
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        ranks = byte_ranks(vocabulary)
        self.fast = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    @functools.cached_property
    def whole(self):
        from tokenizers import Tokenizer

        whole = Tokenizer.from_file(self.path)
        whole.encode_special_tokens = True
        return whole

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.fast.encode_to_numpy(t, disallowed_special=()) if len(t) <= LONG_TEXT
                else np.array(self.whole.encode(t, add_special_tokens=False).ids, np.uint32) for t in texts]


class PieceTokens:
    """A sentencepiece model, which puts a space before each text by itself."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.vocab_size())
        self.tokens = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in zip(ids, self.model.id_to_piece(list(ids)), strict=True)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(array.array("I", ids), np.uint32) for ids in self.model.encode(texts, num_threads=1)]


def common_ends(a: bytes, b: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the tokens of two rows that end at the same place.

    ``a`` and ``b`` hold the token lengths of rows that cover the same bytes.  Where the
    rows are out of step, single tokens are added to whichever row is behind until both
    end together, which gives the current shift of indices.  From there on, ends go on in
    step as long as lengths are equal, so whole slices are compared at that shift, in
    steps that double until one differs and then halve.
    """
    i, shift, size, runs = 0, 0, len(a), []
    while i < size:
        j = i + shift
        gap = a[i] - b[j]
        while gap:
            if gap < 0:
                i += 1
                gap += a[i]
            else:
                j += 1
                gap -= b[j]
        first, shift, step = i, j - i, 4
        i += 1
        while i < size and a[i:i + step] == b[i + shift:i + shift + step]:
            i += step
            step *= 2
        while step > 1:
            step >>= 1
            if a[i:i + step] == b[i + shift:i + shift + step]:
                i += step
        i = min(i, size)
        runs.append((first, shift, i - first))
    first, shifts, lengths = np.array(runs, np.int64).reshape(-1, 3).T
    before = np.cumsum(lengths) - lengths
    ends = np.repeat(first - before, lengths) + np.arange(int(lengths.sum()))
    return ends, ends + np.repeat(shifts, lengths)


class Aligner:
    """Aligns the tokens of two tokenizer files over batches of texts."""

    def __init__(self, byte_file: str, piece_file: str):
        self.kinds = ByteTokens(byte_file), PieceTokens(piece_file)
        self.joined = [pa.array(k.tokens, pa.large_binary()) for k in self.kinds]
        self.sizes = [np.array([len(t) for t in k.tokens]) for k in self.kinds]
        if max(map(np.max, self.sizes)) > 255:
            raise ValueError("tokens of over 255 bytes are not supported")
        # Every id as text with each sign that can follow it: within a group, and at its end.
        self.names = pa.array([f"{i}{sign}" for k, signs in zip(self.kinds, (",|", ",;"), strict=True)
                               for sign in signs for i in range(len(k.tokens))], pa.large_string())

    def _same_bytes(self, texts: list[str], ids: list[np.ndarray], kind: int) -> list[bool]:
        """Whether each text's tokens, joined, are the text with a space before it."""
        size = np.cumsum([0, *(int(self.sizes[kind][i].sum()) for i in ids)])
        data = memoryview(self.joined[kind].take(pa.array(np.concatenate(ids))).buffers()[2] or b"").cast("B")
        return [data[size[n]:size[n + 1]] == f" {t}".encode() for n, t in enumerate(texts)]

    def align(self, texts: list[str]) -> dict[str, list]:
        """n_a, n_b, groups and links (see ``align_texts``) for each of some texts that are not empty."""
        a, b = self.kinds[0].encode([f" {t}" for t in texts]), self.kinds[1].encode(texts)
        same = np.logical_and(self._same_bytes(texts, a, 0), self._same_bytes(texts, b, 1))
        none = np.zeros(0, np.uint32)
        a, b = ([ids if ok else none for ids, ok in zip(row, same, strict=True)] for row in (a, b))
        n_a, n_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
        a, b = np.concatenate(a), np.concatenate(b)
        ends_a, ends_b = common_ends(self.sizes[0][a].astype(np.uint8).tobytes(), self.sizes[1][b].astype(np.uint8).tobytes())

        # A token comes after all tokens of both rows in earlier groups, and b tokens after their group's a tokens.
        own_a, own_b = np.diff(ends_a, prepend=-1), np.diff(ends_b, prepend=-1)
        place_a = np.arange(len(a)) + np.repeat(ends_b + 1 - own_b, own_a)
        place_b = np.arange(len(b)) + np.repeat(ends_a + 1, own_b)
        signs = np.zeros(len(a) + len(b), np.int64)
        signs[place_a], signs[place_b] = a, b.astype(np.int64) + 2 * len(self.sizes[0])
        signs[place_a[ends_a]] += len(self.sizes[0])
        signs[place_b[ends_b]] += len(self.sizes[1])
        named = self.names.take(pa.array(signs))
        ends = np.cumsum([0, *(n_a + n_b)])
        offsets = np.frombuffer(named.buffers()[1], np.int64)[ends] if len(named) else np.zeros(len(ends), np.int64)
        groups = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), named.buffers()[2])
        links = a[ends_a].astype(np.int64) * len(self.sizes[1]) + b[ends_b]
        upto = np.searchsorted(ends_a, np.cumsum(n_a))
        return {"n_a": n_a, "n_b": n_b, "groups": pc.ascii_rtrim(groups, ";").cast(pa.string()),
                "links": [x.astype("<i8").tobytes() for x in np.split(links, upto[:-1])]}


@functools.lru_cache(maxsize=2)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_file, piece_file)


def align_texts(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Per document: doc_id, n_a and n_b (tokens of each kind), groups and links.

    ``groups`` lists the ids of each group, such as ``7,9|4;5|8,8``: those of the
    byte-level tokens, then those of the pieces.  ``links`` holds one 64-bit integer for
    each pair of tokens that end together: the first id times the number of pieces, plus
    the second.  Texts that are null or empty, or that either tokenizer does not give back
    byte for byte, have no tokens.  Repeated rows and null ids are kept as they are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(1), TEXT_AT_ONCE):
                full = pc.greater(pc.binary_length(texts), 0)
                rows = {"n_a": np.zeros(len(texts), np.int64), "n_b": np.zeros(len(texts), np.int64)}
                groups, links = pa.array([""] * len(texts)), np.full(len(texts), b"", object)
                if pc.any(full).as_py():
                    found = aligner(byte_file, piece_file).align(texts.filter(full).to_pylist())
                    at = np.flatnonzero(full)
                    rows["n_a"][at], rows["n_b"][at] = found["n_a"], found["n_b"]
                    groups = pc.replace_with_mask(groups, full, found["groups"])
                    links[at] = found["links"]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(rows["n_a"]), pa.array(rows["n_b"]), groups, pa.array(links, pa.binary())],
                    names=["doc_id", "n_a", "n_b", "groups", "links"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, n_a bigint, n_b bigint, groups string, links binary")


def piece_count(piece_file: str) -> int:
    return len(PieceTokens(piece_file).tokens)


def link_runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The links of a binary column, in runs of whole rows of about ``LINKS_AT_ONCE`` links.

    Yields each run's first row number, its links, and where each row's links begin and
    end among them.  Links are read where they lie: a batch of documents holds tens of
    megabytes of them, which would be copied several times over.
    """
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset) if len(column) else np.zeros(1, np.int64)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + 8 * LINKS_AT_ONCE, side="right")) - 1)
        ends = (offsets[first:last + 1] - offsets[first]) // 8
        yield first, np.frombuffer(data, "<i8", ends[-1], offsets[first]) if ends[-1] else np.zeros(0, np.int64), ends
        first = last


def link_counts(aligned: DataFrame) -> DataFrame:
    """link and n: how often each pair of ids is linked in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for links in (run[1] for batch in batches for run in link_runs(batch.column(0))):
            fresh, n = np.unique(links, return_counts=True)
            keys, at = np.unique(np.concatenate([keys, fresh]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, n]), len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["link", "n"])

    return aligned.select("links").mapInArrow(run, "link bigint, n bigint").groupBy("link").agg(F.sum("n").alias("n"))


def rate_links(aligned: DataFrame, counts: DataFrame, pieces: int) -> DataFrame:
    """``aligned`` with n_links, count_sum and n_best in place of its links.

    ``count_sum`` adds up the counts of a document's links, and ``n_best`` tells how many
    of them have the highest count that their piece has with any token.  ``pieces`` is the
    size of the second vocabulary.

    The counts go to every task.  Linked tokens end together, so one of them is an ending
    of the other: there are at most as many pairs as both vocabularies' tokens have bytes,
    under a million for usual files, however large the corpus.
    """
    table = counts.orderBy("link").toArrow()
    link, n = (table.column(c).to_numpy() for c in ("link", "n"))
    best = np.zeros(pieces, np.int64)
    np.maximum.at(best, link % pieces, n)
    shared = aligned.sparkSession.sparkContext.broadcast((link, n, n == best[link % pieces]))
    names = [c for c in aligned.columns if c != "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, n, is_best = shared.value
        for batch in batches:
            for first, links, ends in link_runs(batch.column("links")):
                at = np.searchsorted(link, links)
                sums = [np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)])[ends] for x in (n, is_best)]
                own = batch.slice(first, len(ends) - 1)
                yield pa.RecordBatch.from_arrays([own.column(c) for c in names] + [pa.array(np.diff(x)) for x in (ends, *sums)],
                                                 names=[*names, "n_links", "count_sum", "n_best"])

    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name != "links"]
    return aligned.mapInArrow(run, ", ".join([*kinds, "n_links bigint", "count_sum bigint", "n_best bigint"]))
