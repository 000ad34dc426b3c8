"""Token alignment against a plain version that encodes with the tokenizer libraries and compares sets of ends."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from kiln.llm import alignment
from kiln.llm.tokens import tokenizer_file

LETTERS = "abc ABC éüÎ▁\n\t .,;'s1234İß�漢字🙂́   <s>"


@pytest.fixture(scope="module")
def files():
    return tokenizer_file(name="byte_bpe_50k.json"), tokenizer_file(name="piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plain(files):
    whole, pieces = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    whole.encode_special_tokens = True
    tokens = [kind.tokens for kind in alignment.aligner(*files).kinds]

    def align(text):
        ids = whole.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text or "")
        parts = [[known[i] for i in row] for known, row in zip(tokens, ids, strict=True)]
        if not text or any(b"".join(p) != f" {text}".encode() for p in parts):
            return 0, 0, "", []
        ends = [{end: n + 1 for n, end in enumerate(accumulate(map(len, p)))} for p in parts]
        groups, links, at = [], [], [0, 0]
        for end in sorted(ends[0].keys() & ends[1].keys()):
            to = [e[end] for e in ends]
            groups.append("|".join(",".join(map(str, row[a:b])) for row, a, b in zip(ids, at, to, strict=True)))
            links.append((ids[0][to[0] - 1], ids[1][to[1] - 1]))
            at = to
        return len(ids[0]), len(ids[1]), ";".join(groups), links

    return align


def test_same_as_plain_version(spark, files, plain):
    rng = random.Random(5)
    texts = ["".join(rng.choices(LETTERS, k=rng.randint(1, 50))) for _ in range(1500)]
    texts += [None, "", " ", "▁", "<|endoftext|> <s> hello", "x" * 120_000, " " * 150_000 + "end", "to be or not to be", "to be or not to be"]
    docs = spark.createDataFrame([(n if n % 7 else None, t, "c", 1) for n, t in enumerate(texts)], "doc_id bigint, text string, groups string, n_a int")
    aligned = alignment.align_texts(docs, *files)
    want = [plain(t) for t in texts]
    key = lambda row: [str(x) for x in row]
    got = sorted(((r.doc_id, r.n_a, r.n_b, r.groups) for r in aligned.collect()), key=key)
    assert got == sorted(((n if n % 7 else None, *w[:3]) for n, w in enumerate(want)), key=key)

    counts = Counter(link for w in want for link in w[3])
    best = {piece: max(n for (_, b), n in counts.items() if b == piece) for piece in {b for _, b in counts}}
    rated = alignment.rate_links(aligned, alignment.link_counts(aligned), alignment.piece_count(files[1]))
    figures = [(len(w[3]), sum(counts[x] for x in w[3]), sum(counts[x] == best[x[1]] for x in w[3])) for w in want]
    assert sorted((r.n_links, r.count_sum, r.n_best) for r in rated.collect()) == sorted(figures)


def test_common_ends_of_random_rows():
    rng = random.Random(1)
    for _ in range(300):
        size = rng.randint(1, 60)
        rows = [sorted({size, *rng.choices(range(1, size + 1), k=rng.randint(0, 50))}) for _ in range(2)]
        a, b = (bytes(y - x for x, y in zip([0, *r], r, strict=False)) for r in rows)
        ends = sorted(set(rows[0]) & set(rows[1]))
        assert [x.tolist() for x in alignment.common_ends(a, b)] == [[r.index(e) for e in ends] for r in rows]


def test_links_are_read_in_bounded_runs_without_copies():
    sizes = [0, 3, alignment.LINKS_AT_ONCE - 3, 1, 0, 2 * alignment.LINKS_AT_ONCE, 5, 0]
    rows = [np.arange(n, dtype="<i8") + k for k, n in enumerate(sizes)]
    column = pa.array([b"12345678", *(r.tobytes() for r in rows)], pa.binary())[1:]
    before, found = pa.total_allocated_bytes(), []
    for first, links, ends in alignment.link_runs(column):
        assert first == len(found) and (len(links) <= alignment.LINKS_AT_ONCE or len(ends) == 2)
        assert not links.flags.owndata or not len(links)
        found += [links[a:b] for a, b in zip(ends, ends[1:], strict=False)]
    assert pa.total_allocated_bytes() - before < 10_000
    assert [r.tolist() for r in found] == [r.tolist() for r in rows]
    assert not list(alignment.link_runs(pa.array([], pa.binary())))


def test_no_documents(spark, no_documents, files):
    aligned = alignment.align_texts(no_documents, *files)
    assert alignment.rate_links(aligned, alignment.link_counts(aligned), 10).count() == 0
