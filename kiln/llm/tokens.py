"""Tokenizing whole texts on the executors with a tokenizer file that every machine holds."""

from __future__ import annotations

import array
import functools
import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

WORD_FILE = "word_bpe_49k.json"

# Words of printable ASCII and Latin-1 letters: lower-casing and splitting them is the same everywhere.
PLAIN_WORD = r"^[!-~À-ÖØ-öø-ÿ]*$"
# How the word-end BPE file splits such a word once it is in lower case.
WORD_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9\n]+")
WORD_END = "</w>"


def tokenizer_file(folder: str | None = None, name: str = WORD_FILE) -> str:
    """The tokenizer's path in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_ranks(vocabulary: dict[str, int], word_end: str = "\0") -> dict[bytes, int]:
    """A byte-level vocabulary with its tokens as bytes; the mark of a word's end becomes ``word_end``."""
    # Bytes that print stand for themselves, the others for the characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}
    ranks = {}
    for token, rank in vocabulary.items():
        letters = token.removesuffix(WORD_END)
        ranks[bytes(byte_of[c] for c in letters) + (word_end.encode() if letters != token else b"")] = rank
    return ranks


class WordEncoder:
    """Encodes texts with the word-end BPE file: each different word of a batch once.

    Ids are those of the tokenizers library.  It lower-cases, drops white space and
    never joins characters over a space, so words can be encoded one by one.  Plain
    words go through the file's merges in one call, with a zero byte for a word's
    end; all others go to the library as they are.  Nothing is kept between batches.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.special = [token["content"] for token in content["added_tokens"]]
        ranks = byte_ranks({t: i for t, i in content["model"]["vocab"].items() if t not in self.special})
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\x00\n]+\x00|\n", mergeable_ranks=ranks, special_tokens={})
        self.line = ranks[b"\n"]

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.LargeBinaryArray:
        """The ids of each text, with ``end_id`` after them, as unsigned 32-bit integers in native order."""
        words = pc.split_pattern(pc.replace_substring(texts.cast(pa.large_string()), "\n", " "), " ")
        coded = pc.dictionary_encode(words.flatten())
        joined = self._words(coded.dictionary).take(coded.indices)
        offsets = np.frombuffer(joined.buffers()[1], np.int64)[words.offsets.to_numpy()] if len(joined) else np.zeros(len(texts) + 1, np.int64)
        ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), joined.buffers()[2] or pa.py_buffer(b"")])
        if end_id is None:
            return ids
        end, nothing = (pa.scalar(x, pa.large_binary()) for x in (np.uint32(end_id).tobytes(), b""))
        return pc.binary_join_element_wise(ids, end, nothing)

    def _words(self, words: pa.Array) -> pa.LargeBinaryArray:
        plain = pc.match_substring_regex(words, PLAIN_WORD)
        for token in self.special:  # the library reads these as tokens of their own
            plain = pc.and_not(plain, pc.match_substring(words, token))
        parts = []
        if pc.any(plain).as_py():
            lines = "\n".join(words.filter(plain).to_pylist()).lower()
            ids = self.merges.encode_to_numpy(WORD_PARTS.sub("\\g<0>\0", lines), disallowed_special=())
            inside = ids != self.line
            ends = np.append(np.flatnonzero(~inside), len(ids))
            offsets = np.concatenate([[0], 4 * (ends - np.arange(len(ends)))]).astype(np.int64)
            parts.append(pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids[inside].astype(np.uint32))]))
        rest = words.filter(pc.invert(plain)).to_pylist()
        if rest:
            coded = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
            parts.append(pa.array([array.array("I", e.ids).tobytes() for e in coded], pa.large_binary()))
        order = np.argsort(np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable"), kind="stable")
        return pa.concat_arrays(parts or [pa.array([], pa.large_binary())]).take(pa.array(order))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)
