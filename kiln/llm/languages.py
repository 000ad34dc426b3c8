"""Language identification by rank-order n-gram profiles.

A profile lists a language's most frequent character n-grams in order.  A
document's own list is compared with each profile by the out-of-place distance:
the sum, over its n-grams, of how far each stands from its place in the profile.
The nearest profile names the language.  N-grams are of one to three letters
within words, and a word's edges count as a blank.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.common import text_slices

UNKNOWN = "und"
_BITS = 21  # enough for any code point, so three fit one integer
_PAIR = np.uint64(1 << 63)
SEGMENT = 1 << 18


@functools.cache
def _letters() -> np.ndarray:
    """Each code point's own number if it is a letter, else 0."""
    table = np.zeros(0x110000, dtype=np.uint64)
    for code in range(0x110000):
        if chr(code).isalpha():
            table[code] = code
    return table


def _starting(codes: np.ndarray, n: int) -> np.ndarray:
    """The n-grams that start at the first ``n`` of some letters' codes, where 0 is no letter."""
    shift, one, pair = np.uint64(_BITS), codes[:n], codes[:n + 1]
    pairs = (pair[:-1] << shift) | pair[1:] | _PAIR
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    return np.concatenate([one[one > 0], pairs[(pair[:-1] > 0) | (pair[1:] > 0)], ((a << shift | b) << shift | c)[b > 0]])


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    if len(parts) == 1:
        return parts[0]
    grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(at, weights=np.concatenate([n for _, n in parts]), minlength=len(grams)).astype(np.int64)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of all one- to three-letter n-grams of the text in lower case; empty without letters.

    They are counted ``SEGMENT`` letters at a time, so a long text takes little memory.
    """
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return _summed([np.unique(_starting(_letters()[points[at:at + SEGMENT + 2]], SEGMENT), return_counts=True)
                    for at in range(0, len(points), SEGMENT)])


def ranked(text: str, size: int) -> np.ndarray:
    """The text's most frequent n-grams, most frequent first, equal counts by code."""
    grams, counts = ngrams(text)
    if len(grams) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        high = counts >= least
        grams, counts = grams[high], counts[high]
    return grams[np.argsort(-counts, kind="stable")][:size]


@dataclass
class Profiles:
    """All profiles as one table: sorted n-grams, and each one's place in every language."""

    languages: list[str]
    grams: np.ndarray
    places: np.ndarray
    size: int

    def nearest(self, text: str) -> tuple[str, float]:
        """The language of the text, and 1 minus its distance as a share of the largest possible."""
        own = ranked(text, self.size)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        places = np.where((self.grams[at] == own)[:, None], self.places[at], self.size)
        apart = np.abs(places - np.arange(len(own))[:, None])
        apart = np.where(places == self.size, self.size, apart).sum(axis=0)
        best = int(np.argmin(apart))
        return self.languages[best], float(1 - apart[best] / (self.size * len(own)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams by language within a task; hands counts on whenever many have gathered."""
    held: dict[str, list] = {}

    def rows():
        for lang, parts in held.items():
            grams, counts = _summed(parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)],
                names=["lang", "gram", "n"])

    for batch in batches:
        langs = np.array(batch.column(1).to_pylist(), dtype=object)
        for first, texts in text_slices(batch.column(0)):
            own = langs[first:first + len(texts)]
            texts = texts.to_pylist()
            for lang in set(own):
                joined = " ".join(texts[i] for i in np.flatnonzero(own == lang))
                held.setdefault(lang, []).append(ngrams(joined))
        if sum(len(g) for parts in held.values() for g, _ in parts) > 4_000_000:
            yield from rows()
            held.clear()
    yield from rows()


def fit_profiles(labelled: DataFrame, size: int = 400) -> Profiles:
    """Learn a profile of ``size`` n-grams for each value of ``lang`` from all rows of text and lang.

    Rows with a null lang or text teach nothing.  Without any row, every document
    is later ``und``.  The profiles, ``size`` short rows for each language, are all
    that reaches the driver.
    """
    counted = (labelled.where("lang is not null and text is not null").select("text", "lang")
               .mapInArrow(_count, "lang string, gram bigint, n bigint")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counted.withColumn("place", place).where(F.col("place") <= size).select("lang", "gram", "place").collect()
    languages = sorted({r.lang for r in top})
    grams = np.unique(np.array([r.gram for r in top], dtype=np.int64).view(np.uint64))
    places = np.full((len(grams), len(languages)), size, dtype=np.int64)
    if top:
        rows = np.searchsorted(grams, np.array([r.gram for r in top], dtype=np.int64).view(np.uint64))
        places[rows, np.searchsorted(languages, [r.lang for r in top])] = [r.place - 1 for r in top]
    return Profiles(languages, grams, places, size)


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for every document, from its whole text alone.

    Null texts and texts without a letter are ``und`` with score 0.  Each row is
    judged by itself, so repeated rows repeat, and no other column is read.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.nearest(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def recognised(docs: DataFrame, profiles: Profiles, least: float = 0.0) -> DataFrame:
    """The documents in a known language whose score is over ``least``, with all their columns."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.nearest(t.as_py() or "") for t in batch.column(at)]
            yield batch.filter(pa.array([lang != UNKNOWN and score > least for lang, score in found], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
