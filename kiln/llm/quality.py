"""A quality classifier that reads texts through compression.

Two zstandard dictionaries are built, one from good and one from bad labelled
text.  A text like the good ones compresses better with the good dictionary.
The difference of both compressed sizes, as a share of the text's size, is
turned into a probability by a logistic curve fitted on other labelled rows.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions.keys import key_hash

BLOCK = 2048  # a text is compressed in blocks, else its own start would replace the dictionary


@functools.lru_cache(maxsize=8)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)


@dataclass
class QualityModel:
    """Both dictionaries, and the slope and intercept of the calibration."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    intercept: float = 0.0

    def difference(self, text: str) -> float:
        """How much smaller the whole text gets with the good dictionary, per byte; 0 for empty text."""
        data = text.encode("utf-8", "surrogatepass")
        if not data:
            return 0.0
        good, bad = _compressor(self.good), _compressor(self.bad)
        blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
        return sum(len(bad.compress(b)) - len(good.compress(b)) for b in blocks) / len(data)

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.difference(text) + self.intercept, -30, 30))))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of y's log odds over x by Newton steps, with a weak pull to 0."""
    scale = float(x.std()) or 1.0
    design = np.column_stack([x / scale, np.ones(len(x))])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (y - p) - 1e-3 * beta)
        beta += step
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0] / scale), float(beta[1])


def _differences(docs: DataFrame, model: QualityModel, what: str) -> DataFrame:
    """doc_id and one number for each text: the model's method named ``what`` applied to the whole text."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [getattr(model, what)(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.float64())], names=["doc_id", what])

    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id bigint, {what} double")


def fit_quality(docs: DataFrame, labels: DataFrame, passages: int = 800, passage_chars: int = 600,
                calibration: int = 4000, seed: int = 11) -> QualityModel:
    """Fit dictionaries and calibration on a bounded sample of labelled documents.

    Labelled documents are dealt into two halves by a hash of doc_id.  From the
    first, ``passages`` documents of each class give one passage of
    ``passage_chars`` characters to its dictionary.  From the second,
    ``calibration`` documents set the curve by their whole texts.  Without both
    classes in both halves, every text scores the share of label 1 (0.5 without
    labels).
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    known = known.dropDuplicates(["doc_id"]).withColumn("draw", key_hash("doc_id", seed))
    teach, fit = known.where("draw % 2 = 0"), known.where("draw % 2 = 1")

    # Both samples are short rows of bounded number, so a broadcast is safe.
    picked = [teach.where(F.col("quality") == q).orderBy("draw", "doc_id").limit(passages) for q in (0, 1)]
    length = F.length("text")
    start = (F.col("draw") % F.greatest(length - passage_chars, F.lit(1)) + 1).cast("int")
    rows = (docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
            .select("doc_id", "quality", F.col("text").substr(start, F.lit(passage_chars)).alias("passage"))
            .where(length > 0).orderBy("doc_id").collect())
    texts = {q: "\n".join(r.passage for r in rows if r.quality == q).encode("utf-8", "surrogatepass") for q in (0, 1)}
    if len(texts[0]) < 8 or len(texts[1]) < 8:
        return _constant([r.quality for r in rows])

    model = QualityModel(texts[1], texts[0])
    sample = docs.join(F.broadcast(fit.orderBy("draw", "doc_id").limit(calibration).select("doc_id")), "doc_id", "left_semi")
    measured = _differences(sample, model, "difference").join(F.broadcast(fit.orderBy("draw", "doc_id").limit(calibration)), "doc_id")
    measured = measured.select("difference", "quality").orderBy("difference", "quality").collect()
    y = np.array([r.quality for r in measured], dtype=float)
    if not 0 < y.sum() < len(y):
        return _constant([r.quality for r in rows])
    model.slope, model.intercept = _logistic(np.array([r.difference for r in measured]), y)
    return model


def _constant(qualities: list[int]) -> QualityModel:
    share = float(np.mean(qualities)) if qualities else 0.5
    return QualityModel(b"-" * 8, b"-" * 8, 0.0, float(np.log((share + 1e-6) / (1 - share + 1e-6))))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1) for every document, from its whole text alone.

    Null and empty texts get the score of a text that favours neither dictionary.
    Repeated rows repeat, and no other column is read.
    """
    return _differences(docs, model, "score")
