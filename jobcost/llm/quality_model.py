"""Quality classifier: ordinal regression with a cumulative logit link on hashed text.

Ratings have an order. One weight per hashed word is shared by all grades, and ascending
thresholds cut the weighted sum s of a text into grades: P(grade > k) = sigmoid(s - threshold k).
This gives an expected grade and the probability of at least a wanted grade, by which texts are
selected.

The model is fitted on the driver to a bounded sample of rated texts; every text is then scored
in Spark. A null or empty text has no words and is scored by the thresholds alone. Without
ratings of at least two grades nothing tells texts apart, and all count as good.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcost.sources.tables import read_table

BUCKET_BITS = 18
#: Rated texts that the model is fitted to, drawn by a hash of their ids.
MAX_RATED = 8_000
#: Beginnings of words count as well, since many words are rare but their stems are not.
STEM_BYTES = 4
STEPS = 100
SPARSITY = 6e-4
#: Texts are selected if they are more likely than not to have the best grade.
MIN_PROBABILITY = 0.5

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))
_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"()-?!")


def features(text: str | None) -> np.ndarray:
    """Hash buckets of the distinct words and their stems, and of how symbols, capitals and repeats abound."""
    data = (text or "").encode()
    words = data.translate(_FOLD).split()
    distinct = set(words)
    n_distinct = len(distinct)
    letters = len(data.translate(None, _SYMBOLS))
    capitals = sum(map(data.count, range(65, 91)))
    for name, part, whole in ((b"symbols", len(data) - letters, len(words)),
                              (b"capitals", capitals, len(data)),
                              (b"distinct", n_distinct, len(words))):
        distinct.add(b"%s %d" % (name, 5 * part // max(1, whole)))
    distinct |= {w[:STEM_BYTES] + b"~" for w in distinct}
    return np.unique(np.fromiter(map(zlib.crc32, distinct), np.int64, len(distinct))
                     & ((1 << BUCKET_BITS) - 1))


class OrdinalModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def tail(self, found: np.ndarray) -> np.ndarray:
        """Probability of more than each grade but the best."""
        return _sigmoid(self.weights[found].sum() - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(texts: list[np.ndarray], grades: np.ndarray) -> OrdinalModel:
    """Maximum likelihood with an L1 penalty, by proximal gradient steps scaled per weight.

    The penalty keeps words without a clear effect at zero, so long texts gather no noise.
    """
    n_grades = int(grades.max()) + 1 if len(grades) else 0
    if n_grades < 2:
        return OrdinalModel(np.zeros(1 << BUCKET_BITS, np.float32), np.full(1, -30.0))
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    columns = np.concatenate(texts)
    weights, scale = np.zeros(1 << BUCKET_BITS), np.full(1 << BUCKET_BITS, 1e-8)
    shares = np.clip([(grades > k).mean() for k in range(n_grades - 1)], 1e-3, 1 - 1e-3)
    thresholds, cut_scale = -np.log(shares / (1 - shares)), np.full(n_grades - 1, 1e-8)
    for _ in range(STEPS):
        score = np.bincount(rows, weights[columns], len(texts))
        above = _sigmoid(score[:, None] - np.concatenate([[-30], thresholds, [30]]))
        chance = np.maximum(above[np.arange(len(texts)), grades]
                            - above[np.arange(len(texts)), grades + 1], 1e-9)
        slopes = above * (1 - above)
        low, high = slopes[np.arange(len(texts)), grades], slopes[np.arange(len(texts)), grades + 1]
        by_score = -(low - high) / chance / len(texts)
        step = np.bincount(columns, by_score[rows], len(weights))
        scale += step ** 2
        rate = 0.3 / np.sqrt(scale)
        weights -= rate * step
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * SPARSITY, 0)
        cuts = np.array([((low / chance)[grades == k + 1].sum() - (high / chance)[grades == k].sum())
                         for k in range(n_grades - 1)]) / len(texts)
        cut_scale += cuts ** 2
        thresholds = np.maximum.accumulate(thresholds - 0.1 * cuts / np.sqrt(cut_scale))
    return OrdinalModel(weights.astype(np.float32), thresholds)


def graded_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rated texts as (doc_id, text, grade): 0 for toxic, 1 for poor and 2 for good ones.

    Labels without both ratings, and documents without a label, are left out.
    """
    grades = labels.selectExpr("doc_id", "case when toxic = 1 then 0 when quality = 0 then 1 "
                               "when quality = 1 and toxic = 0 then 2 end grade").where("grade is not null")
    return docs.select("doc_id", "text").join(grades, "doc_id")


def fit_documents(rated: DataFrame, max_rated: int = MAX_RATED) -> OrdinalModel:
    """Fits the model to ``rated`` (doc_id, text, grade), or a sample of about ``max_rated`` rows."""
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"grade": batch["grade"], "found": [features(t) for t in batch["text"]]})

    share = min(1.0, max_rated / max(1, rated.count()))
    drawn = (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    rows = (rated.where(drawn).select("text", "grade")
            .mapInPandas(extract, "grade int, found array<int>").toPandas())
    return fit(list(rows["found"]), rows["grade"].to_numpy(np.int64))


def score(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Scores every text: (doc_id, expected_grade, p_best, kept).

    ``p_best`` is the probability of the best grade; ``kept`` holds where it is at least 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tails = np.array([shared.value.tail(features(t)) for t in batch["text"]])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "expected_grade": tails.sum(axis=1),
                                "p_best": tails[:, -1], "kept": tails[:, -1] >= MIN_PROBABILITY})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        rate, f"doc_id {kind}, expected_grade double, p_best double, kept boolean")


def keep_best(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """The rows of ``docs`` that probably have the best grade, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [bool(shared.value.tail(features(t))[-1] >= MIN_PROBABILITY)
                    for t in batch.column(at).to_pylist()]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_grades(spark: SparkSession, tables: str) -> DataFrame:
    """Expected grade of every document, learned from those that are labelled."""
    docs = read_table(spark, tables, "documents")
    return score(docs, fit_documents(graded_documents(docs, read_table(spark, tables, "labels"))))
