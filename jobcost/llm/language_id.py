"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text inside its task and adds the counts up in
Spark, so only a matrix of languages times buckets reaches the driver. That matrix of log
probabilities is broadcast, and each text is scored against it in numpy. It takes 128 KB for each
language, however many texts there are.

A text that is null or holds no letter is ``und`` with score 0, and so is every text when no
labelled text was learned from. Equal scores go to the language that sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcost.sources.tables import read_table

UNKNOWN = "und"
BUCKET_BITS = 15
SIZES = (1, 2, 3)
CHUNK = 1 << 20


def ngram_counts(text: str) -> np.ndarray:
    """Occurrences of the 1- to 3-character n-grams of the lower-cased text, by hash bucket.

    Long texts are counted a chunk at a time, with the chunks overlapping so that no n-gram
    is lost, which keeps the memory bounded.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for size in SIZES:
        for start in range(0, len(codes) - size + 1, CHUNK):
            part = codes[start:start + CHUNK + size - 1]
            grams = np.full(len(part) - size + 1, size, np.uint32)
            for i in range(size):
                grams = (grams ^ part[i:i + len(grams)]) * np.uint32(0x9E3779B1)
            counts += np.bincount(grams >> np.uint32(32 - BUCKET_BITS), minlength=len(counts))
    return counts


class Model(NamedTuple):
    languages: list[str]
    log_probs: np.ndarray   # buckets x languages


def fit(labelled: DataFrame) -> Model:
    """Learns from every row of ``labelled`` (text, lang) that has both."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                if lang not in totals:
                    totals[lang] = np.zeros(1 << BUCKET_BITS, np.int64)
                totals[lang] += ngram_counts(text)
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": counts[used]})

    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    found = (rows.mapInPandas(count, "lang string, bucket int, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(r.lang for r in rows.select("lang").distinct().collect())
    counts = np.full((1 << BUCKET_BITS, len(languages)), 0.5)
    if len(found):
        counts[found["bucket"], np.searchsorted(languages, found["lang"])] += found["n"]
    return Model(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def predict(text: str | None, model: Model) -> tuple[str, float]:
    if not model.languages or text is None or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    counts = ngram_counts(text)
    used = np.flatnonzero(counts)
    scores = counts[used].astype(np.float64) @ model.log_probs[used]
    best = int(scores.argmax())
    return model.languages[best], float(1 / np.exp(scores - scores[best]).sum())


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Language and its probability for every text: (doc_id, lang_pred, score)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [predict(t, shared.value) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [f[0] for f in found],
                                "score": [f[1] for f in found]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        label, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the third that was kept out of training, so that its accuracy can be
    measured against ``lang``.
    """
    docs = read_table(spark, tables, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1,
                          F.lit(False))
    found = identify(docs, fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
