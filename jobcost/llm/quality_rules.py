"""Rule-based quality filter that runs its rules as a short-circuit cascade.

Every rule is a test on one text that may reject it. A text is kept when no rule rejects it,
so the order of the rules cannot change a verdict, only how soon a bad text is given up. The
order is therefore chosen for speed: each rule's cost and rejection rate are measured on a
small sample of the input, and the rules run by rejections per second of work.

A null or empty text has no words and is rejected. Rows are judged one by one, so repeated
rows and null ids get the same verdict as any other, and an empty table gives an empty result.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcost.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NOT_ASCII = re.compile(r"[^\x00-\x7F]+")
REPEAT_WINDOW = 8
SAMPLE_ROWS = 1000


class Text:
    """One text with the counts that the rules use; each is computed when first asked for.

    Words are separated by ASCII white space.
    """

    def __init__(self, text: str | None):
        self.text = text or ""
        self.data = self.text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.data.count, SPACES))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.data.count, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines that hold a word and equal an earlier line."""
        lines = [line for line in self.data.split(b"\n") if line and not line.isspace()]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a window of 8 words that occurs at least twice in the text.

        Windows are first compared by a 64-bit hash; only those whose hash occurs twice are
        compared word by word, so the count is exact.
        """
        n = len(self.words) - REPEAT_WINDOW + 1
        if n < 2:
            return 0
        hashes = np.fromiter(map(hash, self.words), np.int64, len(self.words)).view(np.uint64)
        windows = np.zeros(n, np.uint64)
        for i in range(REPEAT_WINDOW):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
        ordered = np.sort(windows)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(twice):
            return 0
        at = np.flatnonzero(np.isin(windows, twice))
        numbers = {w: i for i, w in enumerate(dict.fromkeys(self.words))}
        words = np.fromiter(map(numbers.__getitem__, self.words), np.int64, len(self.words))
        same = np.zeros(len(at), np.int64)
        for i in range(REPEAT_WINDOW):
            same = np.unique(same * len(numbers) + words[at + i], return_inverse=True)[1]
        at = at[np.bincount(same)[same] > 1]
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + REPEAT_WINDOW, -1)
        return int((np.cumsum(edges) > 0).sum())


def too_few_words(t: Text) -> bool:
    return len(t.words) < 20


def repeats_itself(t: Text) -> bool:
    """More than 30 percent of the words lie in repeated windows."""
    return 100 * t.n_repeat_words > 30 * len(t.words)


def many_symbols(t: Text) -> bool:
    """More than one symbol in five words: markup, tables or noise."""
    return 5 * t.n_symbols > len(t.words)


def many_equal_lines(t: Text) -> bool:
    """More than 30 percent of the lines repeat earlier ones; a repeated heading is no reason."""
    return t.n_dup_lines > 2 and 10 * t.n_dup_lines > 3 * (t.data.count(b"\n") + 1)


def stutters(t: Text) -> bool:
    """More than 30 percent of the words equal the word before."""
    return 10 * sum(a == b for a, b in zip(t.words, t.words[1:])) > 3 * len(t.words)


def shouts(t: Text) -> bool:
    """More capitals than other letters, of any script."""
    small = len(t.data) - len(t.data.translate(None, CAPITALS.lower()))
    if 2 * small >= len(t.text):    # the rest cannot outnumber them
        return False
    capitals = len(t.data) - len(t.data.translate(None, CAPITALS))
    if not t.text.isascii():
        for char, n in Counter("".join(NOT_ASCII.findall(t.text))).items():
            if char.isalpha():
                capitals, small = (capitals + n, small) if char.isupper() else (capitals, small + n)
    return capitals > small


def odd_word_lengths(t: Text) -> bool:
    """Words of under 2 or over 20 characters on average, in scripts that separate words."""
    return t.text.isascii() and not 2 * len(t.words) <= t.word_chars <= 20 * len(t.words)


Rule = Callable[[Text], bool]
BASE_RULES: tuple[Rule, ...] = (too_few_words, repeats_itself)
RULES: tuple[Rule, ...] = (*BASE_RULES, many_symbols, many_equal_lines, stutters, shouts,
                           odd_word_lengths)


def cascade_order(docs: DataFrame, rules: Sequence[Rule] = RULES,
                  sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejections per second, measured on up to ``sample_rows`` sampled texts.

    The sample decides the order only; every text is later judged by every rule it needs.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k, rule in enumerate(rules):
                texts = [Text(t) for t in batch["text"]]
                began = time.perf_counter()
                rejected = sum(map(rule, texts))
                yield pd.DataFrame({"k": [k], "s": [time.perf_counter() - began], "n": [rejected]})

    sample = docs.select("text").sample(0.02, 7).limit(sample_rows)
    found = {r.k: r.n / max(r.s, 1e-9) for r in
             sample.mapInPandas(measure, "k int, s double, n long")
             .groupBy("k").agg(F.sum("s").alias("s"), F.sum("n").alias("n")).collect()}
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: (-found.get(k, 0), k))]


def rejected(t: Text, order: Sequence[Rule]) -> bool:
    return any(rule(t) for rule in order)


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` whose ``text`` no rule rejects, with all their columns."""
    order = cascade_order(docs, rules)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(names.index("text")).to_pylist()
            yield batch.filter(pa.array([not rejected(Text(t), order) for t in texts], pa.bool_()))

    names = docs.columns
    return docs.mapInArrow(keep, docs.schema)


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Counts and verdict of every text: (doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept). ``base_failed`` covers the two rules on length and
    repetition alone."""
    order = cascade_order(docs, rules)

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for t in map(Text, batch["text"]):
                base = rejected(t, BASE_RULES)
                rows.append((len(t.words), t.word_chars, t.n_symbols, t.n_dup_lines,
                             t.n_repeat_words, base, not (base or rejected(t, order))))
            yield pd.concat([batch[["doc_id"]], pd.DataFrame(rows, batch.index, counts)], axis=1)

    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "base_failed", "kept"]
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
              + ", ".join(f"{c} long" for c in counts[:5]) + ", base_failed boolean, kept boolean")
    return docs.select("doc_id", "text").mapInPandas(report, schema)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge(read_table(spark, tables, "documents"))
