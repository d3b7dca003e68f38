"""Finds benchmark passages inside documents with an Aho-Corasick automaton.

Test items and documents are normalised alike: ASCII capitals become small, and every run of
letters and digits (all non-ASCII characters count as letters) is a word. The patterns are all
windows of 13 words of the items; a shorter item is one window as a whole. The automaton runs
over word numbers, so each text is scanned once and every hit is a word position, which is
mapped back to offsets in the original text.

Null and empty texts have no words and no hits; items without words are never found. Rows are
judged one by one, so repeated rows and null ids are reported like any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcost.llm.storage import stored, unused_name
from jobcost.sources.tables import read_table

WINDOW = 13
MIN_SHARE = 20
#: Text that one automaton is built from; it takes some 100 bytes of memory for each of these.
#: A larger benchmark is searched for part by part.
AUTOMATON_BYTES = 4 << 20

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))


def normalise(text: str | None) -> bytes:
    """The text's bytes with capitals folded and every separator turned into a space."""
    return (text or "").encode().translate(_FOLD)


class Passages:
    """One automaton over the windows of benchmark items, given as (item id, text)."""

    def __init__(self, items: Sequence[tuple[str, str | None]]):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1)
                     for w in normalise(text).split()]
            for i in range(max(1, len(words) - WINDOW + 1) if words else 0):
                owners.setdefault(tuple(words[i:i + WINDOW]), set()).add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, own in owners.items():
            self.automaton.add_word(window, (len(window), sorted(own)))
        self.automaton.make_automaton()

    def find(self, words: Sequence[bytes]) -> tuple[set[int], set[str]]:
        """Positions of the words inside any occurrence of a window, and the items found."""
        if not words or not self.numbers:
            return set(), set()
        hit: set[int] = set()
        items: set[str] = set()
        get = self.numbers.get
        for last, (n, own) in self.automaton.iter(tuple(get(w, 0) for w in words)):
            hit.update(range(last + 1 - n, last + 1))
            items.update(own)
        return hit, items


class Report(NamedTuple):
    n_words: int
    words: list[int]
    items: list[str]
    contaminated: bool


def scan(text: str | None, passages: Passages, earlier: dict | None = None) -> Report:
    """Hits in one text, with those that earlier parts of the benchmark had there.

    A text is contaminated if at least one word in 20 belongs to a benchmark passage.
    """
    words = normalise(text).split()
    hit, items = passages.find(words)
    if earlier:
        hit.update(earlier["words"])
        items.update(earlier["items"])
    return Report(len(words), sorted(hit), sorted(items),
                  bool(hit) and MIN_SHARE * len(hit) >= len(words))


def hit_spans(text: str, words: Sequence[int]) -> list[dict[str, int]]:
    """Character ranges in the original text of each run of hit words."""
    if not words:
        return []
    at = [m.span() for m in re.finditer(rb"\S+", normalise(text))]
    letters = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
    chars = np.concatenate([[0], np.cumsum(letters)])
    runs = np.split(np.array(words), np.flatnonzero(np.diff(words) > 1) + 1)
    return [{"start": int(chars[at[r[0]][0]]), "end": int(chars[at[r[-1]][1]])} for r in runs]


def _search_all_but_last(docs: DataFrame, benchmark: DataFrame
                         ) -> tuple[DataFrame, str, Broadcast]:
    """Splits a large benchmark into parts of a bounded size and searches for all but the last,
    adding their hits to ``docs`` in a new last column. Returns it, its name and the last part."""
    size = benchmark.selectExpr("coalesce(sum(octet_length(text)), 0) n").first().n
    n_parts = -(-size // AUTOMATON_BYTES) or 1
    name = unused_name("hits", docs.columns)
    docs = docs.withColumn(name, F.lit(None).cast("struct<words: array<int>, items: array<string>>"))
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             "text")

    def share(k: int) -> Broadcast:
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_parts)) == k)
        return docs.sparkSession.sparkContext.broadcast([tuple(r) for r in part.collect()])

    for k in range(n_parts - 1):
        docs = stored(_add_hits(docs, share(k)), "benchmark-hits")
    return docs, name, share(n_parts - 1)


def _add_hits(docs: DataFrame, items: Broadcast) -> DataFrame:
    at = docs.columns.index("text")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(items.value)
        for batch in batches:
            found = [scan(t, passages, e) for t, e in
                     zip(batch.column(at).to_pylist(), batch.columns[-1].to_pylist())]
            hits = pa.array([{"words": r.words, "items": r.items} for r in found],
                            batch.schema.types[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], hits], schema=batch.schema)

    return docs.mapInArrow(add, docs.schema)


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Hits of every document: (doc_id, n_words, n_hit, items, spans, contaminated)."""
    marked, hits, items = _search_all_but_last(docs.select("doc_id", "text"), benchmark)

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        passages = Passages(items.value)
        for batch in batches:
            found = [scan(t, passages, e) for t, e in zip(batch["text"], batch[hits])]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_words": [r.n_words for r in found],
                "n_hit": [len(r.words) for r in found], "items": [r.items for r in found],
                "spans": [hit_spans(t, r.words) for t, r in zip(batch["text"], found)],
                "contaminated": [r.contaminated for r in found]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return marked.mapInPandas(report, (
        f"doc_id {kind}, n_words long, n_hit long, items array<string>, "
        "spans array<struct<start: long, end: long>>, contaminated boolean"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    marked, hits, items = _search_all_but_last(docs, benchmark)
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(items.value)
        for batch in batches:
            clean = [not scan(t, passages, e).contaminated for t, e in
                     zip(batch.column(at).to_pylist(), batch.columns[-1].to_pylist())]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return marked.mapInArrow(keep, marked.schema).drop(hits)


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document is benchmark text, and whether that spoils it."""
    found = find_passages(read_table(spark, tables, "documents"),
                          read_table(spark, tables, "benchmark"))
    return found.selectExpr("doc_id", "n_words", "n_hit", "cast(size(items) as long) n_items",
                            "sha2(array_join(items, ','), 256) items_sha256", "contaminated",
                            "spans")
