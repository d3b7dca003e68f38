"""Byte-level BPE encoding in linear time, and decoding.

All vocabulary entries that occur in a piece of text are found in one pass of an Aho-Corasick
automaton. Tokens are then laid from left to right, longest first. A sequence is what the merge
rules give exactly if every two neighbours stay apart when merged on their own, so a token that
does not fit the one before it is shortened, and if no shorter one fits either, the one before
it is taken back. Positions that have failed once are never tried again, which bounds the work,
and the fit of two tokens is remembered.

A null or empty text has no tokens. Rows are encoded one by one, so repeated rows and null ids
are treated like any other.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from jobcost.llm.word_cache import WordCache, join_runs, text_parts
from jobcost.sources.tables import read_table

#: Splits text into the pieces that are encoded separately.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


class BytePairEncoding:
    """Encoder and decoder for a vocabulary of byte strings with merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        token_of = {i: token for token, i in ranks.items()}
        self.tokens = pa.array(map(token_of.get, range(max(token_of) + 1)), pa.large_binary())
        self.split = regex.compile(SPLIT)
        self.built_from = lru_cache(None)(self._built_from)
        self.edge = lru_cache(None)(self._edge)
        self.fits = lru_cache(1 << 20)(self._fits)

    @classmethod
    def from_text(cls, text: bytes) -> BytePairEncoding:
        """Reads lines of a token in base64 and its rank."""
        return cls({base64.b64decode(t): int(r) for t, r in map(bytes.split, text.splitlines())})

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds every token; bytes are mapped to the characters of the same number."""
        automaton = ahocorasick.Automaton()
        for token in self.ranks:
            automaton.add_word(token.decode("latin-1"), len(token))
        automaton.make_automaton()
        return automaton

    def _built_from(self, token: bytes) -> list[bytes] | None:
        """The two parts that the last merge makes ``token`` from; none for a single byte, null
        for a token that the merge rules never make."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(a + b, len(self.ranks)), i)
                          for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                return None
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts if len(parts) == 2 else []

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]] | None:
        """What stands at the left (0) or right (-1) end of ``token`` while it is merged, from
        the single byte to the whole, each with the rank of the merge that ends it."""
        parts = self.built_from(token)
        if not parts:
            return parts if parts is None else [(token, len(self.ranks))]
        inner = self.edge(parts[side], side)
        return inner and [*inner[:-1], (parts[side], self.ranks[token]), (token, len(self.ranks))]

    def _fits(self, left: bytes, right: bytes) -> bool:
        """Whether no merge joins the two tokens before each is complete. An empty left one is
        none: then the right one only has to be what the rules make of its bytes.

        Follows in order of rank what stands on both sides of the border. Of equal ranks the
        leftmost merge comes first.
        """
        starts = self.edge(right, 0)
        if not starts or not left:
            return bool(starts)
        ends = self.edge(left, -1)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = ends[i], starts[j]
            rank = self.ranks.get(a + b, len(self.ranks))
            if rank < a_ends and rank <= b_ends:
                return False
            if a_ends == b_ends == len(self.ranks):
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def encode_piece(self, piece: bytes) -> list[int]:
        ranks, size = self.ranks, len(piece)
        if piece in ranks:
            return [ranks[piece]]
        longest = [0] * size   # length of the longest token from each position on, 0 when ruled out
        for last, n in self.automaton.iter(piece.decode("latin-1")):
            longest[last + 1 - n] = n
        starts, at, left, n = [], 0, b"", longest[0]
        while at < size:
            while n:
                token, end = piece[at:at + n], at + n
                if token in ranks and (end == size or longest[end]) and self.fits(left, token):
                    break
                n -= 1
            longest[at] = n
            if n:
                starts.append(at)
                at, left, n = end, token, longest[end] if end < size else 0
            else:
                at = starts.pop()
                left = piece[starts[-1]:at] if starts else b""
                n = longest[at] - 1
        return [ranks[piece[a:b]] for a, b in zip(starts, [*starts[1:], size])]

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        ids = [i for piece in self.split.findall(text) for i in self.encode_piece(piece.encode())]
        return struct.pack(f"<{len(ids)}I", *ids)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Bytes of each text from its ids, both as large binary."""
        _, offsets, data = ids.buffers()
        cuts = np.frombuffer(offsets, np.int64)[ids.offset:ids.offset + len(ids) + 1] // 4
        if cuts[0] == cuts[-1]:
            return ids
        found = self.tokens.take(pa.array(np.frombuffer(data, "<u4", cuts[-1])[cuts[0]:]))
        return join_runs(found, cuts - cuts[0])


@lru_cache(1)
def shared_encoder(vocabulary: bytes) -> tuple[BytePairEncoding, WordCache]:
    """Codec for a rank file and its word cache; tasks in the same process share them."""
    bpe = BytePairEncoding.from_text(vocabulary)
    return bpe, WordCache(lambda words: list(map(bpe.encode, words)))


def encode_documents(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Token ids of every text and the bytes they decode to: (doc_id, ids, decoded).

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, cache = shared_encoder(shared.value)
        for part in (p for batch in batches for p in text_parts(batch, 1)):
            ids = cache.ids(part.column(1))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), ids.cast(pa.binary()), bpe.decode(ids).cast(pa.binary())],
                ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, ids binary, decoded binary")


def read_vocabulary(folder: str | None = None) -> bytes:
    """The rank file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def token_digests(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Digests of every document's ids and of the bytes that they decode to."""
    return encode_documents(docs, vocabulary).selectExpr(
        "doc_id", "cast(octet_length(ids) div 4 as long) n_tokens", "sha2(ids, 256) ids_sha256",
        "sha2(decoded, 256) decoded_sha256")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Encodes every document, decodes its ids again and returns digests of both."""
    return token_digests(read_table(spark, tables, "documents"), read_vocabulary())
