"""Token ids of texts, remembered by word."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space that may belong to one piece: three characters of it, or two at the end of a text.
#: Control characters count as white space here.
UNCUT = r"[\pZ\p{Cc}]{2}(?:[\pZ\p{Cc}]|\z)"
#: Marks the cuts between words; no UTF-8 text holds this byte.
CUT = b"\xff"
PART_BYTES = 8 << 20


def split_words(texts: pa.Array) -> pa.Array:
    """Cuts each text before every space and line break, giving lists of bytes.

    The byte-level split patterns start a new piece there, so a text may be encoded in parts
    without changing its ids. Only longer runs of white space form pieces of their own; a text
    that has any is not cut.
    """
    data = cut = texts.cast(pa.large_binary())
    for start in (b" ", b"\n"):
        cut = pc.replace_substring(cut, start, CUT + start)
    return pc.split_pattern(pc.if_else(pc.match_substring_regex(texts, UNCUT), data, cut), CUT)


def join_runs(values: pa.Array, cuts: np.ndarray) -> pa.Array:
    """``values`` (large binary, not sliced) joined from each of ``cuts`` to the next."""
    _, offsets, data = values.buffers()
    at = np.frombuffer(offsets, np.int64)[cuts]
    return pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), data])


def text_parts(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Cuts ``batch`` where the texts in ``column`` add up to some megabytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // PART_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    return (batch[a:b] for a, b in zip(cuts, cuts[1:]) if a < b)


class WordCache:
    """Encodes texts by their words, and remembers the words' ids.

    Ids are little-endian unsigned 32-bit integers, so those of a text are its words' bytes
    joined. Once ``size`` words are known they become the older ones, of which only those that
    occur again are kept, so frequent words stay. Tasks that run in the same Python process can
    share a cache.
    """

    def __init__(self, encode: Callable[[Sequence[str]], Sequence[bytes]], size: int = 1 << 19):
        self.encode, self.size = encode, size
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def ids(self, texts: pa.Array) -> pa.Array:
        """Ids of one or more texts, as large binary; a null has none."""
        words = split_words(texts.fill_null(""))
        distinct = words.flatten().dictionary_encode()
        found = pa.array(self._word_ids(distinct.dictionary.to_pylist()), pa.large_binary())
        return join_runs(found.take(distinct.indices), words.offsets.to_numpy())

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        if len(self.known) > self.size:
            self.known, self.older = {}, self.known
        unknown = [w for w in words if w not in self.known]
        self.known.update((w, self.older[w]) for w in unknown if w in self.older)
        new = [w for w in unknown if w not in self.older]
        self.known.update(zip(new, self.encode([w.decode() for w in new])))
        return [self.known[w] for w in words]
