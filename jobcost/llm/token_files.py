"""Token ids in compressed binary files with access to single documents.

Each document's ids are one zstandard frame, compressed with a dictionary that all files share,
which is what makes short documents small. Behind the frames a file has an index in Arrow's IPC
format (doc_id, offset, n_bytes, n_tokens), and at the end the offset of that index and the
SHA-256 of the dictionary, which is stored beside the files under that name.

Documents lie in ascending order of doc_id over all files; null ids come first, and documents of
equal ids in any order. A null or empty text has only the end id. A file counts only if the
table of files that the writer returns lists it, so what a failed task leaves behind is ignored.
"""

from __future__ import annotations

import hashlib
import os
import struct
import uuid
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobcost.llm.storage import create_file, open_file, stored
from jobcost.llm.word_cache import WordCache, text_parts
from jobcost.session import shared_dir
from jobcost.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
DICTIONARY_BYTES = 64 << 10
#: Short texts that the dictionary is trained on. They affect only how small the files get.
SAMPLE_ROWS = 1000
FOOTER_BYTES = 8 + 32
ROWS_AT_ONCE = 200


@lru_cache(1)
def text_encoder(tokenizer: str) -> WordCache:
    """Encoder for a tokenizer in its JSON form; tasks in the same process share it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"   # Spark runs a task on every core already
    library = Tokenizer.from_str(tokenizer)
    library.encode_special_tokens = True

    def encode(words: Sequence[str]) -> list[bytes]:
        found = library.encode_batch_fast(words, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (f.ids for f in found)]

    return WordCache(encode)


def train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A compression dictionary from the ids of up to ``SAMPLE_ROWS`` sampled texts."""
    texts = [r.text for r in docs.select("text").where("length(text) < 10000")
             .sample(0.05, 7).limit(SAMPLE_ROWS).collect()]
    samples = text_encoder(tokenizer).ids(pa.array(texts)).to_pylist() if texts else []
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=3).as_bytes()
    except zstandard.ZstdError:   # too few samples to train on: they serve as they are
        return b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\0")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Encodes ``docs`` (doc_id, text) into files under ``folder``.

    Returns one row per file: (file_no, path, dictionary, n_docs, n_tokens).
    """
    data = train_dictionary(docs, tokenizer)
    dictionary = f"{folder}/{hashlib.sha256(data).hexdigest()}.zdict"
    with create_file(dictionary) as file:
        file.write(data)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(tokenizer).ids, END_ID.to_bytes(4, "little")
        pack = zstandard.ZstdCompressor(3, dict_data=zstandard.ZstdCompressionDict(data)).compress
        number, path = TaskContext.get().partitionId(), f"{folder}/{uuid.uuid4().hex}.tokens"
        ids, id_type, sizes = [], pa.null(), []
        with create_file(path) as file:
            for batch in batches:
                ids += batch.column(0).to_pylist()
                id_type = batch.schema.types[0]
                for part in text_parts(batch, 1):
                    for tokens in encode(part.column(1)):
                        own = tokens.as_py() + end
                        sizes.append((file.write(pack(own)), len(own) // 4))
            n_bytes, n_tokens = np.array(sizes, np.int64).reshape(-1, 2).T
            index = pa.table({
                "doc_id": pa.array(ids, id_type),
                "offset": np.cumsum(n_bytes) - n_bytes, "n_bytes": n_bytes, "n_tokens": n_tokens})
            at = file.tell()
            with ipc.new_stream(file, index.schema) as stream:
                stream.write_table(index)
            file.write(at.to_bytes(8, "little") + hashlib.sha256(data).digest())
        yield pa.RecordBatch.from_pylist([{
            "file_no": number, "path": path, "dictionary": dictionary, "n_docs": len(sizes),
            "n_tokens": int(n_tokens.sum())}])

    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id"))
    return stored(ordered.mapInArrow(write, (
        "file_no long, path string, dictionary string, n_docs long, n_tokens long")), "token-files")


class TokenFile:
    """Reads documents of one file by their position."""

    def __init__(self, path: str, dictionary: str):
        with open_file(dictionary) as file:
            data = file.read()
        self.file = open_file(path)
        size = self.file.size()
        self.file.seek(size - FOOTER_BYTES)
        footer = self.file.read()
        if footer[8:] != hashlib.sha256(data).digest():
            raise ValueError(f"{path} was written with another dictionary than {dictionary}")
        at = int.from_bytes(footer[:8], "little")
        self.file.seek(at)
        self.index = ipc.open_stream(self.file.read(size - FOOTER_BYTES - at)).read_all()
        self.unpack = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(data)).decompress

    def ids(self, row: int) -> bytes:
        self.file.seek(self.index["offset"][row].as_py())
        return self.unpack(self.file.read(self.index["n_bytes"][row].as_py()))


def read_token_files(files: DataFrame, id_type: str = "long") -> DataFrame:
    """All documents of ``files``: (doc_id, start, n_tokens, ids), where ``start`` counts the ids
    of all documents before it and ``ids`` holds unsigned 32-bit integers."""
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            file = TokenFile(row["path"], row["dictionary"])
            n_tokens = file.index["n_tokens"].to_numpy()
            starts = row["start"] + np.cumsum(n_tokens) - n_tokens
            for i in range(0, len(starts), ROWS_AT_ONCE):
                part = slice(i, i + ROWS_AT_ONCE)
                ids = [file.ids(k) for k in range(len(starts))[part]]
                yield pa.RecordBatch.from_arrays(
                    [file.index["doc_id"][part].combine_chunks(), pa.array(starts[part]),
                     pa.array(n_tokens[part]), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return (placed.select("path", "dictionary", "start").repartition(max(1, files.count()), "path")
            .mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids binary"))


def stored_document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the ids of every document, reads the files back, and returns where each
    document's ids lie in the whole sequence, with a checksum of them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        tokenizer = file.read()
    files = write_token_files(read_table(spark, tables, "documents"),
                              shared_dir(spark, "tokens"), tokenizer)
    return read_token_files(files).select("doc_id", "start", "n_tokens",
                                          F.crc32("ids").alias("ids_crc32"))
