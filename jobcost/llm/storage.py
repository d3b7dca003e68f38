"""Intermediate tables and binary files in the cluster's shared folder."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobcost.session import shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder under ``spark.checkpoint.dir`` and reads it back.

    This cuts the lineage, survives lost executors, and lets later joins split hot keys.
    """
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_file(uri: str) -> NativeFile:
    """Opens a new file for writing in any store that Arrow knows, making its folder."""
    store, path = FileSystem.from_uri(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path, compression=None)


def open_file(uri: str) -> NativeFile:
    """Opens a file of such a store for random access."""
    store, path = FileSystem.from_uri(uri)
    return store.open_input_file(path)


def unused_name(name: str, taken: Iterable[str]) -> str:
    """``name``, with underscores added until no column of ``taken`` is called so."""
    while name.lower() in {t.lower() for t in taken}:
        name += "_"
    return name


def sorted_runs(batches: Iterator[pd.DataFrame], by: list[str], size: int) -> Iterator[tuple[pd.DataFrame, int, int]]:
    """Runs of up to ``size`` rows with equal values in the columns ``by``, from the batches of a
    partition sorted by them, as (rows, first, end). Runs may begin in one batch and end in a later
    one; no more than a batch and a run is held."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if not len(rows):
            continue
        group = rows.groupby(by, sort=False, dropna=False).ngroup().to_numpy()
        cuts = [0]
        for end in np.r_[np.flatnonzero(np.diff(group)) + 1, len(group)].tolist():
            cuts += [*range(cuts[-1] + size, end, size), end]
        for first, end in zip(cuts[:-2], cuts[1:]):
            yield rows, first, end
        rest = rows[cuts[-2]:]
    if rest is not None:
        yield rest, 0, len(rest)


def hash_in_order(pieces: DataFrame, separator: str) -> DataFrame:
    """SHA-256 of each conversation's text, stored as (conv_id, piece, alone, text): (conv_id, sha256).

    Pieces are joined by ``separator`` in the order of ``piece``, without null ones. Such a hash has
    to read its text in order: a conversation with one piece (``alone``) is hashed where it is, the
    pieces of others stream through a task, one at a time.
    """
    def hash_stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, digest, before = None, None, ""
        for batch in batches:
            done = []
            for own, text in zip(batch["conv_id"], batch["text"]):
                if digest is None or own != conv:
                    if digest:
                        done.append((conv, digest.hexdigest()))
                    conv, digest, before = own, hashlib.sha256(), ""
                if text is not None:
                    digest.update((before + text).encode())
                    before = separator
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
        if digest:
            yield pd.DataFrame({"conv_id": [conv], "sha256": [digest.hexdigest()]})

    long = (pieces.where("not alone").repartition("conv_id").sortWithinPartitions("conv_id", "piece")
            .select("conv_id", "text").mapInPandas(hash_stream, "conv_id long, sha256 string"))
    short = pieces.where("alone").select("conv_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha256"))
    return short.unionByName(long)
