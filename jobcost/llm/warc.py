"""WARC archives that store each payload once.

Payloads are compared by their SHA-1 digest. The headers alone are shuffled by digest; the
record with the smallest id keeps its payload as a response, and the others become revisit
records, which refer to it. Records are then written to new archives, each compressed as a
gzip member of its own, as crawlers do.

A null payload counts as empty. Of rows that agree in id and payload, all are responses or all
are revisits. A null id never stands for others, but such a record may revisit one that has an
id. A file counts only if the table of files that the writer returns lists it, so what a failed
task leaves behind is ignored.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcost.llm.storage import create_file, open_file, stored
from jobcost.session import shared_dir
from jobcost.sources.tables import read_table

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 256 << 20
ROWS_AT_ONCE = 500


def _record_uri(record_id: str | None) -> str:
    return f"<record:{quote(record_id or '', safe='')}>"


def format_record(record_id: str | None, url: str | None, payload: bytes, refers_to: str | None,
                  is_revisit: bool, date: str) -> bytes:
    """One record; a revisit keeps the HTTP header, with the payload's length, but no payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if is_revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response", "WARC-Record-ID": _record_uri(record_id),
        "WARC-Date": date, "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{b32encode(hashlib.sha1(payload).digest()).decode()}"}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if is_revisit:
        fields |= {"WARC-Refers-To": _record_uri(refers_to), "WARC-Profile": REVISIT_PROFILE}
    fields["Content-Length"] = str(len(block))
    header = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def parse_records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record in an uncompressed archive."""
    while file.readline():
        fields = {}
        while (line := file.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        yield fields, file.read(int(fields["Content-Length"]))
        file.read(4)


def find_revisits(records: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """(digest, record_id, original) of the records whose payload an earlier id has as well.

    ``records`` has record_id, digest and n_bytes; smaller payloads are never revisits.
    """
    originals = (records.where(F.col("n_bytes") >= min_payload_bytes).groupBy("digest")
                 .agg(F.min("record_id").alias("original"), F.count("*").alias("n"))
                 .where("n > 1 and original is not null").drop("n"))
    return (records.select("digest", "record_id").join(stored(originals, "warc-originals"), "digest")
            .where("not record_id <=> original").distinct())


def write_archives(pages: DataFrame, folder: str, date: datetime,
                   min_payload_bytes: int = 0) -> DataFrame:
    """Writes ``pages`` (record_id, url, payload as binary) to archives in ``folder``.

    Returns one row per file: (path, n_records).
    """
    keyed = (pages.select("record_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
             .withColumn("digest", F.sha1("payload")))
    headers = keyed.select("record_id", "digest", F.octet_length("payload").alias("n_bytes"))
    revisits = find_revisits(headers, min_payload_bytes)
    records = keyed.alias("page").join(
        revisits.alias("known"),
        F.expr("page.digest = known.digest and page.record_id <=> known.record_id"), "left"
    ).selectExpr("cast(page.record_id as string)", "url", "payload", "cast(original as string)")
    written = date.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, path, n = None, "", 0
        for batch in batches:
            for record_id, url, payload, original in zip(*(c.to_pylist() for c in batch.columns)):
                if file is None:
                    path, n = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                    file = create_file(path)
                record = format_record(record_id, url, payload, original, original is not None, written)
                file.write(gzip.compress(record, 6, mtime=0))
                n += 1
                if file.tell() >= FILE_BYTES:
                    file.close()
                    yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]})
                    file = None
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]})

    return stored(records.mapInArrow(write, "path string, n_records long"), "warc-files")


def read_archives(files: DataFrame) -> DataFrame:
    """Records of the archives in ``files``: (record_id, url, record_type, payload_digest,
    payload_bytes, refers_to, payload), where a revisit's payload is null but its length and
    digest are those of the full payload."""
    columns = {"record_id": pa.string(), "url": pa.string(), "record_type": pa.string(),
               "payload_digest": pa.string(), "payload_bytes": pa.int64(), "refers_to": pa.string(),
               "payload": pa.binary()}

    def uri_id(uri: str | None) -> str | None:
        return unquote(uri[len("<record:"):-1]) or None if uri else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            with open_file(path) as raw, gzip.open(raw) as file:
                for fields, block in parse_records(file):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    response = fields["WARC-Type"] == "response"
                    rows.append((
                        uri_id(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"),
                        fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                        int(http.rpartition(b"Content-Length: ")[2]),
                        uri_id(fields.get("WARC-Refers-To")), payload if response else None))
                    if len(rows) == ROWS_AT_ONCE:
                        yield _batch(rows, columns)
                        rows = []
        if rows:
            yield _batch(rows, columns)

    return files.select("path").repartition(max(1, files.count()), "path").mapInArrow(
        read, "record_id string, url string, record_type string, payload_digest string, "
              "payload_bytes long, refers_to string, payload binary")


def _batch(rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), columns.values())],
                                      list(columns))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Writes every page to deduplicated archives and lists the records read back from them."""
    pages = read_table(spark, tables, "pages").select(
        F.col("page_id").alias("record_id"), "url", F.col("html").cast("binary").alias("payload"))
    files = write_archives(pages, shared_dir(spark, "warc"), datetime.now(timezone.utc))
    return read_archives(files).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.col("refers_to").cast("long").alias("refers_to"), "url")
