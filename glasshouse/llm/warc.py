"""Write web pages as WARC archives and read archives back.

Reading does not trust the record marker, since payloads may contain it. Every
marker is a candidate record whose length header names the offset where the
next record must start. Following these offsets from the start of the file, by
pointer jumping, leaves exactly the real records.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.llm.staging import saved

#: Records start with this and the rest of a version line.
MARKER = "WARC/1."
VERSIONS = (b"0\r\n", b"1\r\n")
#: A file is read by one task, so its number of records is limited.
RECORDS_PER_FILE = 50_000
_ID = "urn:page:"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_FIELDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for every page to gzipped archives in the folder ``path``.

    ``pages`` has ``page_id``, ``url`` and ``html``. Of pages with equal
    payloads of at least ``least_bytes`` bytes only the one with the largest
    id is stored in full; the others are revisits that refer to it. A null
    page has an empty payload; line breaks and spaces in addresses are escaped.
    ``date`` is when the pages were captured, which every record has to state.
    """
    rows = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
        F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", base32_sha1(F.col("html"))).withColumn("bytes", F.octet_length("html").cast("bigint"))
    repeated = saved(rows.where(F.col("bytes") >= least_bytes).groupBy("digest")
                     .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"), "payloads")
    rows = rows.join(repeated, "digest", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("kept"), F.col("page_id").isNull() & F.col("kept").isNotNull())
    body = F.concat(F.lit(_HTTP), F.when(revisit, F.lit("")).otherwise(F.col("html")))
    address = F.regexp_replace(F.regexp_replace("url", r"[\r\n]+", "%0A"), r"\s", "%20")
    record = F.concat(
        F.lit(MARKER + "0\r\nWARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit(f"\r\nWARC-Record-ID: <{_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), address,
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
            F.lit(f"\r\nWARC-Refers-To: <{_ID}"), F.col("kept").cast("string"), F.lit(">"))).otherwise(F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nX-Payload-Length: "), F.col("bytes").cast("string"),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body)
    (rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _header(data: bytes, name: bytes) -> str | None:
    found = re.search(rb"(?:^|\r\n)" + name + rb":[ \t]*([^\r\n]*)", data, re.IGNORECASE)
    return found[1].decode("utf-8", "replace") if found else None


def _page(value: str | None) -> int | None:
    found = re.fullmatch(rf"<{_ID}(-?\d+)>", value or "")
    return int(found[1]) if found else None


class _Candidate:
    """What follows a marker, read as a record of the length it names."""

    def __init__(self, start: int, header: bytes, length: int):
        self.start, self.header = start, header
        self.next = start + len(MARKER) + len(header) + 4 + length + 4
        self.left, self.front, self.digest, self.size = length, b"", hashlib.sha1(), 0
        self.in_payload = False

    def add(self, data: bytes) -> None:
        data = data[:self.left]
        self.left -= len(data)
        if not self.in_payload:
            self.front += data
            end = self.front.find(b"\r\n\r\n")
            if end < 0:
                return
            self.in_payload, data = True, self.front[end + 4:]
        self.digest.update(data)
        self.size += len(data)

    def row(self, file: str) -> dict:
        kind = _header(self.header, b"WARC-Type")
        stored = kind != "revisit"
        named = (_header(self.header, b"WARC-Payload-Digest") or "").removeprefix("sha1:")
        length = _header(self.header, b"X-Payload-Length") or ""
        return {
            "file": file, "start": self.start, "next": self.next, "page_id": _page(_header(self.header, b"WARC-Record-ID")),
            "url": _header(self.header, b"WARC-Target-URI"), "record_type": kind,
            "refers_to": _page(_header(self.header, b"WARC-Refers-To")),
            "payload_digest": base64.b32encode(self.digest.digest()).decode() if stored else named,
            "payload_bytes": self.size if stored else int(length) if length.isdigit() else None}


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each marker that a complete header follows."""
    file, at, reading = None, 0, []
    kind = pa.schema([("file", pa.string()), ("start", pa.int64()), ("next", pa.int64()), ("page_id", pa.int64()),
                      ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                      ("payload_digest", pa.string()), ("payload_bytes", pa.int64())])
    for batch in batches:
        done = []
        for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = value.as_py()
            if name != file:
                done += [c.row(file) for c in reading if not c.left]
                file, at, reading = name, 0, []
                if data:
                    raise ValueError(f"{name} doesn't start with a WARC/1.0 or WARC/1.1 record")
            else:
                for c in reading:
                    c.add(MARKER.encode())
            for c in reading:
                c.add(data)
            end = data.find(b"\r\n\r\n")
            length = _header(data[:end], b"Content-Length") if end >= 0 and at and data.startswith(VERSIONS) else None
            if length and length.isdigit():
                reading.append(_Candidate(at - len(MARKER), data[:end], int(length)))
                reading[-1].add(data[end + 4:])
            at += len(data) + len(MARKER)
            done += [c.row(file) for c in reading if not c.left]
            reading = [c for c in reading if c.left]
        yield pa.RecordBatch.from_pylist(done, schema=kind)


def _reachable(start: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Which of a file's candidates, sorted by offset, its first record leads to."""
    n = len(start)
    at = np.minimum(np.searchsorted(start, following), n - 1)
    jump = np.append(np.where(start[at] == following, at, n), n)
    reached = np.zeros(n + 1, bool)
    reached[0] = n > 0 and start[0] == 0
    while True:
        before = reached.sum()
        reached[jump[np.flatnonzero(reached)]] = True
        jump = jump[jump]
        if reached.sum() == before:
            return reached[:n]


def _real(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []

    def chosen() -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        files = table.column("file").combine_chunks().dictionary_encode()
        codes = (files.chunk(0) if isinstance(files, pa.ChunkedArray) else files).indices.to_numpy()
        keep = np.zeros(len(codes), bool)
        for code in np.unique(codes):
            at = np.flatnonzero(codes == code)
            keep[at] = _reachable(*(table.column(c).to_numpy()[at] for c in ("start", "next")))
        yield from table.filter(pa.array(keep)).drop_columns(["file", "start", "next"]).to_batches()

    for batch in batches:
        if held and batch.num_rows and batch.column(0)[0] != held[-1].column(0)[-1]:
            yield from chosen()
            held = []
        if batch.num_rows:
            held.append(batch)
    if held:
        yield from chosen()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all gzipped archives under ``path``.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest`` and ``payload_bytes``, the last two computed from the
    stored payload or, for revisits, taken from the record's headers. Anything
    after a damaged record is left out, since its start can't be verified. Other
    files fail the job: Spark may split them, and offsets count from a file's start.
    So does a file that doesn't start with a WARC/1.0 or WARC/1.1 record.
    """
    text = spark.read.option("lineSep", MARKER).text(path)
    file = F.col("_metadata.file_path")
    parts = text.select(
        F.when(file.endswith(".gz"), file).otherwise(F.raise_error(F.concat(F.lit("Not a gzipped archive: "), file))).alias("file"),
        F.col("value").cast("binary").alias("value"))
    found = parts.mapInArrow(_candidates, f"file string, start bigint, next bigint, {_FIELDS}")
    return found.repartition("file").sortWithinPartitions("file", "start").mapInArrow(_real, _FIELDS)
