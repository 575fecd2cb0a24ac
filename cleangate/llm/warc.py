"""Web archives in WARC format, compressed per record with a shared dictionary.

Each archive file begins with a skippable Zstandard frame that holds a
dictionary built from the first records of the file; every record is then a
frame of its own, so single records can be read at their offsets.  Pages with
equal payloads are stored once: the page of smallest id is a ``response``,
the others are ``revisit`` records that refer to it.

A null payload is an empty one.  Payloads under ``MIN_SHARED_BYTES`` are always
stored.  Rows that repeat the smallest id are all responses; a page without an
id is a revisit if its payload has a page with one.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleangate.llm import shared_files
from cleangate.llm.inputs import read_table
from cleangate.session import ensure_checkpoint_dir, fresh_dir

MIN_SHARED_BYTES = 100
#: Bytes of records gathered before the dictionary of a file is built.
SAMPLE_BYTES = 8_000_000
DICTIONARY_BYTES = 64_000
_DICTIONARY_FRAME = 0x184D2A5D
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE = "\r\n"


def _page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(uri: str | None) -> int | None:
    value = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(value) if value else None


def record(page: dict, date: str) -> bytes:
    """One WARC record; ``page`` has page_id, url, payload, payload_bytes, digest and refers_to."""
    revisit = page["refers_to"] is not None
    http = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", f"Content-Length: {page['payload_bytes']}"]
    block = (_LINE.join(http) + _LINE * 2).encode() + (page["payload"] or b"")
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _page_uri(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        headers |= {"WARC-Refers-To": _page_uri(page["refers_to"]), "WARC-Profile": _PROFILE}
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    return (_LINE.join(lines) + _LINE * 2).encode() + block + (_LINE * 2).encode()


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""

    def fields(lines: str) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in lines.split(_LINE)[1:])

    head, _, rest = data.partition(b"\r\n\r\n")
    headers = fields(head.decode())
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, fields(http.decode()), payload


def _dictionary(samples: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few or too uniform records: any bytes serve as a dictionary
        return b"".join(samples)[:DICTIONARY_BYTES]


class ArchiveWriter:
    """Writes records to a stream once enough are there to build the dictionary."""

    def __init__(self, stream):
        self.stream, self.held, self.size, self.compressor = stream, [], 0, None

    def add(self, data: bytes) -> None:
        if self.compressor:
            self.stream.write(self.compressor.compress(data))
            return
        self.held.append(data)
        self.size += len(data)
        if self.size >= SAMPLE_BYTES:
            self.flush()

    def flush(self) -> None:
        if self.compressor or not self.held:
            return
        dictionary = _dictionary(self.held)
        self.stream.write(struct.pack("<II", _DICTIONARY_FRAME, len(dictionary)) + dictionary)
        self.compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for data in self.held:
            self.stream.write(self.compressor.compress(data))
        self.held = []


def read_archive(stream, block_bytes: int = 1 << 20) -> Iterator[bytes]:
    """The records of one archive in turn, with one record in memory at a time."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != _DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary frame")
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stream.read(size)))
    rest = b""
    while data := rest or stream.read(block_bytes):
        frame, parts = decompressor.decompressobj(), []
        while data:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            data = stream.read(block_bytes)
        rest = frame.unused_data
        yield b"".join(parts)


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Columns page_id, url, payload (null for revisits), payload_bytes, digest and refers_to."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    sized = hashed.withColumn("payload_bytes", F.octet_length("payload").cast("bigint"))
    shared = (
        sized.where(F.col("payload_bytes") >= MIN_SHARED_BYTES)
        .groupBy(F.col("digest").alias("shared_digest"))
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1 and first_id is not null")
    )
    joined = sized.join(shared, sized["digest"] == shared["shared_digest"], "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    return joined.select(
        "page_id",
        "url",
        F.when(refers_to.isNull(), F.col("payload")).alias("payload"),
        "payload_bytes",
        "digest",
        refers_to.alias("refers_to"),
    )


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write all pages under ``folder``, one archive per task; returns ``path`` and ``records`` of each."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = 0
        with shared_files.create(folder, f"pages-{TaskContext.get().partitionId():06d}", ".warc.zst") as (path, stream):
            writer = ArchiveWriter(stream)
            for batch in batches:
                for page in batch.to_pylist():
                    writer.add(record(page, date))
                    count += 1
            writer.flush()
        if count:
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    ensure_checkpoint_dir(pages.sparkSession)
    return mark_revisits(pages).mapInArrow(write, "path string, records bigint").checkpoint()


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives in column ``path``; each file is read by one task.

    ``payload_bytes`` and ``payload_digest`` are measured on the payload that was
    read.  Revisits have none: their ``payload`` is null, and both are taken from
    the record's headers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary())]
            + [("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
            + [("record_type", pa.string()), ("refers_to", pa.int64())]
        )
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with shared_files.open_input(path) as stream:
                    for data in read_archive(stream):
                        headers, http, payload = parse_record(data)
                        kind = headers["WARC-Type"]
                        if kind == "response":
                            size, digest = len(payload), sha256(payload).hexdigest()
                        else:
                            size = int(http["Content-Length"])
                            digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                        row = {
                            "page_id": _page_id(headers["WARC-Record-ID"]),
                            "url": headers["WARC-Target-URI"],
                            "payload": payload if kind == "response" else None,
                            "payload_bytes": size,
                            "payload_digest": digest,
                            "record_type": kind,
                            "refers_to": _page_id(headers.get("WARC-Refers-To")),
                        }
                        yield pa.RecordBatch.from_pylist([row], schema)

    # With a number of its own, the deal is not undone because paths are small.
    paths = archives.select("path")
    spread = paths.repartition(max(1, paths.count()), "path")
    columns = "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string"
    return spread.mapInArrow(read, f"{columns}, record_type string, refers_to bigint")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each record."""
    archives = write_archives(read_table(spark, sf_dir, "pages"), fresh_dir(spark, "archives"))
    return read_archives(archives).drop("url", "payload")
