"""Web archives (WARC files) whose records can be read one by one.

Crawlers often write an archive as a single gzip stream, which can only be read
from its start.  ``normalise_archives`` inflates such a file once, writes every
record anew as a gzip member of its own, and puts an index of the records'
places beside the new file.  With the index, any record is one short read.

``write_archives`` saves pages as archives, with equal pages stored once, and
``read_archives`` reads records back through the index.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardspark.llm.storage import stored
from cardspark.session import ship_package
from cardspark.sources.files import open_storage

GZIP = 31  # zlib's window setting for the gzip format
LEVEL = 5
ARCHIVE_BYTES = 512_000_000  # of records, before compression, in one file
READ_BYTES = 1 << 20

INDEX = "archive string, offset long, length long, record_id string, record_type string"
PAGES = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: the page as an HTTP response, or only its HTTP header when
    the page is stored under another id."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    address = "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in url or "")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {address}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def header_fields(header: bytes) -> dict[str, str]:
    """The named fields of a record's or response's header, names in lower case."""
    fields = (line.partition(":") for line in header.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Save pages (page_id, url, html) as archives under ``folder``, each one
    gzip stream.

    Of pages with equal html, the one with the largest page_id is stored, and
    the others refer to it.  Null html counts as empty.  Pages without an id
    are stored whole.  Returns the archives' paths as column archive.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    repeated = pages.groupBy("digest").agg(F.max("page_id").alias("largest"), F.count("*").alias("n")).where("n > 1")
    joined = pages.join(repeated.select("digest", "largest"), "digest", "left")
    joined = joined.select("page_id", "url", "html", F.when(F.col("page_id") < F.col("largest"), F.col("largest")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = open_storage(folder)
        storage.create_dir(root)
        sink, name, size, packed = None, "", 0, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if sink is None:
                    # A name of its own for every attempt: a task that is run
                    # again never meets the files of the lost one.
                    name, size, packed = f"{uuid.uuid4().hex}.warc.gz", 0, zlib.compressobj(LEVEL, wbits=GZIP)
                    sink = storage.open_output_stream(f"{root}/{name}", compression=None)
                record = page_record(row[0], row[1], row[2].encode(), row[3], date)
                sink.write(packed.compress(record))
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    sink.write(packed.flush())
                    sink.close()
                    sink = None
                    yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})
        if sink is not None:
            sink.write(packed.flush())
            sink.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})

    return stored(joined.mapInArrow(write, "archive string"), "web-archives")


def inflated(storage: FileSystem, path: str) -> Iterator[bytes]:
    """The content of a gzip file of any number of members, in short pieces."""
    with storage.open_input_stream(path, compression=None) as source:
        unpacked = zlib.decompressobj(GZIP)
        while data := source.read(READ_BYTES):
            while data:
                yield unpacked.decompress(data, READ_BYTES)
                data = unpacked.unconsumed_tail
                if unpacked.eof:
                    data = unpacked.unused_data
                    unpacked = zlib.decompressobj(GZIP)


def records(content: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an archive's content: header fields and all bytes.  A
    record that breaks off at the end of the archive is an error."""
    held = bytearray()
    needed, fields, header_size = 0, None, 0
    for piece in content:
        held += piece
        while True:
            if fields is None:
                skipped = len(held) - len(held.lstrip(b"\r\n"))
                if skipped:
                    del held[:skipped]
                header_size = held.find(b"\r\n\r\n") + 4
                if header_size < 4:
                    break
                fields = header_fields(bytes(held[:header_size]))
                needed = header_size + int(fields["content-length"])
            if len(held) < needed:
                break
            yield fields, bytes(held[:needed]) + b"\r\n\r\n"
            del held[:needed]
            fields = None
    if held.strip(b"\r\n"):
        raise ValueError("the archive ends within a record")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives so that every record is a gzip member of its own.

    ``archives`` has their paths in column archive; each is read once, in one
    task, holding one record at a time.  New archives go to ``folder``, with an
    index beside each (``.index``, a JSON object per line).  Returns the index
    of all records: archive, offset, length, record_id and record_type.
    """
    ship_package(archives.sparkSession)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = open_storage(folder)
        target.create_dir(root)
        for batch in batches:
            for old in batch.column(0).to_pylist():
                name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                with (
                    target.open_output_stream(f"{root}/{name}", compression=None) as sink,
                    target.open_output_stream(f"{root}/{name}.index", compression=None) as index,
                ):
                    rows = []
                    for fields, record in records(inflated(*open_storage(old))):
                        packed = zlib.compressobj(LEVEL, wbits=GZIP)
                        member = packed.compress(record) + packed.flush()
                        sink.write(member)
                        rows.append({
                            "archive": f"{folder}/{name}", "offset": at, "length": len(member),
                            "record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
                        })
                        index.write(json.dumps(rows[-1]).encode() + b"\n")
                        at += len(member)
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    spread = archives.select("archive").repartition(max(1, archives.count()))
    return stored(spread.mapInArrow(rewrite, INDEX), "web-archives")


def _page_number(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def read_archives(index: DataFrame) -> DataFrame:
    """Read the indexed page records: page_id, payload_bytes and payload_digest
    (of the full page), record_type, refers_to and payload (null for a page that
    is stored under another id).  A payload that does not match its digest is
    an error."""
    ship_package(index.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, source = None, None
        for batch in batches:
            rows = []
            for entry in batch.to_pylist():
                if entry["archive"] != path:
                    path = entry["archive"]
                    storage, place = open_storage(path)
                    source = storage.open_input_file(place)
                source.seek(entry["offset"])
                record = zlib.decompress(source.read(entry["length"]), GZIP)
                header, _, rest = record.partition(b"\r\n\r\n")
                fields = header_fields(header)
                http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
                digest, whole = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"] == "response"
                if whole and payload_digest(payload) != digest:
                    raise ValueError(f"{path}: the record at {entry['offset']} does not match its digest")
                rows.append({
                    "page_id": _page_number(fields["warc-record-id"]),
                    "payload_bytes": int(header_fields(http)["content-length"]), "payload_digest": digest,
                    "record_type": fields["warc-type"], "refers_to": _page_number(fields.get("warc-refers-to")),
                    "payload": payload if whole else None,
                })
            if rows:
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]))

    return index.mapInArrow(read, PAGES)
