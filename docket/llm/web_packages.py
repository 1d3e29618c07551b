"""Web pages in WARC archives inside ZIP packages, written and read in place.

A package is a ZIP file with two stored (not compressed) members: the archive,
whose records are compressed one by one, and an index with each record's place.
So a reader needs only the package's directory and the index to fetch any
record by a range read; nothing is unpacked.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docket.session import new_workspace

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: A package is closed once its archive has so many bytes.
PACKAGE_BYTES = 512 << 20
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_SCHEMA = pa.schema([
    ("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("intact", pa.bool_())])
_RECORD_DDL = ("record_id string, url string, record_type string, refers_to string, payload_digest string, "
               "payload_bytes bigint, payload binary, intact boolean")


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a full URI, and the path in it."""
    if uri.startswith("file:"):
        uri = "file:///" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def _record(record_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record: the page, or a reference to an earlier record with the same payload."""
    kind, block = ("revisit", _HTTP) if refers_to is not None else ("response", _HTTP + payload)
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if url is None else quote(url, safe="".join(map(chr, range(33, 127)))),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "X-Payload-Length": str(len(payload)),
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _parse_record(data: bytes) -> dict:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    response = fields["WARC-Type"] == "response"
    payload = block.partition(b"\r\n\r\n")[2] if response else None
    named = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return {
        "record_id": fields["WARC-Record-ID"][1:-1], "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": fields["WARC-Refers-To"][1:-1] if "WARC-Refers-To" in fields else None,
        "payload_digest": named,
        "payload_bytes": int(fields["X-Payload-Length"]),
        "payload": payload,
        "intact": digest(payload) == named if response else None,
    }


def write_package(uri: str, records: Iterator[bytes], most_bytes: int = PACKAGE_BYTES) -> int:
    """Write records to one package until it is full; return how many."""
    store, path = open_store(uri)
    index, at = [], 0
    with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(ARCHIVE, "w", force_zip64=True) as archive:
            for record in records:
                packed = gzip.compress(record, 6, mtime=0)
                archive.write(packed)
                index.append(json.dumps({"offset": at, "length": len(packed)}))
                at += len(packed)
                if at >= most_bytes:
                    break
        with package.open(INDEX, "w", force_zip64=True) as listing:
            listing.write("\n".join(index).encode())
    return len(index)


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Offset and size of the data of each stored member of a ZIP file.

    Reads the end record, the ZIP64 end record if sizes overflow the old
    fields, the central directory, and each member's local header.  Compressed
    members are left out, as ranges of them can't be read.
    """
    size = file.size()
    tail_at = max(0, size - 65_557 - 20)  # the longest comment, the end record and the ZIP64 locator
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, offset = struct.unpack("<HII", tail[end + 10 : end + 20])
    if tail[max(0, end - 20) : end][:4] == b"PK\x06\x07":
        (end64,) = struct.unpack("<Q", tail[end - 12 : end - 4])
        count, length, offset = struct.unpack("<QQQ", file.read_at(56, end64)[32:56])
    directory, members, at = file.read_at(length, offset), {}, 0
    for _ in range(count):
        method, = struct.unpack("<H", directory[at + 10 : at + 12])
        packed, full, n_name, n_extra, n_comment = struct.unpack("<IIHHH", directory[at + 20 : at + 34])
        local, = struct.unpack("<I", directory[at + 42 : at + 46])
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:  # the ZIP64 field has only those values that overflow, in this order
            tag, n = struct.unpack("<HH", extra[:4])
            if tag == 1:
                wide = list(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                full = wide.pop(0) if full == 0xFFFFFFFF else full
                packed = wide.pop(0) if packed == 0xFFFFFFFF else packed
                local = wide.pop(0) if local == 0xFFFFFFFF else local
            extra = extra[4 + n :]
        if method == 0:
            a, b = struct.unpack("<HH", file.read_at(4, local + 26))
            members[name] = (local + 30 + a + b, packed)
        at += 46 + n_name + n_extra + n_comment
    return members


def read_package(uri: str) -> Iterator[dict]:
    """The records of one package, each fetched by its own range read."""
    store, path = open_store(uri)
    with store.open_input_file(path) as file:
        members = stored_members(file)
        start, _ = members[ARCHIVE]
        at, length = members[INDEX]
        for line in file.read_at(length, at).splitlines():
            place = json.loads(line)
            yield _parse_record(gzip.decompress(file.read_at(place["length"], start + place["offset"])))


def write_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write pages to packages in ``folder``, which all executors reach.

    ``pages`` has ``page_id``, ``url`` and ``html``.  Of pages with the same
    payload of at least ``least_bytes`` bytes, the one with the smallest id is
    stored, and the others refer to it.  Returns the packages, one row each
    with ``package`` and ``n_records``.  Files of tasks that were lost and run
    again stay in the folder but are in no row.

    A null payload counts as empty.  A page without an id is stored under a
    random record id and refers to no other page.  Repeated rows are each
    written; rows that repeat the smallest id are all stored.  Without pages
    there are no packages.
    """
    body = F.coalesce(F.encode("html", "UTF-8"), F.encode(F.lit(""), "UTF-8"))
    full = pages.select("page_id", "url", body.alias("payload"), F.sha1(body).alias("digest"))
    ids = full.filter((F.length("payload") >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest")
    repeated = ids.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1")
    # Only ids meet here, so a payload with many copies moves no text.
    later = ids.join(repeated, "digest").filter("page_id > first_id").select("page_id", "digest", "first_id").distinct()
    records = full.join(later, ["page_id", "digest"], "left").select("page_id", "url", "payload", "first_id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[bytes]:
            for batch in batches:
                for columns in zip(*(batch.column(i) for i in range(4)), strict=True):
                    page, url, payload, first = (c.as_py() for c in columns)
                    own = f"urn:uuid:{uuid.uuid4()}" if page is None else f"urn:page:{page}"
                    yield _record(own, url, payload, None if first is None else f"urn:page:{first}")

        rows = each()
        for row in rows:
            uri = f"{folder}/{uuid.uuid4().hex}.wacz"

            def rest(first: bytes = row) -> Iterator[bytes]:
                yield first
                yield from rows

            n = write_package(uri, rest())
            yield pa.RecordBatch.from_pydict({"package": [uri], "n_records": [n]})

    return records.mapInArrow(pack, "package string, n_records bigint").checkpoint()


def read_pages(packages: DataFrame) -> DataFrame:
    """The records of all ``packages`` (a column of that name has their URIs).

    ``intact`` says whether a stored payload still has the digest that its
    record names; it is null for records that refer to another.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                held, size = [], 0
                for record in read_package(uri):
                    held.append(record)
                    size += record["payload_bytes"]
                    if size > 8 << 20 or len(held) == 5000:
                        yield pa.RecordBatch.from_pylist(held, RECORD_SCHEMA)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, RECORD_SCHEMA)

    return packages.select("package").mapInArrow(unpack, _RECORD_DDL)


def shared_folder(pages: DataFrame, label: str) -> str:
    """A new folder under the session's checkpoint folder, as a full URI."""
    spark = pages.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(new_workspace(spark, label))
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    store.mkdirs(path)
    return store.makeQualified(path).toString()


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive all pages, read the packages back, and report each page's record."""
    read = read_pages(write_pages(pages, shared_folder(pages, "web_packages")))
    kind = pages.schema["page_id"].dataType

    def page(column: str) -> Column:
        return F.when(F.col(column).startswith("urn:page:"), F.substring_index(column, ":", -1)).cast(kind).alias(column)

    return read.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to"), "intact")
