"""Web archives: WARC records packaged in ZIP files, and a reader for them.

A package holds its WARC file and the record index as stored (uncompressed)
members: ``archive/data.warc.gz``, one gzip member per record, and
``indexes/index.cdxj``. The reader parses the ZIP's central directory, ZIP64
fields included, finds where each member's bytes lie, and reads records by
their byte range. Nothing is extracted.

Records with equal payloads are stored once: the one with the smallest key is
a ``response``, the others are ``revisit`` records that refer to it. Pages may
share a key: the record that a revisit refers to has its payload digest too.
Pages without a key are always stored whole.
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

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.arrow import batches_of, bytes_of, rows_of
from blotter.llm.token_files import open_folder, qualified

WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
_ID = "urn:page:"
_NO_KEY = "none"
#: One second for all records: an archive written again is the same.
WRITTEN_AT = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: int | None, url: str, payload: bytes, refers_to: int | None) -> bytes:
    """A WARC record of a page; a revisit keeps the HTTP headers and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_ID}{_NO_KEY if page is None else page}>",
        "WARC-Target-URI": "".join(url.split()),
        "WARC-Date": WRITTEN_AT,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<{_ID}{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record's WARC headers, HTTP headers and payload."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    headers = _headers(head)
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, _headers(http), payload


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {name: value for name, _, value in (line.partition(": ") for line in lines)}


class Package:
    """A ZIP file read in place: ``members`` maps names to (offset of the data, size)."""

    def __init__(self, file) -> None:
        self.file = file
        self.members: dict[str, tuple[int, int]] = {}
        size = file.size()
        tail_at = max(0, size - 65_557)
        tail = file.read_at(size - tail_at, tail_at)
        end = tail.rfind(b"PK\x05\x06")
        if end < 0:
            raise ValueError("not a ZIP file: no end of central directory")
        entries, length, start = struct.unpack_from("<10xHII", tail, end)
        locator = end - 20
        if locator >= 0 and tail[locator : locator + 4] == b"PK\x06\x07":
            (at,) = struct.unpack_from("<8xQ", tail, locator)
            entries, length, start = struct.unpack("<32xQQQ", file.read_at(56, at))
        directory = file.read_at(length, start)
        at = 0
        for _ in range(entries):
            at = self._entry(directory, at)

    def _entry(self, directory: bytes, at: int) -> int:
        """Read the central directory's entry at ``at``; where the next begins."""
        method, packed, full, name_size, extra_size, note_size, offset = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, size = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: only the fields that did not fit, in this order
                wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + size :]
        if method == 0:
            local_name, local_extra = struct.unpack("<26xHH", self.file.read_at(30, offset))
            self.members[name] = (offset + 30 + local_name + local_extra, packed)
        return at + 46 + name_size + extra_size + note_size

    def read(self, name: str, offset: int = 0, size: int | None = None) -> bytes:
        """A range of a stored member."""
        start, whole = self.members[name]
        return self.file.read_at(whole - offset if size is None else size, start + offset)

    def index(self) -> list[dict]:
        return [json.loads(line.split(" ", 2)[2]) for line in self.read(INDEX_MEMBER).decode().splitlines()]

    def records(self) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
        for entry in self.index():
            yield parse_record(gzip.decompress(self.read(WARC_MEMBER, entry["offset"], entry["length"])))


def content_digest(payload: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(payload), F.lit("")), 256))


def earlier_copies(pages: DataFrame, key: str, payload: str, least_bytes: int) -> DataFrame:
    """(``copy``, ``digest``, ``refers_to``) for pages whose payload a page with a smaller key has.

    Only keys and digests are shuffled; a payload that a large share of the
    pages has is summed up before the shuffle.
    """
    size = F.octet_length(F.coalesce(F.col(payload), F.lit("")))
    rows = pages.select(F.col(key).alias("copy"), content_digest(payload).alias("digest"), size.alias("bytes"))
    rows = rows.where(F.col("bytes") >= least_bytes).drop("bytes")
    first = rows.groupBy("digest").agg(F.min("copy").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return rows.join(first, "digest").where("copy > refers_to").select("copy", "digest", "refers_to")


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   least_bytes: int = 0) -> DataFrame:
    """Write a WARC record per page into packages below ``folder``; returns their names.

    The payload is the text in UTF-8; null counts as empty, and so does a null
    URL. Payloads of fewer than ``least_bytes`` are always stored. The list of
    packages names one file for each task that ended well.
    """
    folder = qualified(pages.sparkSession, folder)
    store, root = open_folder(folder)
    store.create_dir(root, recursive=True)
    copies = earlier_copies(pages, key, payload, least_bytes).distinct()
    rows = pages.select(F.col(key).alias("page"), F.col(url).alias("url"), F.col(payload).alias("payload"), content_digest(payload).alias("digest"))
    rows = rows.join(copies.withColumnRenamed("copy", "page"), ["page", "digest"], "left").select("page", "url", "payload", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
        with store.open_output_stream(f"{root}/{name}", buffer_size=1 << 20) as out, zipfile.ZipFile(out, "w") as package:
            with package.open(WARC_MEMBER, "w", force_zip64=True) as member:
                for page, address, content, refers_to in rows_of(bytes_of(batches, "payload")):
                    packed = gzip.compress(record(page, address or "", content or b"", refers_to), 4, mtime=0)
                    member.write(packed)
                    index.append(f"{_NO_KEY if page is None else page} {WRITTEN_AT} " + json.dumps({"offset": at, "length": len(packed)}))
                    at += len(packed)
            package.writestr(INDEX_MEMBER, "\n".join(index))
        if index:
            yield pa.RecordBatch.from_pylist([{"name": name}])

    written = rows.mapInArrow(write, "name string").collect()
    return pages.sparkSession.createDataFrame(written, "name string")


def read_archives(packages: DataFrame, folder: str) -> DataFrame:
    """Every record of the named packages, with its payload.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest``, ``payload_bytes`` (of the full payload, also where a
    revisit leaves it out) and ``payload`` (null for a revisit).
    """
    folder = qualified(packages.sparkSession, folder)
    fields = [("page_id", pa.int64(), "long"), ("url", pa.string(), "string"), ("record_type", pa.string(), "string"),
              ("refers_to", pa.int64(), "long"), ("payload_digest", pa.string(), "string"),
              ("payload_bytes", pa.int64(), "long"), ("payload", pa.binary(), "binary")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out():
            store, root = open_folder(folder)
            for (name,) in rows_of(batches):
                for warc, http, payload in Package(store.open_input_file(f"{root}/{name}")).records():
                    kind, first = warc["WARC-Type"], warc.get("WARC-Refers-To")
                    yield (_page(warc["WARC-Record-ID"]), warc["WARC-Target-URI"], kind, _page(first) if first else None,
                           warc["WARC-Payload-Digest"].removeprefix("sha1:"), int(http["Content-Length"]),
                           payload if kind == "response" else None)

        yield from batches_of(out(), pa.schema([(name, kind) for name, kind, _ in fields]))

    return packages.mapInArrow(read, ", ".join(f"{name} {kind}" for name, _, kind in fields))


def _page(record_id: str) -> int | None:
    page = record_id[1 + len(_ID) : -1]
    return None if page == _NO_KEY else int(page)


def archive(spark: SparkSession, pages: DataFrame, folder: str, **columns) -> DataFrame:
    """Write ``pages`` to archives below ``folder`` and read them back."""
    return read_archives(write_archives(pages, folder, **columns), folder)
