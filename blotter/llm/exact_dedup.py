"""Exact deduplication by Grace hashing.

Records are partitioned by the hash of their normalised text: once by Spark's
shuffle, then inside a task, to spill files, whenever the distinct texts of a
partition outgrow memory. Each bucket is resolved in an open-addressing table
that compares complete texts, so a hash collision never joins two texts.

The same table first runs over every input partition, which leaves one record
per distinct text and partition to shuffle, however often a text is repeated.
Spill files are private to a task and go with it: a lost task is simply run
again.
"""

from __future__ import annotations

import hashlib
import os
import struct
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrow import batches_of, bytes_of, rows_of, unused_name

#: Bytes of distinct text a task holds before it spills, and the files it spills to.
TABLE_BYTES = 64 << 20
SPILL_FILES = 16

_RECORD = "<QqqI"
_NO_KEY = -(1 << 63)


class Table:
    """Open addressing with linear probing; an entry is [hash, text, largest key, rows]."""

    def __init__(self) -> None:
        self.slots: list[list | None] = [None] * 1024
        self.entries: list[list] = []
        self.bytes = 0

    def find(self, code: int, text: bytes) -> int:
        """The slot that holds the text, or the free one where it belongs."""
        mask = len(self.slots) - 1
        at = code & mask
        while (entry := self.slots[at]) is not None and not (entry[0] == code and entry[1] == text):
            at = (at + 1) & mask
        return at

    def add(self, at: int, entry: list) -> None:
        self.slots[at] = entry
        self.entries.append(entry)
        self.bytes += len(entry[1]) + 200
        if 3 * len(self.entries) > 2 * len(self.slots):
            self.slots = [None] * (2 * len(self.slots))
            for old in self.entries:
                self.slots[self.find(old[0], old[1])] = old


def grace_distinct(records: Iterable[tuple[int, bytes, int, int]], limit: int = TABLE_BYTES, level: int = 0) -> Iterator[list]:
    """One record per distinct text, with the largest key and the sum of the rows.

    Texts that find no room in the table go to spill files by further bits of
    their hash, and each file is resolved in the same way.
    """
    table = Table()
    with tempfile.TemporaryDirectory(prefix="dedup-") as folder:
        files: dict[int, object] = {}
        for code, text, key, rows in records:
            at = table.find(code, text)
            if entry := table.slots[at]:
                entry[2], entry[3] = max(entry[2], key), entry[3] + rows
            elif table.bytes < limit:
                table.add(at, [code, text, key, rows])
            else:
                part = xxhash.xxh32_intdigest(struct.pack("<Q", code), seed=level) % SPILL_FILES
                if part not in files:
                    files[part] = open(os.path.join(folder, str(part)), "wb")
                files[part].write(struct.pack(_RECORD, code, key, rows, len(text)) + text)
        yield from table.entries
        del table
        for file in files.values():
            file.close()
            yield from grace_distinct(_spilled(file.name), limit, level + 1)
            os.remove(file.name)


def _spilled(path: str) -> Iterator[tuple[int, bytes, int, int]]:
    with open(path, "rb") as file:
        while head := file.read(struct.calcsize(_RECORD)):
            code, key, rows, size = struct.unpack(_RECORD, head)
            yield code, file.read(size), key, rows


def _signed(code: int) -> int:
    return code - (1 << 64) if code >> 63 else code


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The groups of equal texts: ``digest`` (SHA-256 of the normalised text), ``keep_id``, ``group_size``.

    Texts are equal when identical after lower-casing A to Z; null counts as
    empty. The largest key (a long) of a group is its ``keep_id``; a null key
    is smaller than any other.
    """
    found = "code long, text binary, key long, rows long"
    schema = pa.schema([("code", pa.int64()), ("text", pa.binary()), ("key", pa.int64()), ("rows", pa.int64())])

    def local(batches):
        records = (
            (xxhash.xxh3_64_intdigest(t := (words or b"").lower()), t, _NO_KEY if k is None else k, 1)
            for k, words in rows_of(bytes_of(batches, "text"))
        )
        yield from batches_of(((_signed(e[0]), *e[1:]) for e in grace_distinct(records)), schema)

    def merged(batches):
        records = ((code % (1 << 64), words, k, n) for code, words, k, n in rows_of(batches))
        out = ((hashlib.sha256(e[1]).digest(), None if e[2] == _NO_KEY else e[2], e[3]) for e in grace_distinct(records))
        yield from batches_of(out, pa.schema([("digest", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64())]))

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    partial = rows.mapInArrow(local, found).repartition("code")
    return partial.mapInArrow(merged, "digest binary, keep_id long, group_size long")


def with_digest(docs: DataFrame, name: str, text: str = "text") -> DataFrame:
    """``docs`` with the SHA-256 of each normalised text as binary column ``name``."""

    def digest(batches):
        for batch in batches:
            words = batch.column(text).cast(pa.binary())
            digests = [hashlib.sha256((w.as_py() or b"").lower()).digest() for w in words]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.binary())], names=[*batch.schema.names, name])

    return docs.mapInArrow(digest, docs.withColumn(name, F.lit(b"")).schema)


def mark_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    ``kept`` is true for the row whose key is its group's ``keep_id``; rows that
    repeat both that key and the text share it.
    """
    groups = duplicate_groups(docs, key, text)
    members = with_digest(docs.select(key, text), "digest", text).drop(text)
    kept = F.col(key).eqNullSafe(F.col("keep_id")).alias("kept")
    return members.join(groups, "digest").select(key, "keep_id", "group_size", kept, "digest")


def drop_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text: the one with the largest key.

    Of rows that repeat both key and text, one stays.
    """
    own, kept, keep_id = (unused_name(docs, name) for name in ("text_digest", "kept_digest", "keep_id"))
    groups = duplicate_groups(docs, key, text).select(F.col("digest").alias(kept), F.col("keep_id").alias(keep_id))
    same = (F.col(own) == F.col(kept)) & F.col(key).eqNullSafe(F.col(keep_id))
    rows = with_digest(docs, own, text).join(groups, same, "left_semi")
    return rows.dropDuplicates([own]).drop(own)
