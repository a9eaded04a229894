"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A fingerprint bit is set when more than half of the document's shingle hashes
have it set. To find fingerprints that differ in at most r bits, every bit
position gets a non-zero code of r + 1 bits, and each non-zero vector v of
r + 1 bits makes a mask of the positions whose code has an odd overlap with v.
The codes of r differing positions leave at least one v with an even overlap
with all of them, so the pair agrees on that whole mask: every pair within the
radius meets in some table, without exception.

Pairs are never listed. A bucket only returns links that join its parts, and a
bucket that grows large is covered again on its remaining bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrow import batches_of, bytes_of, rows_of, whole_groups, unused_name
from blotter.operators.components import components
from blotter.workspace import fresh_folder

BITS = 64
HASH_SEED = 42

#: Fingerprints of a bucket that are compared directly.
DIRECT = 512


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned integer.

    A to Z are lower-cased, words end at ASCII white space, and repeated
    shingles count each time. A text with fewer words than a shingle is one
    shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(len(words) - shingle_words + 1, 1)
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:n].tolist()
    ends = ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)], "<u8")
    counts = np.zeros(BITS, np.int64)
    for i in range(0, n, 1 << 14):
        bits = np.unpackbits(hashes[i : i + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def covering_masks(radius: int, shift: int = 0) -> np.ndarray:
    """Masks of which two fingerprints within ``radius`` bits agree on at least one.

    Another ``shift`` deals the codes to other positions, which covers as well.
    """
    size = (1 << (radius + 1)) - 1
    codes = [i * (22 * shift + 1) % BITS % size + 1 for i in range(BITS)]
    return np.array(
        [sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() & 1) for v in range(1, size + 1)], np.uint64
    )


def link(prints: np.ndarray, radius: int, level: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join the distinct fingerprints of a bucket as far as the radius does.

    Whatever fingerprints are connected by steps of at most ``radius`` bits are
    connected by the links.
    """
    if len(prints) <= DIRECT or level > 4:
        root = np.arange(len(prints))
        for i in range(0, len(prints) - 1):
            near = np.flatnonzero(np.bitwise_count(prints[i + 1 :] ^ prints[i]) <= radius) + i + 1
            fresh = near[root[near] != root[i]]
            if len(fresh):
                _, first = np.unique(root[fresh], return_index=True)
                fresh = fresh[first]
                root[np.isin(root, root[fresh])] = root[i]
                yield np.full(len(fresh), prints[i]), prints[fresh]
        return
    for mask in covering_masks(radius, level):
        shared = prints & mask
        order = np.argsort(shared, kind="stable")
        for part in np.split(prints[order], np.flatnonzero(np.diff(shared[order])) + 1):
            if len(part) > 1:
                yield from link(part, radius, level + 1)


def fingerprints(docs: DataFrame, shingle_words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``digest`` (a hash) and ``print`` (the fingerprint's bits as a signed long) of every whole text.

    A null text has the fingerprint of an empty one.
    """
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))

    def simhash(batches):
        for batch in bytes_of(batches, "text"):
            schema = pa.schema([batch.schema.field(0), batch.schema.field(1), pa.field("print", pa.int64())])
            out = ((*row, int(np.uint64(fingerprint(t or b"", shingle_words)).astype(np.int64))) for *row, t in rows_of([batch]))
            yield from batches_of(out, schema)

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(simhash, f"key {kind}, digest long, print long")


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that connect distinct fingerprints (column ``print``) within ``radius`` bits."""
    masks = F.array(*(F.lit(int(m.astype(np.int64))) for m in covering_masks(radius)))
    tables = prints.select("print", F.posexplode(masks).alias("table", "mask")).withColumn("table", F.col("table").cast("long"))
    buckets = tables.select("table", (F.col("print").bitwiseAND(F.col("mask"))).alias("shared"), "print")

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_groups(batches, keys=2):
            sizes = np.diff(np.append(starts, rows.shape[1]))
            shared = sizes > 1
            found = [
                pair
                for start, size in zip(starts[shared].tolist(), sizes[shared].tolist())
                for pair in link(rows[2, start : start + size].view(np.uint64), radius)
            ]
            if found:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    ordered = buckets.repartition("table", "shared").sortWithinPartitions("table", "shared")
    return ordered.mapInArrow(connect, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, radius: int = 3, shingle_words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``print`` and ``component_id``: the smallest key that links of at most ``radius`` bits reach.

    Documents without words share fingerprint 0 and are linked like any other.
    Rows that repeat a key are in the result as often. A null key is never
    a component's smallest unless all its keys are null.
    """
    return _grouped(docs, radius, shingle_words, key, text).select(F.col("key").alias(key), "print", "component_id")


def _grouped(docs: DataFrame, radius: int, shingle_words: int, key: str, text: str) -> DataFrame:
    """Fingerprints with ``root``, which names the component, and its smallest key."""
    folder = fresh_folder(docs.sparkSession, "simhash")
    fingerprints(docs, shingle_words, key, text).write.parquet(f"{folder}/prints")
    prints = docs.sparkSession.read.parquet(f"{folder}/prints")
    distinct = prints.groupBy("print").agg(F.min("key").alias("first"))
    roots = components(near_links(distinct.select("print"), radius), folder)
    placed = distinct.join(roots, distinct["print"] == roots["member"], "left")
    placed = placed.select("print", "first", F.coalesce("root", "print").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = placed.join(smallest, "root").select("print", "root", "component_id")
    return prints.join(groups, "print")


def drop_near_duplicates(docs: DataFrame, radius: int = 3, shingle_words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the smallest key of each component of near-duplicates.

    A null key comes after all others, and different texts under one key are
    told apart by a hash. Rows that repeat both the kept key and its text all stay.
    """
    found = _grouped(docs, radius, shingle_words, key, text)
    first = found.groupBy("root").agg(F.min(F.struct(F.col("key").isNull(), "key", "digest")).alias("row"))
    kept, digest = unused_name(docs, "kept"), unused_name(docs, "digest")
    first = first.select(F.col("row.key").alias(kept), F.col("row.digest").alias(digest))
    same = F.col(key).eqNullSafe(F.col(kept)) & (F.xxhash64(F.col(text)) == F.col(digest))
    return docs.join(first, same, "left_semi")
