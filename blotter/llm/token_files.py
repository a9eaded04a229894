"""Token ids as compact binary files with access to single documents.

``write_token_files`` tokenises documents in key order and writes them as
shards. Each document's ids are one zstandard frame, compressed with a
dictionary that all shards share, so short documents compress well and can be
read alone. A folder holds

* ``dictionary.zstd``: the shared dictionary (absent when there was too little
  text to train one),
* ``<name>.tokens``: a shard: the frames, then its offset index (key, frame
  offset, id count per document), then a fixed-size footer with the number of
  documents without a key (they come first), the index's place, the number of
  documents and the SHA-256 of the dictionary,
* ``manifest.json``: the shards in key order. It is written last and lists one
  file for each task that ended well, so files of lost attempts don't count.

Ids are little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from blotter.llm.arrow import batches_of, rows_of

#: Documents drawn to train the dictionary, and the most ids each lends to it.
DICTIONARY_DOCUMENTS = 600
DICTIONARY_IDS = 8_192
DICTIONARY_BYTES = 64 << 10

#: Pieces of text whose ids each worker keeps; beyond it the cache starts afresh.
CACHED_PIECES = 1_300_000
PIECES_AT_ONCE = 100
#: Longer pieces are encoded each time, so the cache stays within some hundred megabytes.
CACHED_CHARACTERS = 64

_MAGIC = b"TOKENS02"
#: Marks shards whose footer begins with the index's place, as every document has a key.
_ALL_KEYED = b"TOKENS01"
_FOOTER = "<QQQ32s8s"
_INDEX = np.dtype([("key", "<i8"), ("offset", "<u8"), ("bytes", "<u4"), ("ids", "<u4")])
_MANIFEST, _DICTIONARY = "manifest.json", "dictionary.zstd"


def qualified(spark: SparkSession, folder: str) -> str:
    """The folder's full URI: Spark reads a path without a scheme on the cluster's default file system."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    default = hadoop.FileSystem.getDefaultUri(spark.sparkContext._jsc.hadoopConfiguration())
    return hadoop.Path(folder).makeQualified(default, hadoop.Path("/")).toString()


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's full URI and its path there."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


class Encoder(dict):
    """The ``tokenizers`` library behind a cache of pieces.

    A byte-level vocabulary never merges across a space that a visible
    character follows, so texts are cut there. Arrow finds the distinct pieces
    of many texts and puts their ids in place; only pieces not seen before are
    encoded, many in one call.
    """

    def __init__(self, spec: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(spec)
        parts = json.loads(spec)
        self.special = [t["content"] for t in parts["added_tokens"]]
        # The library's own cache only costs time when every piece is new.
        merges = [tuple(m) for m in parts["model"]["merges"]]
        self.tokenizer.model = models.BPE(vocab=parts["model"]["vocab"], merges=merges, cache_capacity=0)
        self.starts = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for string, i in self.tokenizer.get_vocab().items():
            self.starts[i] = string.startswith("Ġ")
        self.cut = re.compile(r" (?=\S)").split

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        ids = self.whole(" " + piece)
        if len(piece) <= CACHED_CHARACTERS:
            self[piece] = ids
        return ids

    def learn(self, pieces: list[str]) -> None:
        """Keep the ids of new pieces without a space."""
        for i in range(0, len(pieces), PIECES_AT_ONCE):
            part = pieces[i : i + PIECES_AT_ONCE]
            ids = self.whole(" " + " ".join(part))
            ends = (np.flatnonzero(self.starts[np.frombuffer(ids, "<u4")]) * 4).tolist()
            ends.append(len(ids))
            self.update(zip(part, map(ids.__getitem__, map(slice, ends, ends[1:]))))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, as the library gives them without special tokens added; null counts as empty."""
        if len(self) > CACHED_PIECES:
            self.clear()
        texts = texts.fill_null("")
        split = pc.split_pattern(texts, " ")
        bounds = np.asarray(split.offsets) - split.offsets[0].as_py()
        distinct = split.flatten().dictionary_encode()
        pieces = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.get, pieces))
        new = [piece for piece, known in zip(pieces, ids) if known is None]
        # A space before white space is no place to cut.
        uncut = {piece for piece in new if not piece or piece[0].isspace()}
        self.learn([piece for piece in new if len(piece) <= CACHED_CHARACTERS and piece not in uncut])
        learned = iter([b"" if piece in uncut else self[piece] for piece in new])
        ids = [next(learned) if known is None else known for known in ids]

        # A text's first piece has no space before it.
        places = np.array(distinct.indices, np.int64)
        firsts = bounds[:-1]
        first = [pieces[i] for i in places[firsts]]
        places[firsts] = np.arange(len(pieces), len(pieces) + len(first))
        values = pa.array(ids + [self.whole(piece) for piece in first], pa.large_binary())
        joined = values.take(pa.array(places))
        raw = memoryview(joined.buffers()[2] or b"")
        ends = np.frombuffer(joined.buffers()[1], "<i8")[bounds].tolist()
        found = [bytes(raw[a:b]) for a, b in zip(ends, ends[1:])]

        if uncut:
            odd = np.array([piece in uncut for piece in pieces] + [False] * len(first))[places]
            for i in np.unique(np.searchsorted(bounds, np.flatnonzero(odd), "right") - 1).tolist():
                start, *rest = self.cut(texts[i].as_py())
                found[i] = self.whole(start) + b"".join(map(self.__getitem__, rest))
        for special in self.special:  # such a text is one piece
            for i in np.flatnonzero(pc.match_substring(texts, special).to_numpy(zero_copy_only=False)).tolist():
                found[i] = self.whole(texts[i].as_py())
        return found


@lru_cache(maxsize=1)
def encoder(spec: str) -> Encoder:
    """The encoder of a vocabulary file's text, kept by a worker between tasks."""
    return Encoder(spec)


def _encoded(batches: Iterable[pa.RecordBatch], spec: str, end: bytes) -> Iterator[tuple[int | None, bytes]]:
    known = encoder(spec)
    for batch in batches:
        for i in range(0, batch.num_rows, 256):
            keys, texts = batch.slice(i, 256).columns
            for key, ids in zip(keys.to_pylist(), known.encode(texts)):
                yield key, ids + end


def train_dictionary(docs: DataFrame, spec, end: bytes) -> bytes:
    """A zstandard dictionary from the ids of a few hundred documents drawn at random.

    It only affects how small the files get. Empty when there is too little text.
    """
    total = docs.count()
    share = min(1.0, DICTIONARY_DOCUMENTS / max(total, 1))

    def encode(batches):
        rows = ((ids[: 4 * DICTIONARY_IDS],) for _, ids in _encoded(batches, spec.value, end))
        yield from batches_of(rows, pa.schema([("ids", pa.binary())]))

    drawn = docs.where(F.rand(17) < share).mapInArrow(encode, "ids binary").collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [bytes(r.ids) for r in drawn], k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, key: str = "doc_id", text: str = "text",
                      end_id: int = 0) -> None:
    """Tokenise every whole text and write the ids to a new ``folder``, in ascending key order.

    ``vocabulary`` is the path of a byte-level vocabulary file on the driver;
    each document's ids end with ``end_id``. The key is an integer. A null
    text counts as empty; rows that share a key are written each, in order of
    their text; rows without a key come first. Other columns are left out.
    """
    folder = qualified(docs.sparkSession, folder)
    with open(vocabulary, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    end = struct.pack("<I", end_id)
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    dictionary = train_dictionary(rows, spec, end)
    store, root = open_folder(folder)
    store.create_dir(root, recursive=True)
    if dictionary:
        with store.open_output_stream(f"{root}/{_DICTIONARY}") as out:
            out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        name = f"{uuid.uuid4().hex}.tokens"
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        pack = zstandard.ZstdCompressor(level=1, dict_data=shared).compress
        index, at, ids_written, keyless = [], 0, 0, 0
        with store.open_output_stream(f"{root}/{name}", buffer_size=1 << 20) as out:
            for k, ids in _encoded(batches, spec.value, end):
                frame = pack(ids)
                out.write(frame)
                keyless += k is None
                index.append((k or 0, at, len(frame), len(ids) // 4))
                at += len(frame)
                ids_written += len(ids) // 4
            out.write(np.array(index, _INDEX).tobytes())
            out.write(struct.pack(_FOOTER, keyless, at, len(index), hashlib.sha256(dictionary).digest(), _MAGIC))
        if index:
            written = [TaskContext.get().partitionId(), name, len(index), ids_written]
            yield pa.RecordBatch.from_pylist([dict(zip(("part", "name", "documents", "ids"), written))])

    # By the texts' beginnings too, so that rows without a key are spread.
    order = ["key", F.substring("text", 1, 40)]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order, "text")
    shards = ordered.mapInArrow(write, "part long, name string, documents long, ids long").collect()
    listed = [{"name": s.name, "documents": s.documents, "ids": s.ids} for s in sorted(shards)]
    with store.open_output_stream(f"{root}/{_MANIFEST}") as out:
        out.write(json.dumps({"shards": listed}).encode())


class Shard:
    """A written shard: its offset index, and single documents by range reads."""

    def __init__(self, folder: str, name: str):
        store, root = open_folder(folder)
        self.file = store.open_input_file(f"{root}/{name}")
        size = self.file.size()
        footer = struct.calcsize(_FOOTER)
        self.keyless, index, n, used, magic = struct.unpack(_FOOTER, self.file.read_at(footer, size - footer))
        if magic == _ALL_KEYED:
            self.keyless = 0
        elif magic != _MAGIC:
            raise ValueError(f"{name} is not a token file")
        self.index = np.frombuffer(self.file.read_at(n * _INDEX.itemsize, index), _INDEX)
        dictionary = b""
        if used != hashlib.sha256(b"").digest():
            with store.open_input_file(f"{root}/{_DICTIONARY}") as file:
                dictionary = file.read()
            if hashlib.sha256(dictionary).digest() != used:
                raise ValueError(f"{name} was written with another dictionary")
        self.unpack = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        ).decompress

    def ids(self, i: int) -> bytes:
        """The ids of the shard's i-th document."""
        entry = self.index[i]
        return self.unpack(self.file.read_at(int(entry["bytes"]), int(entry["offset"])))

    def documents(self) -> Iterator[tuple[int | None, bytes]]:
        """Every document's key and ids, in order."""
        self.file.seek(0)
        for i, entry in enumerate(self.index):
            yield None if i < self.keyless else int(entry["key"]), self.unpack(self.file.read(int(entry["bytes"])))


def manifest(folder: str) -> list[dict]:
    """The shards of a folder (a full URI) in key order."""
    store, root = open_folder(folder)
    with store.open_input_file(f"{root}/{_MANIFEST}") as file:
        return json.loads(file.read())["shards"]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (ids before it in all shards), ``n_tokens``, ``token_ids``."""
    folder = qualified(spark, folder)
    shards, start = [], 0
    for shard in manifest(folder):
        shards.append((shard["name"], start))
        start += shard["ids"]
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("token_ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out():
            for name, start in rows_of(batches):
                for key, ids in Shard(folder, name).documents():
                    yield key, start, len(ids) // 4, ids
                    start += len(ids) // 4

        yield from batches_of(out(), schema)

    listed = spark.createDataFrame(shards, "name string, start long")
    return listed.mapInArrow(read, "doc_id long, start long, n_tokens long, token_ids binary")
