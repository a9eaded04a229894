"""Byte-pair encoding and decoding of documents.

A word starts as a doubly linked list of its bytes' symbols. A priority queue
holds every neighbouring pair that has a merge rank; the lowest rank (leftmost
on ties) is merged, its new neighbours join the queue, and entries whose
symbols have changed meanwhile are skipped. Decoding concatenates the
vocabulary's strings.

The vocabulary file is the JSON form that the ``tokenizers`` library reads: a
BPE model over byte-level symbols with a word-end suffix, lower-casing, NFC
and dropped white space. ``encode_documents`` gives the same ids as that
library with ``add_special_tokens=False``, and the same decoded text with
``skip_special_tokens=False``.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import normalizers

from blotter.llm.arrow import batches_of, rows_of

#: Word encodings each worker keeps; beyond it the cache starts afresh.
CACHED_WORDS = 500_000
#: Longer words are encoded each time, so the cache stays within some hundred megabytes.
CACHED_CHARACTERS = 64

#: Runs without Unicode white space (Python's own class also has U+001C to U+001F).
_CHUNK = re.compile("[^\t-\r \x85\xa0  -     　]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    symbols = {b: chr(b) for b in shown}
    for b in range(256):
        if b not in symbols:
            symbols[b] = chr(256 + b - sum(s < b for s in shown))
    return [symbols[b] for b in range(256)]


def merge(symbols: list[int], ranks: dict[tuple[int, int], int], merged: list[int]) -> list[int]:
    """Merge neighbouring symbols by rank until no pair has one.

    ``ranks`` gives the rank of a pair of symbol ids, ``merged`` the id that the
    pair of a rank becomes. A queue entry is stale when the pair that now starts
    at its place has another rank.
    """
    n = len(symbols)
    current = [ranks.get(pair, -1) for pair in zip(symbols, symbols[1:])]
    queue = [rank * n + i for i, rank in enumerate(current) if rank >= 0]
    if not queue:
        return symbols
    heapq.heapify(queue)
    current.append(-1)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    while queue:
        rank, left = divmod(heapq.heappop(queue), n)
        if current[left] != rank:
            continue
        gone = after[left]
        after[left] = follower = after[gone]
        symbols[left] = symbol = merged[rank]
        symbols[gone] = current[gone] = current[left] = -1
        if follower < n:
            before[follower] = left
            current[left] = rank = ranks.get((symbol, symbols[follower]), -1)
            if rank >= 0:
                heapq.heappush(queue, rank * n + left)
        leader = before[left]
        if leader >= 0:
            current[leader] = rank = ranks.get((symbols[leader], symbol), -1)
            if rank >= 0:
                heapq.heappush(queue, rank * n + leader)
    return [s for s in symbols if s >= 0]


class Codec(dict):
    """Encodes and decodes texts; as a dict, it holds the ids of chunks seen before."""

    def __init__(self, spec: str):
        super().__init__()
        spec = json.loads(spec)
        model = spec["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.strings = [""] * (1 + max([*vocabulary.values(), *(t["id"] for t in spec["added_tokens"])]))
        for string, i in vocabulary.items():
            self.strings[i] = string
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for string, i in self.special.items():
            self.strings[i] = string
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.merged = [vocabulary[a + b] for a, b in model["merges"]]
        symbols = byte_symbols()
        self.inner = [vocabulary[s] for s in symbols]
        self.last = [vocabulary[s + suffix] for s in symbols]
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.known: dict[str, bytes] = {}
        self.normal = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()]).normalize_str

    def __missing__(self, chunk: str) -> bytes:
        ids: list[bytes] = []
        for part in self.split_special(chunk):
            if part in self.special:
                ids.append(array("I", [self.special[part]]).tobytes())
                continue
            # ASCII needs no tables; beyond it, those of the library that others read the ids with.
            for word in self.words(part.lower() if part.isascii() else self.normal(part)):
                if (packed := self.known.get(word)) is None:
                    raw = word.encode()
                    symbols = [*map(self.inner.__getitem__, raw[:-1]), self.last[raw[-1]]]
                    packed = array("I", merge(symbols, self.ranks, self.merged)).tobytes()
                    if len(word) <= CACHED_CHARACTERS:
                        self.known[word] = packed
                ids.append(packed)
        if len(self) >= CACHED_WORDS:
            self.clear()
            self.known.clear()
        packed = b"".join(ids)
        if len(chunk) <= CACHED_CHARACTERS:
            self[chunk] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, _CHUNK.findall(text)))

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of ``ids``, one space between them."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def codec(spec: str) -> Codec:
    """The codec of a vocabulary file's text, kept by a worker between tasks."""
    return Codec(spec)


def encode_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                     decoded: bool = False) -> DataFrame:
    """Token ids of every whole text of ``docs``, and the text they decode to.

    Returns ``key``, ``n_tokens`` (long), ``token_ids`` (little-endian unsigned
    32-bit integers) and, with ``decoded``, ``decoded``. ``vocabulary`` is the
    path of a vocabulary file on the driver. A null text counts as empty and
    has no tokens; repeated rows are encoded each; other columns are left out.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(key), F.col(text).alias("text"))
    fields = [pa.field("n_tokens", pa.int64()), pa.field("token_ids", pa.binary())]
    fields += [pa.field("decoded", pa.string())] * decoded

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = codec(spec.value)

        def out(rows):
            for k, words in rows:
                ids = known.encode(words or "")
                yield (k, len(ids) // 4, ids) + ((known.decode(ids),) if decoded else ())

        for batch in batches:
            yield from batches_of(out(rows_of([batch])), pa.schema([batch.schema.field(0), *fields]))

    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(encode, f"`{key}` {kind}, n_tokens long, token_ids binary" + ", decoded string" * decoded)
