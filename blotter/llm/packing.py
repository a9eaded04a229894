"""Packing documents' token ids into training sequences of balanced cost.

A piece of n tokens costs n plus a share of n squared, since every token
attends to the earlier ones of its own document. Documents are dealt from the
longest to the shortest, each to the sequence that costs least so far and has
room for it, so that no step of training waits for a sequence much dearer than
the others. A document that fits nowhere whole is cut.

Padding is avoided altogether: there are as many full sequences as the tokens
fill, and what is left over goes to sequences whose sizes are powers of two,
which training code runs without padding. A task packs its documents in
batches of some million tokens, so nothing is shuffled.
"""

from __future__ import annotations

import heapq
import struct
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from blotter.llm.arrow import batches_of, rows_of

#: Cost of attention per token pair, as a share of a token's other cost (a model of width 1,024).
ATTENTION = 1 / 6144
#: Tokens packed together.
BATCH_TOKENS = 4 << 20


def deal(lengths: list[int], size: int, attention: float = ATTENTION) -> list[list[tuple[int, int, int]]]:
    """Sequences that the documents of these lengths fill completely.

    A sequence is a list of pieces (document, start, length).
    """
    full, rest = divmod(sum(lengths), size)
    rooms = [size] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    sequences: list[list[tuple[int, int, int]]] = [[] for _ in rooms]
    # Sequences by the room they have left, and the least cost for each room.
    having: dict[int, list[tuple[float, int]]] = defaultdict(list)
    for sequence, room in enumerate(rooms):
        having[room].append((0.0, sequence))
    least = np.full(size + 1, np.inf)
    least[list(having)] = 0.0
    for document in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        start = 0
        while (left := lengths[document] - start) > 0:
            room = left + int(least[left:].argmin()) if left <= size else 0
            if least[room] == np.inf:
                room = int(least.argmin())
            cost, sequence = heapq.heappop(having[room])
            least[room] = having[room][0][0] if having[room] else np.inf
            taken = min(left, room)
            sequences[sequence].append((document, start, taken))
            start += taken
            if taken < room:
                heapq.heappush(having[room - taken], (cost + taken + attention * taken**2, sequence))
                least[room - taken] = having[room - taken][0][0]
    return sequences


def pack_documents(encoded: DataFrame, size: int = 2048, end_id: int = 1, key: str = "doc_id", ids: str = "token_ids",
                   attention: float = ATTENTION) -> DataFrame:
    """Sequences of at most ``size`` tokens that hold every document's ids and an end after each.

    ``ids`` are little-endian unsigned 32-bit integers; null counts as none, so
    that only the end is packed. One row per sequence: ``sequence_id`` (unique),
    ``token_ids`` and ``pieces``, an array of structs with ``key``, ``start``
    (ids of the document before the piece), ``length``, ``offset`` (in the
    sequence) and ``doc_tokens`` (all ids of the document, with its end). Keys
    may be null or repeated: each row is a document of its own.
    """
    rows = encoded.select(key, ids)
    end = struct.pack("<I", end_id)

    def batches_to_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        held, tokens = [], 0
        for k, packed in rows_of(batches):
            whole = (packed or b"") + end
            # What fills sequences alone is cut off at once, however long the document.
            cut = len(whole) // (4 * size) * size
            for start in range(0, cut, size):
                yield [(k, start, whole[4 * start : 4 * (start + size)], len(whole) // 4)]
            if tail := whole[4 * cut :]:
                held.append((k, cut, tail, len(whole) // 4))
                tokens += len(tail) // 4
            if tokens >= BATCH_TOKENS:
                yield held
                held, tokens = [], 0
        yield held

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out():
            number = TaskContext.get().partitionId() << 40
            for documents in batches_to_pack(batches):
                for sequence in deal([len(d[2]) // 4 for d in documents], size, attention):
                    parts, pieces, offset = [], [], 0
                    for document, start, length in sequence:
                        k, before, tail, total = documents[document]
                        parts.append(tail[4 * start : 4 * (start + length)])
                        pieces.append((k, before + start, length, offset, total))
                        offset += length
                    yield number, b"".join(parts), pieces
                    number += 1

        yield from batches_of(out(), schema)

    kinds = {key: rows.schema[key].dataType.simpleString()} | dict.fromkeys(("start", "length", "offset", "doc_tokens"), "bigint")
    ddl = ", ".join(f"`{name}`: {kind}" for name, kind in kinds.items())
    packed = T.StructType.fromDDL(f"sequence_id long, token_ids binary, pieces array<struct<{ddl}>>")
    schema = to_arrow_schema(packed)
    return rows.mapInArrow(pack, packed)
