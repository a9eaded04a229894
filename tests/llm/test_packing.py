"""Packing of token ids into sequences."""

import random
import struct

from pyspark.sql import functions as F

from blotter.llm import packing

SCHEMA = "doc_id long, token_ids binary, pieces string"


def ids(n, first=5):
    return struct.pack(f"<{n}I", *range(first, first + n))


def test_every_id_lies_in_one_piece_and_nothing_is_padded(spark, monkeypatch):
    monkeypatch.setattr(packing, "BATCH_TOKENS", 2000)
    draw = random.Random(5)
    lengths = [0, 0, 1, 63, 64, 65, 127, 1000, *(draw.randrange(150) for _ in range(200))]
    rows = [(i, ids(n, i), "clash") for i, n in enumerate(lengths)] + [(None, None, "clash"), (3, ids(9), "clash")]
    packed = packing.pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), size=64, end_id=1).collect()
    assert len({r.sequence_id for r in packed}) == len(packed)
    found = {}
    for row in packed:
        n = len(row.token_ids) // 4
        assert n <= 64 and n & (n - 1) == 0
        offset = 0
        for piece in row.pieces:
            assert piece.offset == offset and piece.length > 0
            held = bytes(row.token_ids[4 * offset : 4 * (offset + piece.length)])
            found.setdefault((piece.doc_id, piece.doc_tokens), []).append((piece.start, held))
            offset += piece.length
        assert offset == n
    whole = {(key, n): b"".join(part for _, part in sorted(parts)) for (key, n), parts in found.items()}
    assert whole == {(i, len(t or b"") // 4 + 1): (t or b"") + ids(1, 1) for i, t, _ in rows}
    # Few sequences are short: at most one of each size below the full one for a batch.
    assert sum(len(r.token_ids) < 256 for r in packed) <= 6 * (3 + sum(lengths) // 2000)
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_costs_are_closer_than_in_the_given_order():
    draw = random.Random(2)
    lengths = [draw.choice([3, 20, 90, 400, 900]) for _ in range(3000)]
    sequences = packing.deal(lengths, 1024, attention=1 / 500)
    costs = [sum(n + n * n / 500 for _, _, n in s) for s in sequences if sum(n for _, _, n in s) == 1024]
    in_order, at = [0.0], 0
    for n in lengths:  # the same documents, cut wherever a sequence ends
        while n:
            taken = min(n, 1024 - at)
            in_order[-1] += taken + taken**2 / 500
            n, at = n - taken, at + taken
            if at == 1024:
                in_order, at = [*in_order, 0.0], 0
    mean = sum(costs) / len(costs)
    spread = sum((c - mean) ** 2 for c in costs)
    assert spread < 0.75 * sum((c - mean) ** 2 for c in in_order[:-1])
    cut = sum(len({s for s, pieces in enumerate(sequences) for d, _, _ in pieces if d == i}) > 1 for i in range(0, 3000, 10))
    assert cut < 60


def test_string_keys(spark):
    rows = spark.createDataFrame([("a", ids(3)), (None, ids(2))], "name string, token_ids binary")
    pieces = packing.pack_documents(rows, key="name").select(F.explode("pieces.name").alias("name")).distinct()
    assert {r.name for r in pieces.collect()} == {"a", None}
