"""Scoring texts with a word-pair language model as a weighted backoff automaton.

The automaton's root has an arc for every word; each word that occurs in the
training texts is a state, with an arc for every word seen after it. A state's
failure arc leads to the root and carries the probability left for unseen
followers. A text is read once from left to right, carrying the state and
adding the log-probabilities of the arcs taken; its end counts as a word.

With N training words of V kinds, P(w) = (c(w) + 0.1) / (N + 0.1 (V + 1)) and
P(w | u) = (c(u w) + M P(w)) / (c(u) + M).

The model grows with the corpus, so no task holds all of it. Documents are
dealt into blocks of a few megabytes. A block sends out the hashes of its words
and pairs with their training counts, split into ranges; each range is summed
over all blocks, and the totals go back to the blocks that asked. There the
part of the automaton that the block's texts can reach is built and run.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrow import batches_of, bytes_of, rows_of
from blotter.llm.words import mix, word_hashes
from blotter.workspace import fresh_folder

BLOCK_BYTES = 4 << 20
#: Pseudo-count of the root's distribution in every other state.
PRIOR = 60.0
FLOOR = 0.1

_END = xxhash.xxh3_64_intdigest(b" ")
_PARTS = "kind int, range long, block long"


def planes(values: np.ndarray) -> bytes:
    """Integers with their bytes apart, so that high bytes, mostly zero, compress away."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def from_planes(raw: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(np.frombuffer(raw, np.uint8).reshape(width, -1).T.tobytes(), kind)


class Block:
    """The words and word pairs of a block's texts, as places in sorted lists of distinct hashes."""

    def __init__(self, packed: pa.ChunkedArray) -> None:
        unpack = zstandard.ZstdDecompressor().decompress
        hashes = []
        for text in packed:
            hashes += [word_hashes(unpack(text.as_py()).lower().split()), np.array([_END], np.uint64)]
        self.lengths = np.array([len(a) + 1 for a in hashes[::2]])
        self.firsts = np.cumsum(self.lengths) - self.lengths
        words = np.concatenate(hashes)
        pairs = mix(words[:-1], words[1:])
        # A text's first word follows nothing.
        self.follows = np.ones(len(words), bool)
        self.follows[self.firsts] = False
        self.words, self.word = np.unique(words, return_inverse=True)
        self.pairs, self.pair = np.unique(pairs[self.follows[1:]], return_inverse=True)


def count_block(table: pa.Table, ranges: int) -> pa.Table:
    """A block's hashes and training counts, one row for each kind and range."""
    block = Block(table["packed"])
    train = np.repeat(table["train"].to_numpy(), block.lengths)
    edges = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)
    rows = []
    for kind, known, place, used in ((1, block.words, block.word, train), (2, block.pairs, block.pair, train[block.follows])):
        counts = np.bincount(place, weights=used, minlength=len(known)).astype(np.uint32)
        cuts = [0, *np.searchsorted(known, edges).tolist(), len(known)]
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a:
                steps = np.diff(known[a:b], prepend=np.uint64(0))
                rows.append({"kind": kind, "range": i, "block": table["block"][0].as_py(), "steps": planes(steps), "counts": planes(counts[a:b])})
    return pa.Table.from_pylist(rows, pa.schema([("kind", pa.int32()), ("range", pa.int64()), ("block", pa.int64()), ("steps", pa.binary()), ("counts", pa.binary())]))


def total_range(table: pa.Table) -> pa.Table:
    """Totals of a range's hashes, in the order each block sent them; the first row has the range's sums."""
    hashes = [np.cumsum(from_planes(s.as_py(), "<u8"), dtype=np.uint64) for s in table["steps"]]
    counts = np.concatenate([from_planes(c.as_py(), "<u4") for c in table["counts"]])
    known, place = np.unique(np.concatenate(hashes), return_inverse=True)
    totals = np.bincount(place, weights=counts, minlength=len(known)).astype(np.uint64)
    cuts = np.cumsum([len(h) for h in hashes])[:-1]
    rest = [0] * (len(hashes) - 1)
    return pa.table({
        "kind": table["kind"], "range": table["range"], "block": table["block"],
        "totals": pa.array([planes(t) for t in np.split(totals[place], cuts)], pa.binary()),
        "seen": pa.array([int((totals > 0).sum()), *rest], pa.int64()),
        "sum": pa.array([int(totals.sum()), *rest], pa.int64()),
    })


def traverse(words: list[int], arcs: list[int], root: list[float], fail: list[float], follow: list[float | None]) -> float:
    """The log-probability of one text.

    ``words`` are the text's words and ``arcs[i]`` is the arc for the word after
    ``words[i]``; ``follow`` has the weights of the arcs, None where there is none.
    """
    state, total = words[0], root[words[0]]
    for word, arc in zip(words[1:], arcs):
        weight = follow[arc]
        total += fail[state] + root[word] if weight is None else weight
        state = word
    return total


def score_block(texts: pa.Table, found: pa.Table, tokens: int, kinds: int) -> pa.Table:
    """Scores of a block's texts from the totals of its words and pairs."""
    block = Block(texts["packed"])
    found = found.sort_by([("kind", "ascending"), ("range", "ascending")])
    totals = np.concatenate([from_planes(t.as_py(), "<u8") for t in found["totals"]]).astype(np.float64)
    single, double = totals[: len(block.words)], totals[len(block.words) :]
    chance = (single + FLOOR) / (tokens + FLOOR * (kinds + 1))
    root = np.log10(chance)
    # Each pair's two words, from any place where it stands.
    at = np.flatnonzero(block.follows)
    first, second = np.zeros(len(double), np.int64), np.zeros(len(double), np.int64)
    first[block.pair], second[block.pair] = block.word[at - 1], block.word[at]
    weights = np.log10((double + PRIOR * chance[second]) / (single[first] + PRIOR))
    follow = [w if c else None for w, c in zip(weights.tolist(), double.tolist())]
    fail, roots = np.log10(PRIOR / (single + PRIOR)).tolist(), root.tolist()
    scores, pair_at = [], 0
    for start, n in zip(block.firsts.tolist(), block.lengths.tolist()):
        arcs = block.pair[pair_at : pair_at + n - 1].tolist()
        scores.append(traverse(block.word[start : start + n].tolist(), arcs, roots, fail, follow))
        pair_at += n - 1
    return pa.table({
        "key": texts["key"], "n_tokens": pa.array(block.lengths, pa.int64()),
        "n_known": np.add.reduceat((single > 0)[block.word].astype(np.int64), block.firsts),
        "train_tokens": pa.array([tokens] * len(texts), pa.int64()),
        "base_score": np.add.reduceat(root[block.word], block.firsts), "score": pa.array(scores, pa.float64()),
    })


def score_documents(docs: DataFrame, train: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text of ``docs`` with a model of those where ``train`` holds.

    A to Z are lower-cased and words end at ASCII white space. Returns ``key``,
    ``n_tokens`` (words and the end), ``n_known`` (those that occur in
    training), ``train_tokens``, and two log10 probabilities: ``base_score`` by
    single words, ``score`` by the automaton. A null text counts as empty: its
    only token is the end. A null ``train`` counts as false, and repeated rows
    are scored each.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "ngram_lm")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1

    def pack(batches):
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for batch in bytes_of(batches, "text"):
            schema = pa.schema([*(batch.schema.field(i) for i in range(3)), pa.field("packed", pa.binary())])
            yield from batches_of(((*row, squeeze(t or b"")) for *row, t in rows_of([batch])), schema)

    block = F.pmod(F.xxhash64(key, text), F.lit(blocks)).alias("block")
    rows = docs.select(F.col(key).alias("key"), F.coalesce(train, F.lit(False)).alias("train"), block, F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    packed = rows.mapInArrow(pack, f"key {kind}, train boolean, block long, packed binary")

    counted = packed.groupBy("block").applyInArrow(lambda t: count_block(t, blocks), f"{_PARTS}, steps binary, counts binary")
    totals = counted.groupBy("kind", "range").applyInArrow(total_range, f"{_PARTS}, totals binary, seen long, sum long")
    totals.write.parquet(f"{folder}/totals")
    totals = spark.read.parquet(f"{folder}/totals")
    kinds, tokens = totals.where("kind = 1").agg(F.sum("seen"), F.sum("sum")).first()
    pairs = packed.groupBy("block").cogroup(totals.select("kind", "range", "block", "totals").groupBy("block"))
    scored = pairs.applyInArrow(
        lambda texts, found: score_block(texts, found, tokens, kinds),
        f"key {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
    return scored.withColumnRenamed("key", key)
