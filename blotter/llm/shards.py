"""Documents in shards that learn what the whole corpus holds of their items.

Some questions about a text need the whole corpus: how often a phrase occurs,
or where it occurs first. A shard (some megabytes of documents) offers every
distinct item once, as a hash with a number. The offers are split into ranges
of hashes; each range combines what all shards offer and answers every shard
in its own order. An item in a large share of the corpus thus costs one entry
per shard, and no task holds more than one shard or one range.

Offers of one shard to one range travel as a single row. Rows without an item
are left out, so there are never more rows than items.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a shard (a longer document has one of its own), and for each range of hashes.
SHARD_BYTES = 8 << 20
RANGE_BYTES = 16 << 20

#: A shard has megabytes, and Parquet holds up to a hundred rows of a file before it looks at their size. So
#: each shard gets a file of its own: else a task would hold all its shards at once.
SHARD_FILES = {"maxRecordsPerFile": 1}

#: (hashes in ascending order without repeats, a number for each)
Offer = tuple[np.ndarray, np.ndarray]


def planes(values: np.ndarray) -> bytes:
    """Integers with their bytes apart, so that high bytes, mostly zero, compress away."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(raw: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(np.frombuffer(raw, np.uint8).reshape(width, -1).T.tobytes(), kind)


def runs_of_text(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """The rows of a task in runs of about ``limit`` bytes of text."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        for start in range(0, batch.num_rows, 32):
            part = batch.slice(start, 32)
            held.append(part)
            size += pc.sum(pc.binary_length(part.column("text"))).as_py() or 0
            if size >= limit:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def write_shards(docs: DataFrame, text: str, folder: str, *also: str, limit: int = SHARD_BYTES) -> DataFrame:
    """Write ``docs`` to ``folder`` as shards and return them.

    A shard has ``shard`` (its name), ``size`` (bytes of text), ``rows`` (an
    array of structs with the columns ``also``) and ``texts``, which
    ``texts_of`` turns into the documents' texts. A null text counts as empty.
    """
    rows = docs.select(F.struct(*also).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for table in runs_of_text(batches, limit):
            row, texts = table["row"].combine_chunks(), table["text"].cast(pa.large_string()).combine_chunks()
            ends = np.frombuffer(texts.buffers()[1], "<i8")[texts.offset : texts.offset + len(texts) + 1]
            raw = memoryview(texts.buffers()[2] or b"")[ends[0] : ends[-1]]
            packed = squeeze(np.array([len(texts), *np.diff(ends)], "<i8").tobytes() + bytes(raw))
            yield pa.RecordBatch.from_arrays(
                [pa.array([uuid.uuid4().hex]), pa.array([len(raw)], pa.int64()),
                 pa.ListArray.from_arrays(pa.array([0, len(row)], pa.int32()), row), pa.array([packed], pa.binary())],
                names=["shard", "size", "rows", "texts"],
            )

    rows.mapInArrow(pack, f"shard string, size long, rows array<{kind}>, texts binary").write.options(**SHARD_FILES).parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def texts_of(packed: bytes) -> list[bytes]:
    """The texts of a shard, in UTF-8."""
    raw = zstandard.ZstdDecompressor().decompress(packed)
    (n,) = np.frombuffer(raw, "<i8", 1)
    ends = (np.cumsum(np.frombuffer(raw, "<i8", n, 8)) + 8 * (n + 1)).tolist()
    return [raw[a:b] for a, b in zip([8 * (int(n) + 1), *ends], ends)]


def ranges_for(shards: DataFrame, each: int = RANGE_BYTES) -> int:
    """How many ranges of hashes the shards need, with one for ``each`` so many bytes of text."""
    return (shards.agg(F.sum("size")).first()[0] or 0) // each + 1


def exchange(shards: DataFrame, ranges: int, offer: Callable[..., Offer], combine: Callable[[Offer, np.ndarray], np.ndarray],
             *columns: str) -> DataFrame:
    """What the corpus answers to the items that each shard offers.

    ``offer`` gets the values of a shard's ``columns`` and returns its hashes
    (unsigned 64-bit, ascending, distinct) and numbers. ``combine`` gets all
    offers of a range, one after the other, and each entry's place among the
    range's distinct hashes; it returns an answer for every entry. The result
    has ``shard``, ``range`` and ``answers``, which ``answers_of`` joins in
    the order of the shard's hashes.
    """
    edges = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                hashes, numbers = offer(*(batch.column(c)[i].as_py() for c in columns))
                cuts = [0, *np.searchsorted(hashes, edges).tolist(), len(hashes)]
                name = batch.column("shard")[i].as_py()
                rows = [
                    {"range": r, "shard": name, "steps": planes(np.diff(hashes[a:b], prepend=np.uint64(0))),
                     "numbers": planes(numbers[a:b])}
                    for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a
                ]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, sent)

    sent = pa.schema([("range", pa.int32()), ("shard", pa.string()), ("steps", pa.binary()), ("numbers", pa.binary())])

    def answer(table: pa.Table) -> pa.Table:
        hashes = [np.cumsum(from_planes(s.as_py(), "<u8"), dtype=np.uint64) for s in table["steps"]]
        cuts = np.cumsum([len(h) for h in hashes])[:-1]
        numbers = np.concatenate([from_planes(n.as_py(), "<i8") for n in table["numbers"]])
        hashes = np.concatenate(hashes)
        place = np.unique(hashes, return_inverse=True)[1]
        answers = combine((hashes, numbers), place).astype("<i8")
        return pa.table({
            "shard": table["shard"], "range": table["range"],
            "answers": pa.array([planes(a) for a in np.split(answers, cuts)], pa.binary()),
        })

    offers = shards.select("shard", *columns).mapInArrow(send, "range int, shard string, steps binary, numbers binary")
    return offers.groupBy("range").applyInArrow(answer, "shard string, range int, answers binary")


def with_answers(shards: DataFrame, answers: DataFrame, name: str) -> DataFrame:
    """``shards`` with the answers of an exchange as column ``name``; null where nothing was offered."""
    found = answers.groupBy("shard").agg(F.collect_list(F.struct("range", "answers")).alias(name))
    return shards.join(found, "shard", "left")


def answers_of(found: list[dict] | None) -> np.ndarray:
    """The answers to a shard's offer, in the order of its hashes."""
    parts = sorted(found or [], key=lambda row: row["range"])
    return np.concatenate([np.zeros(0, "<i8"), *(from_planes(row["answers"], "<i8") for row in parts)])
