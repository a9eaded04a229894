"""How quality filters overlap, and what their order changes.

The corpus becomes a sparse document-term matrix. A task numbers the words of
its shard as it reads them and writes the shard's rows in compressed form
(where each row starts, its words, their counts). The words then get numbers
that hold for the whole corpus. A row's sum is the document's length and its
number of entries that of its distinct words, which decides the two filters on
words. The other filters need the text alone, or equal texts elsewhere.

What every order of the filters does follows from how many documents fail
which filters together, so each document is looked at once.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from blotter.llm.arrow import batches_of
from blotter.llm.shards import SHARD_FILES, Offer, exchange, from_planes, planes, ranges_for, runs_of_text, with_answers
from blotter.llm.words import word_hashes
from blotter.workspace import fresh_folder

#: A: fewer words than this. B: a smaller percentage of distinct words. C: a larger percentage of capitals A to Z.
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
#: D: any of these characters. E: another document with a smaller key has the same text.
SPECIAL = b"#$%&*|"
FILTERS = "ABCDE"

#: Bytes of text in a shard and for each range of hashes.
SHARD_BYTES = 4 << 20
RANGE_BYTES = 32 << 20

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Bytes that go on with a character; the others count the characters.
_CONTINUED = bytes(range(0x80, 0xC0))
_ROWS = "array<struct<key:bigint,part:string,digest:binary,capitals:boolean,special:boolean>>"


class Numbers(dict):
    """Numbers words as they are first seen."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _without(text: bytes, characters: bytes) -> int:
    return len(text.translate(None, characters))


def count_terms(table: pa.Table) -> tuple:
    """A shard of the matrix with word numbers of its own, and the words' hashes by number."""
    numbers, rows, ids = Numbers(), [], []
    for key, part, text in zip(table["key"].to_pylist(), table["part"].to_pylist(), table["text"].cast(pa.binary())):
        raw = text.as_py()
        capitals, characters = len(raw) - _without(raw, _CAPITALS), _without(raw, _CONTINUED)
        rows.append((key, part, hashlib.sha256(raw).digest(), 100 * capitals > MOST_CAPITALS_PERCENT * characters,
                     _without(raw, SPECIAL) < len(raw)))
        words = raw.split()
        ids.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    kinds = max(len(numbers), 1)
    cells, counts = np.unique(np.repeat(np.arange(len(ids)), list(map(len, ids))) * kinds + np.concatenate(ids), return_counts=True)
    starts = np.searchsorted(cells, np.arange(len(ids) + 1) * kinds)
    return rows, planes(starts), planes(cells % kinds), planes(counts), planes(word_hashes(list(numbers)))


def offer_words(words: bytes) -> Offer:
    hashes = np.unique(from_planes(words, "<u8"))
    return hashes, np.zeros(len(hashes), np.int64)


def corpus_numbers(words: bytes, found: list[dict] | None) -> np.ndarray:
    """For each word of a shard, its number in the corpus: a range of hashes, then the place in it."""
    parts = [(row["range"] << 40) + from_planes(row["answers"], "<i8") for row in sorted(found or [], key=lambda row: row["range"])]
    return np.concatenate([np.zeros(0, np.int64), *parts])[np.unique(from_planes(words, "<u8"), return_inverse=True)[1]]


def _numbered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards whose words have the corpus's numbers."""
    for batch in batches:
        terms = []
        for local, words, found in zip(*(batch.column(name) for name in ("terms", "words", "found"))):
            numbers = corpus_numbers(words.as_py(), found.as_py())
            terms.append(planes(numbers[from_planes(local.as_py(), "<i8")]))
        columns = [batch.column("rows"), batch.column("starts"), pa.array(terms, pa.binary()), batch.column("counts")]
        yield pa.RecordBatch.from_arrays(columns, names=["rows", "starts", "terms", "counts"])


def _judged(matrix: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document of a matrix with the filters it fails, by the sum and the number of its entries."""
    schema = pa.schema([("key", pa.int64()), ("part", pa.string()), ("digest", pa.binary()), ("failed", pa.int32())])
    for batch in matrix:
        for rows, starts, counts in zip(*(batch.column(name) for name in ("rows", "starts", "counts"))):
            starts = from_planes(starts.as_py(), "<i8")
            sums = np.append(0, np.cumsum(from_planes(counts.as_py(), "<i8")))[starts]
            words, distinct = np.diff(sums).tolist(), np.diff(starts).tolist()
            yield from batches_of((
                (row["key"], row["part"], row["digest"],
                 (n < LEAST_WORDS) + 2 * (100 * kinds < LEAST_DISTINCT_PERCENT * n) + 4 * row["capitals"] + 8 * row["special"])
                for row, n, kinds in zip(rows.as_py(), words, distinct)
            ), schema)


def _counted_shards(docs: DataFrame, key: str, text: str, part: str) -> DataFrame:
    """The matrix with word numbers of each shard's own, and what the corpus answers to its words."""
    folder = fresh_folder(docs.sparkSession, "term_matrix")
    source = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(part), F.lit("")).alias("part"),
                         F.coalesce(F.col(text), F.lit("")).alias("text"))
    local = T.StructType.fromDDL(f"shard string, size long, rows {_ROWS}, starts binary, terms binary, counts binary, words binary")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = ((uuid.uuid4().hex, table["text"].nbytes, *count_terms(table)) for table in runs_of_text(batches, SHARD_BYTES))
        yield from batches_of(shards, to_arrow_schema(local))

    source.mapInArrow(count, local).write.options(**SHARD_FILES).parquet(folder)
    shards = docs.sparkSession.read.parquet(folder)
    found = exchange(shards, ranges_for(shards, RANGE_BYTES), offer_words, lambda entries, place: place, "words")
    return with_answers(shards, found, "found").select("rows", "starts", "terms", "counts", "words", "found")


def term_matrix(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """The document-term matrix of ``docs`` in shards.

    A shard has ``rows`` (a struct per document), ``starts`` (where each row's
    entries begin, and the end of the last), ``terms`` (word numbers that hold
    for the whole corpus) and ``counts``; the last three are 64-bit integers
    as ``planes`` packs them. Words end at ASCII white space and are told apart
    by case.
    """
    return _counted_shards(docs, key, text, part).mapInArrow(_numbered, f"rows {_ROWS}, starts binary, terms binary, counts binary")


def failed_filters(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """``key``, ``part``, ``digest`` (of the text) and ``failed`` (bits 0 to 3 for filters A to D) of every document.

    The matrix is read where it is made, so that one worker holds a shard at a time.
    """
    counted = _counted_shards(docs, key, text, part)
    return counted.mapInArrow(lambda batches: _judged(_numbered(batches)), "key long, part string, digest binary, failed int")


def filter_orders(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """What each filter does at each step of all orders of the filters, for each value of ``part``.

    Returns ``part`` (a null value counts as empty), ``filter_order``, ``step``
    (from 1) and numbers of documents: ``kept`` after the step, ``removed`` by
    it, ``redundant`` (failing its filter, but removed before),
    ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` (removed, with ``quality`` or ``toxic`` 1 in ``labels``), and
    ``shapley``: what the step's filter removes in all orders together.

    A null text counts as empty. Among equal texts the row with the smallest
    key passes E; a null key is smaller than any other, and rows that share
    the smallest key all pass. Keys that ``labels`` repeats count as
    labelled if any of their rows is.
    """
    marks = labels.groupBy(F.col(key).alias("key")).agg(F.max("quality").alias("good"), F.max("toxic").alias("toxic"))
    rows = failed_filters(docs, key, text, part).join(marks, "key", "left")
    same = ["digest", "part", "failed", "good", "toxic"]
    # Equal texts fail the same filters, so few groups are left of each text, however often it occurs.
    groups = rows.groupBy(*same, "key").count().groupBy(*same).agg(
        F.sum("count").alias("n"), F.min(F.struct("key", "count")).alias("first")
    )
    least = F.min(F.struct("first.key")).over(Window.partitionBy("digest"))
    unique = F.when(F.struct("first.key") == least, F.col("first.count")).otherwise(0)
    groups = groups.withColumn("unique", unique)
    outcomes = F.explode(F.array(
        F.struct(F.col("failed"), F.col("unique").alias("n")),
        F.struct((F.col("failed") + 16).alias("failed"), (F.col("n") - F.col("unique")).alias("n")),
    ))
    tally = groups.select("part", "good", "toxic", outcomes.alias("outcome"))
    tally = tally.groupBy("part", "good", "toxic", "outcome.failed").agg(F.sum("outcome.n").alias("n"))

    steps = [
        f"struct('{''.join(order)}' as filter_order, {i + 1} as step, {1 << FILTERS.index(name)} as own, "
        f"{sum(1 << FILTERS.index(before) for before in order[:i])} as before)"
        for order in permutations(FILTERS) for i, name in enumerate(order)
    ]
    orders = tally.select("*", F.explode(F.expr(f"array({', '.join(steps)})")).alias("at")).select("*", "at.*")
    own, before = F.col("failed").bitwiseAND(F.col("own")) > 0, F.col("failed").bitwiseAND(F.col("before")) > 0
    removed = own & ~before

    def total(condition, weight=1):
        return F.sum(F.when(condition, F.col("n") * weight).otherwise(0)).cast("long")

    return orders.groupBy("part", "filter_order", "step").agg(
        total(~own & ~before).alias("kept"),
        total(removed).alias("removed"),
        total(own & before).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(removed & (F.col("good") == 1)).alias("good_lost"),
        total(removed & (F.col("toxic") == 1)).alias("toxic_lost"),
        # Each of the k filters that a document fails comes first in one of k orders.
        total(own, F.lit(len(steps) // len(FILTERS)) / F.bit_count("failed")).alias("shapley"),
    )
