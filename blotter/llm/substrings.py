"""Removing passages that occur earlier in the corpus.

Windows of words are judged level by level. At half the asked length, one
window is picked from every stretch by its hash, so that equal stretches pick
equal windows wherever they stand; only those that occur more than once are
extended to twice their length. Longer repeats consist of repeated windows of
the asked length, so the doubling ends there.

A window is removed if its words also start earlier: in a document with a
smaller key, or before it in the same document. At either level, shards of the
corpus offer each of their distinct windows once and learn whether it also
occurs elsewhere, so that a passage in a third of all documents weighs no more
than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrow import batches_of
from blotter.llm.shards import Offer, answers_of, exchange, ranges_for, texts_of, with_answers, write_shards
from blotter.llm.words import doubled, window_hashes, word_hashes
from blotter.workspace import fresh_folder

#: Bits of the half-length hashes that are compared; more candidates, never fewer, come of less.
HALF_BITS = np.uint64(0xFFFFFFFFFFFF0000)
NO_KEY = -(1 << 63)


def picked(half: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``2 * length`` words, the place of its half-length window with the least hash."""
    if len(half) <= length:
        return np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(half, length + 1)
    return views.argmin(axis=1) + np.arange(len(views))


class Text:
    """A text's windows of ``length`` words and those picked among them.

    ``codes`` are the picked windows' hashes, each picked for ``runs`` doubled
    windows in a row.
    """

    def __init__(self, text: bytes, length: int) -> None:
        self.half = window_hashes(word_hashes(text.split()), length)
        self.length = length
        places = picked(self.half, length)
        new = np.flatnonzero(np.diff(places, prepend=-1))
        self.codes = self.half[places[new]] & HALF_BITS
        self.runs = np.diff(np.append(new, len(places)))

    def doubled(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the doubled windows whose picked half is ``repeated``."""
        starts = np.flatnonzero(np.repeat(repeated, self.runs))
        return starts, doubled(self.half, self.length)[starts] if len(starts) else self.half[:0]


def offer_halves(texts: bytes, length: int) -> Offer:
    """A shard's picked windows, and how often each is picked."""
    codes = [Text(text, length).codes for text in texts_of(texts)]
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *codes]), return_counts=True)


def repeated(entries: Offer, place: np.ndarray) -> np.ndarray:
    """Whether a window occurs more than once in the corpus."""
    return (np.bincount(place, weights=entries[1]) > 1)[place]


class Survivors:
    """A shard's doubled windows that may be repeated, its documents in ascending key order."""

    def __init__(self, texts: bytes, rows: list[dict], found: list[dict], length: int) -> None:
        keys = np.array([row["key"] for row in rows], np.int64)
        self.order = np.argsort(keys, kind="stable").tolist()
        self.texts = texts_of(texts)
        parts = [Text(self.texts[i], length) for i in self.order]
        place = np.unique(np.concatenate([part.codes for part in parts]), return_inverse=True)[1]
        again = answers_of(found).astype(bool)[place]
        cuts = np.cumsum([len(part.codes) for part in parts])[:-1]
        self.windows = [part.doubled(a) for part, a in zip(parts, np.split(again, cuts))]
        self.hashes = np.concatenate([hashes for _, hashes in self.windows])
        self.keys = np.repeat(keys[self.order], [len(hashes) for _, hashes in self.windows])


def offer_windows(texts: bytes, rows: list[dict], found: list[dict], length: int) -> Offer:
    """A shard's surviving windows with the smallest key of a document that holds each."""
    shard = Survivors(texts, rows, found, length)
    hashes, first = np.unique(shard.hashes, return_index=True)
    return hashes, shard.keys[first]


def earlier(entries: Offer, place: np.ndarray) -> np.ndarray:
    """Whether another shard has the window under a smaller key."""
    least = np.full(place.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, place, entries[1])
    return entries[1] > least[place]


def without_repeats(texts: bytes, rows: list[dict], found: list[dict], before: list[dict], length: int) -> Iterator[tuple]:
    """Key, words, removed words and remaining text of each document of a shard."""
    shard = Survivors(texts, rows, found, length)
    first, place = np.unique(shard.hashes, return_index=True, return_inverse=True)[1:]
    gone = answers_of(before).astype(bool)[place] | (shard.keys > shard.keys[first][place])
    at = 0
    for i, (starts, hashes) in zip(shard.order, shard.windows):
        words, key = shard.texts[i].split(), rows[i]["key"]
        n = len(words)
        if len(starts):
            # Within the document, all but the first start of the same words are repeats.
            again = np.ones(len(starts), bool)
            again[np.unique(hashes, return_index=True)[1]] = False
            starts = starts[again | gone[at : at + len(starts)]]
            at += len(hashes)
            change = np.zeros(n + 1, np.int64)
            change[starts] += 1
            change[starts + 2 * length] -= 1
            words = [words[i] for i in np.flatnonzero(np.cumsum(change[:n]) == 0)]
        yield None if key == NO_KEY else key, n, n - len(words), b" ".join(words)


def remove_repeats(docs: DataFrame, window: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the words that a repeated window of ``window`` words covers.

    ``window`` is even. Words are separated by ASCII white space. Returns
    ``key`` (a long), ``n_words``, ``n_removed`` and ``kept`` (the words that
    stay, one space between them, in UTF-8). A null text has no words; texts
    shorter than a window lose nothing. Documents that share a key count as
    equally early, and a null key as the earliest.
    """
    if window < 2 or window % 2:
        raise ValueError("window must be an even number of words")
    length = window // 2
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.col(text).alias("text"))
    shards = write_shards(rows, "text", fresh_folder(docs.sparkSession, "substrings"), "key")
    ranges = ranges_for(shards)

    found = exchange(shards, ranges, lambda texts: offer_halves(texts, length), repeated, "texts")
    extended = with_answers(shards, found, "found")
    before = exchange(extended, ranges, lambda *shard: offer_windows(*shard, length), earlier, "texts", "rows", "found")
    judged = with_answers(extended, before, "before").select("texts", "rows", "found", "before")
    schema = pa.schema([("key", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from batches_of(without_repeats(*(column[i].as_py() for column in batch.columns), length), schema)

    return judged.mapInArrow(cut, "key long, n_words long, n_removed long, kept binary").withColumnRenamed("key", key)
