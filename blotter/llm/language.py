"""Language identification by nearest centroid.

A text becomes a vector of hashed letter n-grams (one to three letters, words
apart), weighted by TF-IDF and normalised. The labelled texts of each language
are clustered into a few centroids, so that a language may have more than one
kind of text. A text gets the language of the centroid with the highest
cosine.

A text with few different n-grams has a low cosine in any language, so its
closeness is the share it has of the highest cosine that so many n-grams can
reach. A text is rejected when it is much less close than nearly all texts of
the language are to the other texts of their cluster.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.arrow import batches_of, rows_of

SLOTS = 1 << 13
CENTROIDS = 4
#: Labelled texts drawn for each language to fit the centroids, about.
FIT_TEXTS = 400
#: Texts that a centroid stands for at least, unless its language has fewer.
CLUSTER_TEXTS = 5
#: A text is rejected below this share of the closeness that all but LOW_PERCENT of the language's own texts have.
REJECT_SHARE = 0.5
LOW_PERCENT = 5
#: n-grams below which a text is too short to be rejected for its distance.
JUDGED_NGRAMS = 150
UNKNOWN = "und"

_LETTER = np.array([chr(i).isalpha() for i in range(1 << 16)])
#: Characters turned into n-grams at a time; those across two pieces are left out.
PIECE = 1 << 20


def ngram_counts(text: str) -> np.ndarray | None:
    """Counts of the text's letter n-grams by slot; None if it has no letter."""
    text, found = text.lower(), False
    counts = np.zeros(SLOTS)
    for start in range(0, len(text), PIECE):
        piece = text[start : start + PIECE]
        points = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), "<u4")
        if points.max() < len(_LETTER):
            letters = _LETTER[points]
        else:
            letters = np.fromiter(map(str.isalpha, piece), bool, len(piece))
        found = found or letters.any()
        # Whatever stands between two words counts as one blank.
        points = np.where(letters, points, 32).astype(np.uint32)[np.append(True, letters[1:] | letters[:-1])]
        one = points * np.uint32(2654435761)
        two = (one[:-1] ^ points[1:]) * np.uint32(2246822519)
        three = (two[:-1] ^ points[2:]) * np.uint32(3266489917)
        for grams in (one, two, three):
            counts += np.bincount(grams >> np.uint32(33 - SLOTS.bit_length()), minlength=SLOTS)
    return counts if found else None


def weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Normalised TF-IDF vectors of one or more rows of counts."""
    vectors = np.sqrt(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int = CENTROIDS, turns: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to k unit centroids of unit vectors, each vector's cluster, and its cosine with the rest of that cluster."""
    centroids = vectors.mean(axis=0, keepdims=True)
    while len(centroids) < k:
        # The mean of the farthest tenth: a single odd text makes no centroid.
        far = np.argsort(np.max(vectors @ unit(centroids).T, axis=1))[: max(1, len(vectors) // 10)]
        centroids = np.vstack([centroids, vectors[far].mean(axis=0)])
    for turn in itertools.count():
        nearest = (vectors @ unit(centroids).T).argmax(axis=1)
        sizes = np.bincount(nearest, minlength=len(centroids))
        kept = np.flatnonzero(sizes >= min(CLUSTER_TEXTS, sizes.max()))
        if turn >= turns and len(kept) == len(centroids):
            break
        centroids = np.array([vectors[nearest == c].sum(axis=0) for c in kept])
    sums = np.array([vectors[nearest == c].sum(axis=0) for c in kept])
    return unit(sums), nearest, (vectors * unit(sums[nearest] - vectors)).sum(axis=1)


def highest_cosines(centroids: np.ndarray) -> np.ndarray:
    """For each unit centroid, the highest cosine of a vector with 1, 2, ... entries that are not zero."""
    return np.sqrt(np.cumsum(np.sort(centroids**2, axis=1)[:, ::-1], axis=1))


@dataclass
class Model:
    """Fitted centroids: ``languages[i]`` is that of ``centroids[i]``, and texts less close than ``least[i]`` are rejected."""

    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray
    idf: np.ndarray
    highest: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.highest = highest_cosines(self.centroids)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine (0 to 1) and whether the text is rejected.

        A model that knows no language has nothing to hold a text against, so
        it rejects only texts without a letter.
        """
        counts = ngram_counts(text) if text else None
        if counts is None or not self.languages:
            return UNKNOWN, 0.0, counts is None
        cosine = self.centroids @ weigh(counts, self.idf)
        best = int(cosine.argmax())
        score = min(max(float(cosine[best]), 0.0), 1.0)
        close = score / self.highest[best, np.count_nonzero(counts) - 1]
        far = counts.sum() >= JUDGED_NGRAMS and close < self.least[best]
        return self.languages[best], score, bool(far)


def fit(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text", language: str = "lang",
        texts: int = FIT_TEXTS) -> Model:
    """Fit centroids on about ``texts`` whole texts of each language, drawn by a hash of key and text.

    Rows without a label or a letter are left out; without any labelled row the
    model knows no language. The drawn texts' n-gram counts are kept below
    ``folder``.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(language).alias("lang"), F.col(text).alias("text")).where("lang is not null")
    # As many rows as there are languages.
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], np.zeros((0, SLOTS)), np.zeros(0), np.zeros(SLOTS))
    share = F.create_map(*(F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, texts / n))))
    draw = F.shiftrightunsigned(F.xxhash64("key", "text"), 11) / F.lit(float(1 << 53))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = ((lang, ngram_counts(words or "")) for lang, words in rows_of(batches))
        out = ((lang, c.astype("<f4").tobytes()) for lang, c in counted if c is not None)
        yield from batches_of(out, pa.schema([("lang", pa.string()), ("counts", pa.binary())]))

    drawn = rows.where(draw < F.element_at(share, F.col("lang"))).select("lang", "text")
    drawn.mapInArrow(count, "lang string, counts binary").write.parquet(f"{folder}/fit")
    drawn = spark.read.parquet(f"{folder}/fit")

    def table(group: pd.DataFrame) -> np.ndarray:
        return np.frombuffer(b"".join(group["counts"]), "<f4").reshape(len(group), SLOTS)

    def spread(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"texts": [len(group)], "having": [(table(group) > 0).sum(axis=0).astype("<i8").tobytes()]})

    spreads = drawn.groupBy("lang").applyInPandas(spread, "texts long, having binary").collect()
    if not spreads:
        return Model([], np.zeros((0, SLOTS)), np.zeros(0), np.zeros(SLOTS))
    having = sum(np.frombuffer(r.having, "<i8") for r in spreads)
    idf = np.log((1 + sum(r.texts for r in spreads)) / (1 + having)) + 0.05

    def centre(group: pd.DataFrame) -> pd.DataFrame:
        counts = table(group)
        centroids, nearest, cosine = cluster(weigh(counts, idf))
        close = cosine / highest_cosines(centroids)[nearest, np.count_nonzero(counts, axis=1) - 1]
        close = close[counts.sum(axis=1) >= JUDGED_NGRAMS]
        least = REJECT_SHARE * np.percentile(close, LOW_PERCENT) if len(close) else 0.0
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": [c.astype("<f8").tobytes() for c in centroids], "least": least})

    centres = drawn.groupBy("lang").applyInPandas(centre, "lang string, centroid binary, least double").collect()
    centroids = np.array([np.frombuffer(r.centroid, "<f8") for r in centres])
    return Model([r.lang for r in centres], centroids, np.array([r.least for r in centres]), idf)


def identify(docs: DataFrame, model: Model, text: str = "text", name: str = "language") -> DataFrame:
    """``docs`` with column ``name`` (a struct of ``lang_pred``, ``score`` and ``rejected``).

    A null text, or one without a letter, is ``und`` with score 0 and rejected.
    If the model knows no language, every other text is ``und`` with score 0 too, but stays.
    A column of ``docs`` that is already called so is replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [known.value.predict(words) for (words,) in rows_of([batch.select([text])])]
            found = [dict(zip(("lang_pred", "score", "rejected"), row)) for row in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=[*batch.schema.names, name])

    docs = docs.drop(name)
    found = T.StructType.fromDDL("lang_pred string, score double, rejected boolean")
    return docs.mapInArrow(predict, T.StructType([*docs.schema, T.StructField(name, found)]))
