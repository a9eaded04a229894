"""Mining phrases whose words keep company far more often than chance.

Every shard of the corpus has an index of its word ids: suffixes in order of
their first words, and the word before each (the Burrows-Wheeler transform).
All suffixes that start with one phrase form an interval. A step extends every
interval by each word that stands to its left, and the suffixes that follow
say what its first words alone are, so each phrase comes with its count and
with the intervals of the phrases it extends to the left and to the right.

A phrase may be rare in every shard and yet frequent in the corpus. Shards
therefore first offer hashes of all their phrases and learn which of them
reach the least count; only those are then spelled out and summed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.shards import Offer, answers_of, exchange, ranges_for, texts_of, with_answers, write_shards
from blotter.llm.words import mix, word_hashes
from blotter.workspace import fresh_folder

#: Phrases end at these characters, and at line breaks.
ENDS = b".,;:!?\n\x0b\x0c\r"
UNKNOWN = "und"
#: Bytes of text in a shard and for each range of hashes. Every word starts up to ``depth`` phrases,
#: so both are smaller than where words are offered once.
SHARD_BYTES = 4 << 20
RANGE_BYTES = 8 << 20
#: Bits of the phrase hashes that decide which phrases are counted exactly; fewer bits let more through.
HASH_BITS = np.uint64(0xFFFFFFFFFFFF0000)


class Vocabulary(dict):
    """Ids of one language's words; ``names`` has the words of all languages in a shard."""

    def __init__(self, names: list[tuple[str, bytes]], language: str) -> None:
        super().__init__({b".": 0})
        self.names, self.language = names, language

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self.names)
        self.names.append((self.language, word))
        return self[word]


@dataclass
class Level:
    """The distinct phrases of one length: where one of each stands in the text, and how often it occurs."""

    places: np.ndarray
    counts: np.ndarray


class Index:
    """Suffixes of a sequence of word ids, in order of their first ``depth`` words.

    Id 0 ends a phrase; the sequence starts and ends with it.
    """

    def __init__(self, words: np.ndarray, depth: int) -> None:
        self.depth = depth
        ahead, kinds = [np.roll(words, -i) for i in range(depth)], int(words.max(initial=0)) + 1
        if kinds**depth < 1 << 63:  # one number for the words that decide the order
            code = ahead[0].astype(np.int64)
            for word in ahead[1:]:
                code = code * kinds + word
            self.suffixes = np.argsort(code)
        else:
            self.suffixes = np.lexsort(ahead[::-1])
        self.first = words[self.suffixes]
        #: For each suffix, the place in the order of the suffix that starts one word later.
        self.later = np.argsort(np.roll(words, 1)[self.suffixes], kind="stable")

    def levels(self) -> Iterator[Level]:
        """Phrases of one word, two words and so on: each step extends all intervals to the left at once."""
        inner, whole = np.zeros(len(self.first), np.int64), self.first > 0
        for _ in range(self.depth):
            starts = np.flatnonzero((np.diff(self.first, prepend=-1) != 0) | (np.diff(inner, prepend=-1) != 0))
            counts = np.diff(np.append(starts, len(self.first)))
            interval = np.repeat(np.arange(len(starts)), counts)
            kept = whole[starts]
            yield Level(self.suffixes[starts[kept]], counts[kept])
            inner, whole = interval[self.later], (self.first > 0) & whole[self.later]


class Shard:
    """A shard's words and its phrases of up to ``depth`` words."""

    def __init__(self, texts: bytes, rows: list[dict], depth: int) -> None:
        self.names: list[tuple[str, bytes]] = [("", b"")]
        known: dict[str, Vocabulary] = {}
        ends = bytes.maketrans(ENDS, b"." * len(ENDS))
        parts = [np.zeros(1, np.int32)]
        for text, row in zip(texts_of(texts), rows):
            language = row["language"]
            if language not in known:
                known[language] = Vocabulary(self.names, language)
            words = text.lower().translate(ends).replace(b".", b" . ").split()
            parts += [np.fromiter(map(known[language].__getitem__, words), np.int32, len(words)), np.zeros(1, np.int32)]
        self.words = np.concatenate(parts)
        self.levels = list(Index(self.words, depth).levels())
        codes = word_hashes([f"{language} ".encode() + word for language, word in self.names])[self.words]
        hashed = []
        for length, level in enumerate(self.levels):
            code = codes[level.places]
            for i in range(1, length + 1):
                code = mix(code, codes[level.places + i])
            hashed.append(code & HASH_BITS)
        #: Distinct hashes, and which of them each phrase has, level after level.
        self.codes, self.places = np.unique(np.concatenate(hashed), return_inverse=True)

    def offer(self) -> Offer:
        """Hashes of all phrases with their counts."""
        counts = np.concatenate([level.counts for level in self.levels])
        return self.codes, np.bincount(self.places, weights=counts, minlength=len(self.codes)).astype(np.int64)

    def frequent(self, found: list[dict]) -> Iterator[pa.RecordBatch]:
        """Phrases that the corpus may have often enough; all words of a language count as a phrase of none."""
        enough = answers_of(found).astype(bool)[self.places]
        languages, names = (pa.array(column) for column in zip(*self.names))
        names = names.cast(pa.string())
        totals = pa.table({"lang": languages.take(pa.array(self.words[self.words > 0])), "n": self.words[self.words > 0]})
        totals = totals.group_by("lang").aggregate([("n", "count")])
        yield _counted(totals["lang"].combine_chunks(), 0, pa.array([""] * len(totals)), totals["n_count"].combine_chunks())
        ends = np.cumsum([len(level.places) for level in self.levels])
        for length, (level, own) in enumerate(zip(self.levels, np.split(enough, ends[:-1])), 1):
            kept = np.flatnonzero(own)
            words = [pa.array(self.words[level.places[kept] + i]) for i in range(length)]
            phrases = pc.binary_join_element_wise(*map(names.take, words), " ")
            yield _counted(languages.take(words[0]), length, phrases, pa.array(level.counts[kept]))


def _counted(languages: pa.Array, length: int, phrases: pa.Array, counts: pa.Array) -> pa.RecordBatch:
    columns = [languages, pa.array(np.full(len(counts), length, np.int32)), phrases, counts]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "words", "phrase", "count"])


def phrase_counts(docs: DataFrame, depth: int, least: int, text: str = "text", language: str = "lang") -> DataFrame:
    """Phrases of 1 to ``depth`` words that occur ``least`` times or more, counted exactly per language.

    Returns ``lang``, ``words`` (how many), ``phrase`` and ``count``. Each
    language also has a row with no words whose count is that of all its words.
    """
    folder = fresh_folder(docs.sparkSession, "phrases")
    rows = docs.select(F.coalesce(F.col(language), F.lit(UNKNOWN)).alias("language"), F.col(text).alias("text"))
    shards = write_shards(rows, "text", f"{folder}/shards", "language", limit=SHARD_BYTES)

    def enough(entries: Offer, place: np.ndarray) -> np.ndarray:
        return (np.bincount(place, weights=entries[1]) >= least)[place]

    found = exchange(shards, ranges_for(shards, RANGE_BYTES), lambda texts, rows: Shard(texts, rows, depth).offer(), enough, "texts", "rows")

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                texts, rows, found = (column[i].as_py() for column in batch.columns)
                yield from Shard(texts, rows, depth).frequent(found)

    spelled = with_answers(shards, found, "found").select("texts", "rows", "found")
    counted = spelled.mapInArrow(spell, "lang string, words int, phrase string, count long")
    totals = counted.groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count"))
    totals.where(f"words = 0 or count >= {int(least)}").write.parquet(f"{folder}/counts")
    return docs.sparkSession.read.parquet(f"{folder}/counts")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, absorbed_percent: int = 50,
                 text: str = "text", language: str = "lang") -> DataFrame:
    """The phrases of 2 to ``longest`` words that hold together best, per language.

    A to Z are lower-cased; phrases lie between punctuation marks and line
    breaks. A phrase that occurs a times, cut into a part that occurs l times
    and one that occurs r times, scores floor(1,000,000 a a / (l r)); its
    lowest-scoring cut counts, the earliest on ties. A phrase is dropped if a
    longer candidate around it has ``absorbed_percent`` of its occurrences.

    Returns ``lang``, ``rank`` (from 1 to ``top``), ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (all words of the language) and ``score``. A null text has no
    words, a null language is ``und``, and repeated rows count each.
    """
    counts = phrase_counts(docs, longest, least, text, language)
    word = F.split("phrase", " ")
    candidates = counts.where("words >= 2").withColumnRenamed("count", "a")
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    parts = candidates.select("lang", "phrase", "words", "a", cut.alias("cut"))
    left, right = F.array_join(F.slice(word, 1, F.col("cut")), " "), F.array_join(F.slice(word, F.col("cut") + 1, F.col("words")), " ")
    parts = parts.withColumns({"left": left, "right": right})
    known = counts.where("words >= 1")
    parts = parts.join(known.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
    parts = parts.join(known.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"])
    exact = {name: F.col(name).cast("decimal(38,0)") for name in ("a", "l", "r")}
    score = F.call_function("div", exact["a"] * exact["a"] * F.lit(1_000_000), exact["l"] * exact["r"])
    scored = parts.select("lang", "phrase", "words", "a", F.struct(score.alias("score"), "cut", "l", "r").alias("cut"))
    scored = scored.groupBy("lang", "phrase", "words", "a").agg(F.min("cut").alias("cut"))

    # Every shorter phrase inside a candidate, with the most frequent candidate around it.
    size, start = F.explode(F.sequence(F.lit(2), F.col("words") - 1)), F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1))
    inside = candidates.where("words > 2").select("*", size.alias("size")).select("*", start.alias("start"))
    inside = inside.select("lang", F.array_join(F.slice(word, F.col("start"), F.col("size")), " ").alias("phrase"), "a")
    around = inside.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(F.expr(f"around is null or 100 * around < {absorbed_percent} * a"))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
