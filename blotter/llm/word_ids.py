"""Token ids of whole texts by the ``tokenizers`` library, which sees each word once.

Made for lower-casing vocabularies that drop white space, so that a text's ids
are those of its words. A worker keeps the ids of the words it has seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress
from operator import not_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm.arrow import batches_of

#: Words each worker keeps, none longer than this; beyond it the cache starts afresh.
CACHED_WORDS = 1_300_000
CACHED_CHARACTERS = 64
WORDS_AT_ONCE = 100
TEXTS_AT_ONCE = 256

#: Stands between the words of one call; words that hold it are encoded alone.
_MARK = "\x01"
_ENDS = ".,;:!?"
#: Characters that Python takes for white space and the library does not.
_NO_SPACE = re.compile("[\x1c-\x1f]")
_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")


class WordIds(dict):
    """Ids of words (little-endian unsigned 32-bit integers) by a vocabulary file's text."""

    def __init__(self, spec: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        (self.mark,) = self._ids(_MARK)
        self.ends = {end: self._ids(end).tobytes() for end in _ENDS}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def __missing__(self, word: str) -> bytes:
        return self._ids(word).tobytes()

    def learn(self, words: set[str]) -> None:
        # Vocabularies of this kind part letters from the mark that ends them.
        ended = [word for word in words if word[-1] in _ENDS and len(word) <= CACHED_CHARACTERS and word[:-1].isalpha()]
        stems = {word[:-1] for word in ended}
        plain = [word for word in words.difference(ended) | stems if len(word) <= CACHED_CHARACTERS and _MARK not in word and word not in self]
        for i in range(0, len(plain), WORDS_AT_ONCE):
            part = plain[i : i + WORDS_AT_ONCE]
            ids = self._ids(f" {_MARK} ".join([*part, ""]))
            ends = (np.flatnonzero(ids == self.mark) * 4).tolist()
            raw = ids.tobytes()
            self.update(zip(part, map(raw.__getitem__, map(slice, [0, *(end + 4 for end in ends)], ends))))
        self.update({word: self[word[:-1]] + self.ends[word[-1]] for word in ended})

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as the library gives them without special tokens added."""
        if len(self) > CACHED_WORDS:
            self.clear()
        found, missing = [], set()
        for text in texts:
            if text.isascii():  # as the vocabulary does; beyond ASCII the library's own rules count
                text = text.lower()
            words = _SPACE.split(text) if _NO_SPACE.search(text) else text.split()
            ids = list(map(self.get, words))
            late = list(compress(words, map(not_, ids)))
            missing.update(late)
            found.append((ids, late))
        self.learn(missing)
        return [b"".join(self._filled(ids, late)) for ids, late in found]

    def _filled(self, ids: list[bytes | None], late: list[str]) -> list[bytes]:
        learned = map(self.__getitem__, late)
        return [known or next(learned) for known in ids] if late else ids


@lru_cache(maxsize=1)
def word_ids(spec: str) -> WordIds:
    """The ids of a vocabulary file's text, kept by a worker between tasks."""
    return WordIds(spec)


def encode_by_library(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``token_ids`` (little-endian unsigned 32-bit integers) of every whole text; null counts as empty."""
    with open(vocabulary, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(key), F.col(text).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(spec.value)

        def out(batch):
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                keys, texts = (column.to_pylist() for column in batch.slice(start, TEXTS_AT_ONCE).columns)
                yield from zip(keys, known.encode([t or "" for t in texts]))

        for batch in batches:
            yield from batches_of(out(batch), pa.schema([batch.schema.field(0), ("token_ids", pa.binary())]))

    return rows.mapInArrow(encode, f"`{key}` {rows.schema[key].dataType.simpleString()}, token_ids binary")
