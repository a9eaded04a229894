"""Phrases against brute force."""

import collections
import random
import re

import numpy as np

from blotter.llm import phrases


def expected(rows, longest, least, top):
    counts, sizes = collections.Counter(), collections.Counter()
    for _, text, lang, _ in rows:
        lowered = "".join(c.lower() if c < "\x80" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    found = collections.defaultdict(list)
    for (lang, *words), a in frequent.items():
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]], k) for k in range(1, len(words))]
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for l, r, k in cuts)
        text = " ".join(words)
        longer = [b for (other, *around), b in frequent.items() if other == lang and len(around) > len(words) and f" {text} " in f" {' '.join(around)} "]
        if not any(100 * b >= 50 * a for b in longer):
            found[lang].append((-score, -a, text.encode(), l, r))
    return sorted(
        (lang, rank, text.decode(), -a, l, r, sizes[lang], -score)
        for lang, held in found.items()
        for rank, (score, a, text, l, r) in enumerate(sorted(held)[:top], 1)
    )


def test_phrases_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 600)
    monkeypatch.setattr(phrases, "RANGE_BYTES", 2000)
    draw = random.Random(3)
    units = ["new york", "New York city", "a", "b", "c", "É é", "ad hoc", "x\x00y", "the", "the", "."]
    ends = [" ", " ", " ", "\t ", ", ", "\n", "! ", "  "]
    texts = [None, "", " ", ".,;", "one two\x0bthree", "word " * 300]
    texts += ["".join(draw.choice(units) + draw.choice(ends) for _ in range(draw.randrange(60))) for _ in range(150)]
    rows = [(i, t, draw.choice(["en", "en", "de", None]), "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string")
    for longest, top in ((3, 2000), (4, 5)):
        found = phrases.collocations(docs.repartition(4), longest=longest, top=top)
        wanted = expected(rows, longest, 10, top)
        assert sorted(map(tuple, found.collect())) == wanted and len(wanted) > 10
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_intervals_count_every_phrase():
    draw = random.Random(1)
    words = np.array([0, *(draw.choice([0, 1, 1, 2, 3]) for _ in range(400)), 0])
    levels = list(phrases.Index(words, 4).levels())
    for n, level in enumerate(levels, 1):
        brute = collections.Counter(tuple(words[i : i + n].tolist()) for i in range(len(words) - n + 1))
        found = {tuple(words[i : i + n].tolist()): c for i, c in zip(level.places.tolist(), level.counts.tolist())}
        assert found == {p: c for p, c in brute.items() if 0 not in p} and len(found) == len(level.places)
