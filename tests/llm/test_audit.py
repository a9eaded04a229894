"""The filter audit against applying every order of the filters to every document."""

import itertools
import random

from blotter.llm import audit, shards


def failed(text, before):
    words = text.encode().split()
    tests = {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
        "D": any(c in "#$%&*|" for c in text), "E": before,
    }
    return {name for name, fails in tests.items() if fails}


def test_orders_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(audit, "SHARD_BYTES", 3000)
    monkeypatch.setattr(audit, "RANGE_BYTES", 9000)
    draw = random.Random(6)
    texts = [None, "", "", "ÀÉ É", "#", "A" * 500]
    for _ in range(160):
        kinds = draw.choice([30, 5000])
        words = [f"w{draw.randrange(kinds)}" for _ in range(draw.choice([20, 99, 100, 150]))]
        texts += [" ".join([*words, draw.choice(["", "", "&", "ABCDEFGHIJ" * 12])])] * draw.choice([1, 1, 1, 4])
    rows = [(i, t, draw.choice(["en", "de", None]), "clash") for i, t in enumerate(texts)]
    rows += [(None, texts[10], "en", ""), (11, texts[11], "fr", "")]
    marks = {i: (draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, len(texts), 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, part string").repartition(5)
    labels = spark.createDataFrame([(k, *v) for k, v in marks.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")

    least = {}
    for i, text, *_ in rows:
        least[text or ""] = min(least.get(text or "", 10**9), -1 if i is None else i)
    judged = [(lang or "", failed(t or "", (-1 if i is None else i) > least[t or ""]), marks.get(i, (0, 0))) for i, t, lang, _ in rows]
    expected, whole = {}, {}
    for part in {"en", "de", "fr", ""}:
        for order in itertools.permutations("ABCDE"):
            left = [d for d in judged if d[0] == part]
            gone = []
            for step, name in enumerate(order, 1):
                removed = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                alone = sum(d[0] == part and d[1] == {name} for d in judged)
                expected[part, "".join(order), step] = [
                    len(left), len(removed), sum(name in d[1] for d in gone), alone,
                    sum(d[2][0] == 1 for d in removed), sum(d[2][1] == 1 for d in removed),
                ]
                whole[part, name] = whole.get((part, name), 0) + len(removed)
                gone += removed
    found = audit.filter_orders(docs, labels).collect()
    assert len(found) == len(expected) == 4 * 600
    for part, order, step, *numbers in found:
        assert numbers == [*expected[part, order, step], whole[part, order[step - 1]]]
    assert {name for _, names, _ in judged for name in names} == set("ABCDE")
    assert audit.filter_orders(docs.limit(0), labels).count() == 0


def test_word_numbers_hold_for_the_whole_corpus(spark, monkeypatch):
    monkeypatch.setattr(audit, "SHARD_BYTES", 40)
    texts = [f"same w{i % 7} w{i % 5} same" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'en' as lang")
    numbers = {}
    for shard in audit.term_matrix(docs.repartition(4)).collect():
        starts, terms, counts = (shards.from_planes(bytes(shard[name]), "<i8").tolist() for name in ("starts", "terms", "counts"))
        for row, a, b in zip(shard.rows, starts, starts[1:]):
            entries = dict(zip(terms[a:b], counts[a:b]))
            words = texts[row.key].split()
            assert sorted(entries.values()) == sorted(words.count(w) for w in set(words))
            for word in set(words):
                numbers.setdefault(word, set(entries)).intersection_update(entries)
    assert len(numbers["same"]) == 1 and all(numbers.values())


def test_each_shard_has_a_file_of_its_own(spark, monkeypatch, scratch):
    monkeypatch.setattr(audit, "SHARD_BYTES", 100)
    monkeypatch.setattr(audit, "fresh_folder", lambda *_: f"{scratch}/matrix")
    docs = spark.createDataFrame([(i, "one two three", "en") for i in range(400)], "doc_id long, text string, lang string").coalesce(1)
    audit.term_matrix(docs)
    shards.write_shards(docs, "text", f"{scratch}/texts", "doc_id", limit=100)
    for name in ("matrix", "texts"):
        files = spark.read.parquet(f"{scratch}/{name}").groupBy("_metadata.file_path").count()
        assert {row["count"] for row in files.collect()} == {1}
        assert files.count() > 1
