"""Language identification, n-gram scores, source mixing, top-k search and archives."""

import base64
import collections
import gzip
import hashlib
import io
import math
import random
import struct
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blotter.llm import jobs, language, mixing, ngram_lm, topk, warc
from blotter.workspace import fresh_folder


def test_languages_of_held_out_documents(spark, small):
    docs = spark.read.parquet(f"{small.replace('sf0.001', 'sf0.01')}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, small.replace("sf0.001", "sf0.01")).where("held_out").join(docs, "doc_id")
    right, n = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right >= 0.97 * n > 100


def test_texts_without_letters_are_unknown(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 !?", None), (5, "", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs, fresh_folder(spark, "test"))
    found = {r.doc_id: r.language for r in language.identify(docs, model).collect()}
    assert [found[i].lang_pred for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values()) and found[3].rejected and not found[1].rejected
    unlabelled = language.fit(docs.withColumn("lang", F.lit(None).cast("string")), fresh_folder(spark, "test"))
    assert {r.language.lang_pred for r in language.identify(docs, unlabelled).collect()} == {"und"}
    assert language.identify(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("unlearned", ["de", "en", "es", "fr"])
def test_texts_of_an_unlearned_language_are_rejected(spark, small, unlearned):
    docs = spark.read.parquet(f"{small.replace('sf0.001', 'sf0.01')}/documents.parquet").where("lang is not null and length(text) > 100")
    held_out = F.col("doc_id") % 3 == 0
    model = language.fit(docs.where(~held_out & (F.col("lang") != unlearned)), fresh_folder(spark, "test"))
    found = language.identify(docs.where(held_out | (F.col("lang") == unlearned)), model)
    share = {r.new: r.share for r in found.groupBy((F.col("lang") == unlearned).alias("new")).agg(F.avg(F.col("language.rejected").cast("int")).alias("share")).collect()}
    assert share[True] > 0.97 and share[False] < 0.02


def test_scores_equal_the_formula(spark, monkeypatch):
    monkeypatch.setattr(ngram_lm, "BLOCK_BYTES", 500)
    draw = random.Random(9)
    texts = [None, "", "A", "a  a a", "É é"] + [" ".join(draw.choices("abcdefgh", k=draw.randrange(30))) for _ in range(60)]
    rows = [(i, t, i % 5 != 0, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, packed string")
    found = {r.doc_id: r for r in ngram_lm.score_documents(docs, F.col("learn")).collect()}
    single, double, tokens = collections.Counter(), collections.Counter(), {}
    for i, text, learn, _ in rows:
        lowered = "".join(c.lower() if c < "\x80" else c for c in text or "")
        tokens[i] = [*lowered.split(), None]
        if learn:
            single.update(tokens[i])
            double.update(zip(tokens[i], tokens[i][1:]))
    total = sum(single.values())

    def chance(word):
        return (single[word] + 0.1) / (total + 0.1 * (len(single) + 1))

    assert len(found) == len(rows)
    for i, words in tokens.items():
        row, m = found[i], ngram_lm.PRIOR
        follow = [(double[u, w] + m * chance(w)) / (single[u] + m) for u, w in zip(words, words[1:])]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in single for w in words), total)
        assert math.isclose(row.base_score, sum(math.log10(chance(w)) for w in words), rel_tol=1e-9)
        assert math.isclose(row.score, math.log10(chance(words[0])) + sum(map(math.log10, follow)), rel_tol=1e-9)
    assert ngram_lm.score_documents(docs.limit(0), F.col("learn")).count() == 0


def filled(sizes, most=3):
    """Targets by sharing the excess again and again."""
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full, total = {}, sum(sizes.values())
    while True:
        rest = [s for s in sizes if s not in full]
        share = (total - sum(full.values())) / max(1, sum(weight[s] for s in rest))
        over = {s: most * sizes[s] for s in rest if weight[s] * share > most * sizes[s]}
        if not over:
            return full | {s: weight[s] * share for s in rest}
        full |= over


def test_mixing_follows_the_targets(spark):
    draw = random.Random(7)
    rows = [(i, draw.choice(["a", "b", "b", "b", "b", "c", "Z", None]), " w" * draw.randrange(30), i) for i in range(3000)]
    rows += [(3000, "tiny", "one two", 0), (3001, "empty", None, 0), (3002, "b", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    planned = mixing.plan_copies(docs, mixing.word_count(F.col("text"))).collect()
    sizes, taken = collections.Counter(), collections.Counter()
    for _, source, text, _ in rows:
        sizes[source] += len((text or "").split())
    targets = filled(sizes)
    assert len(planned) == len(rows) and math.isclose(sum(targets.values()), sum(sizes.values()))
    for r in planned:
        assert r.source_size == sizes[r.row.source] and math.isclose(r.target, targets[r.row.source], abs_tol=1e-6)
        assert 0 <= r.copies <= 3
        taken[r.row.source] += r.copies * r.size
    assert all(abs(taken[s] - targets[s]) < 0.1 * targets[s] + 1 for s in sizes)
    mixed = mixing.mix_documents(docs, mixing.word_count(F.col("text")))
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in planned)
    assert mixing.mix_documents(docs.limit(0), mixing.word_count(F.col("text"))).count() == 0


def test_documents_without_a_key_are_mixed_apart(spark):
    rows = [(None, "a", f"w{i} x") for i in range(3000)] + [(i, "b", "one two") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    planned = mixing.plan_copies(docs, mixing.word_count(F.col("text"))).where("row.source = 'a'")
    taken, target = planned.agg(F.sum(F.col("copies") * F.col("size")), F.first("target")).first()
    assert abs(taken - target) < 0.1 * target


def test_texts_without_a_key_are_drawn_apart(spark):
    docs = spark.createDataFrame([(None, f"some words {i}", "en") for i in range(3000)], "doc_id long, text string, lang string")
    folder = fresh_folder(spark, "test")
    language.fit(docs, folder, texts=100)
    assert 50 < spark.read.parquet(f"{folder}/fit").count() < 200


def test_search_equals_brute_force(spark):
    draw = random.Random(4)
    rows = [(i, [draw.randrange(-3, 4) for _ in range(6)]) for i in range(230)] + [(900, None), (None, [1] * 6)]
    vectors = spark.createDataFrame(rows, "id long, weights array<long>").repartition(3)
    found = topk.search(vectors, F.col("id") % 20 == 0, k=7, block_rows=50).collect()
    whole = [(i, v) for i, v in rows if i is not None and v]
    expected = set()
    for q, a in whole:
        if q % 20 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q)[:7]
            expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert topk.search(vectors.limit(0), F.col("id") % 20 == 0, k=7).count() == 0


def test_archives_hold_every_page(spark):
    htmls = [None, "", "<p>é</p>", "<p>é</p>", "same", "same", "same", "x" * 200_000]
    pages = spark.createDataFrame([(i, f"http://a/{i} b", h, "x") for i, h in enumerate(htmls)], "page_id long, url string, html string, copy string")
    folder = fresh_folder(spark, "test")
    found = {r.page_id: r for r in warc.archive(spark, pages.repartition(3), folder).collect()}
    assert len(found) == len(htmls)
    for i, html in enumerate(htmls):
        payload, row = (html or "").encode(), found[i]
        first = [(h or "") for h in htmls].index(html or "")
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if first == i else ("revisit", first))
        assert row.payload == (payload if first == i else None)
    assert warc.archive(spark, pages.limit(0), fresh_folder(spark, "test")).count() == 0


def test_archives_keep_payloads_of_shared_and_null_keys(spark):
    rows = [(1, "a"), (2, "a"), (2, "b"), (None, "a"), (None, "c"), (None, "c")]
    pages = spark.createDataFrame([(i, "http://a", h) for i, h in rows], "page_id long, url string, html string")
    found = [(r.page_id, r.refers_to, r.payload and bytes(r.payload)) for r in warc.archive(spark, pages, fresh_folder(spark, "test")).collect()]
    expected = [(1, None, b"a"), (2, 1, None), (2, None, b"b"), (None, None, b"a"), (None, None, b"c"), (None, None, b"c")]
    assert sorted(found, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("wide", [False, True])
def test_packages_are_read_in_place(wide, monkeypatch):
    if wide:  # as for archives beyond 4 GB: sizes and offsets only in ZIP64 fields
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    packed = gzip.compress(warc.record(4, "http://a", b"body", None))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.writestr("notes.txt", "n" * 50, zipfile.ZIP_DEFLATED)
        package.writestr(warc.WARC_MEMBER, b"-" * 20 + packed)
        package.writestr(warc.INDEX_MEMBER, f'4 x {{"offset": 20, "length": {len(packed)}}}')
    assert (b"PK\x06\x07" in out.getvalue()) == wide
    read = warc.Package(pa.BufferReader(out.getvalue()))
    assert set(read.members) == {warc.WARC_MEMBER, warc.INDEX_MEMBER}
    ((headers, _, payload),) = read.records()
    assert payload == b"body" and headers["WARC-Record-ID"] == "<urn:page:4>"
    with pytest.raises(ValueError, match="not a ZIP"):
        warc.Package(pa.BufferReader(struct.pack("<40x")))
