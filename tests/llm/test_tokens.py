"""Byte-pair encoding and token files against the tokenizers library."""

import os
import random
import struct
import zlib

import pyarrow as pa
from tokenizers import Tokenizer

from blotter.llm import bpe, token_files, word_ids

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up for the test: odd white space, control characters, special tokens, many scripts.
ODD = [None, "", " ", "a", "The  end. \n Ends", "<|endoftext|>x <|startoftext|> y", "  <|endoftext|>", "ΣΑΣ İß ½ ²",
       "a\x1cb\x85c　d", "漢字 😀 ǅ", "it's they'll 1234 ... !!", "x" * 3000, "ná é"]
SCHEMA = "doc_id long, text string, ids string"


def texts() -> list[str | None]:
    draw = random.Random(3)
    signs = [*"abc AZ  \n\t'sd12.,!", "é", "Σ", "́", "<|endoftext|>", "'ll", "​", "ж"]
    return ODD + ["".join(draw.choices(signs, k=draw.randrange(40))) for _ in range(300)]


def test_encoding_and_decoding_equal_the_library(spark):
    library = Tokenizer.from_file(WORDS)
    rows = [(i, t, "clash") for i, t in enumerate(texts())]
    found = bpe.encode_documents(spark.createDataFrame(rows, SCHEMA), WORDS, decoded=True).collect()
    assert len(found) == len(rows)
    for row in found:
        ids = library.encode(rows[row.doc_id][1] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.token_ids == struct.pack(f"<{len(ids)}I", *ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_word_ids_equal_the_library(spark):
    library = Tokenizer.from_file(WORDS)
    rows = [(i, t, "clash") for i, t in enumerate([*texts(), "Hé. he, HE! a\x01b. \x01", "x. " + "y" * 90 + ". z?! É. É ."])]
    found = word_ids.encode_by_library(spark.createDataFrame(rows, SCHEMA), WORDS).collect()
    assert len(found) == len(rows)
    for row in found:
        ids = library.encode(rows[row.doc_id][1] or "", add_special_tokens=False).ids
        assert row.token_ids == struct.pack(f"<{len(ids)}I", *ids)


def test_token_files_hold_the_library_s_ids_in_key_order(spark, scratch):
    library = Tokenizer.from_file(BYTES)
    rows = [(7 * i % 1000, t, "clash") for i, t in enumerate(texts())]
    token_files.write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(5), f"{scratch}/tokens", BYTES)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch}/tokens").collect()}
    start = 0
    for key, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        row = found[key]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert zlib.crc32(row.token_ids) == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)


def test_a_single_document_is_read_by_its_range(spark, scratch):
    rows = [(i, f"some words {i}", None) for i in range(50)]
    token_files.write_token_files(spark.createDataFrame(rows, SCHEMA).coalesce(1), f"{scratch}/tokens", BYTES)
    (name,) = {s["name"] for s in token_files.manifest(f"{scratch}/tokens") if s["documents"] > 10} or {None}
    shard = token_files.Shard(f"{scratch}/tokens", name)
    assert shard.ids(7) == dict(shard.documents())[int(shard.index[7]["key"])]


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    assert bpe.encode_documents(none, WORDS).count() == 0
    token_files.write_token_files(none, f"{scratch}/tokens", BYTES)
    assert token_files.read_token_files(spark, f"{scratch}/tokens").count() == 0


def test_documents_without_a_key_come_first(spark, scratch):
    library = Tokenizer.from_file(BYTES)
    rows = [(3, "c", ""), (None, "b", ""), (0, "d", ""), (-(1 << 63), "e", ""), (None, "a", "")]
    token_files.write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(3), f"{scratch}/tokens", BYTES)
    found = sorted(token_files.read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    texts = [library.decode(struct.unpack(f"<{r.n_tokens}I", r.token_ids)[:-1]) for r in found]
    assert [(r.doc_id, t) for r, t in zip(found, texts)] == [(None, "a"), (None, "b"), (-(1 << 63), "e"), (0, "d"), (3, "c")]


def test_plain_paths_lie_on_the_default_file_system(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    assert token_files.qualified(spark, "/data/tokens") == "file:/data/tokens"
    conf.set("fs.defaultFS", "hdfs://names:8020")
    try:
        assert token_files.qualified(spark, "/data/tokens") == "hdfs://names:8020/data/tokens"
        assert token_files.qualified(spark, "s3a://bucket/tokens") == "s3a://bucket/tokens"
    finally:
        conf.set("fs.defaultFS", before)


def test_long_pieces_are_encoded_but_not_kept():
    with open(BYTES, encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    texts = ["a " + "xyz" * 1000 + " b", "a " + "xyz" * 1000 + "\t" * 90 + " b"]
    library = Tokenizer.from_file(BYTES)
    assert encoder.encode(pa.array(texts)) == [struct.pack(f"<{len(e.ids)}I", *e.ids) for e in library.encode_batch(texts)]
    assert max(map(len, encoder)) <= token_files.CACHED_CHARACTERS
