"""The corpus operators over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import audit, bpe, exact_dedup, language, mixing, ngram_lm, packing, phrases, simhash, substrings, token_files, topk, warc, word_ids
from blotter.sources.tables import read_table
from blotter.workspace import fresh_folder

DOCUMENTS = "documents"
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = read_table(spark, folder, DOCUMENTS)
    encoded = bpe.encode_documents(docs, vocabulary_path(WORD_VOCABULARY), decoded=True)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids start in the written token stream, with their checksum."""
    docs = read_table(spark, folder, DOCUMENTS)
    target = fresh_folder(spark, "token_files")
    token_files.write_token_files(docs, target, vocabulary_path(BYTE_VOCABULARY))
    stored = token_files.read_token_files(spark, target)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of a document's ids lies among sequences of at most 2,048, with its checksum."""
    encoded = word_ids.encode_by_library(read_table(spark, folder, DOCUMENTS), vocabulary_path(WORD_VOCABULARY))
    packed = packing.pack_documents(encoded, size=2048, end_id=1)
    pieces = packed.select("sequence_id", "token_ids", F.explode("pieces").alias("piece")).select("*", "piece.*")
    ids = F.substring("token_ids", (4 * F.col("offset") + 1).cast("int"), (4 * F.col("length")).cast("int"))
    return pieces.select("doc_id", "start", "length", F.crc32(ids).alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep company most."""
    return phrases.collocations(read_table(spark, folder, DOCUMENTS))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each quality filter removes at each step of every order of the filters."""
    return audit.filter_orders(read_table(spark, folder, DOCUMENTS), read_table(spark, folder, "labels"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, by its source's target."""
    docs = read_table(spark, folder, DOCUMENTS).select("doc_id", "source", "text")
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("words"), F.xxhash64("text").alias("digest"))
    planned = mixing.plan_copies(sized, F.col("words"), drawn_by=("doc_id", "digest"))
    return planned.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    marked = exact_dedup.mark_duplicates(read_table(spark, folder, DOCUMENTS))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth embedding."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * 1024)
    finite = F.forall("scaled", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), scaled.alias("scaled")).where(finite)
    weights = vectors.select("id", F.transform("scaled", lambda x: F.floor(x)).alias("weights"))
    return topk.search(weights, F.col("id") % 100 == 0, k=10)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the component of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(spark, folder, DOCUMENTS), radius=3, shingle_words=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives hold of every page after they are written and read back."""
    stored = warc.archive(spark, read_table(spark, folder, "pages"), fresh_folder(spark, "archives"))
    return stored.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def _held_out(parts: int, part: int):
    """Whether a document is held out of learning: one part in ``parts``, by its key's checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out of the fit."""
    docs = read_table(spark, folder, DOCUMENTS).select("doc_id", "text", "lang")
    model = language.fit(docs.where(~_held_out(4, 2)), fresh_folder(spark, "languages"))
    found = language.identify(docs.select("doc_id", _held_out(4, 2).alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "language.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stay once repeated 20-word windows are removed."""
    cut = substrings.remove_repeats(read_table(spark, folder, DOCUMENTS), window=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability; a tenth of the documents is held out of the model."""
    docs = read_table(spark, folder, DOCUMENTS)
    scored = ngram_lm.score_documents(docs, train=~_held_out(10, 0))
    return scored.select("doc_id", _held_out(10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
