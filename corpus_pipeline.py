"""The training-corpus pipeline: documents in, token ids out.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written
as Parquet and read again as the next stage's docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import bpe, exact_dedup, language, mixing, simhash
from blotter.llm.arrow import unused_name
from blotter.llm.jobs import DOCUMENTS, WORD_VOCABULARY, vocabulary_path
from blotter.sources.tables import read_table
from blotter.workspace import fresh_folder


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents without a letter or, if any document has a label, far from every language."""
    model = language.fit(docs, fresh_folder(spark, "languages"))
    found = unused_name(docs, "language")
    return language.identify(docs, model, name=found).where(~F.col(f"{found}.rejected")).drop(found)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, radius=3, shingle_words=3)


def target_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until every source has its share."""
    return mixing.mix_documents(docs, mixing.word_count(F.col("text")))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that is left, repeats included."""
    return bpe.encode_documents(docs, vocabulary_path(WORD_VOCABULARY))


STAGES = [
    ("known_language", known_language),
    ("distinct_texts", distinct_texts),
    ("distinct_contents", distinct_contents),
    ("target_mix", target_mix),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the stored documents."""
    docs = read_table(spark, folder, DOCUMENTS)
    target = fresh_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
