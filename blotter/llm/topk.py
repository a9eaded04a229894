"""Exact top-k search over weighted vectors.

Candidates are held in blocks as postings: for every term, the candidates with
a non-zero weight and those weights. A query scatters its own weights, term by
term, through the postings into a dense array of scores; the k best of the
block are selected and the blocks' winners merged. Every query meets every
candidate block, so nothing is approximated, and a task holds one block of
candidates and one block of queries at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8_192


def pack_vectors(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(id, weights) rows as blocks: ``ids`` and ``weights``, both little-endian longs."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                part = batch.slice(start, block_rows)
                ids, weights = part.column(0), part.column(1)
                lengths = np.diff(weights.offsets.to_numpy())
                # Vectors of different lengths never meet in a block; the missing terms weigh nothing.
                table = np.zeros((len(ids), max(lengths.max(initial=0), 1)), "<i8")
                table[np.arange(table.shape[1]) < lengths[:, None]] = weights.flatten().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([np.asarray(ids.to_numpy(zero_copy_only=False), "<i8").tobytes()]), pa.array([table.tobytes()])],
                    names=["ids", "weights"],
                )

    return vectors.mapInArrow(pack, "ids binary, weights binary")


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[-k]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def search_block(queries: tuple[np.ndarray, np.ndarray], block: tuple[np.ndarray, np.ndarray], k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query of a block, its best candidates' ids and scores in another block."""
    ids, weights = block
    postings = []
    for term in weights.T:
        places = np.flatnonzero(term)
        postings.append((slice(None) if len(places) == len(ids) else places, term[places]))
    for query, terms in zip(*queries):
        scores = np.zeros(len(ids), np.int64)
        for term in np.flatnonzero(terms[: len(postings)]):
            places, held = postings[term]
            scores[places] += terms[term] * held
        others = np.flatnonzero(ids != query)
        top = others[best(scores[others], ids[others], k)]
        yield int(query), ids[top], scores[top]


def search(vectors: DataFrame, is_query: Column, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k candidates with the highest inner product for each query.

    ``vectors`` has ``id`` (long) and ``weights`` (array of long, no nulls
    inside); rows where ``is_query`` holds are the queries, and every row but
    the query's own is a candidate. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, ties to the smaller id. Rows with a null id or
    null weights take no part; a query without any candidate has no row.
    """
    vectors = vectors.where(F.col("id").isNotNull() & F.col("weights").isNotNull())
    candidates = pack_vectors(vectors, block_rows)
    # Small parts of the query set are gathered, so that each block is a full one.
    queries = pack_vectors(vectors.where(is_query).repartition("id"), block_rows)
    pairs = candidates.crossJoin(queries.select(F.col("ids").alias("query_ids"), F.col("weights").alias("query_weights")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, weights, query_ids, query_weights = (np.frombuffer(c[i].as_buffer(), "<i8") for c in batch.columns)
                found = search_block(
                    (query_ids, query_weights.reshape(len(query_ids), -1)), (ids, weights.reshape(len(ids), -1)), k
                )
                parts = [(np.full(len(who), q), who, scores) for q, who, scores in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*parts)], names=["query_id", "vec_id", "score"]
                )

    found = pairs.mapInArrow(score, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
