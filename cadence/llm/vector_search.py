"""Exact top-k search by exhaustive term-at-a-time accumulation.

Vectors are treated as sparse rows: a dimension is a term, and its postings are the vectors of a block
with a non-zero component there, with that component as weight.  For every non-zero component of a query,
the dimension's postings times the query's weight are added to a dense array of scores.  Each task keeps the k
best of all blocks it sees for each query, and a last step merges the tasks' lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.numbering import stored

#: Queries in a block: each task holds one block of them, and scores of it and as many vectors.
QUERY_BLOCK = 2048
VECTOR_BLOCK = 2048


def quantised(vectors: DataFrame, scale: float = 256.0) -> DataFrame:
    """``vec_id`` and ``terms``, the components times ``scale`` rounded down to whole numbers.

    Rows without an id, and rows whose vector is null or holds a null, infinite or undefined component, are left out.
    """
    def whole(x):
        return F.floor(x.cast("double") * scale)
    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", finite))
            .select(F.col("vec_id").cast("long"), F.transform("embedding", whole).alias("terms")))


def _matrix(terms: pa.ListArray) -> np.ndarray:
    """Components by term (row) and vector (column); a shorter vector has zeros at its end."""
    counts = terms.value_lengths().to_numpy().astype(np.int64)
    out = np.zeros((int(counts.max(initial=0)), len(counts)), np.int64)
    column = np.repeat(np.arange(len(counts)), counts)
    out[np.arange(len(column)) - np.repeat(np.cumsum(counts) - counts, counts), column] = terms.flatten().to_numpy()
    return out


def scores_of(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of all queries and vectors (both by term, then number), added up term by term.

    Components so large that a sum might not fit 64 bits are an error.
    """
    sizes = [np.abs(side.astype(float)).max(axis=1, initial=0) for side in (queries, vectors)]
    if sum(a * b for a, b in zip(*sizes, strict=False)) >= 2.0 ** 62:
        raise OverflowError("components are too large for exact scores")
    scores = np.zeros((queries.shape[1], vectors.shape[1]), np.int64)
    for weights, values in zip(queries, vectors, strict=False):
        posting, asking = np.flatnonzero(values), np.flatnonzero(weights)
        if len(posting) == len(values) and len(asking) == len(weights):
            scores += weights[:, None] * values
        elif len(posting) and len(asking):
            scores[np.ix_(asking, posting)] += weights[asking, None] * values[posting]
    return scores


class _Best:
    """The k best vectors so far of a block of queries, ties to the smaller id."""

    def __init__(self, block: list[tuple[int, list[int]]], k: int):
        self.ids = np.array([q[0] for q in block], np.int64)
        self.queries = _matrix(pa.array([q[1] for q in block], pa.list_(pa.int64())))
        self.k = k
        self.found = [np.zeros(0, np.int64)] * 3

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        ids, scores = ids[order], scores_of(self.queries, vectors[:, order])
        own = self.ids[:, None] == ids[None, :]
        # Scores too large to be packed with a place are replaced by their order.
        level = scores if np.abs(scores).max(initial=0) < 1 << 48 else np.unique(scores, return_inverse=True)[1].reshape(scores.shape)
        key = level * len(ids) + np.arange(len(ids))[::-1]
        key[own] = np.iinfo(np.int64).min
        take = min(self.k, len(ids))
        best = np.argpartition(key, len(ids) - take, axis=1)[:, len(ids) - take:]
        row = np.repeat(np.arange(len(self.ids)), take)
        best = best.ravel()
        good = ~own[row, best]
        new = row[good], ids[best[good]], scores[row[good], best[good]]
        query, vec, score = (np.concatenate(x) for x in zip(self.found, new, strict=True))
        order = np.lexsort((vec, -score, query))
        query, vec, score = query[order], vec[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.found = [query[rank < self.k], vec[rank < self.k], score[rank < self.k]]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors of highest inner product for every query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``terms``; a query is not its own result, told by ``vec_id``.  Ties go to
    the smaller id, and all vectors are returned if there are fewer.  A repeated vector counts as often as it stands
    there; of a repeated query, one row is searched for.  Queries are searched for in blocks of fixed size.
    """
    asked = stored(queries.dropDuplicates(["vec_id"]))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    results = []
    for number in range(blocks):
        own = asked if blocks == 1 else asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number)
        block = [(r["vec_id"], r["terms"]) for r in own.collect()]

        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            best = _Best(block, k)
            for batch in batches:
                for first in range(0, batch.num_rows, VECTOR_BLOCK):
                    part = batch.slice(first, VECTOR_BLOCK)
                    best.add(part.column("vec_id").to_numpy(), _matrix(part.column("terms")))
            query, vec, score = best.found
            yield pa.record_batch({"query_id": best.ids[query], "vec_id": vec, "score": score})

        if block:
            results.append(vectors.mapInArrow(search, "query_id long, vec_id long, score long"))
    if not results:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    found = results[0]
    for other in results[1:]:
        found = found.union(other)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
