"""Exact top-k inner-product search with an impact-ordered index.

Vectors become whole numbers. The index holds each block's postings (vector, dimension, value)
in segments by the size class of the value, its quantised impact, largest first. Scores of all
queries of a block are accumulated segment by segment. After each one the part still missing from
a score is at most the product of the query's norm and the norm of what is left of the vector.
A query leaves the loop once that proves which vectors can be among its k best; those are scored
again in exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS = 4096  # vectors in a block of the index
QUERIES = 512  # queries in a block
MEET = 16  # blocks of queries that meet a block of the index in one task; more of them mean fewer copies of the index


def _blocks(rows: int, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(ids: list, vectors: list, width: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([width], pa.int32()), pa.array([np.array(ids, np.int64).tobytes()], pa.binary()),
                 pa.array([np.array(vectors, np.int64).tobytes()], pa.binary())], ["width", "ids", "vectors"])
        held: dict[int, tuple[list, list]] = {}
        for b in batches:
            for vec_id, x in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                if vec_id is None or x is None or None in x:
                    continue
                v = np.array(x, np.float64)
                if not np.isfinite(v).all():
                    continue
                ids, vectors = held.setdefault(len(v), ([], []))
                ids.append(vec_id)
                vectors.append(np.floor(scale * v).astype(np.int64))
                if len(ids) == rows:
                    yield packed(ids, vectors, len(v))
                    del held[len(v)]
        for width, (ids, vectors) in held.items():
            yield packed(ids, vectors, width)
    return run


def _segments(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per size class, largest first: the postings' values (0 elsewhere) and the norm of what is
    left of each vector afterwards."""
    classes = np.frexp(np.abs(vectors).astype(np.float64))[1]
    for c in np.unique(classes)[::-1]:
        if c:
            yield (np.where(classes == c, vectors, 0).astype(np.float64),
                   np.sqrt(np.where(classes < c, vectors, 0).astype(np.float64)**2 @ np.ones(vectors.shape[1])))


def top_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """(query_id, vec_id, score) of the k best other vectors of a block for each query."""
    norms = np.sqrt((queries.astype(np.float64)**2).sum(1))
    known = np.zeros((len(queries), len(ids)))
    own = query_ids[:, None] == ids[None, :]
    open_, possible = np.arange(len(queries)), [None] * len(queries)
    width = min(k, len(ids))
    for part, left in [*_segments(vectors), (None, np.zeros(len(ids)))]:
        if part is not None:
            known[open_] += queries[open_].astype(np.float64) @ part.T
        rest = norms[open_, None] * left[None, :] * (1 + 1e-9)
        low = np.where(own[open_], -np.inf, known[open_] - rest)
        least = -np.partition(-low, width - 1, axis=1)[:, width - 1]  # k vectors score at least this
        can = (known[open_] + rest >= least[:, None] - 1e-3) & ~own[open_]
        done = (can.sum(1) <= 4 * k) | (part is None)
        for i in np.flatnonzero(done):
            possible[open_[i]] = np.flatnonzero(can[i])
        open_ = open_[~done]
        if not len(open_):
            break
    out = []
    for q, mine in enumerate(possible):
        scores = vectors[mine] @ queries[q]
        best = np.lexsort((ids[mine], -scores))[:k]
        out.append((np.full(len(best), query_ids[q]), ids[mine][best], scores[best]))
    return [np.concatenate(c) for c in zip(*out)]


def _search(k: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                queries = np.frombuffer(row.queries, np.int64).reshape(-1, row.width) if row.width else \
                    np.zeros((len(row.query_ids) // 8, 0), np.int64)
                vectors = np.frombuffer(row.vectors, np.int64).reshape(-1, row.width) if row.width else \
                    np.zeros((len(row.ids) // 8, 0), np.int64)
                found = top_of_block(np.frombuffer(row.query_ids, np.int64), queries,
                                     np.frombuffer(row.ids, np.int64), vectors, k)
                yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))
    return run


def meeting_blocks(vectors: DataFrame, is_query: Column, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """Each block of queries with each block of the index, of the same vector length, once."""
    data = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    schema = "width int, ids binary, vectors binary"
    tall, wide = (-(-n // size) or 1 for n, size in (
        (data.count(), ROWS), (vectors.where(is_query).count(), MEET * QUERIES)))
    index = data.mapInArrow(_blocks(ROWS, scale), schema).withColumn("i", F.pmod(F.xxhash64("ids"), F.lit(tall))) \
        .withColumn("j", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(wide - 1).cast("long"))))
    asked = vectors.where(is_query).select(F.col(id_col).cast("long").alias("vec_id"),
                                           F.col(vector_col).alias("vector")).distinct()
    queries = asked.mapInArrow(_blocks(QUERIES, scale), schema).select(
        "width", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tall - 1).cast("long"))).alias("i"),
        F.pmod(F.xxhash64("ids"), F.lit(wide)).alias("j"))
    # Spark sizes the queries before they are copied, and would send all copies through the driver.
    return index.join(queries.hint("merge"), ["width", "i", "j"]).select("width", "ids", "vectors", "query_ids", "queries")


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row where ``is_query`` holds, the k other rows with
    the highest inner product of ``floor(scale * x)``; ties go to the smaller id.

    Each block of queries meets each block of the index once: both are dealt over a grid of tasks, the
    index by rows and the queries by columns, and copied along the other side. Vectors that are null or hold null or
    non-finite components, and rows without an id, take no part; vectors of different lengths are
    not compared. Products must fit in 64 bits. Rows that repeat an id are that id's copies: none
    of them answers its own query, each can answer others, and a repeated query is asked once.
    """
    met = meeting_blocks(vectors, is_query, scale, id_col, vector_col)
    found = met.mapInPandas(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
