"""Exact top-k search by inner product, pruning blocks of vectors by their bounds.

Vectors are cut into chunks by id range, and so are the queries. Each pair of a
chunk of queries and a chunk of vectors is searched on its own, so a task holds
one such pair whatever the number of vectors. Within it vectors lie in blocks. A
block's greatest and least value of each component bound the score that any of
its vectors can reach: blocks are visited from the highest bound down, and only
for queries whose k-th best score that bound reaches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.sequence import number_rows
from .tables import read_corpus_table, stored

#: Vectors in a block, and queries that are scored against it at a time.
BLOCK, TOGETHER = 256, 2048
#: Queries and vectors that a task holds at a time.
QUERIES, VECTORS = 1 << 14, 1 << 15
SCALE = 64.0
#: Integers below these sizes add up exactly in single and in double precision.
SINGLE, DOUBLE = float(1 << 24), float(1 << 53)


def whole_vectors(vectors: DataFrame, scale: float = SCALE) -> DataFrame:
    """``vec_id, values`` with each component ``x`` as ``floor(scale * x)``; unusable vectors are left out.

    Unusable are null vectors, those with a null or non-finite component, and rows without a ``vec_id``.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", finite)).select("vec_id", values.alias("values"))


def _unpack(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ascending ids, and their vectors as rows; shorter ones end in zeros."""
    rows = rows.sort_by("vec_id").combine_chunks()
    values = rows.column("values").combine_chunks()
    lengths = np.diff(values.offsets.to_numpy())
    out = np.zeros((len(lengths), max(lengths, default=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = values.flatten().to_numpy()
    return rows.column("vec_id").to_numpy().astype(np.int64), out


def _widen(x: np.ndarray, size: int) -> np.ndarray:
    return np.pad(x, ((0, 0), (0, size - x.shape[1])))


def search(query_ids, queries, ids, vectors, k: int, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows of ``vectors`` per query as query position, id and score; ids must ascend."""
    size = max(queries.shape[1], vectors.shape[1])
    queries, vectors = _widen(queries, size), _widen(vectors, size)
    most = size * np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0)
    kind = np.float32 if most < SINGLE else np.float64 if most < DOUBLE else np.int64
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    starts = np.arange(0, len(ids), block)
    highest, lowest = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    some = [slice(first, first + TOGETHER) for first in range(0, len(queries), TOGETHER)]
    found = [_search_some(x.start, query_ids[x], queries[x], ids, vectors, k, block, highest, lowest) for x in some]
    return tuple(np.concatenate(x) for x in zip(*found))


def _search_some(first, query_ids, queries, ids, vectors, k, block, highest, lowest):
    """``search`` for a few queries, the first of them at position ``first``."""
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    none = -np.inf if queries.dtype.kind == "f" else np.iinfo(np.int64).min
    # The k-th best score and its id, once a query has k.
    least, least_ids = np.full(len(queries), none, queries.dtype), np.full(len(queries), np.iinfo(np.int64).max)
    # Query position, id and score: the best so far, then what was found since they were last put in order.
    found, waiting = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, queries.dtype))], 0
    order = np.argsort(-bounds.max(axis=0), kind="stable")
    for b in order:
        open_ = np.flatnonzero(bounds[:, b] >= least)
        if len(open_):
            near = slice(b * block, (b + 1) * block)
            scores = queries[open_] @ vectors[near].T
            hits = np.flatnonzero(scores >= least[open_, None])
            q, v = np.divmod(hits, scores.shape[1])
            q, v, scores = open_[q], ids[near][v], scores.ravel()[hits]
            better = ((scores > least[q]) | (v < least_ids[q])) & (v != query_ids[q])
            found.append((q[better], v[better], scores[better]))
            waiting += len(found[-1][0])
        if waiting >= k * len(queries) or waiting and b == order[-1]:
            q, v, scores = (np.concatenate(x) for x in zip(*found))
            best = np.lexsort((v, -scores, q))
            rank = np.arange(len(q)) - np.searchsorted(q[best], q[best])
            best, last = best[rank < k], rank[rank < k] == k - 1
            found, waiting = [(q[best], v[best], scores[best])], 0
            least[q[best][last]], least_ids[q[best][last]] = scores[best][last], v[best][last]
    at, found_ids, scores = found[0]
    return at + first, found_ids, scores.astype(np.int64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows of ``vectors``.

    Both take ``vec_id, values``. Returns ``query_id, rank, vec_id, score``; ties
    go to the smaller id, and a query with fewer candidates gets them all. A row
    with the query's own id is no candidate, and a repeated id is searched once.
    Shorter vectors count as if they ended in zeros.
    """

    def chunked(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        """Rows with the number of their chunk of ``size`` neighbours by id, and how many chunks there are."""
        rows = stored(rows.groupBy("vec_id").agg(F.min("values").alias("values")), name)
        chunk = F.floor((F.col("rank") - 1) / size).alias(name)
        return number_rows(rows, ["vec_id"]).select("vec_id", "values", chunk), -(-rows.count() // size)

    (asked, query_chunks), (held, vector_chunks) = chunked(queries, QUERIES, "_queries"), chunked(vectors, VECTORS, "_vectors")
    if not query_chunks or not vector_chunks:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        (query_ids, queries), (ids, values) = _unpack(asked), _unpack(held)
        at, found, scores = search(query_ids, queries, ids, values, k)
        return pa.table({"query_id": query_ids[at], "vec_id": found, "score": scores})

    each = lambda chunks, name: F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)).cast("array<long>")).alias(name)
    pair = ["_queries", "_vectors"]
    asked, held = asked.select("*", each(vector_chunks, "_vectors")), held.select("*", each(query_chunks, "_queries"))
    found = asked.groupBy(*pair).cogroup(held.groupBy(*pair)).applyInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_corpus(spark: SparkSession, data_dir: str, k: int = 20, every: int = 20) -> DataFrame:
    """Search with each vector whose id is divisible by ``every`` among all vectors."""
    vectors = whole_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k(vectors, vectors.filter(F.col("vec_id") % every == 0), k)
