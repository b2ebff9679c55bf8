"""Exact top-k search by inner product in an M-tree.

Inner product is no metric, but one more coordinate, sqrt(M - |x|**2) for
indexed vectors and 0 for queries, gives all indexed vectors the length
sqrt(M), and the nearest vectors are then those of the greatest product. The
index routes every vector to its nearest routing object and stores the distance
to it. Vectors of one routing object lie in pages, ordered by that distance, and
a page keeps the least and greatest of them. A search takes pages in the order of
the lower bound that the triangle inequality gives and leaves out every page
and vector whose bound exceeds the k-th best distance so far.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.functions.shipping import ship_by_value
from fundscope.llm.tables import read_table, stored

ship_by_value(__name__)

MAX_ROUTES = 4096
PAGE_ROWS = 128
SUBTREE_ROWS = 8192
QUERY_ROWS = 8192
LEAST_SUBTREES = 32
_SLACK = 1e-6  # on distances of integer vectors, against rounding in their square roots


def scaled_integers(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of every component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors: in floating point where every partial sum fits, else in integers."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return np.rint(a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2**53 else a @ b.T


def _lengths(v: np.ndarray) -> np.ndarray:
    return (v.astype(float) ** 2).sum(axis=1)


def _distances(a: np.ndarray, b: np.ndarray, a_extra: np.ndarray, b_extra: np.ndarray) -> np.ndarray:
    square = _lengths(a)[:, None] + _lengths(b) - 2 * (a.astype(float) @ b.T.astype(float)) + (a_extra[:, None] - b_extra) ** 2
    return np.sqrt(np.maximum(square, 0))


def search_subtree(vectors: np.ndarray, ids: np.ndarray, route: np.ndarray, distance: np.ndarray, routes: np.ndarray,
                   bound: float, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best of these vectors for each query: positions of queries, scores and ids, ties to smaller ids.

    ``bound`` is the greatest squared length in the whole index.
    """
    order = np.lexsort((distance, route))
    vectors, ids, route, distance = vectors[order], ids[order], route[order], distance[order]
    starts = np.flatnonzero(np.concatenate(([True], route[1:] != route[:-1])))
    cuts = np.concatenate([np.arange(a, b, PAGE_ROWS) for a, b in zip(starts, [*starts[1:], len(route)], strict=True)] + [[len(route)]])
    page_route, least, greatest = route[cuts[:-1]], distance[cuts[:-1]], distance[cuts[1:] - 1]
    used, at = np.unique(page_route, return_inverse=True)
    extra = np.sqrt(np.maximum(bound - _lengths(routes[used]), 0))
    to_route = _distances(queries, routes[used], np.zeros(len(queries)), extra)[:, at]
    lower = np.maximum(np.maximum(to_route - greatest, least - to_route), 0) - _SLACK
    visit, reach = np.argsort(lower, axis=1, kind="stable"), _lengths(queries) + bound
    worst = np.full(len(queries), np.iinfo(np.int64).min)  # the k-th best score so far
    found = tuple(np.zeros(0, np.int64) for _ in range(3))
    for turn in range(len(page_route)):
        radius = np.where(worst > np.iinfo(np.int64).min, np.sqrt(np.maximum(reach - 2.0 * worst, 0)), np.inf)
        pages = visit[:, turn]
        open_ = np.flatnonzero(lower[np.arange(len(queries)), pages] <= radius)
        if not len(open_):
            break  # the bounds only rise from here
        new = [found]
        for page in np.unique(pages[open_]):
            own, a, b = open_[pages[open_] == page], cuts[page], cuts[page + 1]
            score = _products(queries[own], vectors[a:b])
            near = np.abs(to_route[own, page][:, None] - distance[a:b]) - _SLACK <= radius[own][:, None]
            q, x = np.nonzero(near & (score >= worst[own][:, None]) & (query_ids[own][:, None] != ids[a:b]))
            new.append((own[q], score[q, x], ids[a:b][x]))
        q, score, other = (np.concatenate(x) for x in zip(*new, strict=True))
        order = np.lexsort((other, -score, q))
        q, score, other = q[order], score[order], other[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        found = tuple(x[rank < k] for x in (q, score, other))
        worst[q[rank == k - 1]] = score[rank == k - 1]
    return found


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k vectors of greatest inner product for every query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``v``, an array of integers; null ids and
    null vectors take no part, nor do vectors whose width is not the most
    frequent one. A vector is never a result of a query with its own id. Ties
    go to the smaller id, and a query has fewer rows where fewer vectors exist.
    """
    spark, schema = vectors.sparkSession, "query_id long, rank int, vec_id long, score long"
    vectors = vectors.select(F.col("vec_id").cast("long"), "v").dropna()
    shape = vectors.groupBy(F.size("v").alias("width")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("bound")).orderBy(F.desc("n"), "width").first()
    if shape is None:
        return spark.createDataFrame([], schema)
    width, n, bound = shape
    vectors, queries = vectors.filter(F.size("v") == width), queries.select(F.col("vec_id").cast("long"), "v").dropna().filter(F.size("v") == width)
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(MAX_ROUTES, math.isqrt(n) + 1)).select("v")
    routes = np.unique(_matrix(chosen.toArrow()["v"], width), axis=0)
    subtrees, blocks = max(LEAST_SUBTREES, -(-n // SUBTREE_ROWS)), -(-queries.count() // QUERY_ROWS)

    def to_nearest(batches):
        extra = np.sqrt(np.maximum(bound - _lengths(routes), 0))
        for batch in batches:
            v = _matrix(batch.column("v"), width)
            d = _distances(v, routes, np.sqrt(np.maximum(bound - _lengths(v), 0)), extra)
            nearest = d.argmin(axis=1)
            yield batch.append_column("route", pa.array(nearest, pa.int32())).append_column("distance", pa.array(d[np.arange(len(v)), nearest]))

    index = stored(vectors.mapInArrow(to_nearest, "vec_id long, v array<long>, route int, distance double"))
    # A routing object with many vectors, such as one of many copies, is dealt over several subtrees.
    shares = index.groupBy("route").agg(F.ceil(F.count("*") * 2 / F.lit(-(-n // subtrees))).alias("shares"))
    placed = index.join(F.broadcast(shares), "route").withColumn(  # one row for each routing object
        "subtree", F.pmod(F.hash("route").cast("long") + F.pmod(F.hash("vec_id"), F.col("shares")), F.lit(subtrees)).cast("int"))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(max(count, 1) - 1)))
    placed = placed.drop("shares").withColumn("block", every(blocks))
    asked = queries.withColumns({"block": F.pmod(F.hash("vec_id"), F.lit(max(blocks, 1)))}).withColumn("subtree", every(subtrees))

    def search(pages: pa.Table, asks: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)] * 3
        query_ids = asks["vec_id"].to_numpy()
        if len(pages) and len(asks):
            out = search_subtree(_matrix(pages["v"], width), pages["vec_id"].to_numpy(), pages["route"].to_numpy(), pages["distance"].to_numpy(),
                                 routes, bound, _matrix(asks["v"], width), query_ids, k)
        return pa.table({"query_id": query_ids[out[0]] if len(out[0]) else out[0], "vec_id": out[2], "score": out[1]})

    found = placed.groupBy("block", "subtree").cogroup(asked.groupBy("block", "subtree")).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str, k: int = 20, every: int = 20) -> DataFrame:
    """For each embedding whose id is divisible by ``every``: the k others of greatest inner product."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", scaled_integers(F.col("embedding")).alias("v"))
    return top_k(vectors, vectors.filter(F.col("vec_id") % every == 0), k)
