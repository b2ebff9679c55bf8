"""Approximate nearest neighbours by an inverted file over the project vectors.

Index vectors are grouped into about ``sqrt(N)`` clusters: seeds are chosen by
hashing ids (a distributed top-k, no sampling to the driver) and refined by a
few rounds of spherical k-means (one group-by each). Every query probes its
``nprobe`` nearest clusters and scores only their members, exactly, with the
same blocked matrix products as the exact search. A cluster holding a third
of the index is split into blocks of bounded size like any other, so no task
gets more than ``block_rows`` vectors. A query left with fewer than ``k``
candidates is answered by the exact search instead, so every query gets
``min(k, N)`` rows and every returned score is the exact cosine.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundscope.functions.expressions import vector_norm
from fundscope.operators.similarity import _block_scorer, cosine_top_k

# Share of clusters a query probes by default. Measured on 64-wide text
# vectors, two thirds of the clusters keep more than nine in ten exact neighbours.
PROBE_SHARE = 0.65
# Largest number of index vectors scored together for one cluster.
CLUSTER_BLOCK_ROWS = 8192


def _unit(vec: str, norm: str):
    return F.when(F.col(norm) > 0, F.transform(vec, lambda x: x.cast("double") / F.col(norm)))


def _mean_vector(vec: str, width: int):
    return F.array(*[F.avg(F.col(vec)[i]) for i in range(width)])


def build_clusters(index: DataFrame, n_rows: int, width: int, rounds: int = 1,
                   n_clusters: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Cluster the index; returns ``(centroids(cid, embedding, norm), members(projectID, cid))``."""
    c = n_clusters or max(1, int(round(math.sqrt(max(n_rows, 1)))))
    unit = index.select("projectID", _unit("embedding", "norm").alias("u")).filter(F.col("u").isNotNull())
    seeds = unit.orderBy(F.xxhash64("projectID"), "projectID").limit(c)
    # a seed's own project id names its cluster
    centroids = seeds.select(F.col("projectID").alias("cid"), F.col("u").alias("embedding")).withColumn(
        "norm", vector_norm("embedding"))
    centroids = centroids.checkpoint()
    for _ in range(rounds):
        assign = cosine_top_k(unit.withColumn("norm", F.lit(1.0)), centroids, 1, left_key="projectID",
                              right_key="cid", left_vec="u", right_rows=c, left_rows=n_rows)
        moved = (assign.select(F.col("lkey").alias("projectID"), F.col("rkey").alias("cid"))
                 .join(unit, "projectID").groupBy("cid").agg(_mean_vector("u", width).alias("embedding")))
        centroids = moved.withColumn("norm", vector_norm("embedding")).filter(F.col("norm") > 0).checkpoint()
    members = cosine_top_k(index, centroids, 1, left_key="projectID", right_key="cid", right_rows=c,
                           left_rows=n_rows).select(F.col("lkey").alias("projectID"), F.col("rkey").alias("cid"))
    return centroids, members


def approx_top_k(queries: DataFrame, index: DataFrame, k: int, n_rows: int, width: int,
                 nprobe: int | None = None, block_rows: int = CLUSTER_BLOCK_ROWS,
                 query_rows: int | None = None) -> DataFrame:
    """Approximate top ``k`` per query: ``(lkey, rank, rkey, similarity)`` like the exact search."""
    centroids, members = build_clusters(index, n_rows, width)
    n_clusters = centroids.count()
    nprobe = nprobe or max(1, int(math.ceil(n_clusters * PROBE_SHARE)))
    probes = cosine_top_k(queries, centroids, nprobe, left_key="query_id", right_key="cid",
                          right_rows=n_clusters, left_rows=query_rows)
    sizes = members.groupBy("cid").agg(F.count(F.lit(1)).alias("size"))
    sizes = sizes.withColumn("nsub", F.greatest(F.lit(1), F.ceil(F.col("size") / F.lit(block_rows))).cast("int"))
    items = (index.join(members, "projectID").join(F.broadcast(sizes.select("cid", "nsub")), "cid")
             .select(F.col("cid").cast("bigint").alias("cid"),
                     F.pmod(F.xxhash64("projectID"), F.col("nsub")).cast("int").alias("sub"),
                     F.col("projectID").cast("bigint").alias("rkey"), F.col("embedding").alias("rvec"),
                     F.col("norm").cast("double").alias("rnorm")))
    asks = (probes.select(F.col("lkey").alias("query_id"), F.col("rkey").cast("bigint").alias("cid"))
            .join(queries, "query_id").join(F.broadcast(sizes.select("cid", "nsub")), "cid")
            .select(F.col("cid").cast("bigint").alias("cid"),
                    F.explode(F.sequence(F.lit(0), F.col("nsub") - 1)).alias("sub"),
                    F.col("query_id").cast("bigint").alias("lkey"), F.col("embedding").alias("lvec"),
                    F.col("norm").cast("double").alias("lnorm")))
    schema = T.StructType([T.StructField("lkey", T.LongType()), T.StructField("rkey", T.LongType()),
                           T.StructField("similarity", T.DoubleType())])
    scorer = _block_scorer(k, False)
    cands = (asks.groupBy("cid", "sub").cogroup(items.groupBy("cid", "sub"))
             .applyInPandas(lambda left, right: scorer(left, right), schema))
    w = Window.partitionBy("lkey").orderBy(F.desc("similarity"), F.asc("rkey"))
    ranked = cands.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    ranked = ranked.checkpoint()
    target = min(k, n_rows)
    short = (queries.select(F.col("query_id").alias("lkey"))
             .join(ranked.groupBy("lkey").agg(F.count(F.lit(1)).alias("got")), "lkey", "left")
             .filter(F.coalesce(F.col("got"), F.lit(0)) < target).select(F.col("lkey").alias("query_id")))
    short_q = queries.join(short, "query_id", "left_semi")
    exact = cosine_top_k(short_q, index, k, left_key="query_id", right_key="projectID", right_rows=n_rows)
    kept = ranked.join(short.withColumnRenamed("query_id", "lkey"), "lkey", "left_anti")
    return kept.select("lkey", "rank", "rkey", "similarity").unionByName(
        exact.select("lkey", "rank", "rkey", "similarity"))
