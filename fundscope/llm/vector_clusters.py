"""Clusters of vectors around centroids, with distances from packed bit planes.

Vectors of 64 whole numbers are stored as bit planes: plane b is one 64-bit word
that holds bit b of every component. The dot product of two vectors is then a
weighted sum of the bits that pairs of their planes have in common, so exact
squared distances need only bitwise "and" and bit counts. The planes are made
once, and every round reads these few words a vector.

Centroids have a fixed size and are sent to the tasks; each task returns the sums
of its vectors by cluster, never the vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.functions.shipping import ship_by_value
from fundscope.llm.tables import read_table, stored

ship_by_value(__name__)

COMPONENTS = 64  # as many as a word has bits
SCALE = 1024
CLUSTERS, ROUNDS, SEED = 8, 10, 3
LARGEST = 2**27  # components up to this size have distances that a long can hold


def scaled_components(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component x; null unless there are 64 components, all finite and at most 2**27 after scaling."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    within = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST), F.lit(False))
    return F.when((F.size(vector) == COMPONENTS) & F.forall(vector, within), whole.cast("array<long>"))


def bit_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """Plane b of row i: bit b of the row's 64 components in two's complement. The last plane counts negatively."""
    bits = (vectors[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def plane_weights(planes: int) -> np.ndarray:
    weights = np.int64(1) << np.arange(planes, dtype=np.int64)
    weights[-1] *= -1
    return weights


def plane_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of the rows of planes ``a`` with the one vector of planes ``b``."""
    total = np.zeros(len(a), np.int64)
    for j, weight in enumerate(plane_weights(len(b)).tolist()):
        common = np.bitwise_count(a & b[j]).astype(np.int64)
        total += weight * (common @ plane_weights(a.shape[1]))
    return total


def _planes_needed(largest: int) -> int:
    return max(2, int(largest).bit_length() + 1)


def _pack(planes: int):
    def pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            rows = vectors.flatten().to_numpy().reshape(-1, COMPONENTS)
            packed = bit_planes(rows, planes)
            yield pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * planes, pa.array(packed.ravel().view(np.int64)))
    return pack


def _nearest(packed: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid, the smaller one of equals, and the squared distance to it."""
    own = np.zeros(len(packed), np.int64)
    weights = plane_weights(packed.shape[1])
    for j, weight in enumerate(weights.tolist()):  # the dot product of each vector with itself
        own += weight * (np.bitwise_count(packed & packed[:, j:j + 1]).astype(np.int64) @ weights)
    planes = bit_planes(centroids, packed.shape[1])
    distance = np.stack([own - 2 * plane_dot(packed, c) + int(x @ x) for c, x in zip(planes, centroids, strict=True)], axis=1)
    nearest = distance.argmin(axis=1)
    return nearest, distance[np.arange(len(packed)), nearest]


def _rows(planes: pa.Array, size: int) -> np.ndarray:
    return planes.flatten().to_numpy().view(np.uint64).reshape(-1, size)


def _cluster_sums(centroids: np.ndarray, planes: int):
    """For each batch: components added up and vectors counted by cluster."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = _rows(batch["planes"], planes)
            if not len(packed):
                continue
            nearest, _ = _nearest(packed, centroids)
            for cluster in np.unique(nearest):
                own = np.ascontiguousarray(packed[nearest == cluster])
                bits = np.unpackbits(own.view(np.uint8).reshape(len(own), planes, 8), axis=2, bitorder="little")
                total = plane_weights(planes) @ bits.sum(axis=0, dtype=np.int64)
                yield pa.record_batch({"cluster": pa.array([cluster], pa.int32()), "total": pa.array([total], pa.list_(pa.int64())), "n": pa.array([len(own)], pa.int64())})
    return sums


def _assign(centroids: np.ndarray, planes: int):
    def assign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            packed = _rows(column, planes)
            nearest, distance = _nearest(packed, centroids) if len(packed) else (np.zeros(0, np.int64),) * 2
            yield pa.StructArray.from_arrays([pa.array(nearest.astype(np.int32)), pa.array(distance)], ["cluster", "distance"])
    return assign


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """The cluster of every vector, and the final centroids.

    ``vectors`` has ``vec_id`` and ``v``, an array of 64 whole numbers; rows
    where ``v`` is null are left out. The first centroids are the vectors of
    least sha256 of ``<seed>:<vec_id>``. Each round assigns all vectors to the
    nearest centroid, equals to the smaller number, and moves every centroid
    that has vectors to the floor of their mean. Repeated rows count each;
    fewer vectors than clusters give fewer centroids, none an empty result. A
    vector without an id is clustered too, but is a first centroid only if
    there are too few others.
    """
    kept = vectors.select("vec_id", "v").filter(F.col("v").isNotNull())
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(digest.asc_nulls_last(), "v").limit(clusters).collect()
    if not first:
        return kept.selectExpr("vec_id", "0 cluster", "0L distance"), np.zeros((0, COMPONENTS), np.int64)
    centroids = np.array([r.v for r in first], np.int64)
    planes = _planes_needed(kept.agg(F.max(F.greatest(F.array_max("v"), -F.array_min("v")))).first()[0])
    packed = stored(kept.select("vec_id", F.arrow_udf(_pack(planes), "array<long>").asNondeterministic()(F.col("v")).alias("planes")))
    for _ in range(rounds):
        parts = packed.select("planes").mapInArrow(_cluster_sums(centroids, planes), "cluster int, total array<long>, n long")
        sums = parts.select("cluster", "n", F.posexplode("total").alias("at", "x")).groupBy("cluster", "at").agg(
            F.sum(F.col("x").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect()  # 64 rows a cluster
        moved = centroids.copy()
        for r in sums:
            moved[r["cluster"], r["at"]] = int(r["total"]) // r["n"]
        if (moved == centroids).all():
            break  # all later rounds would give the same
        centroids = moved
    nearest = F.arrow_udf(_assign(centroids, planes), "struct<cluster int, distance long>").asNondeterministic()
    return packed.select("vec_id", nearest(F.col("planes")).alias("c")).select("vec_id", "c.*"), centroids


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest of eight centroids for every vector, its distance, and how tight the clusters are."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", scaled_components(F.col("embedding")).alias("v"))
    found, centroids = cluster_vectors(vectors)
    found = stored(found)
    spread = {r["cluster"]: r["d"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}  # one row a cluster
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    by_cluster = lambda values, kind: reduce(lambda rest, i: F.when(F.col("cluster") == i, F.lit(values[i])).otherwise(rest), sorted(values), F.lit(None)).cast(kind)
    return found.select("vec_id", "cluster", "distance", by_cluster(spread, "long").alias("cluster_inertia"),
                        F.lit(sum(spread.values())).cast("long").alias("inertia"), by_cluster(dict(enumerate(digests)), "string").alias("centroid_sha256"))
