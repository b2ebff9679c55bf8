"""Exact cosine top-k between two sets of vectors.

Scoring every (query, item) pair is unavoidable for an exact answer, but the
pairs are never materialised as rows. Two physical strategies, chosen by the
measured size of the query side:

* **Broadcast queries** (query vectors up to ``broadcast_bytes``): the query
  matrix is shipped once to every executor; each partition of the items is
  scored by matrix products (Arrow batches, NumPy) in bounded chunks, and
  only the k best items per query leave the partition. The items are never
  shuffled.
* **Blocked join** (larger query sides): both sides are cut into blocks of
  bounded size by hashing their ids; every query block meets every item block
  in one group of a co-grouped shuffle, scored the same way. Item blocks are
  larger, as only a few of their vectors are unpacked at a time; so fewer
  copies are shuffled and fewer candidates are left to rank.

A final window keeps the global k best per query from the per-partition or
per-block candidates (at most k from each). Memory per task is bounded by the
chunk or block size, not by the data, and no key can become hot because
blocks are hashed.

Ranking: similarity descending, ties by ascending item id; the cosine is 0
when either vector has length 0.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundscope.functions.shipping import ship_by_value

ship_by_value(__name__)

BROADCAST_BYTES = 64 * 1024 * 1024
BLOCK_BYTES = 32 * 1024 * 1024
MIN_BLOCK_ROWS = 1024
ITEM_BLOCKS = 4
QUERY_CHUNK = 256
ITEM_CHUNK = 4096


def _blocks(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / block_rows))


def block_sizes(left_rows: int, right_rows: int, width: int, parallelism: int) -> tuple[int, int]:
    """Rows per query block and per item block for the blocked join.

    Large enough to keep the replication (each row is copied once per block
    of the other side) low, small enough for ``BLOCK_BYTES`` of vectors per
    query block and ``ITEM_BLOCKS`` times as many per item block, and giving at
    least ``8 x parallelism`` block pairs when the data allows.
    """
    by_memory = max(MIN_BLOCK_ROWS, BLOCK_BYTES // (8 * max(width, 1)))
    by_parallelism = max(MIN_BLOCK_ROWS, int(math.sqrt(left_rows * right_rows / max(8 * parallelism, 1))))
    return max(MIN_BLOCK_ROWS, min(by_memory, by_parallelism // 2)), min(ITEM_BLOCKS * by_memory, 2 * by_parallelism)


def _stack(series: pd.Series) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, 0))
    return np.vstack([np.asarray(v, dtype=np.float64) for v in series])


def _lists(series: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """All elements of a column of lists: the row of each and its value."""
    lists = [np.asarray([] if v is None else v) for v in series]
    rows = np.repeat(np.arange(len(lists)), [len(v) for v in lists])
    return rows, np.concatenate([v for v in lists if len(v)]) if len(rows) else np.zeros(0)


def _by_term(rows: np.ndarray, terms: np.ndarray) -> dict:
    """The rows that carry each term."""
    order = np.argsort(terms, kind="stable")
    names, starts = np.unique(terms[order], return_index=True)
    return dict(zip(names.tolist(), np.split(rows[order], starts[1:]), strict=True)) if len(names) else {}


def _queries(frame: pd.DataFrame) -> dict:
    """The query side as arrays: keys, unit vectors and, where the search uses them, keys to skip and terms."""
    out = {"keys": frame["lkey"].to_numpy(dtype=np.int64),
           "unit": _unit_rows(_stack(frame["lvec"]), frame["lnorm"].to_numpy(dtype=np.float64))}
    if "lskip" in frame:
        out["skip"] = _lists(frame["lskip"])
    if "lterms" in frame:
        rows, terms = _lists(frame["lterms"])
        cuts = np.searchsorted(rows, np.arange(0, len(frame) + QUERY_CHUNK, QUERY_CHUNK))
        out["terms"] = [_by_term(rows[a:b] % QUERY_CHUNK, terms[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
        out["n_terms"] = np.bincount(rows, minlength=len(frame))
    return out


def _shared_terms(asked: dict, carried: dict, shape: tuple[int, int]) -> np.ndarray:
    """How many terms every query shares with every item."""
    shared = np.zeros(shape, np.float32)
    for term in asked.keys() & carried.keys():
        shared[np.ix_(asked[term], carried[term])] += 1
    return shared


def _running_top_k(queries: dict, frames, k: int, exclude_same: bool, term_weight: float = 0.0):
    """Best ``k`` items per query over a stream of item rows (``rkey``, ``rvec``, ``rnorm``).

    :data:`QUERY_CHUNK` queries meet :data:`ITEM_CHUNK` items at a time, so memory
    stays bounded whatever the number of queries and items. A product in single
    precision finds the candidates: all that its rounding leaves possible. These
    are scored again pair by pair, always in the same order. Ties go to the
    smaller item id and copies of an item count once.
    """
    keys, unit = queries["keys"], queries["unit"]
    parts = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))] * -(-len(keys) // QUERY_CHUNK)
    least = np.full(len(keys), np.finfo(np.float32).min, np.float64)  # the k-th best score so far
    longest = np.sqrt((unit * unit).sum(axis=1).max(initial=0))
    for frame in (f.iloc[at:at + ITEM_CHUNK] for f in frames for at in range(0, len(f), ITEM_CHUNK)):
        ids, vecs = frame["rkey"].to_numpy(dtype=np.int64), _stack(frame["rvec"])
        if vecs.shape[1] != unit.shape[1]:
            raise ValueError(f"vector widths differ: {unit.shape[1]} and {vecs.shape[1]}")
        items = _unit_rows(vecs, frame["rnorm"].to_numpy(dtype=np.float64))
        single = items.astype(np.float32).T
        # Twice the most that a sum of so many products is off in single precision.
        slack = (unit.shape[1] + 16) * 2.0**-23 * max(1.0, longest * np.sqrt((items * items).sum(axis=1).max()))
        depth, order = _distinct_cut(ids, k), np.argsort(ids, kind="stable")
        if "terms" in queries:
            rows, terms = _lists(frame["rterms"])
            carried, n_carried = _by_term(rows, terms), np.bincount(rows, minlength=len(ids))
        for part, lo in enumerate(range(0, len(keys), QUERY_CHUNK)):
            asked, best, bar = unit[lo:lo + QUERY_CHUNK], parts[part], least[lo:lo + QUERY_CHUNK]
            sims = asked.astype(np.float32) @ single
            if "terms" in queries:
                shared, n_asked = _shared_terms(queries["terms"][part], carried, sims.shape), queries["n_terms"][lo:lo + QUERY_CHUNK]
                either = np.maximum(np.add.outer(n_asked, n_carried).astype(np.float32) - shared, 1)
                sims = (1 - term_weight) * sims + term_weight * (shared / either)
            if exclude_same:
                _leave_out(sims, np.arange(len(asked)), keys[lo:lo + QUERY_CHUNK], ids, order)
            if "skip" in queries:
                rows, skipped = queries["skip"]
                a, b = np.searchsorted(rows, (lo, lo + QUERY_CHUNK))
                _leave_out(sims, rows[a:b] - lo, skipped[a:b], ids, order)
            hit = np.flatnonzero(sims >= (bar - slack).astype(np.float32)[:, None])  # many times faster than places by row and column
            if len(hit) > 2 * depth * len(asked):
                kth = np.partition(sims, len(ids) - depth, axis=1)[:, len(ids) - depth]
                hit = np.flatnonzero(sims >= np.maximum(kth - slack, bar - slack).astype(np.float32)[:, None])
            if not len(hit):
                continue
            q, i = np.divmod(hit, len(ids))
            score = np.concatenate([(asked[q[a:a + ITEM_CHUNK]] * items[i[a:a + ITEM_CHUNK]]).sum(axis=1)
                                    for a in range(0, len(q), ITEM_CHUNK)])
            if "terms" in queries:
                score = (1 - term_weight) * score + term_weight * (shared[q, i].astype(np.float64) / either[q, i])
            q, score, item = np.concatenate((best[0], q)), np.concatenate((best[1], score)), np.concatenate((best[2], ids[i]))
            ranked = np.lexsort((item, -score, q))
            q, score, item = q[ranked], score[ranked], item[ranked]
            new = np.ones(len(q), bool)
            new[1:] = (q[1:] != q[:-1]) | (item[1:] != item[:-1])
            q, score, item = q[new], score[new], item[new]
            place = np.arange(len(q)) - np.searchsorted(q, q)
            bar[q[place == k - 1]] = score[place == k - 1]
            parts[part] = q[place < k], score[place < k], item[place < k]
    if not any(len(p[0]) for p in parts):
        return None
    return pd.DataFrame({"lkey": np.concatenate([keys[p[0] + n * QUERY_CHUNK] for n, p in enumerate(parts)]),
                         "rkey": np.concatenate([p[2] for p in parts]), "similarity": np.concatenate([p[1] for p in parts])})


def _leave_out(sims: np.ndarray, rows: np.ndarray, skipped: np.ndarray, ids: np.ndarray, order: np.ndarray) -> None:
    """Take the items ``skipped``, each for the query in ``rows``, out of the running; ``order`` sorts ``ids``."""
    first, last = (np.searchsorted(ids, skipped, side, sorter=order) for side in ("left", "right"))
    n = last - first
    at = np.repeat(first - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum()) if len(n) else first
    sims[np.repeat(rows, n), order[at]] = -np.inf


def _distinct_cut(ids: np.ndarray, k: int) -> int:
    """So many best items hold ``k`` different ids, whichever items are copies."""
    counts = np.sort(np.unique(ids, return_counts=True)[1])
    return int(counts[-k:].sum())


def _unit_rows(vecs: np.ndarray, norms: np.ndarray) -> np.ndarray:
    if len(vecs) == 0:
        return vecs
    return vecs * np.where(norms > 0, 1.0 / np.where(norms > 0, norms, 1.0), 0.0)[:, None]


def _block_scorer(k: int, exclude_same: bool, term_weight: float = 0.0):
    def score(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = None
        if len(left) and len(right) and k:
            out = _running_top_k(_queries(left), [right], k, exclude_same, term_weight)
        return out if out is not None else pd.DataFrame({
            "lkey": pd.Series([], dtype="int64"), "rkey": pd.Series([], dtype="int64"), "similarity": pd.Series([], dtype="float64")})
    return score


def _table_scorer(k: int, exclude_same: bool, term_weight: float = 0.0):
    """Scores a block pair of Arrow tables; the items are unpacked :data:`ITEM_CHUNK` at a time."""
    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        out = None
        if left.num_rows and right.num_rows:
            items = (right.slice(at, ITEM_CHUNK).to_pandas() for at in range(0, right.num_rows, ITEM_CHUNK))
            out = _running_top_k(_queries(left.to_pandas()), items, k, exclude_same, term_weight)
        schema = pa.schema([("lkey", pa.int64()), ("rkey", pa.int64()), ("similarity", pa.float64())])
        return schema.empty_table() if out is None else pa.Table.from_pandas(out, schema, preserve_index=False)
    return score


def _partition_scorer(bq, k: int, exclude_same: bool, term_weight: float = 0.0):
    def run(batches):
        if len(bq.value["keys"]) == 0:
            for _ in batches:
                pass
            return
        out = _running_top_k(bq.value, batches, k, exclude_same, term_weight)
        if out is not None:
            yield out
    return run


def _broadcast_candidates(table, right: DataFrame, k: int, exclude_same: bool, term_weight: float = 0.0) -> DataFrame:
    """Score ``right`` partition by partition against the collected query rows in ``table``."""
    bq = right.sparkSession.sparkContext.broadcast(_queries(table.to_pandas()))
    schema = "lkey bigint, rkey bigint, similarity double"
    return right.mapInPandas(_partition_scorer(bq, k, exclude_same, term_weight), schema)


def _widths(table) -> set:
    return {len(v) for v in table.column("lvec").to_pylist() if v is not None}


def _ranked(candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` best items of every query; copies have equal scores, so they share a rank and one of them stays."""
    w = Window.partitionBy("lkey").orderBy(F.desc("similarity"), F.asc("rkey"))
    return (candidates.withColumn("rank", F.dense_rank().over(w).cast("int")).filter(F.col("rank") <= k)
            .dropDuplicates(["lkey", "rkey"]).select("lkey", "rank", "rkey", "similarity"))


def cosine_top_k(left: DataFrame, right: DataFrame, k: int, *,
                 left_key: str, right_key: str, left_vec: str = "embedding",
                 right_vec: str = "embedding", left_norm: str = "norm", right_norm: str = "norm",
                 exclude_same: bool = False, block_rows: int | None = None,
                 left_rows: int | None = None, right_rows: int | None = None,
                 broadcast_bytes: int = BROADCAST_BYTES, width: int | None = None,
                 expected_width: int | None = None, left_skip: str | None = None,
                 left_terms: str | None = None, right_terms: str | None = None, term_weight: float = 0.0) -> DataFrame:
    """For every left row, the ``k`` right rows of highest cosine similarity.

    Returns ``(lkey, rank, rkey, similarity)`` with ranks 1..min(k, right
    rows). With ``exclude_same`` a right row with the left row's key is never
    a candidate (neighbours of an item among the same set). Rows that repeat a
    key must be copies; they count once. Row counts, when not given, are measured to size the
    blocks. The query side is broadcast when ``rows x width x 8`` bytes stay
    within ``broadcast_bytes`` (``width``, the vector width, is measured from
    the right side when not given); with ``expected_width`` collected query
    vectors of another width are refused.

    ``left_skip`` names a column of right keys that are no candidates for the
    row. With ``left_terms`` and ``right_terms``, columns of distinct terms, rows
    are ranked by ``(1 - term_weight)`` times the cosine and ``term_weight`` times
    the share of common terms among all terms of both.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    spark = left.sparkSession
    schema = T.StructType([T.StructField("lkey", T.LongType()), T.StructField("rkey", T.LongType()),
                           T.StructField("similarity", T.DoubleType())])
    out_schema = "lkey bigint, rank int, rkey bigint, similarity double"
    if k == 0:
        return spark.createDataFrame([], out_schema)
    lhs = left.select(F.col(left_key).cast("bigint").alias("lkey"), F.col(left_vec).alias("lvec"),
                      F.col(left_norm).cast("double").alias("lnorm"), *([F.col(left_skip).alias("lskip")] if left_skip else []),
                      *([F.col(left_terms).alias("lterms")] if left_terms else []))
    rhs = right.select(F.col(right_key).cast("bigint").alias("rkey"), F.col(right_vec).alias("rvec"),
                       F.col(right_norm).cast("double").alias("rnorm"), *([F.col(right_terms).alias("rterms")] if right_terms else []))
    if width is None:
        width = rhs.agg(F.max(F.size("rvec"))).first()[0] or 1
    # collect at most one row more than the broadcast bound: one job both
    # proves the size bound and fetches the rows to broadcast
    max_rows = max(0, broadcast_bytes // (8 * max(width, 1)))
    if left_rows is None or left_rows <= max_rows:
        table = lhs.limit(max_rows + 1).toArrow() if max_rows > 0 else None
        if table is not None and table.num_rows <= max_rows:
            if expected_width is not None and _widths(table) - {expected_width}:
                raise ValueError(f"query vectors of widths {sorted(_widths(table))} do not match "
                                 f"width {expected_width}")
            cands = _broadcast_candidates(table, rhs, k, exclude_same, term_weight)
            return _ranked(cands, k)
    if left_rows is None:
        left_rows = left.count()
    if right_rows is None:
        right_rows = right.count()
    query_rows, item_rows = ((block_rows, block_rows) if block_rows is not None else
                             block_sizes(left_rows, right_rows, width, spark.sparkContext.defaultParallelism))
    lb, rb = _blocks(left_rows, query_rows), _blocks(right_rows, item_rows)
    # block ids must have the same type on both sides, or the groups never meet
    lhs = lhs.select("*", F.pmod(F.xxhash64("lkey"), F.lit(lb)).cast("int").alias("lb"),
                     F.explode(F.sequence(F.lit(0), F.lit(rb - 1))).alias("rb"))
    rhs = rhs.select("*", F.pmod(F.xxhash64("rkey"), F.lit(rb)).cast("int").alias("rb"),
                     F.explode(F.sequence(F.lit(0), F.lit(lb - 1))).alias("lb"))
    # Few block pairs hold much work each, so they get more partitions than they are, of which few then hold two.
    lhs, rhs = (side.repartition(3 * lb * rb, "lb", "rb") for side in (lhs, rhs))
    cands = lhs.groupBy("lb", "rb").cogroup(rhs.groupBy("lb", "rb")).applyInArrow(_table_scorer(k, exclude_same, term_weight), schema)
    return _ranked(cands, k)
