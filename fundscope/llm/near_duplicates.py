"""Near duplicates by order MinHash, verified by alignment.

A text is a sequence of five-word shingles, each labelled with how often it
occurred before. One sketch takes the shingles of least hash, but keeps them in
text order, so texts meet in a bucket when they share these shingles and their
order, which is how likely it is follows their edit similarity. Members of a
bucket are first compared with a few leaders rather than with each other, and
the comparison aligns the two shingle sequences within a band.

Texts that no leader has linked can still be similar to each other. So wherever
a leader met texts of another class, all texts that met it first meet one more
text from each of their buckets, which links most of those that are similar to
many of a class. Then they are compared across classes if they share one of their
rarest shingles early enough to reach the similarity, which every similar pair
does. Shingles of a common template come last in that order and bring no pairs.

Copies are put together first, by the hash of all their words, so a text of any
number of copies is sketched and compared once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.functions.shipping import ship_by_value
from fundscope.llm.tables import read_table, stored
from fundscope.llm.text_arrays import mixed, shingle_hashes, span_hashes, text_chunks, words_of

ship_by_value(__name__)

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 16
DEPTHS = (2, 4)  # least shingles in a bucket's key; the deeper keys divide buckets that a common passage fills
LEADERS = 4
FEW_IDS = 200_000  # are sent to all tasks, so that the texts stay where they are
_TEXT_BASE = 0x9FB21C651E98DF25


def labelled_shingles(hashes: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Hashes of shingles together with the number of equal ones before them in the document."""
    order = np.lexsort((hashes, document))
    same = np.concatenate(([False], (hashes[order][1:] == hashes[order][:-1]) & (document[order][1:] == document[order][:-1])))
    place = np.arange(len(order))
    before = np.zeros(len(order), np.uint64)
    before[order] = place - np.maximum.accumulate(np.where(same, 0, place))
    return mixed(hashes + before * np.uint64(0xA0761D6478BD642F))


def _sketches(labels: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each document with shingles: the bucket keys of every sketch and depth."""
    starts, sizes = offsets[:-1], np.diff(offsets)
    within = np.arange(len(labels), dtype=np.uint64) - np.repeat(starts, sizes).astype(np.uint64)
    low, keys = np.uint64((1 << 24) - 1), []
    for sketch in range(SKETCHES):
        rank = (mixed(labels ^ np.uint64(0x2545F4914F6CDD1D * (sketch + 1) % 2**64)) & ~low) | (within & low)
        least = []
        for _ in range(max(DEPTHS)):
            value = np.minimum.reduceat(rank, starts)
            at = np.minimum((value & low).astype(np.int64), sizes - 1) + starts
            least.append(np.where(value == ~np.uint64(0), -1, at))
            rank[at] = ~np.uint64(0)
        for depth in DEPTHS:
            in_order = np.sort(np.stack(least[:depth]), axis=0)
            key = np.full(len(starts), 0x9E3779B97F4A7C15 * (sketch * 8 + depth) % 2**64, np.uint64)
            for at in in_order:
                key = mixed(key * np.uint64(0xD1342543DE82EF95) + np.where(at < 0, np.uint64(0), labels[at]))
            keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def _describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        parts = []
        for chunk in text_chunks(texts):
            words = words_of(chunk)
            hashes, first = shingle_hashes(words, SHINGLE_WORDS)
            offsets = np.searchsorted(first, words.offsets)
            some = np.flatnonzero(np.diff(offsets))
            sizes = np.diff(offsets)
            keys = np.zeros((0, SKETCHES * len(DEPTHS)), np.int64)
            if len(some):
                keys = _sketches(labelled_shingles(hashes, words.document()[first]), np.concatenate((offsets[some], [len(hashes)])))
            lengths = np.concatenate(([0], np.cumsum((sizes > 0) * keys.shape[1]))).astype(np.int32)
            text_key = span_hashes(words.hash, words.offsets[:-1], words.offsets[1:], _TEXT_BASE)
            parts.append(pa.StructArray.from_arrays([pa.array(text_key.view(np.int64)), pa.array(sizes), pa.ListArray.from_arrays(lengths, pa.array(keys.ravel()))],
                                                    ["text_key", "shingles", "buckets"]))
        yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("text_key", pa.int64()), ("shingles", pa.int64()), ("buckets", pa.list_(pa.int64()))]))


def _shingle_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        parts = []
        for chunk in text_chunks(texts):
            words = words_of(chunk)
            hashes, first = shingle_hashes(words, SHINGLE_WORDS)
            labels = labelled_shingles(hashes, words.document()[first]) if len(first) else hashes
            parts.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(first, words.offsets), pa.int32()), pa.array((labels >> np.uint64(32)).astype(np.uint32).view(np.int32))))
        yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that an alignment of both sequences pairs, over the shingles of both together.

    Pairs further from the diagonal than texts of similarity ``least`` can
    drift apart are left out. As labels are unique in a text, the best
    alignment is the longest rising run of positions.
    """
    _, i, j = np.intersect1d(a, b, return_indices=True)
    band = int((len(a) + len(b)) * (1 - least) / (1 + least)) + 1
    near = np.abs(i - j) <= band
    order = np.argsort(i[near])
    j = j[near][order]
    if len(j) > 1 and not (np.diff(j) > 0).all():
        tails: list[int] = []
        for x in j.tolist():
            at = bisect_left(tails, x)
            tails[at:at + 1] = [x]
        paired = len(tails)
    else:
        paired = len(j)
    return paired / max(1, len(a) + len(b) - paired)


def _shared_shingles(a: pa.Array, b: pa.Array) -> np.ndarray:
    """How many shingles each pair of texts has in common, in whatever order; at least as many as can be aligned."""
    sides = []
    for side in (a, b):
        row = np.repeat(np.arange(len(side), dtype=np.int64), side.value_lengths().to_numpy(zero_copy_only=False))
        sides.append((row << 32) | side.flatten().to_numpy().view(np.uint32))
    both = np.sort(np.concatenate(sides))
    return np.bincount(both[1:][both[1:] == both[:-1]] >> 32, minlength=len(a))


def _similar(a: pa.Array, b: pa.Array) -> pa.Array:
    """The similarity of each pair of texts; 0 where too few shingles are shared to reach ``SIMILARITY``."""
    out = np.zeros(len(a))
    for at in range(0, len(a), 1000):
        x, y = a[at:at + 1000], b[at:at + 1000]
        sizes = x.value_lengths().to_numpy(zero_copy_only=False) + y.value_lengths().to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(_shared_shingles(x, y) * (1 + SIMILARITY) >= SIMILARITY * sizes - 1e-6).tolist():
            out[at + i] = aligned_similarity(x[i].values.to_numpy(), y[i].values.to_numpy())
    return pa.array(out)


def connected(edges: DataFrame) -> DataFrame:
    """``id`` and ``class_id``, the least id it is linked to, for every id in the links ``a``, ``b``.

    Links are redrawn to the least neighbour, alternately for greater and
    smaller neighbours, until all of a class hang on one id.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).filter("a > b").distinct()
        edges = stored(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("class_id"))
        state = now


def _links(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the stored ``pairs``, ``a`` and ``b``, whose texts are similar."""
    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    needed = F.broadcast(needed) if needed.count() <= FEW_IDS else needed
    sequences = stored(documents.join(needed, "doc_id", "left_semi").select(
        "doc_id", F.arrow_udf(_shingle_lists, "array<int>").asNondeterministic()(F.col("text")).alias("s")))
    side = lambda name: sequences.select(F.col("doc_id").alias(name), F.col("s").alias(f"s_{name}"))
    similar = F.arrow_udf(_similar, "double").asNondeterministic()
    links = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", similar(F.col("s_a"), F.col("s_b")).alias("similarity"))
    return links.filter(F.col("similarity") >= SIMILARITY).select("a", "b")


def _pairs_across_classes(documents: DataFrame, texts: DataFrame, classes: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` of different classes that can be similar.

    ``texts`` has the ``doc_id`` and number of ``shingles`` of those to compare.
    With their shingles in one order, similar texts have the first one they
    share among the first ninth of the shorter text and the first fifth of the
    longer one, as what follows it must hold all others that they share. The
    order begins with the shingles that a single class has, which bring no
    pairs, and goes on from rare to common ones.
    """
    lists = F.arrow_udf(_shingle_lists, "array<int>").asNondeterministic()
    known = stored(texts.join(classes.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id")))
    known = F.broadcast(known) if known.count() <= FEW_IDS else known
    rows = stored(documents.join(known, "doc_id").select("doc_id", "class_id", F.col("shingles").alias("size"), lists(F.col("text")).alias("s"))
                  ).select("doc_id", "class_id", "size", F.explode("s").alias("shingle"))
    several = (rows.groupBy("shingle").agg(F.count("*").alias("n"), F.min("class_id").alias("least"), F.max("class_id").alias("most"))
               .filter("least != most").select("shingle", "n"))
    own = Window.partitionBy("doc_id")
    shared = (rows.join(several, "shingle")
              .withColumn("rank", F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("n", "shingle")) - 1)
              .filter(F.col("rank") * 5 <= F.col("size")).withColumn("early", F.col("rank") * 9 <= F.col("size")).drop("n"))
    shared = stored(shared)
    sizes = shared.groupBy("shingle", "class_id").count()
    largest = sizes.groupBy("shingle").agg(F.max(F.struct("count", "class_id")).alias("l")).select("shingle", F.col("l.class_id").alias("largest"))
    shared = stored(shared.join(largest, "shingle").withColumn("main", F.col("class_id") == F.col("largest")).drop("largest"))
    short, long = shared.filter("early").alias("x"), shared.alias("y")
    fits = F.expr("x.shingle = y.shingle and x.class_id != y.class_id and x.size <= y.size and x.size * 5 >= y.size * 4"
                  " and least(x.size - x.rank, y.size - y.rank) * 9 >= (x.size + y.size) * 4")
    pairs = short.filter("not main").join(long, fits).union(short.filter("main").join(long.filter("not main"), fits))
    return pairs.select(F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b")).distinct()


def _pairs_with_new_leaders(buckets: DataFrame, texts: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of each of the ``texts`` with one more text from each of its buckets, if that is of another class.

    Every bucket draws its own text, so one that belongs to a large class
    meets up to as many of its members as it has buckets.
    """
    known = texts.join(classes.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("doc_id", "shingles", F.coalesce("class_id", "doc_id").alias("class_id"))
    rows = stored(buckets.join(known, "doc_id"))
    drawn = F.min(F.struct(F.xxhash64("doc_id", "bucket"), F.col("doc_id").alias("leader"), F.col("class_id").alias("of"), F.col("shingles").alias("size")))
    drawn = rows.groupBy("bucket").agg(drawn.alias("l"), F.min("class_id").alias("least"), F.max("class_id").alias("most")).filter("least != most")
    fits = F.least("size", "shingles") >= SIMILARITY * F.greatest("size", "shingles")
    return (rows.join(drawn.select("bucket", "l.leader", "l.of", "l.size"), "bucket").filter(fits & (F.col("class_id") != F.col("of")))
            .select(F.greatest("doc_id", "leader").alias("a"), F.least("doc_id", "leader").alias("b")).distinct())


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """The class of every document: ``doc_id``, ``class_id``, ``copy_of``.

    ``copy_of`` is the least id of the documents with the same words in the
    same order, and ``class_id`` the least id of all documents that links of
    similarity 0.8 or more connect. Texts of fewer than five words are only
    compared as copies; null and empty texts are copies of each other. Rows
    without an id are left out.
    """
    facts = F.arrow_udf(_describe, "struct<text_key long, shingles long, buckets array<long>>").asNondeterministic()
    documents = documents.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    described = stored(documents.select("doc_id", facts(F.col("text")).alias("f")).select("doc_id", "f.*"))
    originals = stored(described.groupBy("text_key").agg(F.min("doc_id").alias("copy_of")))
    rows = (described.join(originals.select(F.col("copy_of").alias("doc_id")), "doc_id", "left_semi")
            .select("doc_id", "shingles", F.posexplode("buckets").alias("at", "bucket")))
    # Leaders are chosen by few orders, so that a group of copies agrees on the same few in all its buckets.
    turn = (F.col("at") / len(DEPTHS)).cast("int") % LEADERS
    first = F.min(F.struct(F.xxhash64("doc_id", turn), F.col("doc_id").alias("leader"), F.col("shingles").alias("size")))
    leaders = stored(rows.groupBy("bucket").agg(F.count("*").alias("n"), first.alias("l")).filter("n > 1").select("bucket", "l.leader", "l.size"))
    fits = F.least("size", "shingles") >= SIMILARITY * F.greatest("size", "shingles")
    met = stored(rows.join(leaders, "bucket").filter(F.col("doc_id") != F.col("leader")).select("doc_id", "leader", "shingles", "size", fits.alias("fits")).distinct())
    links = stored(_links(documents, met.filter("fits").select(F.greatest("doc_id", "leader").alias("a"), F.least("doc_id", "leader").alias("b")).distinct()))
    classes = connected(links)
    class_of = lambda name: classes.select(F.col("id").alias(name), F.col("class_id").alias(f"{name}_class"))
    apart = F.coalesce("doc_id_class", "doc_id") != F.coalesce("leader_class", "leader")
    divided = met.join(class_of("doc_id"), "doc_id", "left").join(class_of("leader"), "leader", "left").filter(apart).select("leader").distinct()
    texts = met.join(divided, "leader", "left_semi").select(F.inline(F.array(
        F.struct("doc_id", "shingles"), F.struct(F.col("leader").alias("doc_id"), F.col("size").alias("shingles"))))).distinct()
    texts = stored(texts)
    links = stored(links.union(_links(documents, stored(_pairs_with_new_leaders(rows.select("doc_id", "bucket"), texts, classes)))))
    classes = connected(links)
    others = stored(_pairs_across_classes(documents, texts, classes))
    classes = connected(links.union(_links(documents, others)))
    return (described.select("doc_id", "text_key").join(originals, "text_key")
            .join(classes.withColumnRenamed("id", "copy_of"), "copy_of", "left")
            .select("doc_id", F.coalesce("class_id", "copy_of").alias("class_id"), "copy_of"))


def keep_one_of_each_class(documents: DataFrame) -> DataFrame:
    """The documents without near duplicates: the one of least id stays of every class.

    Of rows that share an id and a text one stays; different texts under one
    id both stay unless they are near duplicates of a text with a smaller id.
    Rows without an id stay too.
    """
    others = near_duplicate_classes(documents).filter("doc_id != class_id").select("doc_id")
    kept = documents.join(others, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in documents.columns))
    repeated = stored(documents.groupBy("doc_id").count().filter("doc_id is not null and count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*(F.col(f"`{c}`") for c in documents.columns))


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))
