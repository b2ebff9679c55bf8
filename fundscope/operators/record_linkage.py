"""Records of one legal body under several ids, found by weights that are learned from the records themselves.

Candidates share a tax number, or an address and a name at most two edits apart,
or a name and a neighbouring address. How often a column agrees in pairs of any
records is counted; how often it agrees in pairs of one body is learned from the
candidates by expectation maximisation. A pair is linked if its columns together
make it likelier than not that both are one body.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions.shipping import ship_by_value
from fundscope.operators.network import connected_components
from fundscope.session import checkpoint_root

ship_by_value(__name__)

COMPARED = ["name", "vatNumber", "street", "postCode", "city", "shortName", "organizationURL", "activityType"]
EDITS = 2
MISSING, DIFFERENT, NEAR, EQUAL = 0, 1, 2, 3
EM_STEPS = 100


def _plain(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Texts without case, accents, white space and punctuation; null if nothing is left."""
    for texts in batches:
        plain = pc.utf8_lower(pc.replace_substring_regex(pc.utf8_normalize(texts, "NFKD"), r"[^\pL\pN]", ""))
        yield pc.if_else(pc.equal(plain, ""), pa.scalar(None, pa.string()), plain)


def names_within_edits(records: DataFrame, place: list[str]) -> DataFrame:
    """Pairs ``a``, ``b`` of ids with equal ``place`` and names at most two edits apart.

    Two edits leave one of three parts of the shorter name whole, at most two
    letters from its place, so only names that share such a part are compared.
    """
    records = records.dropna(subset=["name", *place]).select("id", "name", *place)
    size, third = F.length("name"), lambda n: F.floor(n / 3).cast("int")
    part = lambda n, i: F.when(i < 2, third(n)).otherwise(n - 2 * third(n))
    kept = (records.select("*", size.alias("size"), F.explode(F.sequence(F.lit(0), F.lit(2))).alias("i"))
            .select(F.col("id").alias("b"), F.col("name").alias("other"), *place, "size", "i", F.substring("name", F.col("i") * third(F.col("size")) + 1, part(F.col("size"), F.col("i"))).alias("piece")))
    tries = F.explode(F.sequence(F.lit(0), F.lit((EDITS + 1) * 3 * (2 * EDITS + 1) - 1)))
    asked = (records.select("*", tries.alias("t")).select("id", "name", *place, (size - F.floor(F.col("t") / 15)).cast("int").alias("size"), (F.floor(F.col("t") / 5) % 3).cast("int").alias("i"), (F.col("t") % 5 - EDITS).alias("shift"))
             .withColumn("at", F.col("i") * third(F.col("size")) + F.col("shift")).filter((F.col("at") >= 0) & (F.col("size") >= 0))
             .select(F.col("id").alias("a"), "name", *place, "size", "i", F.substring("name", F.col("at") + 1, part(F.col("size"), F.col("i"))).alias("piece")).distinct())
    found = asked.join(kept, [*place, "size", "i", "piece"]).filter((F.col("a") != F.col("b")) & (F.levenshtein("name", "other", EDITS) >= 0))
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _neighbours(records: DataFrame, same: list[str], order: list[str]) -> DataFrame:
    """Pairs of records that follow each other in ``order`` among those equal in ``same``; links between them join all."""
    before = F.lag("id").over(Window.partitionBy(*same).orderBy(*order, "id"))
    return records.dropna(subset=same).select(before.alias("a"), F.col("id").alias("b")).filter(F.col("a").isNotNull())


def _agreement(name: str) -> Column:
    a, b = F.col(f"x.{name}"), F.col(f"y.{name}")
    near = F.levenshtein(a, b, EDITS) >= 0 if name == "name" else F.lit(False)
    return F.when(a.isNull() | b.isNull(), MISSING).when(a == b, EQUAL).when(near, NEAR).otherwise(DIFFERENT)


def _patterns(pairs: DataFrame, records: DataFrame) -> DataFrame:
    x, y = records.alias("x"), records.alias("y")
    return pairs.join(x, F.col("a") == F.col("x.id")).join(y, F.col("b") == F.col("y.id")).select("a", "b", F.array(*map(_agreement, COMPARED)).alias("pattern"))


def learn_weights(candidates: np.ndarray, counts: np.ndarray, others: np.ndarray, other_counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Log-odds of one body for every column and kind of agreement, and those of a candidate at the start.

    ``others`` are patterns of pairs of any records. Missing values say nothing.
    """
    def shares(patterns: np.ndarray, weight: np.ndarray) -> np.ndarray:
        n = np.stack([[weight[patterns[:, c] == kind].sum() for kind in range(4)] for c in range(len(COMPARED))]).astype(float)
        n[:, 1:] += 0.5
        return n / n[:, 1:].sum(axis=1, keepdims=True)
    strangers, column = shares(others, other_counts), np.arange(len(COMPARED))
    # At first, candidates that agree in at least half of what is known count as one body.
    known = (candidates > MISSING).sum(axis=1)
    match, prior = ((candidates >= NEAR).sum(axis=1) * 2 >= known).astype(float), 0.5
    weights = np.zeros((len(COMPARED), 4))
    for _ in range(EM_STEPS):
        weights[:, DIFFERENT:] = np.log(shares(candidates, counts * match)[:, DIFFERENT:] / strangers[:, DIFFERENT:])
        prior = float(np.clip((counts * match).sum() / counts.sum(), 1e-6, 1 - 1e-6))
        match = 1 / (1 + np.exp(-(weights[column, candidates].sum(axis=1) + np.log(prior / (1 - prior)))))
    return weights, float(np.log(prior / (1 - prior)))


def linked_records(records: DataFrame, key: str = "organisationID") -> DataFrame:
    """The body of every record: the key, ``entity_id`` (its smallest key) and ``group_size``.

    ``records`` has one row per key, with ``country`` and the compared columns.
    """
    checkpoint_root(records.sparkSession)
    plain = F.arrow_udf(_plain, "string").asNondeterministic()
    rows = records.select(F.col(key).alias("id"), *[plain(F.col(c).cast("string")).alias(c) for c in [*COMPARED, "country"]]).checkpoint()
    # Records that agree in all columns are compared once.
    first = F.min("id").over(Window.partitionBy("country", *COMPARED))
    tellable = F.col("name").isNotNull() & (F.col("vatNumber").isNotNull() | (F.col("street").isNotNull() & F.col("city").isNotNull()))
    rows = rows.withColumn("first", F.when(tellable, first).otherwise(F.col("id"))).checkpoint()
    single = rows.filter("id = first").drop("first").checkpoint()
    pairs = (names_within_edits(single, ["country", "city", "street"]).union(_neighbours(single, ["country", "vatNumber"], ["name", "city"]))
             .union(_neighbours(single, ["country", "name"], ["city", "street"])).distinct())
    compared = _patterns(pairs, single).checkpoint()
    # Each record with the next in an order that has nothing to do with its body; a bucket holds some thousand records.
    buckets = F.pmod(F.xxhash64("id"), F.lit(single.count() // 1000 + 1))
    any_pairs = single.select("id", buckets.alias("bucket")).select(F.lag("id").over(Window.partitionBy("bucket").orderBy(F.xxhash64("id", F.lit(1)))).alias("a"), F.col("id").alias("b")).filter("a is not null")
    count = lambda df: [(r.pattern, r["count"]) for r in df.groupBy("pattern").count().collect()]  # kinds of agreement, not pairs
    own, others = count(compared), count(_patterns(any_pairs, single))
    links = rows.filter("id != first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    if own:
        arrays = [np.array(x) for side in (own, others) for x in zip(*side, strict=True)]
        weights, start = learn_weights(*arrays)
        odds = sum((F.element_at(F.array(*map(F.lit, weights[c].tolist())), F.col("pattern")[c] + 1) for c in range(len(COMPARED))), F.lit(start))
        links = links.union(compared.filter(odds > 0).select("a", "b"))
    edges = links.select(F.concat_ws(" ", "a", "b").alias("projectID"), F.explode(F.array("a", "b")).alias("organisationID"))
    groups = connected_components(edges.union(rows.select(F.col("id").cast("string"), "id")))
    return groups.select(F.col("organisationID").alias(key), F.col("component_id").alias("entity_id"), F.col("component_size").alias("group_size"))
