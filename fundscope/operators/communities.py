"""Close-knit groups in a weighted network, chosen for high modularity.

Members move to the neighbouring group that raises modularity most, until this
gains nothing more. Groups then become the members of a smaller network and the
same is done there. In the end members of the first network may move once more.
All members are looked at together; only half of them, another half each time,
may move, so that neighbours don't keep swapping places. Every step is stored,
and groups are only known by their sums, so a large one is no task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.operators.network import connected_components
from fundscope.session import new_work_dir

LEAST_GAIN = 5e-4  # in modularity; two steps in a row below it end a level
PATIENCE = 2


def _stored(df: DataFrame) -> DataFrame:
    """The same rows as a table of their own, so that plans do not grow from step to step."""
    path = new_work_dir(df.sparkSession, "communities")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _settled(links: DataFrame, nodes: DataFrame, total: float) -> tuple[DataFrame, float]:
    """Nodes (``node``, ``k``, ``loop``, ``c``) with the best groups ``c`` that moves lead to, and their modularity."""
    best, highest, idle, step = nodes, -1.0, 0, 0
    while True:
        groups = nodes.groupBy("c").agg(F.sum("k").alias("size"))
        # Sizes come with the members, so that links are only dealt anew by either end and stay there.
        sized = nodes.join(groups, "c").select("node", "c", "size")
        near = links.join(sized.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "c", "size", "weight")
        near = near.union(sized.withColumn("weight", F.lit(0.0))).repartition("node").groupBy("node", "c").agg(F.sum("weight").alias("inside"), F.first("size").alias("size"))
        options = near.join(nodes.withColumnRenamed("c", "own"), "node")
        stays = F.col("c") == F.col("own")
        gain = F.col("inside") - F.col("k") * (F.col("size") - F.when(stays, F.col("k")).otherwise(0.0)) / total
        options = options.select("node", "k", "loop", "own", "c", gain.alias("gain"), F.when(stays, gain).alias("stay"), F.when(stays, F.col("inside")).alias("inside"))
        chosen = (options.groupBy("node").agg(*(F.first(x).alias(x) for x in ("k", "loop", "own")), F.max(F.struct("gain", F.col("stay").isNotNull(), F.col("c"))).alias("top"), F.max("stay").alias("stay"), F.max("inside").alias("inside")))
        moves = F.col("top.gain") > F.col("stay") + 1e-9
        turn = F.pmod(F.xxhash64("node", F.lit(step)), F.lit(2)) == 0
        looked = _stored(chosen.select("node", "k", "loop", "own", "inside", moves.alias("wants"), F.when(moves & turn, F.col("top.c")).otherwise(F.col("own")).alias("c")))
        # The modularity of the groups before this step.
        inside, wants = looked.agg(F.sum(F.col("inside") + F.col("loop")), F.count_if("wants")).first()
        spread = looked.groupBy("own").agg(F.sum("k").alias("size")).agg(F.sum(F.pow(F.col("size") / total, 2))).first()[0]
        now = inside / total - spread
        idle = 0 if now > highest + LEAST_GAIN else idle + 1
        if now > highest:
            best, highest = looked.select("node", "k", "loop", F.col("own").alias("c")), now
        if not wants or idle >= PATIENCE:
            return best, highest
        nodes, step = looked.select("node", "k", "loop", "c"), step + 1


def communities(pairs: DataFrame) -> DataFrame:
    """The group of every member of ``pairs`` (``a``, ``b``, ``weight``, each pair both ways): ``id``, ``community_id``, ``community_size``.

    A group is named by its smallest member, and its members are connected
    through each other.
    """
    first_links = links = _stored(pairs.select("a", "b", F.col("weight").cast("double").alias("weight")))
    total = links.agg(F.sum("weight")).first()[0]
    if total is None:
        return pairs.select(F.col("a").alias("id"), F.col("a").alias("community_id"), F.lit(1).cast("long").alias("community_size"))
    members = _stored(links.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("k")).select("node", "k", F.lit(0.0).alias("loop"), F.col("node").alias("c")))
    nodes, group_of, reached = members, members.select("node", "c"), -1.0
    while True:
        nodes, modularity = _settled(links, nodes, total)
        if modularity < reached + LEAST_GAIN:
            break
        reached = modularity
        group_of = _stored(group_of.withColumnRenamed("c", "inner").join(nodes.select(F.col("node").alias("inner"), "c"), "inner").select("node", "c"))
        end = lambda name: nodes.select(F.col("node").alias(name), F.col("c").alias(f"c{name}"))
        joined = _stored(links.join(end("a"), "a").join(end("b"), "b").groupBy(F.col("ca").alias("a"), F.col("cb").alias("b")).agg(F.sum("weight").alias("weight")))
        within = joined.filter("a = b").select(F.col("a").alias("c"), "weight")
        nodes = _stored(nodes.groupBy("c").agg(F.sum("k").alias("k"), F.sum("loop").alias("loop")).join(within, "c", "left")
                 .select(F.col("c").alias("node"), "k", (F.col("loop") + F.coalesce("weight", F.lit(0.0))).alias("loop"), "c"))
        links = joined.filter("a != b")
    final, _ = _settled(first_links, members.drop("c").join(group_of, "node").select("node", "k", "loop", "c"), total)
    end = lambda name: final.select(F.col("node").alias(name), F.col("c").alias(f"c{name}"))
    kept = first_links.filter("a < b").join(end("a"), "a").join(end("b"), "b").filter("ca = cb").select(F.concat_ws(" ", "a", "b").alias("link"), F.array("a", "b").alias("ends"))
    # Links within groups join their ends, as projects join organisations; a member without one stands for itself.
    edges = kept.select(F.col("link").alias("projectID"), F.explode("ends").alias("organisationID")).union(members.select(F.col("node").cast("string"), "node"))
    return connected_components(_stored(edges)).select(F.col("organisationID").alias("id"), F.col("component_id").alias("community_id"), F.col("component_size").alias("community_size"))
