"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of slots, each for one block of equally many words. Golden-ratio
points, mapped through the cumulated weights, say which source fills a slot, so
any stretch of the mix holds the sources close to their weights. Slots are
ranked within each source and take the blocks of that source in turn, whose
documents were shuffled by a hash of their content. A source that the mix needs
more than once starts over. Everything is a DataFrame expression, and no result
depends on how the rows are spread over files or tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.llm.tables import read_table, running_start, stored

BLOCK_WORDS = 4096
MAX_PASSES = 3
ROWS_PER_BIN = 20_000
LEAST_BINS = 64
_BEFORE = (Window.unboundedPreceding, -1)


def word_count(text):
    """Words, longest runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), passes: int = MAX_PASSES) -> DataFrame:
    """For every ``source``: ``source_size``, ``target`` in words, and its number ``source_no``.

    Sources in code-point order, null last, take the weights in turn and share
    the words of all sources by them. A target stops at ``passes`` times the
    size of its source and the others share the rest. One row for each source
    goes through a single task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_no", F.row_number().over(by_name))
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(F.col("source_no") - 1, F.lit(len(weights))))
    cap = passes * F.col("source_size")
    # In this order every source whose fair share exceeds its cap comes before all others.
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    capped = F.col("cap") * F.col("weights_left") <= F.col("words_left") * F.col("weight")
    return (sources.withColumns({"weight": weight.cast("double"), "cap": cap.cast("double")})
            .withColumn("words_left", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(fill.rowsBetween(*_BEFORE)), F.lit(0.0)))
            .withColumn("weights_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fill.rowsBetween(*_BEFORE)), F.lit(0.0)))
            .withColumn("capped", capped)
            .withColumn("share", F.max(F.when(~F.col("capped"), F.col("words_left") / F.col("weights_left"))).over(everything))
            .withColumn("target", F.when(F.col("capped"), F.col("cap")).otherwise(F.least(F.col("share") * F.col("weight"), F.col("cap"))))
            .select("source", "source_no", "source_size", "target"))


def _slots(targets: DataFrame, block_words: int) -> DataFrame:
    """The schedule: ``slot``, the source that fills it, and the slot's rank ``block`` among those of its source."""
    spark = targets.sparkSession
    shares = (targets.withColumn("slots", F.ceil(F.round("target") / block_words))
              .withColumn("low", F.coalesce(F.sum("slots").over(Window.orderBy("source_no").rowsBetween(*_BEFORE)), F.lit(0))).filter("slots > 0"))
    count, sources = shares.agg(F.coalesce(F.sum("slots"), F.lit(0)), F.count("*")).first()
    # Multiples of a whole number near count / golden ratio, modulo count: golden-ratio points that meet each place once.
    step = next(s for s in range(max(1, round(count * (math.sqrt(5) - 1) / 2)), 2 * count + 3) if math.gcd(s, max(count, 1)) == 1)
    width = -(-count // max(1024, sources)) or 1
    places = spark.range(count).select(F.col("id").alias("slot"), F.pmod(F.col("id") * step, F.lit(count)).alias("place"))
    cells = shares.withColumn("cell", F.explode(F.sequence((F.col("low") / width).cast("long"), ((F.col("low") + F.col("slots") - 1) / width).cast("long"))))
    slots = places.withColumn("cell", (F.col("place") / width).cast("long")).join(cells, "cell").filter(
        "place >= low and place < low + slots").select("slot", "source_no", F.lit(1).alias("one"))
    bin_width = max(1, min(ROWS_PER_BIN, -(-count // LEAST_BINS)))
    ranked = running_start(slots.withColumn("bin", (F.col("slot") / bin_width).cast("long")), ["source_no"], ["slot"], "one", "bin", "block")
    return ranked.select("slot", "source_no", "block")


def mix_sources(sizes: DataFrame, block_words: int = BLOCK_WORDS, passes: int = MAX_PASSES) -> tuple[DataFrame, DataFrame]:
    """The mix of documents with columns ``row`` (unique), ``source``, ``size`` in words and ``shuffle``, a number to order them by.

    Returns the sources' targets and the pieces of the mix: ``slot``, ``row``,
    ``pass`` (from 0), ``start`` (the document's words before the piece) and
    ``words``. Each slot of the schedule takes the next block of its source; a
    source's last block ends at its target, rounded. Documents without words,
    and an empty table, give no pieces. The number of slots must stay under
    three billion: take larger blocks for more words.
    """
    targets = stored(source_targets(sizes, passes=passes))
    bins = max(LEAST_BINS, sizes.count() // ROWS_PER_BIN)
    docs = (sizes.filter("size > 0").join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
            .withColumn("bin", F.pmod("shuffle", F.lit(bins))))
    placed = running_start(docs, ["source_no"], ["shuffle", "row"], "size", "bin", "at")
    on_offer = (placed.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
                .withColumn("from", F.col("at") + F.col("pass") * F.col("source_size")).withColumn("to", F.col("from") + F.col("size"))
                .withColumn("block", F.explode(F.sequence((F.col("from") / block_words).cast("long"), ((F.col("to") - 1) / block_words).cast("long")))))
    ends = targets.select("source_no", F.round("target").cast("long").alias("end"))
    taken = _slots(targets, block_words).join(ends, "source_no").withColumns({
        "first": F.col("block") * block_words, "last": F.least((F.col("block") + 1) * block_words, "end")})
    first, last = F.greatest("from", "first"), F.least("to", "last")
    return targets, on_offer.join(taken, ["source_no", "block"]).filter(last > first).select(
        "slot", "row", "pass", (first - F.col("from")).alias("start"), (last - first).alias("words"))


def _sizes(documents: DataFrame, seed: int = 0) -> DataFrame:
    """What ``mix_sources`` needs of the documents, with ``doc_id`` and ``content``, a hash of source and text."""
    content = F.xxhash64("source", "text")
    return stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), content.alias("content"),
                                   F.xxhash64("doc_id", content, F.lit(seed)).alias("shuffle"))
                  .withColumn("row", F.monotonically_increasing_id()))


def mix_documents(documents: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents in the order of the mix, each as often as the mix takes it, from never to ``MAX_PASSES`` times.

    Columns stay as they are. A document that a source's target cuts short is
    taken whole. Rows alike in id, source and text are taken together. Rows
    without an id are mixed like all others; those without a word never are.
    """
    sizes = _sizes(documents)
    _, pieces = mix_sources(sizes, block_words)
    turns = (pieces.join(sizes, "row").groupBy("doc_id", "content", "pass").agg(F.min(F.struct("slot", "shuffle")).alias("place"))
             .select(F.struct("doc_id", "content", "place").alias("turn")))
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document"))
    same = F.col("document.doc_id").eqNullSafe(F.col("turn.doc_id")) & (F.xxhash64("document.source", "document.text") == F.col("turn.content"))
    return rows.join(turns, same).orderBy("turn.place").select("document.*")


def mixed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: its words, its source's words and target, how many of its words the mix takes, and in which slots."""
    sizes = _sizes(read_table(spark, tables_dir, "documents"))
    targets, pieces = mix_sources(sizes)
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"), F.sort_array(F.collect_list("slot")).alias("slots"))  # bounded by the text's length
    return (sizes.join(taken, "row", "left").join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source",
                    F.coalesce("slots", F.array().cast("array<long>")).alias("slots")))
