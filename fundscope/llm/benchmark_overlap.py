"""Documents that repeat passages of a benchmark, found by winnowed fingerprints.

Texts are read as words of letters and digits, A-Z in lower case. A window is a
run of ten words of an item; an item of fewer words is one window. In every run
of words as long as a window, the word group of least hash is kept as its
fingerprint. Equal windows keep equal fingerprints, so joining the fingerprints
of both sides misses no shared window. Each hit is then extended to all windows
of the document around it, and these are compared by their words.

Everything runs in Spark's own expressions. Only fingerprints leave the first
scan, and only documents with a hit are read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.tables import read_table, stored

WINDOW_WORDS = 10
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RUN = 16  # windows of one fingerprint that are passed on together, at most


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once for each row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def text_words(text: Column) -> Column:
    """The words of a text; null has none. Letters other than A-Z keep their case."""
    only_ascii = F.length(text) == F.octet_length(text)
    small = F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, CAPITALS, SMALL))
    return F.coalesce(F.regexp_extract_all(small, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _positions(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1)).otherwise(F.array().cast("array<int>"))


def fingerprints(words: Column, span: int) -> Column:
    """The fingerprints of all runs of ``span`` words: ``span``, ``hash``, and the runs ``first`` to ``until`` that keep it.

    Groups of half the span are hashed, and every run keeps its least hash.
    """
    group = (span + 1) // 2
    groups_in_run = span - group + 1

    def runs(least: Column) -> Column:
        firsts = F.filter(_positions(F.size(least)), lambda i: (i % RUN == 0) | (F.get(least, i) != F.get(least, i - 1)))
        return _with(firsts, lambda f: F.transform(f, lambda first, i: F.struct(
            F.lit(span).alias("span"), F.get(least, first).alias("hash"), first.alias("first"),
            F.coalesce(F.get(f, i + 1), F.size(least)).alias("until"))))

    def least_hashes(hashes: Column) -> Column:
        return F.transform(_positions(F.size(hashes) - groups_in_run + 1), lambda i: F.array_min(F.slice(hashes, i + 1, groups_in_run)))

    hashes = F.transform(_positions(F.size(words) - group + 1), lambda i: F.xxhash64(F.slice(words, i + 1, group)))
    return _with(_with(hashes, least_hashes), runs)


def _item_windows(benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts of the benchmark with their ``span`` and words, and the items that have each text; copies share one text."""
    item = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(item.alias("item"), text_words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    items = items.select("item", "words", F.sha2(F.array_join("words", " "), 256).alias("text_id")).distinct()
    texts = items.dropDuplicates(["text_id"]).select("text_id", "words", F.least(F.size("words"), F.lit(WINDOW_WORDS)).alias("span"))
    return texts, items.select("text_id", "item").distinct()


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark passages in every document: ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``items``.

    ``spans`` are the word ranges (``start``, ``end``) of windows that occur,
    ``n_hit`` the words in any of them, and ``items`` the ids, as sorted text, of
    the items they come from. Every row of ``documents`` gives one row: rows
    without an id, repeated rows and null or empty texts too. Items without words
    match nothing, and an item without an id has the empty id. Other columns of
    both tables are not read.
    """
    texts, items = _item_windows(benchmark)
    spans = sorted(r.span for r in texts.select("span").distinct().collect())  # at most one for each window length
    text, keys = F.col("text"), ["doc_id", "k1", "k2"]
    # Rows are told apart by id and text, so that a repeated id does no harm.
    docs = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("k1"), F.xxhash64("text", "doc_id").alias("k2"))
    of_spans = lambda chosen: F.flatten(F.array(*chosen))
    run = "struct<span:int,hash:bigint,first:int,until:int>"
    own_span = [F.when(F.col("span") == s, fingerprints(F.col("words"), s)).otherwise(F.array().cast(f"array<{run}>")) for s in spans]
    known = texts.select(F.inline(of_spans(own_span))).select("span", "hash").distinct() if spans else documents.limit(0).selectExpr("0 span", "0L hash")
    # A row of span 0 tells each document's number of words, so that texts need not be read again for it.
    length = lambda words: F.array(F.struct(F.lit(0).alias("span"), F.lit(0).cast("long").alias("hash"), F.size(words).alias("first"), F.lit(0).alias("until")).cast(run))
    found = docs.select(*keys, F.inline(_with(text_words(text), lambda w: of_spans([length(w), *(fingerprints(w, s) for s in spans)]))))
    known = known.union(known.sparkSession.range(1).selectExpr("0", "0L"))
    # Hits are stored here and below: they are few, and what follows does not compute them again.
    hits = stored(found.join(known, ["span", "hash"], "left_semi").groupBy(*keys).agg(
        F.max(F.when(F.col("span") == 0, F.col("first"))).cast("long").alias("n_words"), F.count_if(F.col("span") == 0).alias("n_rows"),
        F.collect_set(F.when(F.col("span") > 0, F.struct("span", "first", "until"))).alias("hits")))

    def windows(words: Column, runs: Column) -> Column:
        return F.flatten(F.transform(runs, lambda r: F.transform(F.sequence(r["first"], r["until"] - 1), lambda i: F.struct(
            i.alias("start"), (i + r["span"]).alias("end"), F.array_join(F.slice(words, i + 1, r["span"]), " ").alias("window")))))

    around = (docs.select("k1", "k2", "text").join(hits.filter(F.size("hits") > 0), ["k1", "k2"])
              .select("k1", "k2", F.inline(_with(text_words(text), lambda w: windows(w, F.col("hits"))))))
    starts = F.sequence(F.lit(0), F.size("words") - F.col("span"))
    of_items = texts.select("text_id", F.explode(F.transform(starts, lambda i: F.array_join(F.slice("words", i + 1, F.col("span")), " "))).alias("window")).distinct()
    same = stored(around.join(of_items, "window").groupBy("k1", "k2").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"), F.collect_set("text_id").alias("texts")))
    # Windows come in order of their start, so each adds the words beyond the end reached so far.
    state = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).alias("reached"))
    new_words = lambda s, x: F.greatest(x["end"] - F.greatest(x["start"], s["reached"]), F.lit(0))
    n_hit = F.aggregate("spans", state, lambda s, x: F.struct((s["hit"] + new_words(s, x)).alias("hit"), F.greatest(s["reached"], x["end"]).alias("reached")), lambda s: s["hit"])
    names = (same.select("k1", "k2", F.explode("texts").alias("text_id")).join(items, "text_id")
             .groupBy("k1", "k2").agg(F.array_sort(F.collect_set("item")).alias("items")))
    result = same.select("k1", "k2", "spans", n_hit.alias("n_hit")).join(names, ["k1", "k2"])
    every_row = hits.select(*keys, "n_words", F.explode(F.sequence(F.lit(1), F.col("n_rows"))).alias("row")).drop("row")
    return every_row.join(result, ["k1", "k2"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def audit_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document comes from benchmark items, and a digest of these items."""
    found = benchmark_overlap(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
