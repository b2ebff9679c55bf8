"""Which web pages to take in by their address: listed rules first, a learned score for the rest.

The score is a logistic regression on hashed character n-grams of host and
path. It is trained from a small labelled table of addresses by a fold in SQL
over its rows and applied as a column expression, so no Python runs in tasks.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.tables import read_table

# Invented host names that show the kinds of pages a text corpus leaves out: advertising, betting, adult, pills, spam.
BLOCKED_NAMES = """
banner-ads ads-server adserver click-track tracking-ads best-casino online-casino casino-games win-big sport-bets
bets-today free-spins free-betting adult-video adult-chat adult-dating xxx-movies porn-tube buy-pills cheap-meds
diet-pills cheap-watches seo-spam spam-links link-farm spam-posts payday-loans hot-singles
""".split()
KEPT_NAMES = """
city-library history-museum gardening-notes morning-news science-letters open-courses weather-station home-kitchen
river-hiking parliament-records code-garden train-times university-press poetry-archive school-physics mother-tongue
the-other-review northern-lights medical-journal local-theatre street-maps bird-watchers then-and-there
nation-statistics translation-forum ocean-station county-hospital thousand-stories
""".split()
# What surrounds a name, dealt alike to both lists so that the names alone tell them apart.
FORMS = ("https://www.{}.example.com/en/1", "http://{}.example.net/de/2.html", "https://m.{}.example.org/fr/3/", "http://blog.{}.example.com/es/4",
         "https://{}.example.org/en/5", "http://www.{}.example.net/fr/6/", "https://{}.example.com/news/7.html")

BUCKETS = 1 << 15
GRAM = 4
BLOCK_FROM = 2 / 3  # a good page left out costs as much as two poor ones taken in
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of an address; both empty where it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, parts, i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that covers an address and its verdict, or nulls.

    A rule is a host, which stands for its subdomains as well, and the start of
    a path. Of two rules of one length the one with the longer host wins.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: (len(r[0]), r[0].index("/"))):
        domain, slash, start = text.partition("/")
        covers = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        rule, verdict = F.when(covers, text).otherwise(rule), F.when(covers, says).otherwise(verdict)
    return rule, verdict


def _gram_buckets(host: Column, path: Column) -> Column:
    shape = F.regexp_replace(F.concat(F.lit("//"), host, path), "[0-9]+", "0")  # page numbers say nothing
    grams = F.regexp_extract_all(shape, F.lit(f"(?s)(?=(.{{{GRAM}}}))"), F.lit(1))
    return F.transform(grams, lambda g: F.pmod(F.xxhash64(g), F.lit(BUCKETS)).cast("int"))


def train_url_weights(labelled: DataFrame, epochs: int = 150, rate: float = 2.0, decay: float = 0.002) -> list[float]:
    """Weights of a logistic regression by n-gram bucket, learned from the columns ``url`` and ``blocked``.

    Weights are kept as a multiple of each labelled address during gradient
    descent, which is shorter than a weight for each bucket. The table must be
    small, as one task passes over all its rows, in the order of their hashes.
    Rows with nulls are left out; without rows all weights are 0.
    """
    host, path = url_parts(F.col("url"))
    buckets = _gram_buckets(host, path)
    rows = (labelled.dropna(subset=["url", "blocked"])
            .select(F.struct(F.xxhash64("url").alias("at"), "url", F.col("blocked").cast("double").alias("y"), buckets.alias("x")).alias("row"))
            .filter(F.size("row.x") > 0).agg(F.array_sort(F.collect_list("row")).alias("rows")).filter(F.size("rows") > 0))

    def alike(a: Column, b: Column) -> Column:
        shared = F.aggregate(a.x, F.lit(0.0), lambda s, i: s + F.size(F.filter(b.x, lambda j: i == j)))
        return shared / F.sqrt(F.size(a.x).cast("double") * F.size(b.x))

    def learn(share: Column, i: Column) -> Column:
        score = F.aggregate(F.zip_with(share, F.get("alike", i), lambda v, k: v * k), F.lit(0.0), lambda a, b: a + b)
        error = F.get("rows", i).y - 1 / (1 + F.exp(-score))
        return F.transform(F.array(error), lambda e: F.transform(share, lambda v, j: v * (1 - decay) + F.when(i == j, rate * e).otherwise(0.0)))[0]

    each = F.sequence(F.lit(0), F.size("rows") - 1)
    start = F.transform("rows", lambda _: F.lit(0.0))
    fold = F.aggregate(F.sequence(F.lit(1), F.lit(epochs)), start, lambda share, _: F.aggregate(each, share, learn))
    learned = (rows.withColumn("alike", F.transform("rows", lambda a: F.transform("rows", lambda b: alike(a, b))))
               .select(F.explode(F.arrays_zip(fold.alias("share"), F.col("rows").alias("row"))).alias("r"))
               .select(F.explode("r.row.x").alias("bucket"), (F.col("r.share") / F.sqrt(F.size("r.row.x"))).alias("w"))
               .groupBy("bucket").agg(F.sum("w").alias("w")))
    weights = [0.0] * BUCKETS
    for bucket, weight in learned.collect():  # at most one row for each bucket
        weights[bucket] = weight
    return weights


def blocked_probability(host: Column, path: Column, weights: list[float]) -> Column:
    """The probability that an address is one to leave out; 0.5 for an empty one."""
    table = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    buckets = _gram_buckets(host, path)
    total = F.aggregate(buckets, F.lit(0.0), lambda s, b: s + F.get(table, b))
    return 1 / (1 + F.exp(-total / F.sqrt(F.greatest(F.size(buckets), F.lit(1)))))


def example_urls(spark: SparkSession) -> DataFrame:
    """The small labelled table that the filter learns from unless another is given."""
    rows = [(FORMS[i % len(FORMS)].format(name), blocked)
            for names, blocked in ((BLOCKED_NAMES, True), (KEPT_NAMES, False)) for i, name in enumerate(names)]
    return spark.createDataFrame(rows, "url string, blocked boolean")


def with_url_verdict(pages: DataFrame, weights: list[float], rules: tuple[tuple[str, str], ...] = RULES, url: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``blocked_score``; all rows stay.

    The longest rule that covers the address decides. Where none does, the
    address is blocked if its learned score is over ``BLOCK_FROM``. Addresses that are
    null or have no ``://`` have nothing against them and are allowed.
    """
    host, path = url_parts(F.col(url))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("blocked_score") > BLOCK_FROM, "block").otherwise("allow")
    return (pages.withColumns({"host": host, "path": path})
            .withColumns({"rule": rule, "blocked_score": blocked_probability(F.col("host"), F.col("path"), weights)})
            .withColumn("verdict", F.coalesce(verdict, learned)))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return with_url_verdict(pages, train_url_weights(example_urls(spark))).select(
        "page_id", "host", "path", "rule", "verdict", "blocked_score")
