"""Ranking by text similarity combined with overlap of science terms.

A proposal's terms are the science-vocabulary titles that occur in its text
as whole word sequences (found by an equi-join of the text's word n-grams
with the vocabulary, not by scanning the vocabulary per text). A project's
terms are its vocabulary titles. The score is

    score = (1 - w) * cosine + w * jaccard(proposal terms, project terms)

and the top ``n`` by score are exact: every project is scored for every
proposal, block by block, and only the best of a block become rows. So a term
that a large part of all projects carries costs no more rows than a rare one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.functions.expressions import is_blank
from fundscope.plans.matching import proposal_vectors, top_matches
from fundscope.sources.raw import read_raw, read_table
from fundscope.sources.vector_index import load_project_index

def _normal(c):
    return F.lower(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))


def project_term_sets(scivoc: DataFrame) -> DataFrame:
    """Distinct normalised terms per project: ``(projectID, term)``."""
    return (scivoc.filter(F.col("euroSciVocTitle").isNotNull())
            .select("projectID", _normal(F.col("euroSciVocTitle")).alias("term"))
            .filter(F.col("term") != "").dropDuplicates())


def text_terms(texts: DataFrame, vocabulary: DataFrame, max_words: int | None = None) -> DataFrame:
    """Vocabulary terms occurring in each text as whole word sequences: ``(query_id, term)``.

    Word sequences are generated up to the length of the longest vocabulary
    term (measured when ``max_words`` is not given), since longer ones cannot
    match.
    """
    if max_words is None:
        longest = vocabulary.agg(F.max(F.size(F.split("term", " ")))).first()[0]
        max_words = max(1, longest or 1)
    words = texts.select("query_id", F.split(_normal(F.regexp_replace("text", r"[^\p{L}\p{N}\s]", " ")),
                                             " ").alias("w"))
    # every word sequence of 1..max_words words, built inside the array so a
    # text's words are not copied once per position
    per_length = F.transform(F.sequence(F.lit(1), F.lit(max_words)), lambda k: F.transform(
        F.sequence(F.lit(1), F.size("w")), lambda i: F.array_join(F.slice("w", i, k), " ")))
    grams_of_text = F.when(F.size("w") > 0, F.flatten(per_length)).otherwise(F.array().cast("array<string>"))
    grams = (words.select("query_id", F.explode(grams_of_text).alias("term"))
             .filter(F.col("term") != ""))
    return grams.join(vocabulary, "term", "left_semi").dropDuplicates()


def weighted_matches(proposals: DataFrame, index: DataFrame, scivoc: DataFrame, n: int = 10,
                     weight: float = 0.3) -> DataFrame:
    """Top ``n`` projects per proposal by the combined score."""
    queries = proposal_vectors(proposals)
    terms = project_term_sets(scivoc)
    vocab = terms.select("term").distinct()
    q_terms = text_terms(proposals.filter(~is_blank("text")).join(queries.select("query_id"), "query_id",
                                                                  "left_semi"), vocab)
    queries = queries.join(q_terms.groupBy("query_id").agg(F.collect_list("term").alias("terms")), "query_id", "left")
    projects = index.join(terms.groupBy("projectID").agg(F.collect_list("term").alias("terms")), "projectID", "left")
    best = top_matches(queries, projects, n, left_terms="terms", right_terms="terms", term_weight=weight).select("query_id", "projectID")
    q = queries.select("query_id", F.col("embedding").alias("qv"), F.col("norm").alias("qn"), F.col("terms").alias("qt"))
    p = projects.select("projectID", F.col("embedding").alias("pv"), F.col("norm").alias("pn"), F.col("terms").alias("pt"))
    dot = F.aggregate(F.zip_with("qv", "pv", lambda a, b: a.cast("double") * b.cast("double")),
                      F.lit(0.0), lambda s, x: s + x)
    shared = F.size(F.array_intersect("qt", "pt"))
    scored = (best.join(q, "query_id").join(p, "projectID")
              .select("query_id", "projectID",
                      F.when((F.col("qn") > 0) & (F.col("pn") > 0), dot / (F.col("qn") * F.col("pn")))
                      .otherwise(0.0).alias("similarity"),
                      F.when(shared > 0, shared / (F.size("qt") + F.size("pt") - shared)).otherwise(0.0).alias("term_overlap")))
    scored = scored.withColumn("score", (1 - weight) * F.col("similarity") + weight * F.col("term_overlap"))
    w = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("projectID"))
    return (scored.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
            .select("query_id", "rank", "projectID", "score", "similarity", "term_overlap"))


def topic_weighted_matches(spark: SparkSession, tables_dir: str, n: int = 10, weight: float = 0.3) -> DataFrame:
    """Rank projects for every proposal by text similarity combined with science-term overlap."""
    base = tables_dir.rstrip("/")
    index = load_project_index(read_table(spark, base, "project_vectors"))
    proposals = read_table(spark, base, "proposals")
    return weighted_matches(proposals, index, read_raw(spark, base, "euroscivoc"), n, weight)
