"""Building the project vector index and matching proposal texts against it.

The index is stored as committed chunk folders under one index folder, each
row carrying ``(projectID, text_hash, embedding, model)``. A build embeds
only the projects whose current text has no stored vector yet, in chunks that
are each written in one job: after a stop the committed chunks are kept and
the next build resumes with the rest, and a project whose text changed gets a
new vector (its hash no longer matches the stored one).
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.functions.expressions import is_blank, vector_norm
from fundscope.operators.encoders import DEFAULT_ENCODER
from fundscope.plans.matching import top_matches
from fundscope.plans.prepare import NOTEBOOK, prepare_projects_from
from fundscope.session import checkpoint_root, list_dirs, new_work_dir, path_exists, stable_work_dir
from fundscope.sources.raw import read_raw_tables, read_table
from fundscope.sources.vector_index import IndexValidationError

CHUNK_ROWS = 200_000


def embedding_text(projects: DataFrame) -> DataFrame:
    """One text per project: title, a space, objective, a space, then its terms joined by spaces.

    Missing parts are empty, null terms are skipped, and both separating
    spaces always remain. A project's rows can differ, as corrections do: the
    first in input order (``src_order``) gives the text.
    """
    terms = F.array_join(F.coalesce(F.col("sciVocTopics"), F.array().cast("array<string>")), " ")
    text = F.concat_ws(" ", F.coalesce(F.col("title"), F.lit("")),
                       F.coalesce(F.col("objective"), F.lit("")), terms)
    order = F.struct("src_order", text) if "src_order" in projects.columns else text
    return projects.groupBy("projectID").agg(F.min_by(text, order).alias("text"))


def project_embedding_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text every prepared project is embedded from."""
    return embedding_text(prepare_projects_from(read_raw_tables(spark, tables_dir), NOTEBOOK, keep_order=True))


def _chunks(spark: SparkSession, index_dir: str) -> list[str]:
    return [d for d in list_dirs(spark, f"{index_dir.rstrip('/')}/chunks")
            if path_exists(spark, f"{d}/_SUCCESS")]


def stored_vectors(spark: SparkSession, index_dir: str) -> DataFrame | None:
    """All committed vectors of an index folder, or None when it has none."""
    chunks = _chunks(spark, index_dir)
    return spark.read.parquet(*chunks) if chunks else None


def build_index(texts: DataFrame, index_dir: str, encoder=DEFAULT_ENCODER,
                chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Embed the texts that have no stored vector yet and return the current index.

    Returns ``(projectID, embedding, model)``, one row per project of
    ``texts``. An index folder holding another encoder's vectors is refused.
    """
    spark = texts.sparkSession
    # Stored once in the shared checkpoint folder: every later step sees the same texts and none prepares them again.
    checkpoint_root(spark)
    hashed = texts.withColumn("text_hash", F.sha2(F.col("text"), 256)).checkpoint()
    stored = stored_vectors(spark, index_dir)
    if stored is not None:
        models = [r["model"] for r in stored.select("model").distinct().limit(2).collect()]
        if models and models != [encoder.name]:
            raise IndexValidationError(f"index at {index_dir} holds vectors of {models}, not {encoder.name!r}")
        todo = hashed.join(stored.select("projectID", "text_hash"), ["projectID", "text_hash"], "left_anti")
    else:
        todo = hashed
    n_todo = todo.count()
    if n_todo:
        n_chunks = max(1, math.ceil(n_todo / chunk_rows))
        run, pending = uuid.uuid4().hex[:8], new_work_dir(spark, "pending-texts")
        chunk_of = F.pmod(F.xxhash64("projectID"), F.lit(n_chunks)).cast("int")
        # Written once in a folder for each chunk, so that a chunk's job reads its own texts only.
        (todo.withColumn("chunk", chunk_of).repartitionByRange("chunk", "projectID")
         .write.partitionBy("chunk").parquet(pending))
        # Every chunk is embedded; each is its own job, so a stop loses at most one.
        for i in range(n_chunks):
            part = spark.read.parquet(pending).filter(F.col("chunk") == i)
            embedded = encoder.transform(part, "text", "embedding").select(
                "projectID", "text_hash", "embedding", F.lit(encoder.name).alias("model"))
            embedded.write.mode("overwrite").parquet(f"{index_dir.rstrip('/')}/chunks/{run}-{i:05d}")
    stored = stored_vectors(spark, index_dir)
    current = hashed.join(stored, ["projectID", "text_hash"], "inner").dropDuplicates(["projectID"])
    return current.select("projectID", "embedding", "model")


def build_project_index(spark: SparkSession, tables_dir: str, index_dir: str | None = None,
                        encoder=DEFAULT_ENCODER) -> DataFrame:
    """Embed every prepared project's text and keep one vector per project with the encoder name."""
    index_dir = index_dir or stable_work_dir(spark, "project-index", tables_dir, encoder.name)
    return build_index(project_embedding_text(spark, tables_dir), index_dir, encoder)


def match_texts(proposals: DataFrame, index: DataFrame, encoder=DEFAULT_ENCODER, n: int = 10) -> DataFrame:
    """Embed non-blank proposal texts with the index's encoder and rank indexed projects.

    Fails when the index was built by another encoder.
    """
    models = [r["model"] for r in index.select("model").distinct().limit(2).collect()]
    if models and models != [encoder.name]:
        raise IndexValidationError(f"index built by {models}, proposals encoded by {encoder.name!r}")
    queries = encoder.transform(proposals.filter(~is_blank("text")).select("query_id", "text"),
                                "text", "embedding")
    queries = queries.select("query_id", "embedding", vector_norm("embedding").alias("norm"))
    idx = index.select("projectID", "embedding", vector_norm("embedding").alias("norm"))
    return top_matches(queries, idx, n)


def match_proposal_texts(spark: SparkSession, tables_dir: str, n: int = 10,
                         encoder=DEFAULT_ENCODER) -> DataFrame:
    """Rank funded projects for every proposal text through the project index."""
    index = build_project_index(spark, tables_dir, encoder=encoder)
    proposals = read_table(spark, tables_dir, "proposals")
    return match_texts(proposals, index, encoder, n)
