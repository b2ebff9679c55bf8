"""Matching proposals as they arrive.

Proposals are read as a file stream; the project index and the prepared
projects are static. Every micro-batch is matched exactly like the batch job
and written to its own folder ``batch=<id>`` (overwritten if the batch runs
again), so together with the stream checkpoint each proposal is written once,
however late it arrives: no watermark drops late rows, because matching needs
no state across proposals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundscope.plans.matching import proposal_vectors, top_matches
from fundscope.plans.prepare import NOTEBOOK, prepare_projects_from
from fundscope.sources.raw import read_raw_tables, read_table
from fundscope.session import file_stream, path_exists, stable_work_dir
from fundscope.sources.vector_index import load_project_index

MATCH_KEY_COLUMNS = ["query_id", "rank", "projectID", "similarity"]


def start_matching_stream(proposals_stream: DataFrame, index: DataFrame, out_dir: str, checkpoint: str,
                          n: int = 10, available_now: bool = True, project_ids: DataFrame | None = None):
    """Start the streaming query; returns the running ``StreamingQuery``.

    ``project_ids`` holds one row per prepared project row; when given, ranked
    ids are joined to it exactly as the batch match joins the prepared rows
    (ids without a row vanish, ids with several rows repeat).
    """
    index = index.persist()
    if project_ids is not None:
        project_ids = project_ids.persist()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        matches = top_matches(proposal_vectors(batch), index, n)
        if project_ids is not None:
            matches = matches.join(project_ids, "projectID").select(*MATCH_KEY_COLUMNS)
        matches.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch={batch_id}")

    writer = (proposals_stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_matches(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything the stream has written so far."""
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], "query_id bigint, rank int, projectID bigint, similarity double")
    return spark.read.parquet(out_dir).select(*MATCH_KEY_COLUMNS)


def stream_proposal_matches(spark: SparkSession, tables_dir: str, n: int = 10,
                            state_dir: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Run the proposal stream over everything available and return all written matches.

    State lives under ``state_dir`` (by default a folder of the shared
    checkpoint root fixed by the input folder), so a rerun resumes where the
    last one stopped and never writes a proposal twice.
    """
    base = tables_dir.rstrip("/")
    state_dir = state_dir or stable_work_dir(spark, "proposal-stream", base)
    index = load_project_index(read_table(spark, base, "project_vectors"))
    schema = read_table(spark, base, "proposals").schema
    stream = file_stream(spark, f"{base}/proposals.parquet", schema, files_per_batch)
    prepared = prepare_projects_from(read_raw_tables(spark, base), NOTEBOOK).select("projectID")
    query = start_matching_stream(stream, index, f"{state_dir}/out", f"{state_dir}/checkpoint", n,
                                  project_ids=prepared)
    try:
        query.awaitTermination()
    finally:  # the stream kept both in memory
        index.unpersist()
        prepared.unpersist()
    return read_matches(spark, f"{state_dir}/out")
