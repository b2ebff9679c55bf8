"""The register of organisations: which entries are one legal body."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundscope.operators.record_linkage import linked_records
from fundscope.sources.raw import read_table


def organisation_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legal bodies registered under several organisation ids, so that their participations can be counted together."""
    return linked_records(read_table(spark, tables_dir, "registrations"))
