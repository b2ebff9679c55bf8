"""Finding projects by the words of a proposal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundscope.operators.keyword_index import search_words, update_word_index
from fundscope.plans.index_build import project_embedding_text
from fundscope.session import stable_work_dir
from fundscope.sources.raw import read_table


def project_keyword_search(spark: SparkSession, tables_dir: str, index_dir: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` projects that best match the words of every proposal, for exact terms that similarity of meaning misses.

    The word index is kept under the shared checkpoint folder, or in
    ``index_dir``; a rerun indexes only new and changed project texts.
    """
    index_dir = index_dir or stable_work_dir(spark, "word-index", tables_dir)
    current = update_word_index(project_embedding_text(spark, tables_dir), index_dir)
    return search_words(read_table(spark, tables_dir, "proposals").select("query_id", "text"), index_dir, current, k)
