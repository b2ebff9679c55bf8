"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's input, so a run that
loses executors repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundscope.llm.near_duplicates import keep_one_of_each_class
from fundscope.llm.quality_rules import keep_by_quality_rules
from fundscope.llm.repeated_passages import cut_repeated_passages
from fundscope.llm.sequence_packing import pack_documents
from fundscope.llm.source_mixing import mix_documents
from fundscope.session import new_work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose length, repetition and compression are those of prose."""
    return keep_by_quality_rules(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of copies and near copies."""
    return keep_one_of_each_class(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds."""
    return cut_repeated_passages(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mix_documents(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the documents' pieces and their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mixing", source_mixing),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed pieces of ``documents`` after all stages."""
    work, docs = new_work_dir(spark, "corpus"), spark.read.parquet(f"{tables_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{work}/{i}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
