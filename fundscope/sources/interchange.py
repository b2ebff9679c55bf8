"""Comma-separated interchange files of the prepared tables.

Written with a header and no row-number column; fields with commas, quotes
or newlines are quoted with doubled quotes and white space is kept. Lists and
lists of structs are written as JSON text (``[10,30]``, ``["optics"]``,
``[{"projectID":1,...}]``); an empty list is ``[]`` and a missing list an
empty field. Every output is a folder of part files written in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROLE_LISTS = ["coordinator", "participant", "thirdParty", "associatedPartner"]
_ID_LIST = r"^\[\s*(-?[0-9]+(\s*,\s*-?[0-9]+)*)?\s*\]$"


def _writer(df: DataFrame):
    return (df.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
            .option("quoteAll", False).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").option("lineSep", "\n"))


def lists_as_json(df: DataFrame) -> DataFrame:
    """Replace every array column by its JSON text (null stays null)."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        exprs.append(c.alias(f.name))
    return df.select(*exprs)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header, nested values as JSON text."""
    _writer(lists_as_json(df)).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a written CSV folder back with every value as text."""
    return (spark.read.option("header", True).option("multiLine", True).option("quote", '"')
            .option("escape", '"').option("inferSchema", False)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def decode_id_list(c: str) -> F.Column:
    """List text to ``array<bigint>``; empty, null or anything but a list of integers gives ``[]``."""
    text = F.col(c)
    parsed = F.when(text.rlike(_ID_LIST), F.from_json(text, "array<bigint>"))
    return F.coalesce(parsed, F.array().cast("array<bigint>"))


def load_project_file(spark: SparkSession, path: str) -> DataFrame:
    """The exported project file with its four role lists decoded to id lists."""
    df = read_csv_text(spark, path)
    return df.select(F.col("projectID").try_cast("bigint").alias("projectID"),
                     *[decode_id_list(r).alias(r) for r in ROLE_LISTS],
                     F.col("n_organisations").try_cast("bigint").alias("n_organisations"))
