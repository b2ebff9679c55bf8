"""The project vector index: one row per project with its embedding and encoder name.

Stored as a columnar table ``(projectID, embedding array<float>, model)``.
Loading validates it before any matching uses it: one encoder, one width and
only finite numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.functions.expressions import vector_norm


class IndexValidationError(ValueError):
    """The vector index cannot be used for matching."""


def _bad_element(v):
    return F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))


def index_stats(vectors: DataFrame, vec: str = "embedding", model: str | None = "model") -> dict:
    """One aggregation pass over the index: models, widths and malformed rows."""
    aggs = [F.min(F.size(vec)).alias("min_width"), F.max(F.size(vec)).alias("max_width"),
            F.count_if(F.col(vec).isNull() | _bad_element(F.col(vec))).alias("n_bad"),
            F.count(F.lit(1)).alias("n_rows")]
    if model:
        aggs += [F.min(model).alias("min_model"), F.max(model).alias("max_model"),
                 F.count_if(F.col(model).isNull()).alias("n_null_model")]
    return vectors.agg(*aggs).first().asDict()


def validate_index(vectors: DataFrame, expected_model: str | None = None,
                   expected_width: int | None = None) -> dict:
    """Check one model (equal to ``expected_model`` when given), one width and finite values.

    Returns the statistics; raises :class:`IndexValidationError` otherwise.
    """
    s = index_stats(vectors)
    if s["n_rows"] == 0:
        return s
    if s["n_null_model"] or s["min_model"] != s["max_model"]:
        raise IndexValidationError(
            f"index rows carry more than one model ({s['min_model']!r} .. {s['max_model']!r})")
    if expected_model is not None and s["min_model"] != expected_model:
        raise IndexValidationError(
            f"index was built by {s['min_model']!r}, expected {expected_model!r}")
    if s["min_width"] != s["max_width"]:
        raise IndexValidationError(f"index vectors differ in width ({s['min_width']}..{s['max_width']})")
    if expected_width is not None and s["min_width"] != expected_width:
        raise IndexValidationError(f"index width {s['min_width']} differs from {expected_width}")
    if s["n_bad"]:
        raise IndexValidationError(f"{s['n_bad']} index vectors hold null or non-finite values")
    return s


def load_project_index(vectors: DataFrame, expected_model: str | None = None,
                       expected_width: int | None = None, with_stats: bool = False, distinct: bool = True):
    """Validated index, one row per project id, with the vector's Euclidean ``norm``.

    Rows repeating a project id are copies of each other, so any one is kept.
    With ``with_stats`` the validation statistics (rows, width, model) are
    returned as well, so callers need not scan the index again to size work.
    The ranking drops copies among its candidates, so for it ``distinct`` can be
    false, which saves a shuffle of all vectors.
    """
    stats = validate_index(vectors, expected_model, expected_width)
    index = vectors.select("projectID", "embedding", "model")
    if distinct:
        index = index.dropDuplicates(["projectID"])
    index = index.withColumn("norm", vector_norm("embedding"))
    return (index, stats) if with_stats else index


def read_project_index(spark, path: str, expected_model: str | None = None) -> DataFrame:
    """Load and validate an index stored at ``path``."""
    return load_project_index(spark.read.parquet(path), expected_model)


def save_project_index(index: DataFrame, path: str) -> None:
    """Write an index as ``(projectID, embedding, model)``."""
    index.select("projectID", "embedding", "model").write.mode("overwrite").parquet(path)
