"""The language of a text: averaged vectors of hashed byte n-grams, a linear softmax, and calibrated rejection."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.functions.shipping import ship_by_value
from fundscope.llm.subword_vectors import Features, SubwordModel, labelled_sample, train
from fundscope.llm.tables import learning_fold, read_table

ship_by_value(__name__)

FEATURES = Features(byte_sizes=(2, 3, 4), lower=True)
SAMPLE_ROWS = 2400
UNKNOWN = "und"


def train_language_model(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> SubwordModel:
    """Learns ``lang`` from at most about ``sample_rows`` documents, evenly over the languages; null ones take no part."""
    return train(labelled_sample(documents.select("doc_id", "text", "lang"), "lang", sample_rows), "lang", "text", FEATURES)


def with_language(documents: DataFrame, model: SubwordModel, text: str = "text", out: str = "language") -> DataFrame:
    """Adds the struct ``out``: ``lang``, its probability ``score``, and ``accepted``.

    ``lang`` is the likeliest learned language, or ``und`` with score 0 where
    the text is null or has no letter. ``accepted`` is false where the score is
    lower than nearly all right answers had on rows held back in training: such
    texts are short, mixed, or in no learned language.
    """
    names = np.array([UNKNOWN if c is None else c for c in model.classes], object)

    def best(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            p = model.probabilities(texts)
            top = p.argmax(axis=1)
            yield pa.StructArray.from_arrays([pa.array(names[top], pa.string()), pa.array(p.max(axis=1), pa.float64())],
                                             ["lang", "score"])

    found = F.arrow_udf(best, "struct<lang string, score double>").asNondeterministic()(F.col(text))
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return (documents.withColumn(out, found)
            .withColumn(out, F.struct(F.when(lettered, F.col(out).lang).otherwise(UNKNOWN).alias("lang"),
                                      F.when(lettered, F.col(out).score).otherwise(0.0).alias("score")))
            .withColumn(out, F.col(out).withField("accepted", (F.col(out).lang != UNKNOWN) & (F.col(out).score >= model.accept_from))))


def detect_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that state one."""
    documents = read_table(spark, tables_dir, "documents")
    learn = learning_fold("doc_id", 3, 1)
    found = with_language(documents.select("doc_id", "text"), train_language_model(documents.filter(learn)))
    return found.select("doc_id", (~learn).alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"), F.col("language.accepted").alias("accepted"))
