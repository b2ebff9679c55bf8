"""A learned quality score for texts: averaged vectors of hashed words and byte n-grams, and a softmax."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.functions.shipping import ship_by_value
from fundscope.llm.subword_vectors import Features, SubwordModel, labelled_sample, train
from fundscope.llm.tables import learning_fold, read_table

ship_by_value(__name__)

FEATURES = Features(byte_sizes=(3, 5), word_sizes=(1, 2), repeats=True)
SAMPLE_ROWS = 3000


def train_quality_model(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> SubwordModel:
    """Learns ``labels.quality`` from at most about ``sample_rows`` labelled documents, half of each value.

    Documents without a label, or with a null one, take no part.
    """
    chosen = labelled_sample(labels.select("doc_id", "quality").distinct(), "quality", sample_rows)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by the sample's size
    return train(sample, "quality", "text", FEATURES)


def with_quality_score(documents: DataFrame, model: SubwordModel, text: str = "text", out: str = "score") -> DataFrame:
    """Adds ``out``: the probability, 0 to 1, that the text is of quality 1.

    Null and empty texts get the model's prior. Where nothing was labelled the
    score is 0.5 throughout.
    """
    good = model.classes.index(1) if 1 in model.classes else None

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            if good is None:
                yield pa.array([0.5 if model.classes == [None] else 0.0] * len(texts), pa.float64())
            else:
                yield pa.array(model.probabilities(texts)[:, good], pa.float64())

    return documents.withColumn(out, F.arrow_udf(scores, "double").asNondeterministic()(F.col(text)))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    learn = learning_fold("doc_id", 3, 1)
    model = train_quality_model(documents.filter(learn), read_table(spark, tables_dir, "labels").filter(learn))
    return with_quality_score(documents, model).select(
        "doc_id", (~learn).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
