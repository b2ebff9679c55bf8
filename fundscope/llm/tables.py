"""Reading tables, cutting lineage, and running totals that no single key can overload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.session import checkpoint_root


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder.

    Later steps read the stored rows, so a lost executor costs no more than a
    reread. Spark removes the files once nothing refers to them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def learning_fold(doc_id: str, folds: int, held_out: int) -> Column:
    """True for rows to learn from: crc32 of the id's text, modulo ``folds``, is not ``held_out``."""
    fold = F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))
    return F.coalesce(fold != held_out, F.lit(True))


def running_start(df: DataFrame, keys: list[str], order: list[str], amount: str, bins: str, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``amount`` over the rows before this one within its ``keys``.

    Rows are ordered by the integer column ``bins`` and then by ``order``.
    Totals of whole bins are added up first and each bin is then summed on its
    own, so a key that holds most rows is spread over as many tasks as it has
    bins. ``keys`` must not be null.
    """
    bin_total, bin_start = f"{out}_bin_total", f"{out}_bin_start"
    totals = df.groupBy(*keys, bins).agg(F.sum(amount).alias(bin_total))
    before = Window.partitionBy(*keys).orderBy(bins).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn(bin_start, F.coalesce(F.sum(bin_total).over(before), F.lit(0))).drop(bin_total)
    within = Window.partitionBy(*keys, bins).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.join(starts, [*keys, bins])
            .withColumn(out, (F.col(bin_start) + F.coalesce(F.sum(amount).over(within), F.lit(0))).cast("long"))
            .drop(bin_start))
