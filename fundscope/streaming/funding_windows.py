"""Weekly totals of the money paid out, kept while payment messages arrive late, repeated and out of order.

Every micro-batch writes its payments by week, and then counts the weeks it
touched anew from all stored payments of these weeks. A message sent again has
the same payment time, so its copy lies in the same week and counts once, however
much later it comes. Other weeks are not read. A batch that runs again after a
stop overwrites its own folders, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.functions.expressions import exact_money_sum, parse_money
from fundscope.session import file_stream, list_dirs, path_exists, stable_work_dir

LATEST_DAYS = 60
TOTALS = "week_start date, n_payments bigint, total_amount double"


def _batches(spark: SparkSession, table: str, up_to: int | None = None) -> list[str]:
    """The committed batch folders of a table, those after ``up_to`` left out."""
    folders = [d for d in list_dirs(spark, table) if path_exists(spark, f"{d}/_SUCCESS")]
    return [d for d in folders if up_to is None or int(d.rsplit("=", 1)[1]) <= up_to]


def read_weekly_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest totals of every week: ``week_start``, ``n_payments``, ``total_amount``."""
    folders = _batches(spark, f"{state_dir}/totals")
    if not folders:
        return spark.createDataFrame([], TOTALS)
    rows = spark.read.option("basePath", f"{state_dir}/totals").parquet(*folders)
    latest = rows.groupBy("week_start").agg(F.max_by(F.struct("n_payments", "total_amount"), "batch").alias("t"))
    return latest.select("week_start", "t.*")


def read_late_payments(spark: SparkSession, state_dir: str, schema: str = "payment_id bigint") -> DataFrame:
    """Payments that came too late to be counted, each once."""
    folders = _batches(spark, f"{state_dir}/late")
    return spark.read.parquet(*folders).dropDuplicates(["payment_id"]) if folders else spark.createDataFrame([], schema)


def start_funding_stream(payments: DataFrame, state_dir: str, late_after_days: int = LATEST_DAYS):
    """Start counting a stream of ``payments`` into the tables ``totals``, ``payments`` and ``late`` under ``state_dir``.

    A payment sent more than ``late_after_days`` after it was paid is set aside.
    Missing and unreadable amounts count as payments of 0.
    """
    late = F.col("sentAt") > F.col("paidAt") + F.make_dt_interval(F.lit(late_after_days))

    def count(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        folder = lambda table: f"{state_dir}/{table}/batch={number:09d}"
        batch.filter(late).dropDuplicates(["payment_id"]).write.mode("overwrite").parquet(folder("late"))
        week = F.trunc("paidAt", "week").alias("week_start")
        counted = batch.filter(~late).select("payment_id", week, parse_money("amount").alias("amount")).dropDuplicates(["payment_id"])
        counted.repartition("week_start").write.mode("overwrite").partitionBy("week_start").parquet(folder("payments"))
        # Weeks are few: one for each seven days that the batch spans.
        touched = [r.week_start for r in batch.filter(~late).select(week).distinct().collect()]
        if not touched:
            return
        stored = spark.read.option("basePath", f"{state_dir}/payments").schema("payment_id bigint, amount double, batch int, week_start date").parquet(*_batches(spark, f"{state_dir}/payments", number))
        once = stored.filter(F.col("week_start").isin(touched)).dropDuplicates(["week_start", "payment_id"])
        totals = once.groupBy("week_start").agg(F.count("*").alias("n_payments"), F.coalesce(exact_money_sum("amount"), F.lit(0.0)).alias("total_amount"))
        totals.write.mode("overwrite").parquet(folder("totals"))

    return payments.writeStream.foreachBatch(count).option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start()


def stream_funding_windows(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Read all payments that have arrived as a stream and return the money paid out in every week."""
    path = f"{tables_dir.rstrip('/')}/payments.parquet"
    state_dir = state_dir or stable_work_dir(spark, "funding-windows", path)
    start_funding_stream(file_stream(spark, path, spark.read.parquet(path).schema), state_dir).awaitTermination()
    return read_weekly_totals(spark, state_dir)
