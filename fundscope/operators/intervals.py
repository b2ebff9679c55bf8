"""Joins and counts over time: the state known at a moment, and what runs at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(moments: DataFrame, versions: DataFrame, key: str, at: str, since: str, order: str, values: list[str]) -> DataFrame:
    """Adds to every moment the version of its ``key`` known then: ``since`` and ``values``, all from one row.

    That is the version with the latest ``since`` at or before ``at``, of equal
    ones the last by ``order``; versions without ``since`` are never used.
    Without such a version all are null. Rows are ordered within one key and
    month, and months pass on their last version, so a key with many rows is
    spread over as many tasks as it has months.
    """
    month = lambda c: F.date_trunc("month", F.col(c)).cast("timestamp_ntz").alias("_month")
    known = versions.filter(F.col(since).isNotNull()).select(
        key, month(since), F.col(since).alias("_time"), F.lit(0).alias("_side"), F.col(order).alias("_order"),
        F.struct(since, *values).alias("_state"))
    asked = moments.select(key, month(at), F.col(at).alias("_time"), F.lit(1).alias("_side"), F.struct(*moments.columns).alias("_moment"))
    events = known.unionByName(asked, allowMissingColumns=True)
    last_of_month = F.max_by("_state", F.when(F.col("_side") == 0, F.struct("_time", "_order")))
    before = Window.partitionBy(key).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy(key, "_month").agg(last_of_month.alias("_last"))
               .select(key, "_month", F.last("_last", ignorenulls=True).over(before).alias("_carried")))
    within = Window.partitionBy(key, "_month").orderBy("_time", "_side", "_order").rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("_within", F.last("_state", ignorenulls=True).over(within)).filter(F.col("_side") == 1)
    state = F.coalesce("_within", "_carried")
    return (found.join(carried, [key, "_month"]).select("_moment", state.alias("_state"))
            .select("_moment.*", *[F.col(f"_state.`{c}`").alias(c) for c in [since, *values]]))


def concurrent(spans: DataFrame, key: str, start: str, end: str, amount: str) -> DataFrame:
    """What every ``key`` carries at the same time: ``from_day``, ``to_day``, ``n`` and the sum of ``amount``.

    Each span counts from ``start`` to ``end``, both included. Starts and ends
    are added up by day and then along the days, so a key with many spans costs
    no more than one row a day. Days without a span give no row.
    """
    change = lambda day, sign: F.struct(day.alias("from_day"), F.lit(sign).alias("n"), (F.col(amount) * sign).cast("decimal(38,6)").alias("amount"))
    changes = spans.select(key, F.inline(F.array(change(F.col(start).cast("date"), 1), change(F.date_add(F.col(end).cast("date"), 1), -1))))
    by_day = changes.groupBy(key, "from_day").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    days = Window.partitionBy(key).orderBy("from_day")
    so_far = days.rowsBetween(Window.unboundedPreceding, 0)
    return by_day.select(key, "from_day", F.date_sub(F.lead("from_day").over(days), 1).alias("to_day"), F.sum("n").over(so_far).alias("n"),
                         F.sum("amount").over(so_far).cast("double").alias("amount")).filter("n > 0")
