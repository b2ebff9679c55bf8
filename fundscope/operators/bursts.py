"""Terms that are in fashion for a while, found by a two-state model over months."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.functions.shipping import ship_by_value

ship_by_value(__name__)


def burst_runs(gains: np.ndarray, entry: float) -> list[tuple[int, int, float]]:
    """The runs of burst months, as first and last month and summed gain, of highest gain less ``entry`` a run.

    Of equally good choices, that with the fewest burst months is taken.
    """
    tie = 1e-9
    better = lambda a, b: a[0] > b[0] + tie or (abs(a[0] - b[0]) <= tie and a[1] < b[1])
    calm, burst = (0.0, 0), (-np.inf, 0)  # total gain and burst months of the best choice that ends so
    from_burst = []  # for each month: whether calm, and burst, is best reached from a burst month
    for gain in gains.tolist():
        leave, stay = better(burst, calm), not better((calm[0] - entry, calm[1]), burst)
        from_burst.append((leave, stay))
        before = burst if stay else (calm[0] - entry, calm[1])
        calm, burst = burst if leave else calm, (before[0] + gain, before[1] + 1)
    runs, in_burst, last = [], better(burst, calm), len(gains) - 1
    for month in range(len(gains) - 1, -1, -1):
        earlier = from_burst[month][in_burst]
        if in_burst and not earlier:
            runs.append((month, last, float(gains[month:last + 1].sum())))
        if not in_burst and earlier:
            last = month - 1
        in_burst = earlier
    return runs[::-1]


def _runs_of(totals: np.ndarray):
    """Runs of every term from its monthly counts, given the number of rows in every month."""
    def runs_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        entry, everything = float(np.log(len(totals))), totals.sum()
        for terms in batches:
            found = []
            for months in terms.to_pylist():
                count = np.zeros(len(totals))
                for m in months:
                    count[m["month"]] = m["n"]
                share = count.sum() / everything
                if share >= 0.5:
                    found.append([])
                    continue
                gains = count * np.log(2) + (totals - count) * (np.log1p(-2 * share) - np.log1p(-share))
                found.append([{"first": a, "last": b, "n": int(count[a:b + 1].sum()), "weight": w} for a, b, w in burst_runs(gains, entry)])
            yield pa.array(found, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("n", pa.int64()), ("weight", pa.float64())])))
    return runs_of


def term_bursts(rows: DataFrame) -> DataFrame:
    """Months in which terms were in fashion: ``term``, ``first_month``, ``last_month``, ``n`` and ``weight``.

    ``rows`` has a ``day`` and an array of ``terms``; rows without a day are left
    out and a term counts once a row. In a calm month a term keeps its overall
    share p of the rows, in a burst it has 2p. Starting a burst costs the
    logarithm of the number of months. Terms in half of all rows have no bursts.
    """
    dated = rows.filter(F.col("day").isNotNull())
    first, last = dated.agg(F.min("day"), F.max("day")).first()
    number = lambda day: F.year(day) * 12 + F.month(day) - 1
    start = first.year * 12 + first.month - 1 if first else 0
    totals = np.zeros(last.year * 12 + last.month - start if first else 1)
    month = (number(F.col("day")) - start).alias("month")
    for r in dated.groupBy(month).count().collect():  # one row a month
        totals[r["month"]] = r["count"]
    counts = (dated.select(month, F.explode(F.array_distinct("terms")).alias("term")).filter(F.col("term").isNotNull())
              .groupBy("term", "month").agg(F.count("*").alias("n")))
    runs = F.arrow_udf(_runs_of(totals), "array<struct<first int, last int, n long, weight double>>").asNondeterministic()
    found = counts.groupBy("term").agg(F.collect_list(F.struct("month", "n")).alias("months")).select("term", F.inline(runs("months")))
    day_of = lambda c: F.make_date(F.floor((F.col(c) + start) / 12).cast("int"), (F.col(c) + start) % 12 + 1, F.lit(1))
    return found.select("term", day_of("first").alias("first_month"), day_of("last").alias("last_month"), "n", "weight")
