"""The payment stream against a count over the whole table, in any order, in several batches and after restarts."""

from __future__ import annotations

import datetime
from collections import Counter, defaultdict

import pytest

from fundscope.streaming.funding_windows import read_late_payments, read_weekly_totals, start_funding_stream, stream_funding_windows


def _amount(value: str | None) -> float:
    value = (value or "").replace(",", ".")
    return float(value) if value.lstrip("+-").replace(".", "", 1).isdigit() else 0.0


def _expected(rows) -> tuple[dict, set]:
    counts, sums, late = Counter(), defaultdict(float), set()
    for r in {r.payment_id: r for r in rows}.values():
        if r.sentAt - r.paidAt > datetime.timedelta(days=60):
            late.add(r.payment_id)
            continue
        week = r.paidAt.date() - datetime.timedelta(days=r.paidAt.weekday())
        counts[week] += 1
        sums[week] += _amount(r.amount)
    return {w: (n, pytest.approx(sums[w], abs=1e-6)) for w, n in counts.items()}, late


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_equals_a_count_over_all_rows(spark, data_root, scratch_dir, scale):
    tables = f"{data_root}/{scale}"
    totals, late = _expected(spark.read.parquet(f"{tables}/payments.parquet").collect())
    for _ in range(2):  # the second run finds nothing new
        found = stream_funding_windows(spark, tables, scratch_dir).collect()
        assert len(found) == len(totals) and {r.week_start: tuple(r)[1:] for r in found} == totals
        assert {r.payment_id for r in read_late_payments(spark, scratch_dir).collect()} == late


def test_order_and_batches_do_not_matter(spark, data_root, scratch_dir):
    rows = spark.read.parquet(f"{data_root}/odd/payments.parquet")
    incoming, state = f"{scratch_dir}/incoming", f"{scratch_dir}/state"
    for part in range(3):  # copies of a payment fall into different batches, and old weeks come last
        rows.orderBy("sentAt", ascending=False).union(rows.limit(50)).filter(f"pmod(xxhash64(payment_id, sentAt, amount), 3) = {part} or pmod(payment_id, 7) = {part}").coalesce(1).write.mode("append").parquet(incoming)
        stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(incoming)
        start_funding_stream(stream, state).awaitTermination()
    totals, late = _expected(rows.collect())
    assert {r.week_start: tuple(r)[1:] for r in read_weekly_totals(spark, state).collect()} == totals
    assert {r.payment_id for r in read_late_payments(spark, state).collect()} == late


def test_many_small_files_are_one_batch(spark, data_root, scratch_dir):
    rows = spark.read.parquet(f"{data_root}/sf0.001/payments.parquet")
    rows.repartition(6).write.parquet(f"{scratch_dir}/payments.parquet")
    totals = stream_funding_windows(spark, scratch_dir, f"{scratch_dir}/state").collect()
    assert {r.week_start: tuple(r)[1:] for r in totals} == _expected(rows.collect())[0]
    assert spark.read.parquet(f"{scratch_dir}/state/totals").select("batch").distinct().count() == 1
