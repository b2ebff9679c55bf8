"""Value rules, sums, readers and ranking on hand-made rows, odd ones among them."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from fundscope.functions.expressions import exact_money_sum, parse_date, parse_money
from fundscope.operators.similarity import cosine_top_k
from fundscope.plans import prepare, profiling
from fundscope.sources.raw import read_raw


def test_values_with_a_final_line_feed_are_not_values(spark):
    df = spark.createDataFrame([("12,5\n", "2023-01-01\n"), ("12,5", "2023-01-01")], "m string, d string")
    rows = df.select(parse_money("m").alias("m"), parse_date("d").alias("d")).collect()
    assert rows[0].m is None and rows[0].d is None
    assert rows[1].m == 12.5 and rows[1].d.year == 2023


def test_money_sum_takes_any_amount(spark):
    df = spark.createDataFrame([(1, 1e33), (1, 2.5), (2, 0.1), (2, 0.2), (3, None), (4, 1e-7), (4, 2e-7)], "k int, x double")
    got = dict(df.groupBy("k").agg(exact_money_sum("x")).collect())
    assert got[1] == 1e33 and got[2] == 0.3 and got[3] is None and abs(got[4] - 3e-7) < 1e-18


def test_new_file_in_a_partition_folder_is_read(spark, scratch_dir):
    folder = f"{scratch_dir}/topics.parquet"
    row = lambda i: spark.createDataFrame([(i, "t")], "projectID bigint, title string")
    row(1).write.parquet(f"{folder}/year=2023")
    assert read_raw(spark, scratch_dir, "topics").count() == 1
    row(2).write.mode("append").parquet(f"{folder}/year=2023")
    assert read_raw(spark, scratch_dir, "topics").count() == 2


def test_csv_files_with_other_column_orders_unite_by_name(spark, scratch_dir):
    folder = f"{scratch_dir}/topics.csv"
    os.makedirs(folder)
    for name, text in (("a.csv", "projectID,topic,title\n1,T1,first\n"), ("b.csv", "projectID,title,topic\n2,second,T2\n")):
        with open(f"{folder}/{name}", "w") as file:
            file.write(text)
    rows = read_raw(spark, scratch_dir, "topics", fmt="csv").orderBy("src_order").collect()
    assert [(r.projectID, r.topic, r.title) for r in rows] == [(1, "T1", "first"), (2, "T2", "second")]


def test_equal_vectors_rank_by_id_whatever_else_is_asked(spark):
    rng = np.random.default_rng(4)
    v = rng.normal(size=(60, 64))
    v[10:40] = v[10]
    items = spark.createDataFrame([(i, x.tolist(), float(np.linalg.norm(x))) for i, x in enumerate(v)] * 2, "id long, embedding array<double>, norm double").repartition(7)
    asks = [(i, x.tolist(), float(np.linalg.norm(x))) for i, x in enumerate(rng.normal(size=(50, 64)))]
    top = lambda rows: {(r.lkey, r.rank): (r.rkey, r.similarity) for r in cosine_top_k(
        spark.createDataFrame(rows, "q long, embedding array<double>, norm double"), items, 45, left_key="q", right_key="id").collect()}
    every, one = top(asks), top(asks[:1])
    assert len(every) == 50 * 45 and all(every[k] == x for k, x in one.items())
    for q in range(50):
        ranked = [every[q, r] for r in range(1, 46)]
        assert ranked == sorted(ranked, key=lambda x: (-x[1], x[0]))


def test_threshold_subsets_has_a_row_for_an_empty_subset(spark, monkeypatch):
    rows = spark.createDataFrame([(1, 0.0, 3), (1, None, 30), (2, -1.0, 2)], "projectID long, totalCost double, n_organisations int")
    monkeypatch.setattr(profiling, "_notebook", lambda *_: rows)
    assert sorted(map(tuple, profiling.threshold_subsets(spark, "").collect())) == [("at_most_25_partners", 2, 2), ("positive_cost", 0, 0)]


def test_prepared_tables_are_written(spark, sf0001):
    assert prepare.prepare_organisations(spark, sf0001).inputFiles()
    assert prepare.prepare_projects(spark, sf0001).select(F.count("*")).first()[0]
