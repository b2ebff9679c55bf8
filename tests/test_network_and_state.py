"""Collaboration network against brute force; current-table merges; streams; CSV round trips."""

from __future__ import annotations

import itertools
import os
from fundscope.operators.upsert import latest_versions, merge_into
from fundscope.sources.interchange import load_project_file, read_csv_text, write_csv
from fundscope.sources.raw import read_raw

# made-up participation edges: project -> organisations (repeats and two roles included)
EDGES = [(1, 1), (1, 2), (1, 2), (1, 3), (2, 2), (2, 3), (3, 4), (3, 5), (4, 6), (5, 2), (5, 9), (6, 7)]


def _org(spark, edges=EDGES):
    return spark.createDataFrame(edges, "projectID bigint, organisationID bigint")


def _snapshots(spark):
    rows = [  # id, status, contentUpdateDate, src_order (made up)
        (1, "SIGNED", "2023-01-01 00:00:00", 0),
        (2, "SIGNED", None, 1),
        (1, "CLOSED", "2024-01-01 00:00:00", 2),
        (2, "CLOSED", "garbage", 3),
        (3, "A", "2024-05-05 10:00:00", 4),
        (3, "B", "2024-05-05 10:00:00", 5),
        (1, "OLD", "2022-01-01 00:00:00", 6),
    ]
    return spark.createDataFrame(rows, "id bigint, status string, contentUpdateDate string, src_order bigint")


def test_latest_versions(spark):
    got = {r["id"]: r["status"] for r in latest_versions(_snapshots(spark), ["id"]).collect()}
    assert got == {1: "CLOSED", 2: "CLOSED", 3: "B"}


def test_merge_is_batch_independent_and_idempotent(spark, scratch_dir):
    rows = _snapshots(spark)
    one = merge_into(rows, f"{scratch_dir}/one", ["id"])
    first, second = rows.filter("src_order < 3"), rows.filter("src_order >= 3")
    merge_into(first, f"{scratch_dir}/two", ["id"])
    two = merge_into(second, f"{scratch_dir}/two", ["id"])
    again = merge_into(rows, f"{scratch_dir}/one", ["id"])
    def as_set(df):
        return sorted((r["id"], r["status"]) for r in df.collect())
    assert as_set(one) == as_set(two) == as_set(again) == [(1, "CLOSED"), (2, "CLOSED"), (3, "B")]


def test_csv_round_trip_keeps_quotes_newlines_and_lists(spark, scratch_dir):
    # made-up text with a comma, a doubled quote, a newline, a trailing backslash and padding
    rows = [(1, 'a, "b"\nc', [10, 30], ["x"], "  pad  "), (2, "tail\\", [], None, "NA")]
    df = spark.createDataFrame(rows, "projectID bigint, title string, coordinator array<bigint>, "
                                     "sciVocTopics array<string>, note string")
    path = f"{scratch_dir}/out.csv"
    write_csv(df, path)
    back = {r["projectID"]: r for r in read_csv_text(spark, path).collect()}
    assert back["1"]["title"] == 'a, "b"\nc' and back["1"]["coordinator"] == "[10,30]"
    assert back["1"]["note"] == "  pad  " and back["2"]["title"] == "tail\\"
    assert back["2"]["coordinator"] == "[]" and back["2"]["sciVocTopics"] is None


def test_role_lists_decode(spark, scratch_dir):
    df = spark.createDataFrame([("1", "[10,30]", "[]", "junk", None, "2"), ("2", "[1.5]", "[3]", "[]", "[]", None)],
                               "projectID string, coordinator string, participant string, thirdParty string, "
                               "associatedPartner string, n_organisations string")
    path = f"{scratch_dir}/p.csv"
    df.write.option("header", True).option("escape", '"').csv(path)
    got = {r["projectID"]: r for r in load_project_file(spark, path).collect()}
    assert got[1]["coordinator"] == [10, 30] and got[1]["thirdParty"] == [] and got[1]["associatedPartner"] == []
    assert got[2]["coordinator"] == [] and got[2]["participant"] == [3] and got[2]["n_organisations"] is None


def test_csv_ingest_tokens_and_order(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "raw")
    os.makedirs(folder)
    with open(os.path.join(folder, "topics.csv"), "w") as fh:
        fh.write('projectID,topic,title\n5,T1,"multi\nline, ""quoted"""\n3,NA,  padded  \n4,T2,\n')
    df = read_raw(spark, folder, "topics", fmt="csv").orderBy("src_order").collect()
    assert [r["projectID"] for r in df] == [5, 3, 4]
    assert df[0]["title"] == 'multi\nline, "quoted"'
    assert df[1]["topic"] is None and df[1]["title"] == "  padded  "
    assert df[2]["title"] is None


def test_missing_columns_are_named(spark, scratch_dir):
    import pytest

    from fundscope.sources.raw import MissingColumnsError

    folder = os.path.join(scratch_dir, "raw2")
    os.makedirs(folder)
    with open(os.path.join(folder, "topics.csv"), "w") as fh:
        fh.write("projectID,topic\n1,T\n")
    with pytest.raises(MissingColumnsError, match="title"):
        read_raw(spark, folder, "topics", fmt="csv")


def test_input_order_across_many_files(spark, scratch_dir):

    folder = os.path.join(scratch_dir, "parts", "topics.parquet")
    rows = [(i, f"T{i}", f"title {i}") for i in range(30)]
    df = spark.createDataFrame(rows, "projectID bigint, topic string, title string")
    df.repartition(6).write.parquet(folder)
    expected = []
    import pyarrow.parquet as pq

    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            expected += pq.read_table(os.path.join(folder, name)).column("projectID").to_pylist()
    got = [r["projectID"] for r in read_raw(spark, folder, "topics").orderBy("src_order").collect()]
    assert got == expected
