"""Partner history, term mix and field funding on hand-made tables."""

from __future__ import annotations

import pytest

from fundscope.plans import trends


@pytest.fixture()
def tables(monkeypatch, spark):
    current = spark.createDataFrame([(1, "A", 2021, 10.0), (2, "A", 2022, None), (3, "B", None, 5.0), (4, "A", 2022, 1.0)],
                                    "projectID long, fundingScheme string, startYear int, ecMaxContribution double")
    raw = {
        "organization": spark.createDataFrame([(1, 10), (1, 20), (1, 20), (2, 10), (2, 20), (2, 30), (3, 40), (4, 10), (9, 10)], "projectID long, organisationID long"),
        "euroscivoc": spark.createDataFrame([(1, "x", "/a/b"), (1, "x", "/a/b"), (2, "x", "/a/c"), (2, "y", None), (4, None, "/a"), (9, "z", "//")],
                                            "projectID long, euroSciVocTitle string, euroSciVocPath string"),
    }
    monkeypatch.setattr(trends, "_current_projects", lambda *_: current)
    monkeypatch.setattr(trends, "read_raw", lambda _spark, _dir, name: raw[name])


def test_partner_history(tables, spark):
    rows = sorted(map(tuple, trends.org_partner_history(spark, "").collect()))
    assert rows == [(10, 2021, 1, 1, 1, 1), (10, 2022, 2, 2, 1, 2), (20, 2021, 1, 1, 1, 1), (20, 2022, 1, 2, 1, 2), (30, 2022, 1, 2, 2, 2)]


def test_term_mix(tables, spark):
    rows = sorted(map(tuple, trends.scheme_term_mix(spark, "").collect()))
    assert rows == [("A", 2021, "x", 1, 1.0), ("A", 2022, "x", 1, 0.5), ("A", 2022, "y", 1, 0.5)]


def test_field_funding(tables, spark):
    rows = sorted(map(tuple, trends.science_field_funding(spark, "").collect()))
    assert rows == [("/a", 1, 3, 11.0), ("/a/b", 2, 1, 10.0), ("/a/c", 2, 1, None)]


def test_participations_keep_every_row(spark, data_root):
    rows = trends.clean_participations(spark, f"{data_root}/odd")
    assert rows.count() == spark.read.parquet(f"{data_root}/odd/organization.parquet").count()
    assert {"totalCost": "double", "endOfParticipation": "boolean", "contentUpdateDate": "timestamp_ntz"}.items() <= dict(rows.dtypes).items()
    assert rows.filter("endOfParticipation is null").count() == 0
