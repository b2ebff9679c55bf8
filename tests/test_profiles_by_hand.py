"""Profiles, counts and match views whose expected rows are worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime

import pytest

from fundscope.operators import drilldown
from fundscope.plans import aggregates, profiling

PREPARED = [  # projectID, status, totalCost, n_organisations, startYear
    (1, "SIGNED", 100.0, 3, 2021), (1, "SIGNED", 0.0, None, 2021), (2, "CLOSED", None, 2, None), (3, None, 10.0, 1, 2022), (4, "SIGNED", -5.0, 2, 2022)]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def prepared(spark, monkeypatch):
    table = spark.createDataFrame(PREPARED, "projectID long, status string, totalCost double, n_organisations int, startYear int")
    monkeypatch.setattr(profiling, "_notebook", lambda *_: table)


def test_prepared_row_profiles(spark, prepared):
    assert rows_of(profiling.status_frequencies(spark, "")) == [("CLOSED", 1, 25.0), ("SIGNED", 3, 75.0)]
    assert rows_of(profiling.zero_cost_share(spark, "")) == [(5, 1, 20.0)]
    assert rows_of(profiling.projects_per_year(spark, "")) == [(2021, 2), (2022, 2)]
    assert rows_of(profiling.size_vs_cost(spark, "")) == [(1, 3, 100.0, 2.0), (3, 1, 10.0, 1.0)]


def test_terms_and_countries(spark, monkeypatch):
    raw = {
        "euroscivoc": spark.createDataFrame([(1, "optics"), (1, "optics"), (2, "optics"), (2, "Optics"), (3, None)], "projectID long, euroSciVocTitle string"),
        "organization": spark.createDataFrame([(1, 10, "BE", "1,5"), (1, 11, "BE", None), (2, 10, "BE", "abc"), (2, 12, None, "x")],
                                              "projectID long, organisationID long, country string, totalCost string")}
    monkeypatch.setattr(aggregates, "read_raw", lambda _spark, _dir, name: raw[name])
    assert rows_of(aggregates.term_project_counts(spark, "")) == [("Optics", 1, 1), ("optics", 3, 2)]
    assert rows_of(aggregates.country_participation(spark, "")) == [("BE", 3, 2, 2, 1.5), (None, 1, 1, 1, 0.0)]


def test_repeated_keys_count_rows_and_different_rows(spark, scratch_dir):
    tables = {"project": [(1, "a"), (1, "a"), (1, "b"), (2, "c")], "topics": [(5, None), (5, None)], "programme": [("P", "x"), ("P", "y")], "project_vectors": [(7, "v")]}
    for name, rows in tables.items():
        key = "id" if name in ("project", "programme") else "projectID"
        spark.createDataFrame(rows, f"{key} {'string' if name == 'programme' else 'long'}, title string").write.parquet(f"{scratch_dir}/{name}.parquet")
    found = profiling.repeated_keys(spark, scratch_dir).collect()
    assert sorted(tuple(r) for r in found) == [("programme", "P", 2, 2), ("project", "1", 3, 2), ("topics", "5", 2, 1)]


def test_rows_without_a_signature_date(spark, monkeypatch):
    from fixture_tables import raw_tables

    tables = raw_tables(spark)
    tables["project"] = tables["project"].selectExpr("* except (ecSignatureDate)", "case id when 1 then '2021-05-01' when 2 then 'soon' end as ecSignatureDate")
    monkeypatch.setattr(profiling, "read_raw_tables", lambda *_: tables)
    assert rows_of(profiling.rows_with_null(spark, "")) == [
        (2, "BETA", None, "soon"), (3, "ALPHA", "Tide", None), (4, None, "Soil", None), (5, "EPS", "Ice", None)]
    lost = {(r[0], r[1]): tuple(r)[2:] for r in profiling.cast_loss_audit(spark, "").collect()}
    assert lost["project", "ecSignatureDate"][-2:] == (2, 1) and lost["project", "startDate"][-2:] == (5, 1)
    assert lost["project", "totalCost"][-2:] == (5, 1) and lost["organization", "totalCost"][-2:] == (6, 1)


def test_partner_views(spark):
    partners = spark.createDataFrame(
        [(1, 7, 1, 10, "coordinator", "A", "BE", 2), (1, 7, 2, 10, "participant", "A", "BE", 2), (1, 8, 1, 10, "participant", "A", "BE", 1), (1, 8, 2, 11, "participant", None, None, 1)],
        "query_id long, projectID long, position int, organisationID long, role string, name string, country string, rank int")
    assert rows_of(drilldown.match_partner_counts(partners)) == [(1, 10, 2, 1, 1, "A", "BE"), (1, 11, 1, 1, 0, None, None)]
    roster = [r.asDict() for r in drilldown.partner_roster(partners).collect()]
    assert sorted((r["projectID"], r["position"], r["name"], r["role"], r["country"]) for r in roster if r["name"]) == [
        (7, 1, "A", "coordinator", "BE"), (7, 2, "A", "participant", "BE"), (8, 1, "A", "participant", "BE")]
    assert len(roster) == 4


def test_match_statistics(spark):
    day = datetime.date
    matches = spark.createDataFrame(
        [(1, 7, 10.5, 2.0, day(2021, 1, 1)), (1, 7, 10.5, 2.0, day(2021, 1, 1)), (1, 8, None, 4.0, day(2023, 6, 1)), (2, 9, None, None, None)],
        "query_id long, projectID long, ecMaxContribution double, duration_years double, startDate date")
    assert rows_of(drilldown.match_statistics(matches)) == [(1, 3, 2, 21.0, 10.5, 8 / 3, 2021, 2023), (2, 1, 1, None, None, None, None, None)]
