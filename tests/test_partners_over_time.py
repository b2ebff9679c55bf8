"""As-of details, concurrent projects and nearby partners against brute force."""

from __future__ import annotations

import datetime
import math
from collections import defaultdict

import pytest

from fundscope.operators.intervals import as_of, concurrent
from fundscope.operators.nearby import pairs_within
from fundscope.operators.upsert import latest_versions
from fundscope.plans import partners_over_time as P
from fundscope.plans.current_tables import participation_key
from fundscope.plans.views import org_location
from fundscope.sources.raw import read_raw


def _text_time(value: str | None) -> datetime.datetime | None:
    try:
        return datetime.datetime.strptime(value or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _money(value: str | None) -> float:
    try:
        value = (value or "0").replace(",", ".")
        return float(value) if value.strip("+-").replace(".", "", 1).isdigit() else 0.0
    except ValueError:
        return 0.0


def _dates(spark, tables) -> dict:
    rows = latest_versions(read_raw(spark, tables, "project"), ["id"]).collect()
    day = lambda v: _text_time(f"{v} 00:00:00")
    return {r["id"]: (day(r.startDate), day(r.endDate)) for r in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_partner_state_equals_brute_force(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    dates, versions, want = _dates(spark, tables), defaultdict(list), {}
    rows = read_raw(spark, tables, "organization").collect()
    for r in rows:
        if _text_time(r.contentUpdateDate):
            versions[r.organisationID].append((_text_time(r.contentUpdateDate), r.src_order, tuple(r[c] for c in P.DETAILS)))
    for r in rows:
        start = dates.get(r.projectID, (None,))[0]
        if start:
            known = max((v for v in versions[r.organisationID] if v[0] <= start), default=(None, None, (None,) * 5))
            want[r.projectID, r.organisationID] = (start, known[0], *known[2])
    found = P.partner_state_at_start(spark, tables)
    assert found.columns == ["projectID", "organisationID", "startDate", "known_since", *P.DETAILS]
    found = found.collect()
    assert len(found) == len(want) and {tuple(r)[:2]: tuple(r)[2:] for r in found} == want


def test_as_of_ties_and_months(spark):
    time = "cast('{}' as timestamp_ntz)"
    versions = [("2024-01-31 23:59:59", 1, "a"), ("2024-03-01 00:00:00", 2, "b"), ("2024-03-01 00:00:00", 3, None), ("2024-03-01 00:00:01", 0, "c")]
    table = spark.sql(" union all ".join(f"select 1L k, {time.format(t)} since, {o}L pos, {repr(v) if v else 'cast(null as string)'} v" for t, o, v in versions) + " union all select 1L, null, 9L, 'never'")
    moments = spark.sql(" union all ".join(f"select {k}L k, {time.format(t)} at" for k, t in [
        (1, "2024-01-31 00:00:00"), (1, "2024-02-10 00:00:00"), (1, "2024-03-01 00:00:00"), (1, "2030-01-01 00:00:00"), (2, "2024-05-01 00:00:00")]))
    found = {(r.k, str(r["at"])[:10]): (r.v, r.since is None) for r in as_of(moments, table, "k", "at", "since", "pos", ["v"]).collect()}
    assert found == {(1, "2024-01-31"): (None, True), (1, "2024-02-10"): ("a", False), (1, "2024-03-01"): (None, False), (1, "2030-01-01"): ("c", False), (2, "2024-05-01"): (None, True)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_concurrent_projects_equal_a_count_day_by_day(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    dates, costs, carried = _dates(spark, tables), defaultdict(float), defaultdict(lambda: defaultdict(set))
    for r in latest_versions(read_raw(spark, tables, "organization", tokens=()), participation_key()).collect():
        costs[r.organisationID, r.projectID] += _money(r.totalCost)
    for org, project in costs:
        start, end = dates.get(project, (None, None))
        if start and end and start <= end:
            for day in range(start.toordinal(), end.toordinal() + 1):
                carried[org][day].add(project)
    want = {}
    for org, days in carried.items():
        begun = None
        for day in sorted(days):
            if days.get(day - 1) != days[day]:
                begun = day
            want[org, datetime.date.fromordinal(begun)] = (datetime.date.fromordinal(day), len(days[day]), pytest.approx(sum(costs[org, p] for p in days[day])))
    found = P.concurrent_projects(spark, tables).collect()
    assert len(found) == len(want) and {tuple(r)[:2]: tuple(r)[2:] for r in found} == want


def test_spans_of_one_day_and_without_gap(spark):
    rows = spark.sql("select 1L k, date'2024-01-01' a, date'2024-01-01' b, 2.5 x union all select 1L, date'2024-01-02', date'2024-01-03', 1 union all select 1L, date'2024-02-01', date'2024-02-01', 0")
    found = sorted((str(r.from_day), str(r.to_day), r.n, r.amount) for r in concurrent(rows, "k", "a", "b", "x").collect())
    assert found == [("2024-01-01", "2024-01-01", 1, 2.5), ("2024-01-02", "2024-01-03", 1, 1.0), ("2024-02-01", "2024-02-01", 1, 0.0)]


def _kilometres(a, b) -> float:
    (p, x), (q, y) = (tuple(map(math.radians, v)) for v in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def _near(places: dict, km: float) -> dict:
    return {(a, b): pytest.approx(_kilometres(places[a], places[b]), abs=1e-6) for a in places for b in places if a < b and _kilometres(places[a], places[b]) <= km}


def test_pairs_cross_the_date_line_and_the_poles(spark):
    places = {1: (10.0, 179.9), 2: (10.0, -179.9), 3: (89.95, 0.0), 4: (89.95, 180.0), 5: (-90.0, 12.0), 6: (-90.0, -170.0), 7: (0.0, 180.0), 8: (0.0, -180.0), 9: (0.3, 179.9), 10: (50.0, 5.0)}
    table = spark.createDataFrame([(k, *v) for k, v in places.items()], "id long, latitude double, longitude double")
    for km in (0.0, 1.0, 50.0, 900.0, 30000.0):
        assert {(r.a, r.b): r.distance_km for r in pairs_within(table, "id", km).collect()} == _near(places, km)


def test_partners_nearby_equal_brute_force(spark, data_root):
    tables = f"{data_root}/odd"
    places = {r.organisationID: (r.latitude, r.longitude) for r in org_location(spark, tables).collect() if abs(r.latitude) <= 90 and abs(r.longitude) <= 180}
    found = P.partners_nearby(spark, tables).collect()
    want = _near(places, 50)
    assert len(found) == len(want) > 0 and {tuple(r)[:2]: r.distance_km for r in found} == want
