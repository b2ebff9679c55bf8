"""Order-dependent preparation rules against a row-by-row evaluation in plain Python, on the odd tables."""

from __future__ import annotations

import math
import re

import pandas as pd
import pytest

from fundscope.operators.summaries import project_roles, project_terms
from fundscope.plans.prepare import prepare_organisations
from fundscope.sources.raw import NULL_TOKENS, read_raw

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
ROLES = ["coordinator", "participant", "thirdParty", "associatedPartner"]
WS = "\t\n\x0b\x0c\r \x85\xa0                　"


def _rows(path, tokens=NULL_TOKENS):
    df = pd.read_parquet(path)
    records = df.astype(object).where(df.notna(), None).to_dict("records")
    for r in records:
        for k, v in r.items():
            if isinstance(v, str) and v in tokens:
                r[k] = None
    return records


def _number(text):
    return float(text) if text is not None and DECIMAL.fullmatch(text) else None


def _money(text):
    return None if text is None else _number(text.replace(",", "."))


def _coords(geo):
    if geo is None:
        return None, None
    parts = geo.split(",")
    if len(parts) > 2:
        return None, None
    return _number(parts[0]), _number(parts[1]) if len(parts) > 1 else None


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_organisation_profiles_row_by_row(spark, odd):
    expected = {}
    for r in _rows(f"{odd}/organization.parquet"):
        cost = _money(r["totalCost"] if r["totalCost"] is not None else "0")
        e = expected.setdefault(r["organisationID"], {"first": r, "projects": [], "costs": []})
        e["projects"].append((r["projectID"], r["order"], r["role"], cost))
        e["costs"].append(cost)
    got = {r["organisationID"]: r for r in prepare_organisations(spark, odd).collect()}
    assert got.keys() == expected.keys()
    for oid, e in expected.items():
        g, first = got[oid], e["first"]
        for c in ["name", "SME", "activityType", "country", "city", "geolocation", "organizationURL"]:
            assert g[c] == first[c], (oid, c)
        assert [tuple(p) for p in g["projects"]] == e["projects"]
        assert g["n_projects"] == len(e["costs"])
        if any(c is None for c in e["costs"]):
            assert g["totalCost"] is None
        else:
            assert math.isclose(g["totalCost"], sum(e["costs"]), rel_tol=1e-12, abs_tol=1e-6)
        assert (g["latitude"], g["longitude"]) == _coords(first["geolocation"])


def test_project_lists_row_by_row(spark, odd):
    roles, terms = {}, {}
    for r in _rows(f"{odd}/organization.parquet"):
        role = r["role"].strip(WS) if r["role"] is not None else None
        lists = roles.setdefault(r["projectID"], {k: [] for k in ROLES})
        if role in lists:
            lists[role].append(r["organisationID"])
    for r in _rows(f"{odd}/euroscivoc.parquet"):
        terms.setdefault(r["projectID"], []).append(r["euroSciVocTitle"])
    got_roles = {r["projectID"]: r for r in project_roles(read_raw(spark, odd, "organization"), keep_empty=True).collect()}
    assert got_roles.keys() == roles.keys()
    for pid, lists in roles.items():
        for k in ROLES:
            assert got_roles[pid][k] == lists[k], (pid, k)
        assert got_roles[pid]["n_organisations"] == sum(len(v) for v in lists.values())
    got_terms = {r["projectID"]: r["sciVocTopics"] for r in project_terms(read_raw(spark, odd, "euroscivoc")).collect()}
    assert got_terms == terms


RAW = ["project", "organization", "euroscivoc", "topics", "legal_basis", "programme"]


def _raw_profile(odd):
    out = {}
    for name in RAW:
        rows = _rows(f"{odd}/{name}.parquet")
        cols = list(pd.read_parquet(f"{odd}/{name}.parquet").columns)
        nulls = {c: sum(r[c] is None for r in rows) for c in cols}
        out[name] = (len(rows), len(cols), nulls)
    return out


def test_ingest_and_null_profiles(spark, odd, scratch_dir):
    from fundscope.plans.profiling import ingest_raw_tables, null_counts, table_overview

    expected = _raw_profile(odd)
    got = {r["table_name"]: r for r in ingest_raw_tables(spark, odd, f"{scratch_dir}/landed").collect()}
    for name, (n, k, nulls) in expected.items():
        assert (got[name]["n_rows"], got[name]["n_columns"], got[name]["n_null_cells"]) == (n, k, sum(nulls.values()))
    shapes = {r["table_name"]: (r["n_rows"], r["n_columns"]) for r in table_overview(spark, odd).collect()}
    assert all(shapes[name] == (n, k) for name, (n, k, _) in expected.items())
    assert "project_merged" in shapes and "org_unique_detailed" in shapes
    counts = {(r["table_name"], r["column_name"]): r["n_null"] for r in null_counts(spark, odd).collect()}
    for name, (_, _, nulls) in expected.items():
        for c, n in nulls.items():
            assert counts[(name, c)] == n, (name, c)


def _ts(text):
    import datetime

    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return datetime.datetime.fromisoformat(text)
    except ValueError:
        return None


def test_current_project_rows(spark, odd, scratch_dir):
    from fundscope.plans.current_tables import SNAPSHOT_COLUMNS, upsert_project_snapshots

    best = {}
    for pos, r in enumerate(_rows(f"{odd}/project.parquet", tokens=())):
        ts = _ts(r["contentUpdateDate"])
        rank = (ts is not None, ts or 0, pos) if ts is not None else (False, 0, pos)
        if r["id"] not in best or rank >= best[r["id"]][0]:
            best[r["id"]] = (rank, r)
    got = {r["id"]: r for r in upsert_project_snapshots(spark, odd, table_dir=f"{scratch_dir}/snap").collect()}
    assert got.keys() == best.keys()
    for i, (_, r) in best.items():
        assert tuple(got[i][c] for c in SNAPSHOT_COLUMNS) == tuple(r[c] for c in SNAPSHOT_COLUMNS), i


def _first_rows(odd):
    first = {}
    for r in _rows(f"{odd}/organization.parquet"):
        first.setdefault(r["organisationID"], r)
    return first


def test_profile_cards_and_map_points(spark, odd):
    from fundscope.plans.views import org_location, org_profile

    first = _first_rows(odd)
    cards = {r["organisationID"]: r for r in org_profile(spark, odd).collect()}
    assert cards.keys() == first.keys()
    for oid, r in first.items():
        url = r["organizationURL"]
        assert cards[oid]["url"] == (url if url is not None and url.strip(WS) else None)
        assert cards[oid]["name"] == r["name"]
    points = {r["organisationID"]: r for r in org_location(spark, odd).collect()}
    expected = {}
    for oid, r in first.items():
        lat, lon = _coords(r["geolocation"])
        if lat is not None and lon is not None:
            parts = [p for p in (r["city"], r["country"]) if p is not None]
            expected[oid] = (lat, lon, r["name"], ", ".join(parts) if parts else None)
    assert {k: (v["latitude"], v["longitude"], v["name"], v["place"]) for k, v in points.items()} == expected


def test_partner_counts_and_country_mix_from_partner_rows(spark, odd):
    from fundscope.plans.prepare import prepare_organisations
    from fundscope.plans.views import match_country_mix, match_partner_counts, project_partners

    partners = project_partners(spark, odd, restrict=False).collect()
    ranks = {}
    from fundscope.plans.matching import match_proposal_vectors

    for r in match_proposal_vectors(spark, odd).collect():
        key = (r["query_id"], r["projectID"])
        ranks[key] = min(ranks.get(key, r["rank"]), r["rank"])
    names = {r["organisationID"]: (r["name"], r["country"]) for r in prepare_organisations(spark, odd).collect()}
    expected, mix = {}, {}
    for r in partners:
        e = expected.setdefault((r["query_id"], r["organisationID"]), {"projects": set(), "coord": set(), "best": 10**9})
        e["projects"].add(r["projectID"])
        e["best"] = min(e["best"], ranks[(r["query_id"], r["projectID"])])
        if r["role"] == "coordinator":
            e["coord"].add(r["projectID"])
        m = mix.setdefault((r["query_id"], r["country"]), [0, set()])
        m[0] += 1
        m[1].add(r["organisationID"])
    got = {(r["query_id"], r["organisationID"]): r for r in match_partner_counts(spark, odd).collect()}
    assert got.keys() == expected.keys()
    for k, e in expected.items():
        g = got[k]
        assert (g["n_matched_projects"], g["best_rank"], g["n_coordinated"]) == (len(e["projects"]), e["best"], len(e["coord"]))
        assert (g["name"], g["country"]) == names.get(k[1], (None, None))
    got_mix = {(r["query_id"], r["country"]): (r["n_entries"], r["n_organisations"])
               for r in match_country_mix(spark, odd).collect()}
    assert got_mix == {k: (v[0], len(v[1])) for k, v in mix.items()}


def test_preview_and_schemas(spark, odd):
    import json

    from fundscope.plans.profiling import table_preview, table_schemas

    got = {}
    for r in table_preview(spark, odd).collect():
        got.setdefault(r["table_name"], []).append((r["row_number"], json.loads(r["row_json"])))
    for name in RAW:
        rows = _rows(f"{odd}/{name}.parquet")[:5]
        mine = [row for _, row in sorted(got[name], key=lambda x: x[0])]
        assert [row.get("projectID", row.get("id")) for row in mine] == \
            [r.get("projectID", r.get("id")) for r in rows]
    schemas = table_schemas(spark, odd).collect()
    assert {r["table_name"] for r in schemas} >= set(RAW) | {"project_merged", "org_unique_detailed"}


def test_funding_by_scheme_year_row_by_row(spark, odd):
    import datetime

    from fundscope.plans.current_tables import funding_by_scheme_year

    best = {}
    for pos, r in enumerate(_rows(f"{odd}/project.parquet")):
        ts = _ts(r["contentUpdateDate"])
        rank = (True, ts, pos) if ts is not None else (False, datetime.datetime.min, pos)
        if r["id"] not in best or rank >= best[r["id"]][0]:
            best[r["id"]] = (rank, r)
    expected = {}
    for _, r in best.values():
        start = r["startDate"]
        year = None
        if start is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", start):
            try:
                year = datetime.date.fromisoformat(start).year
            except ValueError:
                year = None
        e = expected.setdefault((r["fundingScheme"], year), [0, [], []])
        e[0] += 1
        for i, col in ((1, "totalCost"), (2, "ecMaxContribution")):
            v = _money(r[col])
            if v is not None:
                e[i].append(v)
    got = {(r["fundingScheme"], r["startYear"]): r for r in funding_by_scheme_year(spark, odd).collect()}
    assert got.keys() == expected.keys()
    for k, (n, costs, ecs) in expected.items():
        g = got[k]
        assert g["n_projects"] == n
        for value, parts in ((g["total_cost"], costs), (g["total_ec_max"], ecs)):
            if parts:
                assert math.isclose(value, sum(parts), rel_tol=1e-12, abs_tol=1e-6)
            else:
                assert value is None


def test_current_participations_row_by_row(spark, odd, scratch_dir):
    import datetime

    from fundscope.plans.current_tables import PARTICIPATION_COLUMNS, upsert_participations

    best = {}
    for pos, r in enumerate(_rows(f"{odd}/organization.parquet", tokens=())):
        ts = _ts(r["contentUpdateDate"])
        rank = (True, ts, pos) if ts is not None else (False, datetime.datetime.min, pos)
        key = (r["projectID"], r["organisationID"], r["role"].strip(WS) if r["role"] is not None else None)
        if key not in best or rank >= best[key][0]:
            best[key] = (rank, r)
    got = upsert_participations(spark, odd, table_dir=f"{scratch_dir}/parts").collect()
    assert len(got) == len(best)
    expected = sorted((tuple(r[c] for c in PARTICIPATION_COLUMNS) for _, r in best.values()), key=repr)
    assert sorted((tuple(r[c] for c in PARTICIPATION_COLUMNS) for r in got), key=repr) == expected


def test_embedding_text_row_by_row(spark, odd):
    from fundscope.plans.index_build import project_embedding_text

    terms = {}
    for r in _rows(f"{odd}/euroscivoc.parquet"):
        terms.setdefault(r["projectID"], []).append(r["euroSciVocTitle"])
    expected = {}
    for r in _rows(f"{odd}/project.parquet"):
        words = " ".join(t for t in terms.get(r["id"], []) if t is not None)
        expected.setdefault(r["id"], set()).add(f"{r['title'] or ''} {r['objective'] or ''} {words}")
    got = {r["projectID"]: r["text"] for r in project_embedding_text(spark, odd).collect()}
    assert got.keys() == expected.keys()
    for pid, text in got.items():
        assert text in expected[pid]


def test_project_funding_from_match_rows(spark, odd):
    from fundscope.plans.views import _matches, project_funding

    def euro(x):
        return None if x is None else "€" + format(x, ",.0f")

    best = {}
    for r in _matches(spark, odd, extra=("src_order",))[1].collect():
        if r["acronym"] is None:
            continue
        order = (r["rank"], r["title_topic"] is None, r["title_topic"] or "",
                 r["topic_objective"] is None, r["topic_objective"] or "", r["src_order"])
        key = (r["query_id"], r["acronym"])
        if key not in best or order < best[key][0]:
            best[key] = (order, r)
    expected = {k: (euro(r["ecMaxContribution"]), euro(r["avg_annual_funding_per_participant"]), r["funding_id"],
                    r["title_topic"]) for k, (_, r) in best.items()}
    got = {(r["query_id"], r["acronym"]): (r["ec_max_text"], r["annual_text"], r["funding_id"], r["title_topic"])
           for r in project_funding(spark, odd).collect()}
    assert got == expected
