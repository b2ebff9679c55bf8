"""Duplicate organisations: clear pairs are joined, clear strangers are not."""

from __future__ import annotations

import itertools
import re
import unicodedata
from collections import defaultdict

import pytest

from fundscope.operators.record_linkage import names_within_edits
from fundscope.plans.organisation_register import organisation_duplicates


def _plain(text: str | None) -> str:
    return re.sub("[\\W_\u0300-\u036f]", "", unicodedata.normalize("NFKD", text or "")).lower()


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row[0] = row[0], i + 1
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], min(row[j + 1] + 1, row[j] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_clear_pairs_share_a_group_and_strangers_do_not(spark, data_root, scale):
    rows = {r.organisationID: {c: _plain(r[c]) for c in ("name", "vatNumber", "street", "city", "country")}
            for r in spark.read.parquet(f"{data_root}/{scale}/registrations.parquet").collect()}
    found = {r.organisationID: (r.entity_id, r.group_size) for r in organisation_duplicates(spark, f"{data_root}/{scale}").collect()}
    groups, near = defaultdict(list), defaultdict(set)
    for o, (entity, _) in found.items():
        groups[entity].append(o)
    assert found.keys() == rows.keys() and all(found[o] == (min(own), len(own)) for own in groups.values() for o in own)
    for o, r in rows.items():
        if r["country"] and r["vatNumber"]:
            near[r["country"], r["vatNumber"]].add(o)
        if r["country"] and r["city"] and r["street"]:
            near[r["country"], r["city"], r["street"]].add(o)
    clear = set()
    for own in near.values():
        for a, b in itertools.combinations(sorted(own), 2):
            x, y = rows[a], rows[b]
            if x["vatNumber"] and y["vatNumber"]:
                if x["vatNumber"] == y["vatNumber"] and x["country"] == y["country"]:
                    clear.add((a, b))
            elif all(x[c] == y[c] for c in ("country", "city", "street")) and x["name"] and y["name"] and _edits(x["name"], y["name"]) <= 2:
                clear.add((a, b))
    differ = lambda x, y, *columns: all(x[c] and y[c] and x[c] != y[c] for c in columns)
    shared = [(a, b) for own in groups.values() for a, b in itertools.combinations(sorted(own), 2)]
    strangers = [p for p in shared if p not in clear for x, y in [(rows[p[0]], rows[p[1]])] if differ(x, y, "name", "vatNumber") or differ(x, y, "name", "street", "city")]
    assert sum(found[a][0] == found[b][0] for a, b in clear) >= 0.97 * len(clear) > 0
    assert len(strangers) <= 0.01 * len(shared)


def test_names_two_edits_apart_equal_brute_force(spark):
    names = ["", "a", "ab", "abc", "institute", "instiute", "nstitute", "institutes", "insttiute", "xinstitutey", "xyinstitute", "institut", "other", "othre", "institutexyz"]
    table = spark.createDataFrame([(i, n, "p") for i, n in enumerate(names)] + [(99, "institute", "q"), (98, None, "p")], "id long, name string, place string")
    found = {(r.a, r.b) for r in names_within_edits(table, ["place"]).collect()}
    assert found == {(i, j) for j in range(len(names)) for i in range(j) if _edits(names[i], names[j]) <= 2}
