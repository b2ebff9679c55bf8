"""Term-weighted ranking against scoring every pair; distinct partner counts; participation keys."""

from __future__ import annotations

import numpy as np

from fundscope.operators.upsert import latest_versions
from fundscope.plans.current_tables import participation_key
from fundscope.plans.topic_weighted import weighted_matches
from fundscope.sources.vector_index import load_project_index
from tests.helpers import most_joined_rows

# made-up vocabulary and texts for the test
TERMS = [(1, "solar cells"), (1, "optics"), (2, "wind"), (3, "optics"), (3, "Solar  Cells"), (4, "soil"),
         (5, None), (6, "wind"), (6, "ice cores")]
PROPOSALS = [(100, "New solar cells with better optics", [1.0, 0.2, 0.0]),
             (101, "wind and ice cores", [0.0, 1.0, 0.0]),
             (102, "nothing shared here", [0.5, 0.5, 0.5]),
             (103, "  ", None)]


def _brute(weight, n):
    vecs = {1: [1, 0, 0], 2: [0, 1, 0], 3: [0.9, 0.1, 0], 4: [0, 0, 1], 5: [0, 0, 0], 6: [0.1, 0.9, 0.2]}
    terms = {}
    for p, t in TERMS:
        if t is not None:
            terms.setdefault(p, set()).add(" ".join(t.lower().split()))
    vocab = set().union(*terms.values())
    out = {}
    for qid, text, qv in PROPOSALS:
        if qv is None:
            continue
        words = text.lower().split()
        qterms = {" ".join(words[i:j]) for i in range(len(words)) for j in range(i + 1, len(words) + 1)} & vocab
        scores = []
        for pid, pv in vecs.items():
            qn, pn = np.linalg.norm(qv), np.linalg.norm(pv)
            cos = float(np.dot(qv, pv) / (qn * pn)) if qn > 0 and pn > 0 else 0.0
            pt = terms.get(pid, set())
            union = qterms | pt
            jac = len(qterms & pt) / len(union) if union else 0.0
            scores.append((-((1 - weight) * cos + weight * jac), pid))
        out[qid] = [pid for _, pid in sorted(scores)[:n]]
    return out


def test_weighted_ranking_is_exact(spark):
    vecs = {1: [1, 0, 0], 2: [0, 1, 0], 3: [0.9, 0.1, 0], 4: [0, 0, 1], 5: [0, 0, 0], 6: [0.1, 0.9, 0.2]}
    index = load_project_index(spark.createDataFrame(
        [(k, [float(x) for x in v], "toy") for k, v in vecs.items()],
        "projectID bigint, embedding array<float>, model string"))
    proposals = spark.createDataFrame(PROPOSALS, "query_id bigint, text string, embedding array<float>")
    scivoc = spark.createDataFrame(TERMS, "projectID bigint, euroSciVocTitle string")
    for weight, n in ((0.3, 2), (0.9, 3), (0.0, 4)):
        got = {}
        for r in weighted_matches(proposals, index, scivoc, n, weight).orderBy("query_id", "rank").collect():
            got.setdefault(r["query_id"], []).append(r["projectID"])
        assert got == _brute(weight, n), (weight, n)


def test_participation_key_strips_roles_and_keeps_null(spark):
    rows = [  # projectID, organisationID, role, contentUpdateDate, src_order, totalCost (made up)
        (1, 10, "participant", "2024-01-01 00:00:00", 0, "5"),
        (1, 10, " participant ", "2025-01-01 00:00:00", 1, "7"),
        (1, 10, None, "2020-01-01 00:00:00", 2, "1"),
        (1, 10, None, "2021-01-01 00:00:00", 3, "2"),
        (1, 10, "Participant", None, 4, "9"),
    ]
    df = spark.createDataFrame(rows, "projectID bigint, organisationID bigint, role string, "
                                     "contentUpdateDate string, src_order bigint, totalCost string")
    got = sorted((r["role"] or "", r["totalCost"]) for r in latest_versions(df, participation_key()).collect())
    assert got == [("", "2"), (" participant ", "7"), ("Participant", "9")]


def test_distinct_partners_exact_for_small_schemes(spark, data_root):
    from pyspark.sql import functions as F

    from fundscope.plans.aggregates import approx_distinct_partners_by_scheme
    from fundscope.sources.raw import read_raw

    tables = f"{data_root}/sf0.01"
    project = read_raw(spark, tables, "project").select(F.col("id").alias("projectID"), "fundingScheme").distinct()
    org = read_raw(spark, tables, "organization")
    exact = {r["fundingScheme"]: r["n"] for r in org.join(project, "projectID").groupBy("fundingScheme")
             .agg(F.count_distinct("organisationID").alias("n")).collect()}
    got = {r["fundingScheme"]: r["n_organisations"] for r in approx_distinct_partners_by_scheme(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for scheme, n in exact.items():
        if n <= 100:
            assert got[scheme] == n
        else:
            assert abs(got[scheme] - n) <= 0.05 * n


def test_a_term_of_all_projects_makes_no_row_for_each_pair(spark):
    n = 60
    proposals = spark.createDataFrame([(i, f"solar power {i}", [1.0, float(i)]) for i in range(n)], "query_id bigint, text string, embedding array<float>")
    index = spark.createDataFrame([(i, [float(i), 1.0], (i * i + 1.0) ** 0.5) for i in range(n)], "projectID bigint, embedding array<float>, norm double")
    scivoc = spark.createDataFrame([(i, "solar power") for i in range(n)], "projectID bigint, euroSciVocTitle string")
    found = weighted_matches(proposals, index, scivoc, 2)
    assert found.count() == 2 * n and {r.term_overlap for r in found.collect()} == {1.0}
    assert most_joined_rows(found) <= 4 * n
