"""Exact cosine top-k: ties, zero vectors, blocking, self-exclusion, and the drill-down views."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from fundscope.functions.expressions import vector_norm
from fundscope.operators import drilldown as D
from fundscope.operators.similarity import cosine_top_k
from fundscope.plans.matching import attach_projects, top_matches
from fundscope.plans.prepare import NOTEBOOK, prepare_organisations_from, prepare_projects_from
from fundscope.sources.vector_index import IndexValidationError, load_project_index
from tests.fixture_tables import index_table, raw_tables


def _queries(spark, rows):
    df = spark.createDataFrame(rows, "query_id bigint, embedding array<float>")
    return df.withColumn("norm", vector_norm("embedding"))


def test_fixture_ranking_ties_and_zero_vector(spark):
    index = load_project_index(index_table(spark))
    top = top_matches(_queries(spark, [(100, [1.0, 0.0])]), index, 5).orderBy("rank").collect()
    assert [r["projectID"] for r in top] == [1, 3, 2, 4, 5]
    assert [round(r["similarity"], 9) for r in top] == [1.0, 1.0, 0.6, 0.0, -1.0]


def brute_force(q, p, k, exclude_same=False):
    out = {}
    for qi, qv in q:
        scores = []
        for pi, pv in p:
            if exclude_same and pi == qi:
                continue
            qn, pn = np.linalg.norm(qv), np.linalg.norm(pv)
            s = float(np.dot(qv, pv) / (qn * pn)) if qn > 0 and pn > 0 else 0.0
            scores.append((-s, pi, s))
        scores.sort()
        out[qi] = [(pi, s) for _, pi, s in scores[:k]]
    return out


def test_blocks_give_every_core_work_and_few_copies():
    from fundscope.operators.similarity import block_sizes

    for rows, cores, most in ((40_000, 12, 30), (400_000, 12, 30), (2_400_000, 12, 50)):
        queries, items = (-(-rows // n) for n in block_sizes(rows, rows, 64, cores))
        assert queries * items >= 4 * cores and queries + items <= most  # copies of a row of either side
        assert rows / queries <= 65_536 and rows / items <= 4 * 65_536


@pytest.mark.parametrize("block_rows,broadcast_bytes", [(3, 0), (7, 0), (1000, 0), (1000, 1 << 20)])
def test_blocked_top_k_equals_brute_force(spark, block_rows, broadcast_bytes):
    rng = np.random.default_rng(7)
    vecs = rng.integers(-2, 3, size=(40, 4)).astype(np.float32)
    vecs[5] = 0.0
    vecs[9] = vecs[3]
    items = [(int(i), vecs[i].tolist()) for i in range(40)]
    queries = [(1000 + j, rng.integers(-2, 3, size=4).astype(np.float32).tolist()) for j in range(6)]
    queries.append((2000, [0.0, 0.0, 0.0, 0.0]))
    left, right = _queries(spark, queries), _queries(spark, items).withColumnRenamed("query_id", "projectID")
    got = cosine_top_k(left, right, 5, left_key="query_id", right_key="projectID", block_rows=block_rows,
                       broadcast_bytes=broadcast_bytes)
    expected = brute_force(queries, items, 5)
    rows = got.collect()
    for qid, exp in expected.items():
        mine = sorted((r["rank"], r["rkey"], r["similarity"]) for r in rows if r["lkey"] == qid)
        assert [m[1] for m in mine] == [e[0] for e in exp]
        assert np.allclose([m[2] for m in mine], [e[1] for e in exp])


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_neighbours_exclude_self_and_prefix_property(spark, broadcast_bytes):
    rng = np.random.default_rng(3)
    items = [(int(i), rng.normal(size=3).astype(np.float32).tolist()) for i in range(25)]
    df = _queries(spark, items)
    top3 = cosine_top_k(df, df, 3, left_key="query_id", right_key="query_id", exclude_same=True, block_rows=4,
                        broadcast_bytes=broadcast_bytes)
    top4 = cosine_top_k(df, df, 4, left_key="query_id", right_key="query_id", exclude_same=True, block_rows=4,
                        broadcast_bytes=broadcast_bytes)
    r3 = {(r["lkey"], r["rank"]): r["rkey"] for r in top3.collect()}
    r4 = {(r["lkey"], r["rank"]): r["rkey"] for r in top4.collect()}
    assert all(k[0] != v for k, v in r3.items())
    assert all(r4[k] == v for k, v in r3.items())
    assert len(r3) == 25 * 3


def test_index_validation_refuses_mixed_models_and_widths(spark):
    bad_model = spark.createDataFrame([(1, [1.0], "a"), (2, [1.0], "b")],
                                      "projectID bigint, embedding array<float>, model string")
    with pytest.raises(IndexValidationError):
        load_project_index(bad_model)
    bad_width = spark.createDataFrame([(1, [1.0], "a"), (2, [1.0, 2.0], "a")],
                                      "projectID bigint, embedding array<float>, model string")
    with pytest.raises(IndexValidationError):
        load_project_index(bad_width)
    with pytest.raises(IndexValidationError):
        load_project_index(index_table(spark), expected_model="other")
    nan = spark.createDataFrame([(1, [float("nan")], "a")], "projectID bigint, embedding array<float>, model string")
    with pytest.raises(IndexValidationError):
        load_project_index(nan)


@pytest.fixture(scope="module")
def fixture_matches(spark):
    raw = raw_tables(spark)
    index = load_project_index(index_table(spark))
    top = top_matches(_queries(spark, [(100, [1.0, 0.0])]), index, 3)
    matches = attach_projects(top, prepare_projects_from(raw, NOTEBOOK))
    orgs = prepare_organisations_from(raw["organization"])
    return matches, orgs


def test_drilldown_facets_detail_and_mix(fixture_matches):
    matches, _ = fixture_matches
    facets = {(r["facet"], r["value"]): r["first_rank"] for r in D.match_facets(matches).collect()}
    assert facets[("acronym", "ALPHA")] == 1 and facets[("acronym", "BETA")] == 3
    detail = {r["acronym"]: r["projectID"] for r in D.project_detail(matches).collect()}
    assert detail == {"ALPHA": 1, "BETA": 2}
    mix = {r["title_topic"]: (r["n_matches"], r["share"]) for r in D.match_funding_mix(matches).collect()}
    assert mix["Clean power"][0] == 2 and mix["Offshore"][0] == 1
    assert abs(mix["Clean power"][1] - 2 / 3) < 1e-12


def test_partner_views(fixture_matches):
    matches, orgs = fixture_matches
    partners = D.project_partners(matches, orgs)
    p1 = sorted((r["position"], r["organisationID"], r["role"]) for r in partners.filter("projectID = 1").collect())
    assert [x[1] for x in p1] == [10, 30, 20, 10]
    assert [x[2] for x in p1] == ["coordinator", "participant", "participant", "thirdParty"]
    locs = sorted((r["position"], r["organisationID"], r["latitude"], r["is_coordinator"], r["label"])
                  for r in D.partner_locations(partners).filter("projectID = 1").collect())
    assert [x[1] for x in locs] == [10, 20, 10]
    assert locs[1][2] is None and locs[0][3] is True and locs[0][4] == "Uni A (coordinator)"
    directory = sorted((r["first_position"], r["organisationID"])
                       for r in D.partner_directory(partners).filter("projectID = 1").collect())
    assert [x[1] for x in directory] == [10, 30, 20]


def test_funding_text_rounds_half_even(spark):
    df = spark.createDataFrame([(1, 1, "A", 1234.5, 655.5, "f", "t", "o"), (1, 2, "B", -1234.4, None, "f", "t", "o")],
                               "query_id bigint, rank int, acronym string, ecMaxContribution double, "
                               "avg_annual_funding_per_participant double, funding_id string, title_topic string, "
                               "topic_objective string")
    got = {r["acronym"]: (r["ec_max_text"], r["annual_text"]) for r in D.project_funding(df).collect()}
    assert got["A"] == ("€1,234", "€656")
    assert got["B"] == ("€-1,234", None)


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_inverted_file_search_recall(spark, data_root, folder):
    from fundscope.plans.matching import approx_top_matches, proposal_vectors

    tables = f"{data_root}/{folder}"
    index, stats = load_project_index(spark.read.parquet(f"{tables}/project_vectors.parquet"), with_stats=True)
    queries = proposal_vectors(spark.read.parquet(f"{tables}/proposals.parquet"))
    exact = {(r["query_id"], r["projectID"]) for r in top_matches(queries, index, 10).collect()}
    rows = approx_top_matches(spark, tables).collect()
    got = {(r["query_id"], r["projectID"]) for r in rows}
    assert len(got) == len(rows)
    assert len(got & exact) / len(exact) >= 0.9
    per_query = {}
    for r in rows:
        per_query.setdefault(r["query_id"], []).append((r["rank"], r["similarity"]))
    assert len(per_query) == len({q for q, _ in exact})
    for ranks in per_query.values():
        ranks.sort()
        assert [r for r, _ in ranks] == list(range(1, 11))
        assert all(a[1] >= b[1] for a, b in zip(ranks, ranks[1:]))


def test_hashing_encoder_is_deterministic_and_normalised(spark):
    from fundscope.operators.encoders import HashingEncoder

    enc = HashingEncoder(16)
    # made-up texts: a repeat, a blank one and one with accents and punctuation
    rows = [(1, "Solar cells, thin films"), (2, "solar CELLS thin-films"), (3, "   "), (4, None),
            (5, "Solar cells, thin films"), (6, "Tös Mae — café")]
    df = spark.createDataFrame(rows, "id bigint, text string")
    got = {r["id"]: np.asarray(r["embedding"]) for r in enc.transform(df).collect()}
    assert np.array_equal(got[1], got[5]) and np.array_equal(got[1], got[2])
    assert not got[3].any() and not got[4].any()
    assert abs(np.linalg.norm(got[6]) - 1.0) < 1e-6
    again = {r["id"]: np.asarray(r["embedding"]) for r in enc.transform(df.repartition(3)).collect()}
    assert all(np.array_equal(got[k], again[k]) for k in got)


def test_index_build_resumes_and_replaces_changed_texts(spark, scratch_dir):
    from fundscope.operators.encoders import HashingEncoder
    from fundscope.plans.index_build import _chunks, build_index

    enc = HashingEncoder(64)
    texts = spark.createDataFrame([(1, "alpha beta"), (2, "gamma"), (3, "delta epsilon")], "projectID bigint, text string")
    first = {r["projectID"]: r["embedding"] for r in build_index(texts, scratch_dir, enc).collect()}
    n_chunks = len(_chunks(spark, scratch_dir))
    second = {r["projectID"]: r["embedding"] for r in build_index(texts, scratch_dir, enc).collect()}
    assert second == first and len(_chunks(spark, scratch_dir)) == n_chunks
    changed = spark.createDataFrame([(1, "alpha beta"), (2, "theta iota kappa lambda"), (3, "delta epsilon")],
                                    "projectID bigint, text string")
    third = {r["projectID"]: r["embedding"] for r in build_index(changed, scratch_dir, enc).collect()}
    assert third[1] == first[1] and third[3] == first[3] and third[2] != first[2]
    assert len(third) == 3
    with pytest.raises(IndexValidationError):
        build_index(texts, scratch_dir, HashingEncoder(32))
    small = build_index(texts, f"{scratch_dir}/small", enc, chunk_rows=1)
    assert {r["projectID"]: r["embedding"] for r in small.collect()} == first and len(_chunks(spark, f"{scratch_dir}/small")) == 3


def test_partner_views_use_only_needed_profiles(spark, data_root):
    from fundscope.plans import views
    from fundscope.plans.matching import match_proposal_vectors
    from fundscope.plans.prepare import prepare_organisations

    tables = f"{data_root}/sf0.01"
    full_matches = sorted(map(tuple, match_proposal_vectors(spark, tables, restrict=False).collect()), key=repr)
    restricted_matches = sorted(map(tuple, match_proposal_vectors(spark, tables, restrict=True).collect()), key=repr)
    assert full_matches == restricted_matches
    matches = match_proposal_vectors(spark, tables, restrict=False)
    full = D.project_partners(matches, prepare_organisations(spark, tables))
    restricted = views.project_partners(spark, tables, restrict=True)
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, restricted.collect()))


def test_model_encoder_plumbing(spark):
    from fundscope.operators.encoders import ModelEncoder

    def load():
        class Stub:
            # a made-up stand-in for a sentence model: length and vowel count
            def encode(self, texts):
                return np.array([[float(len(t)), float(sum(ch in "aeiou" for ch in t))] for t in texts])
        return Stub()

    enc = ModelEncoder("stub-2", 2, load, batch_size=2)
    df = spark.createDataFrame([(1, "abc"), (2, "hello world"), (3, None), (4, "")], "id bigint, text string")
    got = {r["id"]: list(r["embedding"]) for r in enc.transform(df).collect()}
    assert got == {1: [3.0, 1.0], 2: [11.0, 3.0], 3: [0.0, 0.0], 4: [0.0, 0.0]}


def test_text_matching_laws(spark, sf0001, scratch_dir):
    from fundscope.operators.encoders import HashingEncoder
    from fundscope.plans.index_build import build_index, match_texts, project_embedding_text
    from fundscope.sources.raw import read_table

    enc = HashingEncoder(64)
    index = build_index(project_embedding_text(spark, sf0001), f"{scratch_dir}/idx", enc)
    proposals = read_table(spark, sf0001, "proposals")
    rows = match_texts(proposals, index, enc, 10).collect()
    per = {}
    for r in rows:
        per.setdefault(r["query_id"], []).append((r["rank"], r["projectID"], r["similarity"]))
    n_index = index.count()
    for ranks in per.values():
        ranks.sort()
        assert [r for r, _, _ in ranks] == list(range(1, min(10, n_index) + 1))
        assert all(a[2] >= b[2] for a, b in zip(ranks, ranks[1:]))
        assert len({p for _, p, _ in ranks}) == len(ranks)
        assert all(-1.0 - 1e-9 <= s <= 1.0 + 1e-9 for _, _, s in ranks)
    with pytest.raises(IndexValidationError):
        match_texts(proposals, index, HashingEncoder(32), 10)


def test_a_block_is_scored_in_little_memory():
    import tracemalloc

    from fundscope.operators.similarity import _block_scorer

    rng = np.random.default_rng(5)
    left = pd.DataFrame({"lkey": np.arange(1000), "lvec": list(rng.normal(size=(1000, 8))), "lnorm": 1.0})
    right = pd.DataFrame({"rkey": np.arange(10000), "rvec": list(rng.normal(size=(10000, 8))), "rnorm": 1.0})
    tracemalloc.start()
    found = _block_scorer(10, False)(left, right)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 10000 and peak < 60e6


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_rows_can_name_what_to_skip(spark, broadcast_bytes):
    vectors = np.random.default_rng(6).normal(size=(40, 4))
    skip = {i: [(i * j) % 40 for j in range(i % 7)] for i in range(40)}
    table = spark.createDataFrame([(i, v.tolist(), 1.0, skip[i]) for i, v in enumerate(vectors)], "id long, v array<double>, norm double, skip array<long>")
    found = cosine_top_k(table, table, 5, left_key="id", right_key="id", left_vec="v", right_vec="v", exclude_same=True, left_skip="skip", broadcast_bytes=broadcast_bytes)
    products = vectors @ vectors.T
    expected = {(i, rank + 1): j for i in range(40) for rank, j in enumerate(sorted({*range(40)} - {i, *skip[i]}, key=lambda j: -products[i, j])[:5])}
    assert {(r.lkey, r["rank"]): r.rkey for r in found.collect()} == expected
