"""Benchmark overlap, vector clusters, and source divergence against brute force, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from fundscope.llm import benchmark_overlap, source_divergence, vector_clusters
from fundscope.llm.term_transducer import Transducer, build_transducer

SMALL_LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(seed: int, words: int, vocabulary: int = 3000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def test_benchmark_overlap_matches_brute_force(spark):
    a, b, short = prose(1, 40), prose(2, 25), "Fünf ÄHNLICHE kurze Wörter, hier"
    items = [(1, a), (2, b), (3, short), (4, a), (None, "one"), (5, None), (6, "..."), (10, f"{prose(3, 12)} na na na na na na na na na na na na")]
    docs = [(1, f"{prose(4, 500)} {a.upper().replace(' ', ', ')} {prose(5, 80)}"), (2, f"{prose(6, 30)} {' '.join(b.split()[3:14])} end"), (3, " ".join(a.split()[:9])),
            (4, "Fünf ÄHNLICHE kurze wörter, hier"), (5, "x fünf ÄHNLICHE kurze Wörter hier one"), (6, None), (7, ""), (None, a), (None, a), (None, b), (1, "one"), (8, "na " * 400),
            (9, f"{prose(7, 20_000)} {b}"), (4, "fünf ähnliche kurze wörter hier")]
    word = re.compile(benchmark_overlap.WORD)
    of = lambda text: word.findall((text or "").translate(SMALL_LETTERS))
    windows = defaultdict(set)
    for item, text in items:
        own = of(text)
        span = min(10, len(own))
        for k in range(len(own) - span + 1) if own else ():
            windows[tuple(own[k:k + span])].add(str(item) if item else "")
    want = []
    for doc, text in docs:
        own, hit, found = of(text), set(), set()
        for span in {len(w) for w in windows}:
            for k in range(len(own) - span + 1):
                if tuple(own[k:k + span]) in windows:
                    hit |= set(range(k, k + span))
                    found |= windows[tuple(own[k:k + span])]
        want.append((doc, len(own), len(hit), sorted(found)))
    # extra columns with names that the job itself uses
    documents = spark.createDataFrame([(d, t, "x", 1) for d, t in docs], "doc_id long, text string, hits string, span int")
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, words string")
    found = benchmark_overlap.benchmark_overlap(documents, benchmark)
    order = lambda rows: sorted(rows, key=str)
    assert order((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()) == order(want)
    assert [r.spans for r in found.filter("doc_id = 2").collect()] == [[(30, 40), (31, 41)]]
    assert benchmark_overlap.benchmark_overlap(documents.limit(0), benchmark).count() == 0
    clean = benchmark_overlap.benchmark_overlap(documents, benchmark.limit(0)).collect()
    assert len(clean) == len(docs) and not any(r.n_hit or r["items"] for r in clean)


def test_plane_products_are_exact():
    rng = np.random.default_rng(1)
    v = rng.integers(-900, 900, (50, 64))
    planes = vector_clusters.bit_planes(v, 11)
    assert (vector_clusters.plane_dot(planes, planes[7]) == v @ v[7]).all()


def test_clusters_match_brute_force(spark):
    rng = np.random.default_rng(2)
    v = rng.integers(-300, 300, (700, 64))
    v[100:350] = v[100]  # a third are copies of one vector
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(5000, None)]
    found, centroids = vector_clusters.cluster_vectors(spark.createDataFrame(rows, "vec_id long, v array<long>"), clusters=5, rounds=4, seed=1)
    import hashlib

    first = sorted(range(700), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:5]
    want = v[first].copy()
    for step in range(5):
        distance = ((v[:, None] - want[None]) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        if step < 4:
            want = np.array([v[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any() else want[k] for k in range(5)])
    assert (centroids == want).all()
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == {i: (nearest[i], distance[i].min()) for i in range(700)}
    few = spark.createDataFrame(rows[:2], "vec_id long, v array<long>")
    assert [r.distance for r in vector_clusters.cluster_vectors(few)[0].collect()] == [0, 0]
    assert vector_clusters.cluster_vectors(few.limit(0))[0].count() == 0
    odd = [[0.5] * 64, [-0.001] * 64, [0.5] * 63, [float("nan")] * 64, [None] * 64, None, [float("inf")] * 64, [1e30] * 64]
    scaled = spark.createDataFrame([(x,) for x in odd], "e array<double>").select(vector_clusters.scaled_components(F.col("e"))).collect()
    assert [r[0] and r[0][0] for r in scaled] == [512, -2, *[None] * 6]


def _bytes(terms: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(terms), np.uint8), np.cumsum([0, *map(len, terms)], dtype=np.int64)


def test_transducer_numbers_its_terms_and_no_others():
    rng = random.Random(3)
    terms = sorted({("".join(rng.choices(["er", "tion", "é", "a"], k=rng.randrange(7))) + "ing").encode() for _ in range(2000)} | {b""})
    built = build_transducer(*_bytes(terms))
    built = Transducer.from_bytes(built.to_bytes())
    asked = terms + [t[:-1] for t in terms] + [t + b"x" for t in terms]
    data, offsets = _bytes(asked)
    place = {t: i for i, t in enumerate(terms)}
    assert built.ordinals(data, offsets[:-1], offsets[1:]).tolist() == [place.get(t, -1) for t in asked]
    assert len(built.final) < len({t[:i] for t in terms for i in range(len(t) + 1)}) / 2  # endings are shared


def test_source_divergence_matches_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(" ".join(rng.choices(["Haus", "haus", "Ähre", "ähre", "a1b", "tree", "x", "und"], k=rng.randrange(30))), rng.choice(["de", "en", None]), rng.choice(["s1", "s2", "é", None]))
            for _ in range(150)]
    rows += [(None, "fr", "s1"), ("", "fr", "s2"), ("rare", "it", "s1"), ("lang " * 9000, "en", "s1"), ("é" * 5000, "de", "s1"), *[("copy copy", "en", "s2")] * 60]
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        own = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(SMALL_LETTERS))
        documents[lang or ""].update(set(own))
        counts[lang or "", source or ""].update(own)
    want = set()
    for lang, n_docs in documents.items():
        kept = [t for t, n in n_docs.items() if n >= 3]
        sources = [s for other, s in counts if other == lang]
        share = lambda count: {t: 1 + 10**9 * (count[t] + 1) // (sum(count[k] for k in kept) + len(kept)) for t in kept}
        p, q = {s: share(counts[lang, s]) for s in sources}, share(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = sorted((-sum((p[s][t] - p[o][t])**2 // p[o][t] for t in kept), o.encode(), o) for o in sources if o != s)
            terms = sorted((-((p[s][t] - q[t])**2 // q[t]), t.encode(), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t])[:200]
            want |= {(lang, s, part, item, -v, i + 1) for part, own in (("pair", pairs), ("term", terms)) for i, (v, _, item) in enumerate(own)}
    table = spark.createDataFrame([(*r, 1, "k") for r in rows], "text string, lang string, source string, n int, key string")
    for terms_in_block, at_once in ((100_000, 16), (4, 2)):
        monkeypatch.setattr(source_divergence, "BLOCK_TERMS", terms_in_block)
        monkeypatch.setattr(source_divergence, "BLOCKS_AT_ONCE", at_once)
        found = [tuple(r) for r in source_divergence.source_divergence(table).collect()]
        assert len(found) == len(want) and set(found) == want
    assert source_divergence.source_divergence(table.limit(0)).count() == 0
