"""Corpus operators on small made-up rows, against brute force, round trips and held-out accuracy.

All texts, addresses and vectors here are invented for the tests.
"""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fundscope.llm import language_id, language_model, near_duplicates, quality_classifier, quality_rules, repeated_passages
from fundscope.llm import sequence_packing, source_mixing, url_filter, vector_search

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, vocabulary: int = 4000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Odd rows: null, empty, blank, one word, copies, a near copy, a shared passage, a very long text, accents."""
    a, b, shared = prose(1, 300), prose(2, 200), prose(3, 60)
    near = a.split()
    near[150] = "changed"
    return [None, "", " \n\t ", "word", "word", a, a, " ".join(near), f"{b} {shared}", f"{shared} {prose(4, 90)}", prose(5, 30_000),
            "é à ü " * 40, prose(6, 49), "na " * 400, f"{prose(7, 80)} <|endoftext|> it's  12 apples"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else "en", [None, "s1", "s2", "é"][i % 4], None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_quality_rules_count_and_judge(documents, texts):
    rows = {r.doc_id: r.quality for r in quality_rules.with_quality_rules(documents).collect()}
    for i, text in enumerate(texts):
        own = words(text)
        seen = Counter(zip(own, own[1:], own[2:], strict=False))
        repeated = {j + k for j in range(len(own) - 2) if seen[tuple(own[j:j + 3])] > 1 for k in range(3)}
        assert (rows[i].n_words, rows[i].n_repeat_words) == (len(own), len(repeated))
        assert rows[i].base_failed == (len(own) < 50 or 2 * len(repeated) > len(own))
    assert rows[5].kept and rows[10].kept and not rows[13].kept and not rows[0].kept
    assert quality_rules.duplicate_lines("a\n\n \na\nb\na ") == 1
    assert quality_rules.keep_by_quality_rules(documents).columns == documents.columns


def test_near_duplicates_match_brute_force(spark, documents, texts):
    rows = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(documents).collect()}
    assert rows[6].copy_of == 5 and rows[7].class_id == 5 and rows[7].copy_of == 7
    assert rows[4].class_id == 3 and rows[2].class_id == rows[1].class_id == 0
    assert all(rows[i].class_id == i for i in (8, 9, 10, 11, 12, 13, 14))
    rng, base = random.Random(8), prose(9, 120).split()
    many = []
    for i in range(60):  # edits of one text, each at another place
        own = list(base)
        own[rng.randrange(120)] = f"x{i}"
        many.append((i, " ".join(own)))
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(many, "doc_id long, text string")).collect()
    assert {r.class_id for r in found} == {0}
    empty = near_duplicates.near_duplicate_classes(documents.limit(0))
    assert empty.count() == 0


def test_similar_pairs_in_a_template_family_are_all_linked(spark):
    template = prose(50, 174)
    rows = [(i, f"{template} {prose(1000 + i // 2, 8, 10**6)} {prose(5000 + i, 20, 10**6)}") for i in range(600)]
    lists = next(near_duplicates._shingle_lists(iter([pa.array([t for _, t in rows])])))
    own = [x.values.to_numpy() for x in lists]
    similar = {(i, j) for i in range(600) for j in range(i) if near_duplicates.aligned_similarity(own[i], own[j]) >= 0.8}
    assert similar == {(i + 1, i) for i in range(0, 600, 2)}
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i in range(600)}


def test_alignment_is_the_longest_common_order():
    a = np.arange(100, dtype=np.int32)
    assert near_duplicates.aligned_similarity(a, a) == 1
    moved = np.concatenate((a[3:6], a[:3], a[6:]))
    assert near_duplicates.aligned_similarity(a, moved) == pytest.approx(97 / 103)


def test_only_pairs_that_share_too_little_are_not_aligned():
    rng, a, b = np.random.default_rng(3), [], []
    for changed in range(0, 60):
        text = rng.choice(10**9, 200, replace=False).astype(np.int32)
        other = text.copy()
        other[rng.choice(200, changed, replace=False)] = -1 - np.arange(changed)
        a.append(text)
        b.append(other)
    lists = [pa.array([*side, []], pa.list_(pa.int32())) for side in (a, b)]
    exact = [near_duplicates.aligned_similarity(x, y) for x, y in zip(a, b, strict=True)]
    assert near_duplicates._shared_shingles(*lists).tolist() == [*range(200, 140, -1), 0]
    assert near_duplicates._similar(*lists).to_pylist() == [*(x if x >= 0.8 else 0 for x in exact), 0]


def test_repeated_passages_match_brute_force(documents, texts):
    where = defaultdict(set)
    size = repeated_passages.PASSAGE_WORDS
    for i, text in enumerate(texts):
        own = words(text)
        for k in range(len(own) - size + 1):
            where[tuple(own[k:k + size])].add(i)
    want = {(i, k + j) for i, text in enumerate(texts) for k in range(len(words(text)) - size + 1)
            if min(where[tuple(words(text)[k:k + size])]) < i for j in range(size)}
    found = repeated_passages.find_repeated_passages(documents).collect()
    assert {(r.doc_id, k) for r in found for k in range(r.start, r.end)} == want
    left = {r.doc_id: r.text for r in repeated_passages.cut_repeated_passages(documents).collect()}
    assert 6 not in left and left[5] == texts[5] and words(left[9]) == words(texts[9])[60:]


def test_adjoining_passages_name_each_first_document(spark):
    p, q, r = prose(31, 60), prose(32, 70), prose(33, 30)
    rows = [(10, f"{p} {r}"), (20, q), (30, f"{p} {q}"), (40, f"{' '.join(p.split()[5:])} {r} {q}")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(x.doc_id, x.start, x.end, x.first_doc_id) for x in repeated_passages.find_repeated_passages(table).collect()}
    assert found == {(30, 0, 60, 10), (30, 60, 130, 20), (40, 0, 85, 10), (40, 85, 155, 20)}
    left = {x.doc_id: x.text for x in repeated_passages.cut_repeated_passages(table).collect()}
    assert left == {10: rows[0][1], 20: q}


def test_mix_follows_weights_and_caps(spark, documents):
    sizes = spark.createDataFrame([(i, "abcd"[i % 4] if i % 7 else None, (i * 37) % 500, i * 7919 % 1009) for i in range(400)],
                                  "row long, source string, size long, shuffle long")
    targets, pieces = source_mixing.mix_sources(sizes, block_words=64)
    size = {r.row: r.asDict() for r in sizes.collect()}
    taken, by_source = Counter(), Counter()
    pieces = sorted(pieces.collect())
    for r in pieces:
        taken[r.row] += r.words
        by_source[size[r.row]["source"]] += r.words
    assert all(n <= 3 * size[i]["size"] for i, n in taken.items())
    rows = targets.collect()
    assert sum(r.target for r in rows) == pytest.approx(sum(r["size"] for r in size.values()))
    for r in rows:
        assert abs(by_source[r.source] - r.target) <= 1 and r.target <= 3 * r.source_size
        # Each source's documents follow each other by their shuffle numbers, over and over, until the target is reached.
        own, left, want = sorted((d["shuffle"] % 64, d["shuffle"], i) for i, d in size.items() if d["source"] == r.source), round(r.target), Counter()
        for _, _, i in own * 3:
            want[i] += min(left, size[i]["size"])
            left -= min(left, size[i]["size"])
        assert all(taken[i] == want[i] for _, _, i in own)
    every = sum(by_source.values())
    for start in range(0, pieces[-1].slot - 200, 50):  # any 200 slots in a row hold the sources close to their shares
        stretch = Counter()
        for p in pieces:
            if start <= p.slot < start + 200:
                stretch[size[p.row]["source"]] += p.words
        assert all(abs(stretch[s] / stretch.total() - n / every) < 0.03 for s, n in by_source.items())
    assert source_mixing.mix_documents(documents).columns == documents.columns
    assert source_mixing.mix_documents(documents.limit(0)).count() == 0


def test_mix_does_not_depend_on_the_spread_of_rows(spark, scratch_dir):
    rows = [(i if i % 9 else None, prose(i, 30 + i % 50), None, "abc"[i % 3], 1) for i in range(200)]
    rows += rows[:1]
    results = []
    for parts in (1, 7):
        spark.createDataFrame(rows, SCHEMA).repartition(parts).write.parquet(f"{scratch_dir}/mix{parts}/documents.parquet")
        documents = spark.read.parquet(f"{scratch_dir}/mix{parts}/documents.parquet").withColumnsRenamed({"n_chars": "turn", "lang": "document"})
        mixed = [tuple(r) for r in source_mixing.mix_documents(documents, block_words=256).collect()]
        results.append((mixed, sorted(map(str, source_mixing.mixed_words(spark, f"{scratch_dir}/mix{parts}").collect()))))
    assert results[0] == results[1]
    mixed = Counter(r[:2] for r in results[0][0])
    assert max(mixed.values()) <= 4 and any(doc_id is None for doc_id, _ in mixed)
    assert {r[3] for r in results[0][0][:60]} == set("abc")  # in slot order, not source by source


def test_packing_gives_back_every_token(documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = sequence_packing.pack_documents(documents, path).orderBy("doc_id", "piece").collect()
    ids, places = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.start == len(ids[r.doc_id]) and r.length == len(r.ids) <= 2048
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4"))
        ids[r.doc_id] += r.ids
        places[r.sequence_id].append((r.offset, r.length))
    assert all(ids[i] == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts))
    for own in places.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_bin_completion_finds_perfect_fillings():
    plan = sequence_packing.plan_sequences({6: 2, 5: 2, 4: 2, 3: 2, 2: 1}, 10)
    assert sum(times for _, times in plan) == 4
    assert sum(Counter({x: f.count(x) * t for x in f}).total() for f, t in plan) == 9


def test_planning_many_lengths_keeps_few_choices_in_memory():
    counts = Counter(np.random.default_rng(1).lognormal(5.3, 0.7, 4000).astype(int).clip(1, 2048).tolist())
    tracemalloc.start()
    plan = sequence_packing.plan_sequences(counts, 2048)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    used = Counter()
    for filling, times in plan:
        assert sum(filling) <= 2048
        for length in filling:
            used[length] += times
    assert used == counts
    assert peak < 10e6


def test_thousands_of_empty_texts_fill_whole_sequences(spark):
    plan = sequence_packing.plan_sequences({1: 5000, 3: 2, 1500: 1}, 2048)
    assert sum(times for _, times in plan) == 4
    assert sum(Counter({x: f.count(x) * t for x in f}).total() for f, t in plan) == 5003
    pieces = spark.range(5000).selectExpr("id doc_id", "0 piece", "1L length")
    places = {(r.sequence_id, r.offset) for r in sequence_packing.pack(pieces).collect()}
    assert places == {(i // 2048, i % 2048) for i in range(5000)}


def test_fillings_waste_as_little_as_brute_force():
    rng = random.Random(4)
    for _ in range(200):
        counts = {rng.randrange(1, 30): rng.randrange(1, 4) for _ in range(5)}
        room, sums = rng.randrange(60), {0}
        for length, n in counts.items():
            sums = {x + k * length for x in sums for k in range(n + 1)}
        found = list(sequence_packing.fillings(room, counts, room))
        assert sum(found[0]) == max(x for x in sums if x <= room) and not any(Counter(f) - Counter(counts) for f in found)
        assert [sum(f) for f in found] == sorted(map(sum, found), reverse=True) and len(set(map(tuple, found))) == len(found)


def fewest_sequences(lengths: list[int], capacity: int) -> int:
    """By trying every place for every document."""
    best = len(lengths)

    def place(i: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[i]}:
            left = list(rooms)
            left.remove(room)
            place(i + 1, [*left, room - lengths[i]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_plans_are_as_short_as_brute_force():
    rng, beaten = random.Random(6), 0
    for _ in range(150):
        lengths = sorted((rng.randrange(8, 50) for _ in range(9)), reverse=True)
        plan = sequence_packing.plan_sequences(Counter(lengths), 60)
        first = sequence_packing.best_fit(Counter(lengths), 60)
        for own in (plan, first):
            assert sorted((x for f, times in own for x in f * times), reverse=True) == lengths and all(sum(f) <= 60 for f, _ in own)
        size = sum(times for _, times in plan)
        assert size == fewest_sequences(lengths, 60)
        beaten += size < sum(times for _, times in first)
    assert beaten  # the search finds plans that best fit misses


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    v = rng.integers(-60, 60, (1500, 8))
    v[100:600] = v[100]  # a third are copies of one vector
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(5000, None), (None, v[0].tolist()), (5001, [1, 2])]
    table = spark.createDataFrame(rows, "vec_id long, v array<long>")
    found = defaultdict(list)
    for r in vector_search.top_k(table, table.filter("vec_id % 50 = 0"), 20).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    for q in range(0, 1500, 50):
        score = v @ v[q]
        best = [i for i in np.lexsort((np.arange(1500), -score)) if i != q][:20]
        assert found[q] == [(i, score[i]) for i in best]
    odd = spark.createDataFrame([([0.5, -0.01],), ([float("nan")],), ([None],), (None,), ([float("inf")],)], "e array<float>")
    assert [r[0] for r in odd.select(vector_search.scaled_integers(F.col("e"))).collect()] == [[32, -1], None, None, None, None]


def test_url_rules_and_learned_verdict(spark):
    weights = url_filter.train_url_weights(url_filter.example_urls(spark))
    urls = ["HTTP://News.Example.COM/en/1?x#y", "https://www.example.com/en/", "http://a.net/fr/x", "http://notexample.com/en/", None, "no address",
            "https://www.casino-bets.example.org/en/1", "https://www.city-museum.example.org/en/1"]
    rows = url_filter.with_url_verdict(spark.createDataFrame([(u,) for u in urls], "url string"), weights).collect()
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert got[urls[0]] == ("news.example.com", "/en/1", "example.com/en/", "block")
    assert got[urls[1]][2:] == ("www.example.com/en/", "allow") and got[urls[2]][2:] == ("net/fr/", "block")
    assert got[urls[3]][2:] == ("com/", "allow") and got[None] == ("", "", None, "allow") and got["no address"][:2] == ("", "")
    assert got[urls[6]][2:] == (None, "block") and got[urls[7]][2:] == (None, "allow")
    assert set(url_filter.train_url_weights(url_filter.example_urls(spark).limit(0))) == {0.0}


def test_classifiers_on_held_out_rows(spark, documents):
    stems = {"aa": "tion ing the of and".split(), "bb": "heit ung der und ein".split()}
    rng = random.Random(5)
    rows = [(i, " ".join("".join(rng.choices(stems[k], k=2)) for _ in range(60)) + " ###" * (i % 3 == 0) * 20, k) for i in range(600) for k in [("aa", "bb")[i % 2]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_language_model(table.filter("doc_id < 400"))
    found = language_id.with_language(table.filter("doc_id >= 400"), model).select("lang", "language.*").toDF("truth", "lang", "score", "accepted").collect()
    assert np.mean([r.truth == r.lang for r in found]) > 0.95
    labels = table.select("doc_id", F.when(F.col("doc_id") % 3 == 0, 0).otherwise(1).alias("quality"))
    model = quality_classifier.train_quality_model(table.filter("doc_id < 400"), labels.filter("doc_id < 400"))
    scored = quality_classifier.with_quality_score(table.filter("doc_id >= 400"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 != 0) for r in scored]) > 0.95
    odd = quality_classifier.with_quality_score(documents, model).collect()
    assert all(0 <= r.score <= 1 for r in odd)
    assert [r.language.lang for r in language_id.with_language(documents.filter("doc_id < 3"), language_id.train_language_model(table)).collect()] == ["und"] * 3
    nothing = quality_classifier.train_quality_model(table, labels.limit(0))
    assert {r.score for r in quality_classifier.with_quality_score(documents, nothing).collect()} == {0.5}


def test_every_language_of_three_hundred_is_learned(spark):
    rows = [(i, f"k{i % 300} " * 30, f"l{i % 300}") for i in range(3000)]
    model = language_id.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_rows=3000)
    assert model.classes == sorted({lang for _, _, lang in rows})


def test_byte_model_is_a_distribution_and_learns():
    corpus = pa.array([prose(i, 200, 50) for i in range(20)])
    counted = [b for b in language_model._count([pa.record_batch({"text": corpus})]) if not b["is_word"][0].as_py()]
    strings, n = (np.concatenate([b[c].to_numpy() for b in counted]) for c in ("key", "n"))
    keys = np.concatenate([strings.view(np.uint64) >> np.uint64(8 * i) for i in range(language_model.LONGEST)])
    keys, at = np.unique(keys, return_inverse=True)
    model = language_model.ByteModel(keys, np.bincount(at, np.tile(n, language_model.LONGEST)).astype(np.int64))
    score = lambda texts: np.concatenate([model.score(c) for c in language_model.text_chunks(pa.array(texts, pa.string()))])
    # The texts that start with "w1": all next bytes together are as likely as the start itself.
    partial = lambda text: score([text])[0] - score([text + "\x01"])[0]
    assert score([prose(99, 200, 50)])[0] > score([prose(99, 200, 50)[::-1]])[0]
    assert np.isfinite(score([None, "", "é", "\x01"])).all() and np.isfinite(partial("w1"))
    total = sum(10 ** score(["w1", *("w1" + chr(c) for c in range(1, 128))]))
    assert 0 < total <= 1


def test_base_score_counts_words(documents, texts):
    learned = [i for i in range(len(texts)) if i % 3]
    model, table = language_model.train(documents.filter("doc_id % 3 != 0"))
    counts = Counter(w for i in learned for w in [*map(bytes.lower, words(texts[i])), b" "])
    n, v = sum(counts.values()), len(counts)
    for r in language_model.with_scores(documents, model, table).collect():
        own = [*map(bytes.lower, words(texts[r.doc_id])), b" "]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (n + v + 1)) for w in own))


def test_rare_strings_of_a_large_corpus_stay_in_the_byte_model(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 500_000)
    rare = prose(71, 40)
    table = spark.createDataFrame([(i, "na " * 250_000) for i in range(4)] + [(4, rare), (5, None), (6, "xyz " + rare), (7, "na b")], "doc_id long, text string")
    learned = pa.record_batch({"text": pa.array(["na " * 250_000] * 4 + [rare, None])})
    counted = [b for b in language_model._count([learned]) if not b["is_word"][0].as_py()]
    strings, n = (np.concatenate([b[c].to_numpy() for b in counted]) for c in ("key", "n"))
    keys, at = np.unique(np.concatenate([strings >> 8 * i for i in range(language_model.LONGEST)]), return_inverse=True)
    whole = language_model.ByteModel(keys.view(np.uint64), np.bincount(at, np.tile(n, language_model.LONGEST)))
    found = language_model.with_scores(table, *language_model.train(table.filter("doc_id < 6"))).collect()
    want = {r.doc_id: whole.score(c)[0] for r in table.collect() for c in language_model.text_chunks(pa.array([r.text], pa.string()))}
    assert {r.doc_id: r.score for r in found} == pytest.approx(want, rel=1e-5)
    # Each byte of the rare text has been seen after its context, so it costs little.
    assert want[4] > -0.5 * len(rare)


@pytest.fixture(scope="module")
def clashing(spark):
    """Repeated rows, two texts under one id, rows without an id, and extra columns with names that operators might use."""
    a, b, c, shared = prose(61, 120), prose(62, 110), prose(63, 130), prose(64, 70)
    rows = [(1, a), (1, a), (2, f"{shared} {b}"), (2, prose(65, 90)), (None, c), (3, f"{prose(66, 80)} {shared}"), (4, a), (5, None), (5, None), (6, "")]
    return spark.createDataFrame([(i, t, None, "s", len(t or ""), 1, 2, 3, 4) for i, t in rows],
                                 SCHEMA + ", _cuts int, _times int, count int, key int")


def test_stages_take_repeated_ids_and_clashing_columns(spark, clashing, scratch_dir):
    content = lambda df: sorted((r.doc_id or 0, r.text or "") for r in df.collect())
    rows = content(clashing)
    kept = near_duplicates.keep_one_of_each_class(clashing)
    assert content(kept) == [r for i, r in enumerate(rows) if r[0] not in (4, 6) and r not in rows[:i]]
    kept.write.parquet(f"{scratch_dir}/kept")
    kept = spark.read.parquet(f"{scratch_dir}/kept")
    cut = repeated_passages.cut_repeated_passages(kept)
    want = {r: r[1] for r in content(kept)}
    last = next(r for r in want if r[0] == 3)
    want[last] = " ".join(last[1].split()[:80])
    assert sorted((r[0], t.strip()) for r, t in want.items()) == sorted((i, t.strip()) for i, t in content(cut))
    assert cut.columns == kept.columns == clashing.columns
    mixed = source_mixing.mix_documents(cut)
    assert mixed.columns == clashing.columns and set(content(mixed)) == {r for r in content(cut) if r[1]}
    assert sequence_packing.pack_documents(mixed).agg(F.sum("length")).first()[0] > 1000


def test_pipeline_stages_keep_the_documents_columns(spark, documents, scratch_dir):
    docs = documents
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, "").write.parquet(f"{scratch_dir}/{i}")
        docs = spark.read.parquet(f"{scratch_dir}/{i}")
        assert docs.count(), name
        assert docs.columns == documents.columns or i == len(corpus_pipeline.STAGES) - 1
