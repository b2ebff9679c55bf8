"""Keyword search against BM25 computed text by text."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from fundscope.plans.index_build import project_embedding_text
from fundscope.plans.keyword_search import project_keyword_search


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def _brute_force(queries: dict, texts: dict, k: int = 10) -> dict:
    words = {i: Counter(_words(t)) for i, t in texts.items()}
    n_texts = Counter(w for own in words.values() for w in own)
    mean = sum(sum(c.values()) for c in words.values()) / max(1, len(texts))
    found = {}
    for q, text in queries.items():
        scores = {}
        for i, own in words.items():
            parts = [math.log(1 + (len(texts) - n_texts[w] + 0.5) / (n_texts[w] + 0.5)) * 2.2 * own[w] / (own[w] + 1.2 * (0.25 + 0.75 * sum(own.values()) / mean))
                     for w in set(_words(text)) if w in own]
            if parts:
                scores[i] = math.fsum(parts)
        for rank, (i, score) in enumerate(sorted(scores.items(), key=lambda x: (-round(x[1], 9), x[0]))[:k]):
            found[q, rank + 1] = (i, pytest.approx(score))
    return found


def _rows(found) -> dict:
    return {(r.query_id, r["rank"]): (r.projectID, r.score) for r in found.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_search_equals_brute_force(spark, data_root, scratch_dir, scale):
    tables = f"{data_root}/{scale}"
    texts = {r.projectID: r.text for r in project_embedding_text(spark, tables).collect()}
    queries = {r.query_id: r.text for r in spark.read.parquet(f"{tables}/proposals.parquet").collect()}
    found = project_keyword_search(spark, tables, index_dir=scratch_dir)
    assert found.columns == ["query_id", "rank", "projectID", "score"]
    assert _rows(found) == _brute_force(queries, texts)
