"""Plan shapes: Python only where vectors are scored or texts encoded, bounded top-k, no cartesian joins."""

from __future__ import annotations

import pytest

from fundscope.plans import  matching

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "MapInArrow")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_matching_keeps_top_k_bounded(spark, sf0001):
    plan = _plan(matching.match_proposal_vectors(spark, sf0001, restrict=False))  # else the ranking is stored before
    assert "WindowGroupLimit" in plan
    assert not [n for n in PAIR_NODES if n in plan]
    assert "MapInPandas" in plan or "FlatMapCoGroupsInPandas" in plan
