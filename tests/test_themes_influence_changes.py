"""Themes, influence and change log on hand-made rows and against plain recomputation."""

from __future__ import annotations

import numpy as np
import pytest
from fundscope.operators.themes import group_into_themes
from fundscope.plans.current_tables import record_changes
from fundscope.plans.matching import project_themes


def _check_themes(rows, vectors, k):
    """Centres recomputed from the result: own similarity is right and hardly any other centre is nearer."""
    grouped = [r for r in rows if r.theme_id is not None]
    unit = np.array([np.array(vectors[r.projectID], float) / np.linalg.norm(vectors[r.projectID]) for r in grouped])
    theme = np.array([r.theme_id for r in grouped])
    assert set(theme) == set(range(k))
    centres = np.array([unit[theme == t].mean(axis=0) for t in range(k)])
    similar = unit @ (centres / np.linalg.norm(centres, axis=1, keepdims=True)).T
    own = similar[np.arange(len(theme)), theme]
    assert own == pytest.approx([r.similarity for r in grouped], abs=1e-6)
    assert (own >= similar.max(axis=1) - 1e-9).mean() >= 0.99


def test_themes_of_stored_vectors(spark, data_root):
    for name in ("odd", "sf0.01"):
        tables = f"{data_root}/{name}"
        vectors = {r.projectID: r.embedding for r in spark.read.parquet(f"{tables}/project_vectors.parquet").collect()}
        rows = project_themes(spark, tables).collect()
        assert sorted(r.projectID for r in rows) == sorted(vectors)
        assert all((r.theme_id is None) == (not np.any(vectors[r.projectID])) == (r.similarity is None) for r in rows)
        _check_themes(rows, vectors, 20)


def test_themes_of_few_directions(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 1.0]), (4, [0.0, 0.0])]
    index = spark.createDataFrame([(i, v, float(np.linalg.norm(v))) for i, v in rows], "projectID long, embedding array<float>, norm double")
    themes = {r.projectID: r.theme_id for r in group_into_themes(index, 5).collect()}
    assert themes[1] == themes[2] != themes[3] and themes[4] is None
    assert group_into_themes(index.limit(0), 5).count() == 0


def test_changes_between_versions(spark):
    rows = [  # made-up versions: id, title, cost, update time, input order
        (1, "b", 5, "2024-02-01 00:00:00", 0), (1, "a", 5, "2024-01-01 00:00:00", 1), (1, "b", None, "2024-02-01 00:00:00", 2),
        (1, "", None, None, 3), (1, "b", None, "2024-02-01 00:00:00", 4), (2, "x", 1, "2024-01-01 00:00:00", 5)]
    table = spark.createDataFrame(rows, "id long, title string, cost long, contentUpdateDate string, src_order long")
    found = record_changes(table)
    assert found.columns == ["id", "version", "column_name", "old_value", "new_value", "changed_at"]
    assert sorted(map(tuple, found.collect())) == [
        (1, 2, "cost", None, "5", "2024-01-01 00:00:00"), (1, 2, "title", "", "a", "2024-01-01 00:00:00"),
        (1, 3, "title", "a", "b", "2024-02-01 00:00:00"), (1, 4, "cost", "5", None, "2024-02-01 00:00:00")]
