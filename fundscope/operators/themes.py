"""Grouping vectors into themes of similar direction by k-means.

Only the centres, a few numbers for each theme, travel between steps: tasks
assign their vectors to the nearest centre and pass on sums. Starting centres are
drawn one by one, vectors far from all earlier ones being likelier, so no two
point the same way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.functions.shipping import ship_by_value

ship_by_value(__name__)

SAME_DIRECTION = 1e-9  # 1 - cosine below which two vectors count as copies
MAY_MOVE = 0.001  # share of vectors that may still be nearer to another centre


def _units(column: pa.Array, width: int) -> np.ndarray:
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _draw_centre(vectors: DataFrame, centres: np.ndarray, width: int) -> np.ndarray | None:
    """A vector drawn with a chance that grows with its distance from all centres; None where every vector is a copy of one."""

    def distances(batches):
        for batch in batches:
            gap = 1 - (_units(batch.column("embedding"), width) @ centres.T).max(axis=1, initial=0)
            yield batch.append_column("gap", pa.array(gap))

    chance = (F.pmod(F.xxhash64("projectID", F.lit(len(centres))), F.lit(1 << 30)) + 1) / float((1 << 30) + 1)
    drawn = (vectors.select("projectID", "embedding").mapInArrow(distances, "projectID long, embedding array<float>, gap double")
             .filter(F.col("gap") > SAME_DIRECTION)
             .agg(F.max_by("embedding", F.struct(F.log(chance) / F.col("gap"), "projectID"))).first()[0])
    return None if drawn is None else np.array(drawn, float) / np.linalg.norm(drawn)


def _regrouped(vectors: DataFrame, old: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Sums and counts of the vectors nearest to each centre, and how many were nearest to another one of ``old``."""
    k, width = centres.shape

    def add_up(batches):
        total = np.zeros((k, width + 2))
        for batch in batches:
            unit = _units(batch.column("embedding"), width)
            theme = (unit @ centres.T).argmax(axis=1)
            moved = theme != (unit @ old.T).argmax(axis=1)
            np.add.at(total, theme, np.column_stack((unit, np.ones(len(unit)), moved)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "x"])

    total = np.zeros(k * (width + 2))
    for at, x in vectors.select("embedding").mapInArrow(add_up, "at long, x double").groupBy("at").agg(F.sum("x")).collect():  # k x (width + 2) rows
        total[at] = x
    total = total.reshape(k, width + 2)
    return total[:, :width], total[:, width], int(total[:, width + 1].sum())


def group_into_themes(index: DataFrame, k: int) -> DataFrame:
    """The theme of every indexed project: ``projectID``, ``theme_id`` from 0, ``similarity`` to the theme's centre.

    ``index`` has one row for each project, with vectors of one width and their
    ``norm``. A centre is the mean of its projects' vectors, scaled to length 1.
    Vectors of length 0 have no theme. With fewer than ``k`` different
    directions there are as many themes as directions.
    """
    index = index.select("projectID", F.col("embedding").cast("array<float>").alias("embedding"), "norm").checkpoint()
    vectors, first = index.filter("norm > 0"), index.filter("norm > 0").select(F.size("embedding")).first()
    nothing = index.filter("norm = 0").select("projectID", F.lit(None).cast("int").alias("theme_id"), F.lit(None).cast("double").alias("similarity"))
    if first is None:
        return nothing
    width, centres = first[0], np.zeros((0, first[0]))
    while len(centres) < k and (drawn := _draw_centre(vectors, centres, width)) is not None:
        centres = np.vstack((centres, drawn))
    groups, full = centres, False  # full: no theme of ``groups`` is without projects
    while True:
        sums, counts, moved = _regrouped(vectors, groups, centres)
        if full and moved <= MAY_MOVE * counts.sum():
            break
        empty = np.flatnonzero(counts == 0)
        full, groups, lengths = not len(empty), centres, np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.where(lengths > 0, lengths, 1), centres)
        for theme in empty:  # a theme that lost all its projects starts anew elsewhere
            centres[theme] = _draw_centre(vectors, np.delete(centres, theme, axis=0), width)

    def assign(batches):
        for batch in batches:
            unit = _units(batch.column("embedding"), width)
            theme = (unit @ groups.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("projectID"), pa.array(theme, pa.int32()), pa.array((unit * centres[theme]).sum(axis=1))],
                                             ["projectID", "theme_id", "similarity"])

    return vectors.select("projectID", "embedding").mapInArrow(assign, "projectID long, theme_id int, similarity double").unionByName(nothing)
