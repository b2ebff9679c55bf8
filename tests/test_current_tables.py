"""Current tables and the change log keep text as it was stored, on rows made up for the test."""

from __future__ import annotations

from fundscope.plans.current_tables import SNAPSHOT_COLUMNS, project_change_log, upsert_participations, upsert_project_snapshots
from fundscope.sources.raw import REQUIRED_COLUMNS


def test_texts_that_spell_a_missing_value_are_kept(spark, scratch_dir):
    columns = SNAPSHOT_COLUMNS
    rows = [{"id": 1, "acronym": a, "contentUpdateDate": f"2024-0{i + 1}-01 00:00:00"} for i, a in enumerate([None, "", "N/A", "N/A", "X"])]
    rows.append({"id": 2, "acronym": "n/a", "contentUpdateDate": "NaN"})
    table = [tuple(r.get(c) for c in columns) for r in rows]
    spark.createDataFrame(table, ", ".join(f"{c} {'long' if c == 'id' else 'string'}" for c in columns)).coalesce(1).write.parquet(f"{scratch_dir}/project.parquet")
    changes = [(r.version, r.column_name, r.old_value, r.new_value) for r in project_change_log(spark, scratch_dir).orderBy("version").collect()]
    assert changes == [(2, "acronym", None, ""), (3, "acronym", "", "N/A"), (5, "acronym", "N/A", "X")]
    current = {r.id: (r.acronym, r.contentUpdateDate) for r in upsert_project_snapshots(spark, scratch_dir, f"{scratch_dir}/snapshots").collect()}
    assert current == {1: ("X", "2024-05-01 00:00:00"), 2: ("n/a", "NaN")}


def test_participations_keep_unreadable_costs(spark, scratch_dir):
    columns = [*REQUIRED_COLUMNS["organization"], "contentUpdateDate"]
    row = lambda **known: tuple({"projectID": 1, "organisationID": 2, **known}.get(c) for c in columns)
    kinds = ", ".join(f"`{c}` {'long' if c in ('projectID', 'organisationID', 'order') else 'string'}" for c in columns)
    rows = [row(role="participant", totalCost="5"), row(role=" participant ", totalCost="n/a"), row(role=None, totalCost=""), row(role="", totalCost="NaN")]
    spark.createDataFrame(rows, kinds).coalesce(1).write.parquet(f"{scratch_dir}/organization.parquet")
    found = {(r.role, r.totalCost) for r in upsert_participations(spark, scratch_dir, f"{scratch_dir}/current").collect()}
    assert found == {(" participant ", "n/a"), (None, ""), ("", "NaN")}
