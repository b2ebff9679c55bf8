"""Current-table jobs: latest version per key of projects and participations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.functions.expressions import exact_money_sum, parse_datetime, strip_ws
from fundscope.operators.cleaning import clean_projects
from fundscope.operators.upsert import latest_versions, merge_into, version_key
from fundscope.session import stable_work_dir
from fundscope.sources.raw import SRC_ORDER, read_raw

AS_STORED = ()  # no text counts as missing: current tables keep every value as it was read

SNAPSHOT_COLUMNS = ["id", "acronym", "status", "title", "startDate", "endDate", "totalCost",
                    "ecMaxContribution", "topics", "fundingScheme", "objective", "contentUpdateDate"]
PARTICIPATION_COLUMNS = ["projectID", "organisationID", "role", "order", "totalCost",
                         "contentUpdateDate", "name", "country"]


def participation_key() -> list:
    """Project, organisation and role stripped of white space (null role is one value)."""
    return [F.col("projectID"), F.col("organisationID"), strip_ws("role")]


def upsert_project_snapshots(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the raw project rows into the stored current project table; one row per id.

    Without ``table_dir`` the table lives under the shared checkpoint folder,
    at a place fixed by the input folder, so a rerun merges into the same table.
    """
    table_dir = table_dir or stable_work_dir(spark, "project-snapshots", tables_dir)
    merged = merge_into(read_raw(spark, tables_dir, "project", tokens=AS_STORED), table_dir, ["id"])
    return merged.select(*SNAPSHOT_COLUMNS)


def upsert_participations(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the raw participation rows into the stored current table; one row per key."""
    table_dir = table_dir or stable_work_dir(spark, "participations", tables_dir)
    merged = merge_into(read_raw(spark, tables_dir, "organization", tokens=AS_STORED), table_dir, participation_key())
    return merged.select(*PARTICIPATION_COLUMNS)


def funding_by_scheme_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects, total cost and maximum EU contribution per scheme and start year, latest versions only."""
    current = latest_versions(read_raw(spark, tables_dir, "project"), ["id"])
    cleaned = clean_projects(current)
    return (cleaned.groupBy("fundingScheme", F.year("startDate").alias("startYear"))
            .agg(F.count(F.lit(1)).alias("n_projects"),
                 exact_money_sum("totalCost").alias("total_cost"),
                 exact_money_sum("ecMaxContribution").alias("total_ec_max")))


def record_changes(rows: DataFrame, key: str = "id", updated: str = "contentUpdateDate") -> DataFrame:
    """Each value that a later version of a record changed: column, old and new value as text, and the update time as read.

    Versions are numbered from 1 by update time, then input order. Only records
    with several versions are shuffled.
    """
    columns = [c for c in rows.columns if c not in (key, updated, SRC_ORDER)]
    repeated = rows.groupBy(key).count().filter("count > 1").select(key)
    versions = Window.partitionBy(key).orderBy(version_key(parse_datetime(updated), F.lit(0), F.col(SRC_ORDER)))
    values = F.struct(*[F.col(f"`{c}`").cast("string").alias(c) for c in columns])
    compared = (rows.join(repeated, key, "left_semi").select(key, F.col(updated).alias("changed_at"), SRC_ORDER, F.col(updated), values.alias("new"))
                .select(key, "changed_at", F.row_number().over(versions).alias("version"), "new", F.lag("new").over(versions).alias("old"))
                .filter("version > 1"))
    changes = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"old.`{c}`").alias("old_value"), F.col(f"new.`{c}`").alias("new_value"))
                        for c in columns])
    return (compared.select(key, "version", F.inline(F.filter(changes, lambda c: ~c.old_value.eqNullSafe(c.new_value))), "changed_at"))


def project_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each correction of a project record changed, from which value to which, and when."""
    return record_changes(read_raw(spark, tables_dir, "project", tokens=AS_STORED))
