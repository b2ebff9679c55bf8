"""Export of the prepared tables as CSV and their reload for the matching views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundscope.operators.summaries import project_terms
from fundscope.plans.prepare import PACKAGE, prepare_organisations_from, prepare_projects_from
from fundscope.session import new_work_dir
from fundscope.sources.interchange import load_project_file, read_csv_text, write_csv
from fundscope.sources.raw import read_raw_tables

EXPORTED_TEXT_COLUMNS = ["projectID", "coordinator", "participant", "thirdParty", "associatedPartner",
                         "sciVocTopics", "title_legal", "title"]


def export_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the prepared project, organisation and project-term tables as CSV folders."""
    raw = read_raw_tables(spark, tables_dir)
    out = out_dir.rstrip("/")
    paths = {"project": f"{out}/project_merged.csv", "organisation": f"{out}/org_unique_detailed.csv",
             "terms": f"{out}/scivoc_summary.csv"}
    write_csv(prepare_projects_from(raw, PACKAGE), paths["project"])
    write_csv(prepare_organisations_from(raw["organization"]), paths["organisation"])
    write_csv(project_terms(raw["euroscivoc"]), paths["terms"])
    return paths


def export_prepared_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the three prepared tables; return the project file read back as text."""
    paths = export_tables(spark, tables_dir, out_dir or new_work_dir(spark, "export"))
    return read_csv_text(spark, paths["project"]).select(*EXPORTED_TEXT_COLUMNS)


def load_prepared_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export, then reload the project file with its role lists decoded to id lists."""
    paths = export_tables(spark, tables_dir, out_dir or new_work_dir(spark, "export"))
    return load_project_file(spark, paths["project"])
