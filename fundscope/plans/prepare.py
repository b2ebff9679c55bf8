"""Preparation: six raw tables in, one wide project table and one organisation table out.

The whole preparation is one lazy plan. Child tables are summarised per
project first (one shuffle each), and every summary comes out hash-partitioned
on ``projectID``, so the left joins onto the project rows reuse that
partitioning instead of shuffling again. The programme texts join last, on
``funding_id``; adaptive execution broadcasts them when their measured size is
small and falls back to a shuffle join otherwise.

Two settings exist. The package settings (:data:`PACKAGE`) divide funding by
``totalCost`` and leave projects without role rows, legal titles or terms
null. The exploratory settings (:data:`NOTEBOOK`), which feed the matching and
drill-down views, divide ``ecMaxContribution``, only give an annual average
for a positive duration, fill empty lists and add ``startYear``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators.cleaning import (clean_legal, clean_organisations, clean_projects,
                                          clean_topics, fill_empty_terms, split_geolocation)
from fundscope.operators.features import add_features, add_start_year
from fundscope.operators.summaries import org_summary, project_summaries, project_terms
from fundscope.session import new_work_dir
from fundscope.sources.raw import RAW_TABLES, SRC_ORDER, read_raw_tables

DROPPED_PROJECT_COLUMNS = ["ecSignatureDate", "nature", "contentUpdateDate", "rcn", "grantDoi"]

PROJECT_COLUMNS = [
    "projectID", "acronym", "status", "title", "startDate", "endDate", "totalCost",
    "ecMaxContribution", "legalBasis", "topics", "frameworkProgramme", "masterCall", "subCall",
    "fundingScheme", "objective", "coordinator", "participant", "thirdParty", "associatedPartner",
    "n_organisations", "sciVocTopics", "title_topic", "title_legal", "n_title_legals",
    "avg_funding_per_participant", "duration_years", "avg_annual_funding_per_participant",
    "cordis_project_url", "cordis_funding_url", "funding_id", "topic_objective"]

NOTEBOOK_PROJECT_COLUMNS = [
    "projectID", "acronym", "status", "title", "startDate", "endDate", "totalCost",
    "ecMaxContribution", "topics", "fundingScheme", "objective", "coordinator", "participant",
    "thirdParty", "associatedPartner", "n_organisations", "sciVocTopics", "title_topic",
    "title_legal", "n_title_legals", "avg_funding_per_participant", "duration_years",
    "avg_annual_funding_per_participant", "cordis_project_url", "cordis_funding_url",
    "funding_id", "topic_objective", "startYear"]

ORG_COLUMNS = ["organisationID", "name", "SME", "activityType", "country", "city", "geolocation",
               "organizationURL", "projects", "n_projects", "totalCost", "latitude", "longitude"]


@dataclass(frozen=True)
class Settings:
    """How the wide project table is derived."""

    amount_col: str = "totalCost"
    positive_duration_only: bool = False
    keep_empty: bool = False
    fill_terms: bool = False
    start_year: bool = False
    columns: tuple = tuple(PROJECT_COLUMNS)


PACKAGE = Settings()
NOTEBOOK = Settings(amount_col="ecMaxContribution", positive_duration_only=True, keep_empty=True,
                    fill_terms=True, start_year=True, columns=tuple(NOTEBOOK_PROJECT_COLUMNS))


def project_wide(project_clean: DataFrame, summaries: DataFrame, topics_clean: DataFrame) -> DataFrame:
    """Left-join the per-project summaries and topic titles onto the cleaned project rows.

    ``id`` becomes ``projectID``. Topic rows are not deduplicated: a project
    with two topic rows appears twice.
    """
    base = project_clean.withColumnRenamed("id", "projectID")
    base = base.drop(*[c for c in DROPPED_PROJECT_COLUMNS if c in base.columns])
    topics = topics_clean.select("projectID", "title_topic")
    return base.join(summaries, "projectID", "left").join(topics, "projectID", "left")


def programme_enrich(df: DataFrame, programme: DataFrame) -> DataFrame:
    """Add the programme objective whose id equals ``funding_id`` as ``topic_objective``.

    Programme ids are not deduplicated, so an id present twice doubles the
    project row.
    """
    prog = programme.select(F.col("id").alias("funding_id"),
                            F.col("objective").alias("topic_objective"))
    prog = prog.filter(F.col("funding_id").isNotNull())
    return df.join(prog, "funding_id", "left")


def prepare_projects_from(raw: dict[str, DataFrame], settings: Settings = PACKAGE,
                          keep_order: bool = False) -> DataFrame:
    """The wide project table from the six raw tables (as read by :mod:`fundscope.sources.raw`).

    With ``keep_order`` the project row's input position is kept as ``src_order``.
    """
    project = clean_projects(raw["project"])
    summaries = project_summaries(raw["organization"], raw["euroscivoc"], clean_legal(raw["legal_basis"]),
                                  keep_empty=settings.keep_empty)
    wide = project_wide(project, summaries, clean_topics(raw["topics"]))
    if settings.fill_terms:
        wide = fill_empty_terms(wide)
    wide = add_features(wide, amount_col=settings.amount_col,
                        positive_duration_only=settings.positive_duration_only)
    wide = programme_enrich(wide, raw["programme"])
    if settings.start_year:
        wide = add_start_year(wide)
    return wide.select(*settings.columns, *([SRC_ORDER] if keep_order else []))


def prepare_organisations_from(org_raw: DataFrame) -> DataFrame:
    """One profile per organisation with parsed coordinates."""
    return split_geolocation(org_summary(clean_organisations(org_raw))).select(*ORG_COLUMNS)


def _written(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """Write the table to a new folder under the shared work folder and return it read back."""
    path = new_work_dir(spark, name)
    table.write.parquet(path)
    return spark.read.parquet(path)


def prepare_projects(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the wide project table under the package settings, from a folder of raw tables, and return it."""
    return _written(spark, prepare_projects_from(read_raw_tables(spark, tables_dir, fmt), PACKAGE), "prepared-projects")


def prepare_projects_notebook(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the wide project table under the exploratory settings, with ``startYear``, and return it."""
    return _written(spark, prepare_projects_from(read_raw_tables(spark, tables_dir, fmt), NOTEBOOK), "explored-projects")


def prepare_organisations(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the organisation profiles from a folder of raw tables and return them."""
    return _written(spark, prepare_organisations_from(read_raw_tables(spark, tables_dir, fmt)["organization"]), "prepared-organisations")


def write_prepared(spark: SparkSession, tables_dir: str, out_dir: str, fmt: str = "parquet",
                   settings: Settings = NOTEBOOK) -> dict[str, str]:
    """Run the preparation as one job from six input tables to Parquet outputs.

    Writes ``project_merged`` (the wide table), ``org_unique_detailed`` (the
    organisation profiles) and ``scivoc_summary`` (project term lists).
    """
    raw = read_raw_tables(spark, tables_dir, fmt)
    out = out_dir.rstrip("/")
    paths = {"project_merged": f"{out}/project_merged", "org_unique_detailed": f"{out}/org_unique_detailed",
             "scivoc_summary": f"{out}/scivoc_summary"}
    prepare_projects_from(raw, settings).write.mode("overwrite").parquet(paths["project_merged"])
    prepare_organisations_from(raw["organization"]).write.mode("overwrite").parquet(
        paths["org_unique_detailed"])
    project_terms(raw["euroscivoc"]).write.mode("overwrite").parquet(paths["scivoc_summary"])
    return paths


def run_preparation(spark: SparkSession, input_paths: dict[str, str], output_path: str,
                    fmt: str = "parquet", settings: Settings = PACKAGE, output_format: str = "parquet") -> str:
    """One job from six input paths to one output path: the wide project table.

    ``input_paths`` maps each raw table name (``project``, ``organization``,
    ``euroscivoc``, ``topics``, ``legal_basis``, ``programme``) to its file
    or folder. The output is written as Parquet, or as CSV with lists as JSON
    text when ``output_format`` is ``"csv"``.
    """
    from fundscope.sources.interchange import write_csv
    from fundscope.sources.raw import read_raw

    missing = [name for name in RAW_TABLES if name not in input_paths]
    if missing:
        raise ValueError(f"input paths missing for: {', '.join(missing)}")
    raw = {name: read_raw(spark, input_paths[name], name, fmt) for name in RAW_TABLES}
    table = prepare_projects_from(raw, settings)
    if output_format == "csv":
        write_csv(table, output_path)
    else:
        table.write.mode("overwrite").parquet(output_path)
    return output_path
