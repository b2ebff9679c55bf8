"""Volume aggregates over the raw tables: terms, countries and funding schemes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.functions.expressions import exact_money_sum, parse_money
from fundscope.plans.sql_rules import money, tok
from fundscope.sources.raw import read_raw


def term_project_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct projects per science-vocabulary title (exact text)."""
    terms = read_raw(spark, tables_dir, "euroscivoc").filter(F.col("euroSciVocTitle").isNotNull())
    return terms.groupBy("euroSciVocTitle").agg(F.count(F.lit(1)).alias("n_rows"),
                                                F.count_distinct("projectID").alias("n_projects"))


def country_participation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participation rows, organisations, projects and summed cost per country of the row."""
    org = read_raw(spark, tables_dir, "organization")
    cost = parse_money(F.coalesce(F.col("totalCost"), F.lit("0")))
    return org.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("organisationID").alias("n_organisations"),
        F.count_distinct("projectID").alias("n_projects"),
        F.coalesce(exact_money_sum(cost), F.lit(0.0)).alias("total_cost"))


def approx_distinct_partners_by_scheme(spark: SparkSession, tables_dir: str, lg_entries: int = 14) -> DataFrame:
    """Approximate distinct organisations per funding scheme of the projects they join.

    A theta sketch per scheme counts exactly up to ``2 ** lg_entries``
    organisations and within about one percent beyond.
    """
    project = read_raw(spark, tables_dir, "project").select(F.col("id").alias("projectID"),
                                                           "fundingScheme").dropDuplicates()
    org = read_raw(spark, tables_dir, "organization").select("projectID", "organisationID")
    return org.join(project, "projectID").groupBy("fundingScheme").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("organisationID", lg_entries)).cast("bigint").alias("n_organisations"))


# SQL statements of the results above (DuckDB, raw tables as views).
TERM_PROJECT_COUNTS_SQL = f"""
SELECT euroSciVocTitle, count(*) AS n_rows, count(DISTINCT projectID) AS n_projects
FROM (SELECT projectID, {tok('euroSciVocTitle')} AS euroSciVocTitle FROM euroscivoc)
WHERE euroSciVocTitle IS NOT NULL GROUP BY euroSciVocTitle
"""

COUNTRY_PARTICIPATION_SQL = f"""
SELECT country, count(*) AS n_rows, count(DISTINCT organisationID) AS n_organisations,
       count(DISTINCT projectID) AS n_projects, coalesce(sum(cost), 0.0) AS total_cost
FROM (SELECT {tok('country')} AS country, organisationID, projectID,
             {money("coalesce(" + tok('totalCost') + ", '0')")} AS cost FROM organization)
GROUP BY country
"""
