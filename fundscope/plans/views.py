"""Drill-down jobs: match every proposal, then derive the views the matching UI shows.

Each job takes a folder of tables and returns a DataFrame; the match step is
the same exact top-``n`` as :func:`fundscope.plans.matching.match_proposal_vectors`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundscope.operators import drilldown as D
from fundscope.plans.matching import match_vectors_from
from fundscope.plans.prepare import prepare_organisations_from
from fundscope.plans.sql_rules import MATCH_ROWS_SQL
from fundscope.sources.raw import read_raw_tables, read_table


def _inputs(spark: SparkSession, tables_dir: str):
    base = tables_dir.rstrip("/")
    raw = read_raw_tables(spark, base)
    vectors = read_table(spark, base, "project_vectors")
    proposals = read_table(spark, base, "proposals")
    return raw, vectors, proposals


def _matches(spark: SparkSession, tables_dir: str, n: int = 10, extra: tuple[str, ...] = (),
             restrict: bool = True):
    raw, vectors, proposals = _inputs(spark, tables_dir)
    return raw, match_vectors_from(raw, vectors, proposals, n, extra=extra, restrict=restrict)


def partner_profiles(org_raw: DataFrame, matches: DataFrame, restrict: bool = True) -> DataFrame:
    """Organisation profiles of the organisations taking part in matched projects.

    A profile depends only on that organisation's own rows (all of them, in
    every project), so restricting the participation rows to these
    organisations gives the same profiles as preparing everyone. Without
    ``restrict`` every organisation is profiled.
    """
    if not restrict:
        return prepare_organisations_from(org_raw)
    matched = org_raw.join(matches.select("projectID").distinct(), "projectID", "left_semi")
    partners = matched.select("organisationID").distinct()
    return prepare_organisations_from(org_raw.join(partners, "organisationID", "left_semi"))


def _partners(spark: SparkSession, tables_dir: str, n: int = 10, keep_rank: bool = False,
              restrict: bool = True):
    raw, vectors, proposals = _inputs(spark, tables_dir)
    matches = match_vectors_from(raw, vectors, proposals, n, restrict=restrict)
    orgs = partner_profiles(raw["organization"], matches, restrict)
    return matches, orgs, D.project_partners(matches, orgs, keep_rank)


def match_summary(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Acronym and title of every proposal's matches in rank order."""
    return D.match_summary(_matches(spark, tables_dir, n)[1])


def match_facets(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Distinct acronyms and funding topics of each proposal's matches, in first-seen order."""
    return D.match_facets(_matches(spark, tables_dir, n)[1])


def project_detail(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Title, objective and link of the best-ranked match per acronym and proposal."""
    return D.project_detail(_matches(spark, tables_dir, n, extra=("src_order",))[1])


def project_funding(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Funding display text of the best-ranked match per acronym and proposal."""
    return D.project_funding(_matches(spark, tables_dir, n, extra=("src_order",))[1])


def funding_detail(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Programme text and funding link of the best-ranked match per funding topic and proposal."""
    return D.funding_detail(_matches(spark, tables_dir, n)[1])


def match_funding_mix(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Count and share of each proposal's matches per funding topic."""
    return D.match_funding_mix(_matches(spark, tables_dir, n)[1])


def match_statistics(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Summary numbers of each proposal's matches."""
    matches = _matches(spark, tables_dir, n, extra=("duration_years", "startDate"))[1]
    return D.match_statistics(matches)


def project_partners(spark: SparkSession, tables_dir: str, n: int = 10,
                     restrict: bool = True) -> DataFrame:
    """Partners of every matched project with their organisation profiles."""
    return _partners(spark, tables_dir, n, restrict=restrict)[2]


def partner_roster(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Name, role and country of every partner entry of the matched projects."""
    return D.partner_roster(_partners(spark, tables_dir, n)[2])


def partner_locations(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Map points of the matched projects' partners."""
    return D.partner_locations(_partners(spark, tables_dir, n)[2])


def partner_directory(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Distinct organisations of every matched project, in first-seen order."""
    return D.partner_directory(_partners(spark, tables_dir, n)[2])


def match_partner_counts(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Organisations recurring among each proposal's matches, as candidate partners."""
    return D.match_partner_counts(_partners(spark, tables_dir, n, keep_rank=True)[2])


def match_country_mix(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Countries of the partners in each proposal's matched projects."""
    return D.match_country_mix(_partners(spark, tables_dir, n)[2])


def org_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile card of every organisation."""
    raw = read_raw_tables(spark, tables_dir)
    return D.org_profile(prepare_organisations_from(raw["organization"]))


def org_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map point of every organisation with both coordinates."""
    raw = read_raw_tables(spark, tables_dir)
    return D.org_location(prepare_organisations_from(raw["organization"]))


# SQL statements of the views whose result does not depend on input order
# (DuckDB, raw tables as views; ``m`` holds the match rows).
MATCH_SUMMARY_SQL = MATCH_ROWS_SQL + "SELECT query_id, rank, acronym, title FROM m"

MATCH_FACETS_SQL = MATCH_ROWS_SQL + """
SELECT query_id, 'acronym' AS facet, acronym AS value, CAST(min(rank) AS INTEGER) AS first_rank
FROM m WHERE acronym IS NOT NULL GROUP BY query_id, acronym
UNION ALL
SELECT query_id, 'title_topic', title_topic, CAST(min(rank) AS INTEGER)
FROM m WHERE title_topic IS NOT NULL GROUP BY query_id, title_topic
"""

PROJECT_DETAIL_SQL = MATCH_ROWS_SQL + """
SELECT query_id, acronym, arg_min(projectID, rank) AS projectID, arg_min(title, rank) AS title,
       arg_min(objective, rank) AS objective, arg_min(cordis_project_url, rank) AS cordis_project_url
FROM m WHERE acronym IS NOT NULL GROUP BY query_id, acronym
"""

FUNDING_DETAIL_SQL = MATCH_ROWS_SQL + """
SELECT query_id, title_topic, topic_objective, cordis_funding_url FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id, title_topic
                               ORDER BY rank, topic_objective NULLS LAST) AS pick
  FROM m WHERE title_topic IS NOT NULL)
WHERE pick = 1
"""

MATCH_FUNDING_MIX_SQL = MATCH_ROWS_SQL + """
SELECT query_id, title_topic, n_matches, n_matches / sum(n_matches) OVER (PARTITION BY query_id) AS share
FROM (SELECT query_id, title_topic, count(*) AS n_matches FROM m WHERE title_topic IS NOT NULL
      GROUP BY query_id, title_topic)
"""

MATCH_STATISTICS_SQL = MATCH_ROWS_SQL + """
SELECT query_id, count(*) AS n_rows, count(DISTINCT projectID) AS n_projects,
       sum(ecMaxContribution) AS total_ec_max, avg(ecMaxContribution) AS mean_ec_max,
       avg(duration_years) AS mean_duration_years,
       CAST(min(year(startDate)) AS INTEGER) AS first_start_year,
       CAST(max(year(startDate)) AS INTEGER) AS last_start_year
FROM m GROUP BY query_id
"""
