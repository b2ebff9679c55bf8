"""What was known of partners when projects began, what they carry at the same time, and who is near them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.functions.expressions import parse_datetime, parse_money
from fundscope.operators.cleaning import clean_projects
from fundscope.operators.intervals import as_of, concurrent
from fundscope.operators.nearby import pairs_within
from fundscope.operators.upsert import latest_versions
from fundscope.plans.current_tables import AS_STORED, participation_key
from fundscope.plans.views import org_location
from fundscope.sources.raw import SRC_ORDER, null_tokens_to_null, read_raw

DETAILS = ["name", "SME", "activityType", "country", "city"]


def _project_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = clean_projects(latest_versions(read_raw(spark, tables_dir, "project"), ["id"]))
    return current.select(F.col("id").alias("projectID"), "startDate", "endDate")


def partner_state_at_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each partner's details as they were known when its project began, for reports that must not use later knowledge.

    Details come from the organisation's latest row, in any project, updated at
    or before the start; without one they are null. Projects without a start
    date are left out.
    """
    org = read_raw(spark, tables_dir, "organization")
    starts = _project_dates(spark, tables_dir).filter(F.col("startDate").isNotNull()).select("projectID", "startDate")
    partners = org.select("projectID", "organisationID").distinct().join(starts, "projectID").select("projectID", "organisationID", "startDate")
    versions = org.select("organisationID", parse_datetime("contentUpdateDate").alias("known_since"), SRC_ORDER, *DETAILS)
    return as_of(partners, versions, "organisationID", "startDate", "known_since", SRC_ORDER, DETAILS)


def concurrent_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many projects, and how much money, each organisation carries at the same time, to judge whether it has capacity left.

    One row per organisation and longest stretch of days with the same projects.
    Only the latest version of projects and participations counts; missing and
    unreadable costs are 0.
    """
    current = null_tokens_to_null(latest_versions(read_raw(spark, tables_dir, "organization", tokens=AS_STORED), participation_key()))
    cost = F.coalesce(parse_money("totalCost").try_cast("decimal(38,6)"), F.lit(0))
    carried = current.groupBy("organisationID", "projectID").agg(F.sum(cost).alias("cost"))
    dates = _project_dates(spark, tables_dir).filter(F.col("endDate") >= F.col("startDate"))
    return concurrent(carried.join(dates, "projectID"), "organisationID", "startDate", "endDate", "cost").select(
        "organisationID", "from_day", "to_day", F.col("n").alias("n_projects"), F.col("amount").alias("total_cost"))


def partners_nearby(spark: SparkSession, tables_dir: str, km: float = 50.0) -> DataFrame:
    """Pairs of organisations at most ``km`` apart, to find candidate partners in the region."""
    places = org_location(spark, tables_dir).filter(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    return pairs_within(places, "organisationID", km).select(F.col("a").alias("org_a"), F.col("b").alias("org_b"), "distance_km")
