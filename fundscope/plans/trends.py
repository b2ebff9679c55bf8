"""How partners, science terms and fields develop, over the current version of every project."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.functions.expressions import exact_money_sum
from fundscope.operators.cleaning import cast_columns, clean_projects, comma_decimals
from fundscope.operators.upsert import latest_versions
from fundscope.sources.raw import check_columns, read_raw, without_order


def _current_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = clean_projects(latest_versions(read_raw(spark, tables_dir, "project"), ["id"]))
    return current.select(F.col("id").alias("projectID"), "fundingScheme", F.year("startDate").alias("startYear"), "ecMaxContribution")


def clean_participations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participation rows with typed update time, cost and end flag; all other columns stay as they are.

    A missing cost is 0 and an unreadable one null. Only a flag that says false is false.
    """
    org = without_order(read_raw(spark, tables_dir, "organization"))
    check_columns(org, ["contentUpdateDate", "totalCost", "endOfParticipation"], "organization")
    org = comma_decimals(org.fillna("0", ["totalCost"]), ["totalCost"])
    says_false = F.coalesce(F.col("endOfParticipation").isin("false", "False", "FALSE"), F.lit(False))
    return cast_columns(org, ["contentUpdateDate"], "datetime").withColumn("endOfParticipation", ~says_false)


def org_partner_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per organisation and start year: projects joined, partners met, and those met for the first time.

    Pairs are formed within projects only, so their number follows the size of consortia.
    """
    years = _current_projects(spark, tables_dir).filter(F.col("startYear").isNotNull()).select("projectID", "startYear")
    joined = read_raw(spark, tables_dir, "organization").select("organisationID", "projectID").distinct().join(years, "projectID")
    projects = joined.groupBy("organisationID", "startYear").agg(F.count("*").alias("n_projects"))
    others = joined.select("projectID", F.col("organisationID").alias("partnerID"))
    met = joined.join(others, "projectID").filter("organisationID != partnerID").select("organisationID", "partnerID", "startYear").distinct()
    first = F.min("startYear").over(Window.partitionBy("organisationID", "partnerID"))
    partners = met.withColumn("first", first).groupBy("organisationID", "startYear").agg(
        F.count("*").alias("n_partners"), F.count_if(F.col("first") == F.col("startYear")).alias("n_new_partners"))
    so_far = Window.partitionBy("organisationID").orderBy("startYear").rowsBetween(Window.unboundedPreceding, 0)
    return (projects.join(partners, ["organisationID", "startYear"], "left").fillna(0, ["n_partners", "n_new_partners"])
            .withColumn("n_partners_so_far", F.sum("n_new_partners").over(so_far)))


def scheme_term_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects carrying each science term, and the term's share, within every funding scheme and start year."""
    terms = read_raw(spark, tables_dir, "euroscivoc").select("projectID", "euroSciVocTitle").dropna().distinct()
    counts = (terms.join(_current_projects(spark, tables_dir), "projectID")
              .groupBy("fundingScheme", "startYear", "euroSciVocTitle").agg(F.count("*").alias("n_projects")))
    return counts.withColumn("share", F.col("n_projects") / F.sum("n_projects").over(Window.partitionBy("fundingScheme", "startYear")))


def science_field_funding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects and maximum EU contribution of every field of the science vocabulary, from broad fields to single terms."""
    names = F.filter(F.split("euroSciVocPath", "/"), lambda name: name != "")
    level = F.explode(F.sequence(F.lit(1), F.size("names")))
    fields = (read_raw(spark, tables_dir, "euroscivoc").select("projectID", names.alias("names")).filter(F.size("names") > 0)
              .select("projectID", "names", level.alias("level"))
              .select("projectID", F.concat(F.lit("/"), F.array_join(F.slice("names", 1, F.col("level")), "/")).alias("field"), "level").distinct())
    return fields.join(_current_projects(spark, tables_dir), "projectID").groupBy("field", "level").agg(
        F.count("*").alias("n_projects"), exact_money_sum("ecMaxContribution").alias("total_ec_max"))
