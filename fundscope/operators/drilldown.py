"""Drill-down views over match results.

Each view runs for every proposal at once: inputs are the match rows
``(query_id, rank, projectID, similarity, ...)``, and what a user would pick
in a selection list becomes a grouping key. "Best-ranked row per key" is one
aggregation with ``min_by`` over a struct led by the rank, which keeps one
row per key without a window over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.functions.expressions import euro_text, exact_money_sum, is_blank
from fundscope.operators.summaries import ROLES


def _best(matches: DataFrame, key: str, cols: list[str], tie_breaks: list[Column] | None = None) -> DataFrame:
    """Per (query_id, key) with a non-null key, the columns of the best-ranked row.

    Among rows tied on rank the ``tie_breaks`` decide (each ascending, nulls last).
    """
    tie_breaks = tie_breaks or []
    order = F.struct(F.col("rank").alias("_r"),
                     *[F.struct(c.isNull().alias("n"), c.alias("v")).alias(f"_t{i}")
                       for i, c in enumerate(tie_breaks)])
    picked = F.min_by(F.struct(*[F.col(c) for c in cols]), order)
    return (matches.filter(F.col(key).isNotNull())
            .groupBy("query_id", key).agg(picked.alias("_b"))
            .select("query_id", key, *[F.col(f"_b.{c}").alias(c) for c in cols]))


def match_summary(matches: DataFrame) -> DataFrame:
    """Acronym and title of each match, rank by rank (repeated rows kept)."""
    return matches.select("query_id", "rank", "acronym", "title")


def match_facets(matches: DataFrame, facets: tuple[str, ...] = ("acronym", "title_topic")) -> DataFrame:
    """Distinct non-null values of each facet column per proposal, with the first rank they occur at."""
    stacked = matches.select("query_id", "rank", F.explode(F.array(*[
        F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("value")) for f in facets
    ])).alias("_f")).select("query_id", "rank", "_f.facet", "_f.value")
    return (stacked.filter(F.col("value").isNotNull())
            .groupBy("query_id", "facet", "value").agg(F.min("rank").cast("int").alias("first_rank")))


def project_detail(matches: DataFrame) -> DataFrame:
    """Per proposal and acronym, title, objective and link of the best-ranked match carrying it.

    Of a project's differing rows the first in input order counts, when the match rows carry ``src_order``.
    """
    return _best(matches, "acronym", ["projectID", "title", "objective", "cordis_project_url"],
                 [F.col("projectID"), *([F.col("src_order")] if "src_order" in matches.columns else [])])


def project_funding(matches: DataFrame) -> DataFrame:
    """Per proposal and acronym, the funding of the best-ranked match as display text.

    Rows tied on rank go by funding topic, then programme text; when the
    match rows carry ``src_order`` (a project listed twice, for instance as a
    correction), the first project row in input order wins the remaining tie.
    """
    ties = [F.col("title_topic"), F.col("topic_objective")]
    if "src_order" in matches.columns:
        ties.append(F.col("src_order"))
    best = _best(matches, "acronym",
                 ["ecMaxContribution", "avg_annual_funding_per_participant", "funding_id", "title_topic"], ties)
    return best.select("query_id", "acronym", euro_text("ecMaxContribution").alias("ec_max_text"),
                       euro_text("avg_annual_funding_per_participant").alias("annual_text"),
                       "funding_id", "title_topic")


def funding_detail(matches: DataFrame) -> DataFrame:
    """Per proposal and funding topic, programme text and funding link of its best-ranked match."""
    return _best(matches, "title_topic", ["topic_objective", "cordis_funding_url"],
                 [F.col("topic_objective")])


def match_funding_mix(matches: DataFrame) -> DataFrame:
    """Matches per non-null funding topic and their share of the proposal's topic-carrying rows."""
    counts = (matches.filter(F.col("title_topic").isNotNull())
              .groupBy("query_id", "title_topic").agg(F.count(F.lit(1)).alias("n_matches")))
    totals = counts.groupBy("query_id").agg(F.sum("n_matches").alias("_total"))
    return (counts.join(totals, "query_id")
            .select("query_id", "title_topic", "n_matches",
                    (F.col("n_matches") / F.col("_total")).alias("share")))


def match_statistics(matches: DataFrame, projects: DataFrame | None = None) -> DataFrame:
    """Per proposal: rows, distinct projects, funding sum and mean, mean duration, start-year span.

    ``duration_years`` and ``startDate`` are read from ``matches`` when present,
    else joined from ``projects``.
    """
    rows = matches
    need = [c for c in ("duration_years", "startDate") if c not in matches.columns]
    if need:
        extra = projects.select("projectID", *need).dropDuplicates(["projectID"])
        rows = matches.join(extra, "projectID", "left")
    year = F.year("startDate")
    return rows.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("projectID").alias("n_projects"),
        exact_money_sum("ecMaxContribution").alias("total_ec_max"),
        F.try_divide(exact_money_sum("ecMaxContribution"), F.count("ecMaxContribution")).alias("mean_ec_max"),
        F.avg("duration_years").alias("mean_duration_years"),
        F.min(year).alias("first_start_year"),
        F.max(year).alias("last_start_year"))


PARTNER_COLUMNS = ["query_id", "projectID", "position", "organisationID", "role", "name", "country", "city",
                   "geolocation", "latitude", "longitude"]


def project_partners(matches: DataFrame, orgs: DataFrame, keep_rank: bool = False) -> DataFrame:
    """The partners of every matched project, role list by role list, with organisation attributes.

    Positions number the entries 1, 2, ... per proposal and project in role
    order, then list order; repeated ids stay. With ``keep_rank`` the match
    rank of the project is carried along as ``rank``.
    """
    per_project = matches.groupBy("query_id", "projectID").agg(
        F.min("rank").alias("rank"), *[F.first(r).alias(r) for r in ROLES])
    def tagged(role: str) -> Column:
        ids = F.coalesce(F.col(role), F.array().cast("array<bigint>"))
        return F.transform(ids, lambda x: F.struct(x.alias("organisationID"), F.lit(role).alias("role")))

    entries = F.concat(*[tagged(r) for r in ROLES])
    unnested = per_project.select("query_id", "projectID", "rank", F.posexplode(entries).alias("pos", "e"))
    unnested = unnested.select("query_id", "projectID", "rank", (F.col("pos") + 1).cast("int").alias("position"),
                               "e.organisationID", "e.role")
    attrs = orgs.select("organisationID", "name", "country", "city", "geolocation", "latitude", "longitude")
    out = unnested.join(attrs, "organisationID", "left")
    return out.select(*PARTNER_COLUMNS, *(["rank"] if keep_rank else []))


def partner_roster(partners: DataFrame) -> DataFrame:
    """Name, role and country of every partner entry, repeats kept."""
    return partners.select("query_id", "projectID", "position", "name", "role", "country")


def partner_locations(partners: DataFrame) -> DataFrame:
    """Map points of partners with a geolocation: coordinates, coordinator flag and label."""
    return partners.filter(F.col("geolocation").isNotNull()).select(
        "query_id", "projectID", "position", "organisationID", "latitude", "longitude",
        (F.col("role") == "coordinator").alias("is_coordinator"),
        F.concat(F.col("name"), F.lit(" ("), F.col("role"), F.lit(")")).alias("label"))


def partner_directory(partners: DataFrame) -> DataFrame:
    """Distinct (organisation, name) pairs per proposal and project, with their first position."""
    return (partners.groupBy("query_id", "projectID", "organisationID", "name")
            .agg(F.min("position").cast("int").alias("first_position")))


def match_partner_counts(partners: DataFrame) -> DataFrame:
    """Organisations recurring across a proposal's matches: how many, how high, how often coordinating.

    ``partners`` are project partner rows carrying the match ``rank``; an
    organisation has the same name and country on all of them.
    """
    return partners.groupBy("query_id", "organisationID").agg(
        F.count_distinct("projectID").alias("n_matched_projects"),
        F.min("rank").cast("int").alias("best_rank"),
        F.count_distinct(F.when(F.col("role") == "coordinator", F.col("projectID"))).alias("n_coordinated"),
        F.max("name").alias("name"), F.max("country").alias("country"))


def match_country_mix(partners: DataFrame) -> DataFrame:
    """Partner entries and distinct organisations per proposal and country (null is a group)."""
    return partners.groupBy("query_id", "country").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_distinct("organisationID").alias("n_organisations"))


def org_profile(orgs: DataFrame) -> DataFrame:
    """Profile card per organisation: name, participations, cost as text, website."""
    url = F.when(~is_blank("organizationURL"), F.col("organizationURL"))
    return orgs.select("organisationID", "name", "n_projects",
                       euro_text("totalCost").alias("total_cost_text"), url.alias("url"))


def org_location(orgs: DataFrame) -> DataFrame:
    """Map point per organisation with both coordinates, and a ``city, country`` label."""
    return (orgs.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select("organisationID", "latitude", "longitude", "name",
                    F.when(F.col("city").isNotNull() | F.col("country").isNotNull(),
                           F.concat_ws(", ", "city", "country")).alias("place")))
