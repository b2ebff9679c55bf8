"""Per-project and per-organisation summaries.

Each is one hash aggregation keyed by the id, so it shuffles once and its
output is already hash-partitioned on that id for the joins that follow.
Lists keep input order through ``src_order`` (see
:func:`fundscope.functions.expressions.ordered_list`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.functions.expressions import (exact_money_sum, ordered_list, ordered_list_where,
                                             strip_ws)
from fundscope.sources.raw import SRC_ORDER, check_columns

ROLES = ["coordinator", "participant", "thirdParty", "associatedPartner"]
ORG_ATTRIBUTES = ["name", "SME", "activityType", "country", "city", "geolocation", "organizationURL"]


def project_terms(scivoc: DataFrame, order: str = SRC_ORDER) -> DataFrame:
    """Per project, its science-vocabulary titles in input order as ``sciVocTopics``.

    Repeats and null titles are kept; rows with a null project id are dropped.
    """
    check_columns(scivoc, ["projectID", "euroSciVocTitle", order], "euroscivoc")
    return (scivoc.filter(F.col("projectID").isNotNull())
            .groupBy("projectID")
            .agg(ordered_list(F.col("euroSciVocTitle"), order).alias("sciVocTopics")))


def project_legal_titles(legal: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Per project, the sorted distinct non-null legal titles and their number.

    With ``keep_empty`` a project whose titles are all null gets ``[]`` and 0;
    otherwise it gets no row.
    """
    col = "title_legal" if "title_legal" in legal.columns else "title"
    rows = legal.filter(F.col("projectID").isNotNull())
    if not keep_empty:
        rows = rows.filter(F.col(col).isNotNull())
    titles = F.array_sort(F.collect_set(col))
    return (rows.groupBy("projectID").agg(titles.alias("title_legal"))
            .withColumn("n_title_legals", F.size("title_legal").cast("bigint")))


def project_roles(org: DataFrame, keep_empty: bool = False, order: str = SRC_ORDER) -> DataFrame:
    """Per project, organisation ids by role in input order, and ``n_organisations``.

    Roles are stripped of white space and compared case-sensitively; other
    roles are ignored. ``n_organisations`` counts role rows, not distinct
    organisations. With ``keep_empty`` a project whose rows carry no known role
    gets four empty lists and 0; otherwise it gets no row.
    """
    check_columns(org, ["projectID", "organisationID", "role", order], "organization")
    role = strip_ws("role")
    rows = org.filter(F.col("projectID").isNotNull()).withColumn("_role", role)
    if not keep_empty:
        rows = rows.filter(F.col("_role").isin(ROLES))
    aggs = [ordered_list_where(F.col("_role") == r, F.col("organisationID"), order).alias(r)
            for r in ROLES]
    out = rows.groupBy("projectID").agg(*aggs)
    total = sum((F.size(r) for r in ROLES[1:]), F.size(ROLES[0]))
    return out.withColumn("n_organisations", total.cast("bigint"))


def org_summary(org_clean: DataFrame, order: str = SRC_ORDER) -> DataFrame:
    """One profile per organisation (cleaned participation rows in).

    Attributes come together from its first row in input order, nulls
    included. ``projects`` lists its rows in input order as
    ``(projectID, order, role, totalCost)``; ``n_projects`` counts its rows;
    ``totalCost`` is their sum, null when any cost is null.

    Count and sum are computed directly rather than from the list, so a job
    that does not use ``projects`` never builds the (possibly very long) list
    of a large organisation.
    """
    check_columns(org_clean, ["organisationID", "projectID", "order", "role", "totalCost", order]
                  + ORG_ATTRIBUTES, "organization")
    first = F.min_by(F.struct(*[F.col(c) for c in ORG_ATTRIBUTES]), F.col(order))
    project = F.struct(F.col("projectID"), F.col("order"), F.col("role"), F.col("totalCost"))
    cost_ok = F.count("totalCost") == F.count(F.lit(1))
    out = (org_clean.filter(F.col("organisationID").isNotNull())
           .groupBy("organisationID")
           .agg(first.alias("_first"),
                ordered_list(project, order).alias("projects"),
                F.count(F.lit(1)).alias("n_projects"),
                F.when(cost_ok, exact_money_sum("totalCost")).alias("totalCost")))
    return out.select("organisationID", *[F.col(f"_first.{c}").alias(c) for c in ORG_ATTRIBUTES],
                      "projects", "n_projects", "totalCost")


def project_summaries(org: DataFrame, scivoc: DataFrame, legal: DataFrame, keep_empty: bool = False,
                      order: str = SRC_ORDER) -> DataFrame:
    """Role lists, science terms and legal titles per project from one shuffle.

    The three child tables are stacked into one narrow table and summarised
    by a single group-by on ``projectID``, giving the same columns as
    :func:`project_roles`, :func:`project_terms` and
    :func:`project_legal_titles` (under the same ``keep_empty`` setting) in
    one stage, already partitioned for the join onto the project rows. A
    project without rows of a kind gets nulls for that kind.
    """
    legal_col = "title_legal" if "title_legal" in legal.columns else "title"
    parts = [
        org.select("projectID", F.lit("org").alias("kind"), F.col(order).alias("o"),
                   F.col("organisationID").cast("bigint").alias("id"), strip_ws("role").alias("role"),
                   F.lit(None).cast("string").alias("text")),
        scivoc.select("projectID", F.lit("term").alias("kind"), F.col(order).alias("o"),
                      F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("string").alias("role"),
                      F.col("euroSciVocTitle").alias("text")),
        legal.select("projectID", F.lit("legal").alias("kind"), F.lit(None).cast("bigint").alias("o"),
                     F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("string").alias("role"),
                     F.col(legal_col).alias("text")),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).filter(F.col("projectID").isNotNull())
    is_org, is_term, is_legal = (F.col("kind") == k for k in ("org", "term", "legal"))
    aggs = [ordered_list_where(is_org & (F.col("role") == r), F.col("id"), "o").alias(r) for r in ROLES]
    aggs += [
        F.count_if(is_org).alias("_n_org"),
        F.count_if(is_org & F.col("role").isin(ROLES)).alias("_n_role"),
        F.count_if(is_term).alias("_n_term"),
        ordered_list_where(is_term, F.col("text"), "o").alias("_terms"),
        F.count_if(is_legal).alias("_n_legal"),
        F.array_sort(F.collect_set(F.when(is_legal, F.col("text")))).alias("_legal"),
    ]
    out = rows.groupBy("projectID").agg(*aggs)
    has_roles = (F.col("_n_org") > 0) if keep_empty else (F.col("_n_role") > 0)
    has_legal = (F.col("_n_legal") > 0) if keep_empty else (F.size("_legal") > 0)
    total = sum((F.size(r) for r in ROLES[1:]), F.size(ROLES[0]))
    return out.select(
        "projectID", *[F.when(has_roles, F.col(r)).alias(r) for r in ROLES],
        F.when(has_roles, total).cast("bigint").alias("n_organisations"),
        F.when(F.col("_n_term") > 0, F.col("_terms")).alias("sciVocTopics"),
        F.when(has_legal, F.col("_legal")).alias("title_legal"),
        F.when(has_legal, F.size("_legal")).cast("bigint").alias("n_title_legals"))


def first_attributes(org: DataFrame, columns: list[str], order: str = SRC_ORDER) -> DataFrame:
    """Per organisation, the given attributes of its first row in input order (nulls included)."""
    first = F.min_by(F.struct(*[F.col(c) for c in columns]), F.col(order))
    return (org.filter(F.col("organisationID").isNotNull()).groupBy("organisationID")
            .agg(first.alias("_f")).select("organisationID", *[F.col(f"_f.{c}").alias(c) for c in columns]))
