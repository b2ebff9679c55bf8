"""Cleaning: typed projections of the raw tables.

Every operator is one narrow projection (no shuffle). Casts never throw:
unreadable values become null, which :func:`fundscope.plans.profiling.cast_loss_audit`
counts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.functions.expressions import (parse_date, parse_datetime, parse_decimal_text,
                                             parse_flag, parse_money)
from fundscope.sources.raw import check_columns

PROJECT_DATES = ["startDate", "endDate", "ecSignatureDate"]
PROJECT_MONEY = ["totalCost", "ecMaxContribution"]


def cast_columns(df: DataFrame, columns: Iterable[str], target: str) -> DataFrame:
    """Cast several columns to ``bool``, ``string``, ``category`` or ``datetime``.

    ``category`` keeps the value type (columnar storage dictionary-encodes
    repeated text anyway). A missing column or an unknown target is an error.
    """
    columns = list(columns)
    check_columns(df, columns, "input")
    if target == "category":
        return df
    converters = {
        "string": lambda c: F.col(c).cast("string"),
        "bool": parse_flag,
        "datetime": parse_datetime,
    }
    if target not in converters:
        raise ValueError(f"unsupported target type {target!r}")
    fn = converters[target]
    return df.withColumns({c: fn(c) for c in columns})


def comma_decimals(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse comma-decimal money columns into doubles (unparsable text becomes null)."""
    columns = list(columns)
    check_columns(df, columns, "input")
    return df.withColumns({c: parse_money(c) for c in columns})


def clean_projects(project: DataFrame) -> DataFrame:
    """Typed project rows: three ``yyyy-MM-dd`` dates, the update time, two money columns."""
    check_columns(project, PROJECT_DATES[:2] + PROJECT_MONEY, "project")
    casts = {c: parse_date(c) for c in PROJECT_DATES if c in project.columns}
    if "contentUpdateDate" in project.columns:
        casts["contentUpdateDate"] = parse_datetime("contentUpdateDate")
    casts.update({c: parse_money(c) for c in PROJECT_MONEY})
    return project.withColumns(casts)


def clean_organisations(org: DataFrame) -> DataFrame:
    """Typed participation rows.

    A missing ``totalCost`` counts as 0 *before* parsing, so only unreadable
    text stays null. ``endOfParticipation`` becomes a boolean where a missing
    flag counts as true.
    """
    check_columns(org, ["totalCost"], "organization")
    casts = {"totalCost": parse_money(F.coalesce(F.col("totalCost"), F.lit("0")))}
    if "contentUpdateDate" in org.columns:
        casts["contentUpdateDate"] = parse_datetime("contentUpdateDate")
    if "endOfParticipation" in org.columns:
        casts["endOfParticipation"] = parse_flag("endOfParticipation")
    return org.withColumns(casts)


def clean_topics(topics: DataFrame) -> DataFrame:
    """Topic rows with ``title`` moved to a last column ``title_topic``."""
    check_columns(topics, ["projectID", "title"], "topics")
    return topics.withColumn("title_topic", F.col("title").cast("string")).drop("title")


def clean_legal(legal: DataFrame) -> DataFrame:
    """Legal-basis rows with ``title`` moved to a last column ``title_legal``."""
    check_columns(legal, ["projectID", "title"], "legal_basis")
    return legal.withColumn("title_legal", F.col("title").cast("string")).drop("title")


def split_geolocation(df: DataFrame, col: str = "geolocation") -> DataFrame:
    """Add numeric ``latitude`` and ``longitude`` from ``"lat,lon"`` text.

    With one or two comma-separated parts each plain-decimal part becomes a
    number (others null); with more parts, or no text, both are null. There
    is no range check.
    """
    parts = F.split(F.col(col), ",", -1)
    ok = F.col(col).isNotNull() & (F.size(parts) <= 2)
    return df.withColumns({
        "latitude": F.when(ok, parse_decimal_text(F.get(parts, 0))),
        "longitude": F.when(ok, parse_decimal_text(F.get(parts, 1))),
    })


def fill_empty_terms(df: DataFrame, col: str = "sciVocTopics") -> DataFrame:
    """A missing term list becomes an empty list."""
    return df.withColumn(col, F.coalesce(F.col(col), F.array().cast("array<string>")))
