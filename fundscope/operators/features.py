"""Derived project columns: duration, funding averages, links and start year.

All are row-wise expressions on the joined project table (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.functions.expressions import round_half_even

PROJECT_URL_PREFIX = "https://cordis.europa.eu/project/id/"
FUNDING_URL_PREFIX = "https://cordis.europa.eu/programme/id/"
FUNDING_ID_PREFIX = "HORIZON_"


def duration_years(start: str = "startDate", end: str = "endDate"):
    """Whole elapsed days from start to end over 365.25; negative when the end comes first."""
    seconds = F.timestamp_diff("SECOND", F.col(start), F.col(end))
    return F.floor(seconds / F.lit(86400)).cast("double") / F.lit(365.25)


def add_features(df: DataFrame, amount_col: str = "totalCost",
                 positive_duration_only: bool = False,
                 project_url_prefix: str = PROJECT_URL_PREFIX,
                 funding_url_prefix: str = FUNDING_URL_PREFIX,
                 funding_id_prefix: str = FUNDING_ID_PREFIX) -> DataFrame:
    """Add duration, per-participant averages (half-even cents) and links.

    ``amount_col`` is the amount both averages divide; the annual average is
    null when either factor is 0 or null, and with ``positive_duration_only``
    also unless both are positive.
    """
    n = F.col("n_organisations")
    amount = F.col(amount_col)
    dur = F.col("duration_years")
    out = df.withColumn("duration_years", duration_years())
    annual = F.try_divide(amount, n * dur)
    if positive_duration_only:
        annual = F.when((n > 0) & (dur > 0), annual)
    funding_id = F.concat(F.lit(funding_id_prefix), F.col("topics"))
    return out.withColumns({
        "avg_funding_per_participant": round_half_even(F.try_divide(amount, n)),
        "avg_annual_funding_per_participant": round_half_even(annual),
    }).withColumns({
        "cordis_project_url": F.concat(F.lit(project_url_prefix), F.col("projectID").cast("string")),
        "funding_id": funding_id,
    }).withColumn("cordis_funding_url", F.concat(F.lit(funding_url_prefix), F.col("funding_id")))


def add_start_year(df: DataFrame, start: str = "startDate") -> DataFrame:
    """Add ``startYear``, the calendar year of the start date."""
    return df.withColumn("startYear", F.year(start))
