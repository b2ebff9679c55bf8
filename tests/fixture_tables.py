"""A tiny hand-made set of raw tables with known answers (all values are made up for the tests).

Rows are in input order; ``src_order`` is their position. Missing values are
None. The organisation row with role ``" participant "`` carries a space on
each side, and one role is not a recognised role at all.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

PROJECT = [
    # id, acronym, title, objective, startDate, endDate, totalCost, ecMaxContribution, topics
    (1, "ALPHA", "Solar", "Thin cells", "2021-01-01", "2025-01-01", "1200,60", "900", "T1"),
    (2, "BETA", None, "Wind", "2022-06-01", "2022-06-01", "0", "500,5", "T2"),
    (3, "ALPHA", "Tide", None, "2025-01-01", "2021-01-01", "400", "200", None),
    (4, None, "Soil", "Roots", "not-a-date", "2024-01-01", "1.234,56", "10", "T9"),
    (5, "EPS", "Ice", "Cores", "2021-01-01", "2025-01-01", "80", "40", "T1"),
]
PROJECT_COLS = ["id", "acronym", "title", "objective", "startDate", "endDate", "totalCost",
                "ecMaxContribution", "topics"]
PROJECT_EXTRA = ["status", "legalBasis", "frameworkProgramme", "masterCall", "subCall", "fundingScheme",
                 "ecSignatureDate", "nature", "contentUpdateDate", "grantDoi"]

ORGANIZATION = [
    # projectID, organisationID, name, role, order, totalCost, geolocation, endOfParticipation
    (1, 10, "Uni A", "coordinator", 1, "600,5", "50.8,4.7", "false"),
    (1, 30, "Lab C", " participant ", 3, None, None, None),
    (1, 20, "Firm B", "participant", 2, "100", "x,y", "true"),
    (1, 10, "Uni A2", "thirdParty", 4, "50", "0,0", "false"),
    (2, 20, "Firm B", "coordinator", 1, "abc", "x,y", "false"),
    (3, 30, "Lab C", "associatedPartner", 1, "25", "1,2", "false"),
    (4, 10, "Uni A", "observer", 1, "5", "50.8,4.7", "false"),
]
ORG_COLS = ["projectID", "organisationID", "name", "role", "order", "totalCost", "geolocation",
            "endOfParticipation"]
ORG_EXTRA = ["SME", "activityType", "country", "city", "organizationURL", "contentUpdateDate"]

SCIVOC = [(1, "optics"), (1, "energy"), (1, "optics"), (2, None)]
TOPICS = [(1, "Clean power"), (2, "Offshore"), (3, "Clean power"), (5, "Polar A"), (5, "Polar B")]
LEGAL = [(1, "b"), (1, "B"), (1, "b"), (2, None)]
PROGRAMME = [("HORIZON_T1", "<p>Power</p>")]
INDEX = [(1, [1.0, 0.0]), (2, [3.0, 4.0]), (3, [2.0, 0.0]), (4, [0.0, 0.0]), (5, [-1.0, 0.0])]


def _table(spark: SparkSession, rows, cols, types, extra=()):
    schema = ", ".join(f"`{c}` {t}" for c, t in zip(cols, types))
    df = spark.createDataFrame([tuple(r) + (i,) for i, r in enumerate(rows)], schema + ", src_order bigint")
    for c in extra:
        df = df.selectExpr("*", f"CAST(NULL AS STRING) AS `{c}`")
    return df


def raw_tables(spark: SparkSession) -> dict:
    s = "string"
    return {
        "project": _table(spark, PROJECT, PROJECT_COLS, ["bigint"] + [s] * 8, PROJECT_EXTRA),
        "organization": _table(spark, ORGANIZATION, ORG_COLS,
                               ["bigint", "bigint", s, s, "bigint", s, s, s], ORG_EXTRA),
        "euroscivoc": _table(spark, SCIVOC, ["projectID", "euroSciVocTitle"], ["bigint", s]),
        "topics": _table(spark, TOPICS, ["projectID", "title"], ["bigint", s]),
        "legal_basis": _table(spark, LEGAL, ["projectID", "title"], ["bigint", s]),
        "programme": _table(spark, PROGRAMME, ["id", "objective"], [s, s]),
    }


def index_table(spark: SparkSession):
    return spark.createDataFrame([(i, v, "toy") for i, v in INDEX],
                                 "projectID bigint, embedding array<float>, model string")
