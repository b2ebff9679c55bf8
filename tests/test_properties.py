"""Properties: results do not depend on partitioning; unnesting role lists gives back the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundscope.functions.expressions import strip_ws
from fundscope.operators.drilldown import project_partners
from fundscope.plans.prepare import NOTEBOOK, PACKAGE, prepare_organisations_from, prepare_projects_from
from fundscope.sources.raw import read_raw_tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return read_raw_tables(spark, f"{data_root}/odd")


@pytest.mark.parametrize("settings", [PACKAGE, NOTEBOOK], ids=["package", "exploratory"])
def test_preparation_ignores_partitioning(raw, settings):
    shuffled = {name: df.repartition(5) for name, df in raw.items()}
    assert _rows(prepare_projects_from(raw, settings)) == _rows(prepare_projects_from(shuffled, settings))


def test_organisations_ignore_partitioning(raw):
    assert _rows(prepare_organisations_from(raw["organization"])) == \
        _rows(prepare_organisations_from(raw["organization"].repartition(6, "country")))


def test_unnested_role_lists_give_back_the_rows(spark, raw):
    projects = prepare_projects_from(raw, PACKAGE).dropDuplicates(["projectID"]).withColumns(
        {"query_id": F.lit(0).cast("bigint"), "rank": F.lit(1)})
    orgs = prepare_organisations_from(raw["organization"])
    unnested = project_partners(projects, orgs).select("projectID", "organisationID", "role")
    role = strip_ws("role")
    rows = (raw["organization"].filter(role.isin("coordinator", "participant", "thirdParty", "associatedPartner"))
            .select("projectID", "organisationID", role.alias("role")))
    assert _rows(unnested) == _rows(rows)
