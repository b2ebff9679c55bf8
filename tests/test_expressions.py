"""Value rules: money, dates, flags, white space, rounding, casts and coordinates."""

from __future__ import annotations

import pytest

from fundscope.functions import expressions as X
from fundscope.operators.cleaning import cast_columns, clean_organisations, split_geolocation
from fundscope.sources.raw import MissingColumnsError
from tests.fixture_tables import raw_tables


def _one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr("v")).collect()]


def test_money_rule(spark):
    got = _one(spark, X.parse_money, ["12,5", "1,234", "1.234,56", "0", "-3,5", "NaN", "inf", "1d", " 7", None, "abc", "5."])
    assert got == [12.5, 1.234, None, 0.0, -3.5, None, None, None, None, None, None, 5.0]


def test_dates(spark):
    assert _one(spark, X.parse_date, ["2021-01-01", "01/02/2021", "unknown", "2021-02-30", "2021-1-1", None]) == \
        [__import__("datetime").datetime(2021, 1, 1), None, None, None, None, None]
    got = _one(spark, X.parse_datetime, ["2024-05-05 10:00:00", "2024-05-05", "2024-05-05T10:00:00"])
    assert got[0].hour == 10 and got[1] is None and got[2] is None


def test_half_even_rounding(spark):
    got = _one(spark, lambda c: X.round_half_even(c, 2), [0.125, 0.545, 1.015, -100.0, 75.0375], "double")
    assert got == [0.12, 0.55, 1.01, -100.0, 75.04]


def test_white_space(spark):
    # made-up role values with tabs, newlines and non-breaking spaces
    got = _one(spark, X.strip_ws, [" participant ", "\tcoordinator\n", " thirdParty ", "x y", None])
    assert got == ["participant", "coordinator", "thirdParty", "x y", None]
    blank = _one(spark, X.is_blank, ["", "   ", " \t", "a", None])
    assert blank == [True, True, True, False, True]


def test_flags_missing_is_true(spark):
    assert _one(spark, X.parse_flag, ["true", "false", None, "junk"]) == [True, False, True, True]


def test_euro_text(spark):
    got = _one(spark, X.euro_text, [1234.5, 655.5, 1234567.5, -1234.4, None], "double")
    assert got == ["€1,234", "€656", "€1,234,568", "€-1,234", None]


def test_cast_columns_names_missing(spark):
    df = spark.createDataFrame([("true", "2024-01-01 00:00:00")], "a string, b string")
    out = cast_columns(cast_columns(df, ["a"], "bool"), ["b"], "datetime").first()
    assert out["a"] is True and out["b"].year == 2024
    with pytest.raises(MissingColumnsError, match="zz"):
        cast_columns(df, ["a", "zz"], "string")
    with pytest.raises(ValueError):
        cast_columns(df, ["a"], "decimal")


def test_organisation_cost_and_flag(spark):
    rows = clean_organisations(raw_tables(spark)["organization"]).orderBy("src_order").collect()
    assert rows[1]["totalCost"] == 0.0 and rows[1]["endOfParticipation"] is True
    assert rows[4]["totalCost"] is None


def test_geolocation_split(spark):
    df = spark.createDataFrame([(g,) for g in ["50.8,4.7", "x,y", "1,2,3", "5", None, "-7.5,", " 1,2"]], "geolocation string")
    got = [(r["latitude"], r["longitude"]) for r in split_geolocation(df).collect()]
    assert got == [(50.8, 4.7), (None, None), (None, None), (5.0, None), (None, None), (-7.5, None), (None, 2.0)]


def test_scale_settings():
    from fundscope.session import scale_settings

    small = scale_settings(10 * 1024 ** 2, 8)
    big = scale_settings(100 * 1024 ** 4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
