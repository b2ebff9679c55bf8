"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation (array lambdas are interpreted but still run in the JVM).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text after commas have become points: optional sign, digits
# with an optional fraction, or a bare fraction. Anything else (thousands
# separators, words, "NaN", "inf", "1d") is not a number. The patterns end in
# \z, since $ would let a final line feed pass.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove white space at both ends, Unicode spaces (tab, NBSP) included."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def is_blank(c: str | Column) -> Column:
    """True for null, empty or all-white-space text."""
    c = col_(c)
    return c.isNull() | c.rlike(r"(?U)^\s*$")


def parse_decimal_text(c: str | Column) -> Column:
    """Plain decimal text as a double, else null."""
    c = col_(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def parse_money(c: str | Column) -> Column:
    """Comma-decimal money: every comma becomes a point, then plain decimal text parses.

    ``12,5`` is 12.5, ``1,234`` is 1.234 and ``1.234,56`` (thousands
    separators) is null.
    """
    return parse_decimal_text(F.translate(col_(c), ",", "."))


def parse_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text as a timestamp without zone, else null."""
    c = col_(c)
    return F.when(c.rlike(ISO_DATE), c.try_cast("timestamp_ntz"))


def parse_datetime(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a timestamp without zone, else null."""
    c = col_(c)
    return F.when(c.rlike(ISO_DATETIME), c.try_cast("timestamp_ntz"))


def parse_flag(c: str | Column, missing_as: bool = True) -> Column:
    """``true``/``false`` text as a boolean; a missing or unreadable flag counts as ``missing_as``."""
    return F.coalesce(col_(c).try_cast("boolean"), F.lit(missing_as))


def round_half_even(x: str | Column, digits: int = 2) -> Column:
    """Scale, round half to even, unscale: 0.125 -> 0.12, 0.545 -> 0.55, 1.015 -> 1.01.

    This is how array libraries round floats, and differs from both
    ``round`` (half up) and ``bround`` (half even on the decimal value).
    """
    scale = float(10 ** digits)
    return F.rint(col_(x) * F.lit(scale)) / F.lit(scale)


def ordered_list(value: Column, order: str | Column) -> Column:
    """Aggregate: the group's values sorted by an order column, nulls kept.

    ``collect_list`` neither keeps nulls nor promises an order; wrapping
    each value in a struct led by the order key fixes both.
    """
    pairs = F.collect_list(F.struct(col_(order).alias("o"), value.alias("v")))
    return F.transform(F.array_sort(pairs), lambda s: s["v"])


def ordered_list_where(cond: Column, value: Column, order: str | Column) -> Column:
    """Like :func:`ordered_list` over the rows where ``cond`` holds."""
    pairs = F.collect_list(F.when(cond, F.struct(col_(order).alias("o"), value.alias("v"))))
    return F.transform(F.array_sort(pairs), lambda s: s["v"])


def euro_text(x: str | Column) -> Column:
    """Euro amount rounded half-even to whole euros with comma thousands: '€1,234'."""
    x = col_(x)
    return F.when(x.isNotNull(), F.concat(F.lit("€"), F.format_number(x, 0)))


def vector_norm(v: str | Column) -> Column:
    """Euclidean length of an array of numbers, as a double."""
    return F.sqrt(F.aggregate(col_(v), F.lit(0.0),
                              lambda acc, x: acc + x.cast("double") * x.cast("double")))


def exact_money_sum(x: str | Column) -> Column:
    """Sum of money values that does not depend on row order for values of up to six decimals.

    Values add up as decimals. What a decimal cannot hold, digits after the
    sixth and amounts from 1e20 on, is added up as doubles. Null if all are null.
    """
    x = col_(x)
    fits = F.abs(x) < 1e20
    exact = F.when(fits, x).cast("decimal(38,6)")
    rest = F.when(fits, x - exact.cast("double")).otherwise(x)
    return F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.sum(rest)
