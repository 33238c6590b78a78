"""Column expressions used across the jobs.

Everything here returns a ``Column`` built from built-in Spark functions, so it
stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Target groups recognised at the end of a product name, and their category.
PRODUCT_CATEGORIES = {"BABIES": "babies", "KIDS": "kids", "WOMEN": "women"}
# Collection codes of each season; any other code, W16 included, gets the catch-all '0'.
SUMMER_COLLECTIONS = ["S10", "S11", "S12", "S13", "S14", "S15", "S16"]
WINTER_COLLECTIONS = ["W10", "W11", "W12", "W13", "W14", "W15"]
BASICS_COLLECTIONS = ["BASICS"]
UNKNOWN_COLLECTIONS = ["unknown"]


# Money is summed as a decimal, so a total does not depend on the order in
# which tasks add up the lines; it is turned back into a double at the end.
MONEY = "decimal(38,10)"


def money(c: str | Column) -> Column:
    """An amount as an exact decimal for summing."""
    return col_of(c).cast(MONEY)


def money_sum(c: str | Column) -> Column:
    """Exact decimal sum of the amounts of many lines; equals ``F.sum(money(c))``.

    Turning every amount into a decimal takes longer than all other sums. Amounts
    below a million with at most four decimals are therefore summed as whole
    ten-thousandths, and only the others as decimals.
    """
    amount = col_of(c)
    units = F.rint(amount * 10_000)
    short = (F.abs(amount) < 1_000_000) & (units / 10_000 == amount)
    summed = (F.sum(F.when(short, units.cast("long"))).cast("decimal(19,0)") * F.lit(Decimal("0.0001"))).cast(MONEY)
    others = F.sum(F.when(~short, money(amount)))
    # One digit less on both sides, so that their sum keeps all ten decimals.
    both = (summed.cast("decimal(37,10)") + others.cast("decimal(37,10)")).cast(MONEY)
    return F.coalesce(F.when(summed.isNotNull() & others.isNotNull(), both), summed, others)


def exact_sum(c: str | Column) -> Column:
    """Order-independent sum of amounts, returned as a double."""
    return F.sum(money(c)).cast("double")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so that NaN and missing values follow one rule."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor of a / b for integral a and positive integral b (|a| < 2**53).

    a - pmod(a, b) is an exact multiple of b, so the division has no rounding.
    """
    return ((a - F.pmod(a, b)) / b).cast("long")


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970 of a timestamp_ntz, dropping fractions of a second.

    Durations are taken between these whole-second values, so two timestamps
    that differ only below a second are zero seconds apart.
    """
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), col_of(ts))
    return floor_div(micros, F.lit(1_000_000))


def seconds_to_days(seconds: str | Column) -> Column:
    return col_of(seconds).cast("double") / F.lit(float(SECONDS_PER_DAY))


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(col_of(ts)), "month")


def month_index(d: str | Column) -> Column:
    """Months since year 0, so that differences count whole calendar months."""
    d = col_of(d)
    return F.year(d) * 12 + F.month(d) - 1


def brand_flag(brand: str | Column, term: str) -> Column:
    """1 when the brand text contains ``term`` (case- and accent-sensitive), else 0."""
    return F.coalesce(col_of(brand).contains(term).cast("int"), F.lit(0))


def product_category(name: str | Column) -> Column:
    """Target group from the last word of a product name.

    The text after the last space (the whole name when there is none; a missing
    name counts as 'Unknown') is mapped exactly: BABIES, KIDS and WOMEN give
    their lower-case category, anything else, a trailing space included, gives
    'unknown'.
    """
    last = F.substring_index(F.coalesce(col_of(name), F.lit("Unknown")), " ", -1)
    out = F.lit("unknown")
    for word, category in reversed(list(PRODUCT_CATEGORIES.items())):
        out = F.when(last == word, F.lit(category)).otherwise(out)
    return out


def gender_flag(code: str | Column) -> Column:
    """1 exactly when the gender code is 'M'; other codes and null give 0."""
    return col_of(code).eqNullSafe("M").cast("int")


def town_name(municipality: str | Column) -> Column:
    """A municipality in lower case without outer spaces; null if nothing remains."""
    name = F.lower(F.trim(col_of(municipality)))
    return F.when(name != "", name)


def product_season(collection: str | Column) -> Column:
    """Season of a collection code; unlisted codes, 'Unknown' included, give '0'."""
    c = col_of(collection)
    return (
        F.when(c.isin(SUMMER_COLLECTIONS), "summer")
        .when(c.isin(WINTER_COLLECTIONS), "winter")
        .when(c.isin(BASICS_COLLECTIONS), "basics")
        .when(c.isin(UNKNOWN_COLLECTIONS), "unknown")
        .otherwise("0")
    )


def timestamp_literal(value: dt.datetime) -> Column:
    """A time without zone, whatever the session's time zone."""
    return F.lit(value.isoformat(sep=" ", timespec="microseconds")).cast("timestamp_ntz")


def gap_divisor(distinct_times: str | Column) -> Column:
    """k = max(n - 1, 1): the number of gaps the usual-gap formula divides by."""
    return F.greatest(col_of(distinct_times) - F.lit(1), F.lit(1)).cast("long")


def churn_label(
    factor: float,
    grace_days: int,
    usual_gap_num: Column,
    usual_gap_den: Column,
    since_last_seconds: Column,
    distinct_times: Column,
) -> Column:
    """'churned' when factor * usual gap < days since last purchase, strictly.

    The usual gap is given as the exact fraction num / den seconds (den > 0), so
    the test factor * num / den < since_last is done in whole decimals, scaled by
    the factor's denominator; a single-day buyer seen within the grace period is
    never churned.
    """
    fnum, fden = _as_fraction(factor)
    lhs = usual_gap_num.cast("decimal(19,0)") * F.lit(Decimal(fnum))
    rhs = (since_last_seconds * usual_gap_den).cast("decimal(19,0)") * F.lit(Decimal(fden))
    in_grace = (since_last_seconds < F.lit(grace_days * SECONDS_PER_DAY)) & (
        distinct_times == 1
    )
    return (
        F.when(in_grace, "not_churned")
        .when(lhs < rhs, "churned")
        .otherwise("not_churned")
    )


def _as_fraction(x: float) -> tuple[int, int]:
    fr = Fraction(str(x))
    return fr.numerator, fr.denominator
