"""Column expressions shared by the reports.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation; none of them needs Python at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ipmlens.spec import AGE_BANDS, MAX_VALID_AGE


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_half_up(num: Column | str, den: Column | str, digits: int = 2) -> Column:
    """``num * 100 / den`` rounded half-up to ``digits``, computed exactly.

    Both sides are integer counts. The quotient is taken on DECIMAL(38,0) values,
    so no binary rounding error can move a value that lies exactly on a half
    step; a zero or null divisor gives null instead of an error.
    """
    n = col_of(num).cast("decimal(38,0)")
    d = col_of(den).cast("decimal(38,0)")
    scale = 10**digits
    a = F.abs(n) * F.lit(2 * 100 * scale) + d
    b = d * F.lit(2)
    q = ((a - F.pmod(a, b)) / b).cast("long")
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(
        signed.cast("double") / F.lit(float(scale))
    )


def round_half_up(c: Column | str, digits: int) -> Column:
    """Half-up rounding of a measure (Spark's ``round`` rounds halves away from zero)."""
    return F.round(col_of(c), digits)


def round_half_even(c: Column | str, digits: int) -> Column:
    return F.bround(col_of(c), digits)


def mean_half_up(c: Column | str, digits: int) -> Column:
    """Mean of the non-null values, half-up rounded; null when there are none."""
    return F.round(F.avg(col_of(c)), digits)


def valid_flag(c: Column | str) -> Column:
    """A 0/1 flag, or null for a null or stray value (2, 9, -1 ...)."""
    x = col_of(c)
    return F.when(x.isin(0, 1), x)


def count_equal(c: Column | str, value) -> Column:
    """Number of rows whose value equals ``value`` (nulls count in neither side)."""
    return F.count_if(col_of(c) == F.lit(value))


def age_band(edad: Column | str) -> Column:
    """Age band label from an age; null for a null, negative or implausible age."""
    e = col_of(edad)
    expr = None
    for label, low, high in AGE_BANDS:
        cond = (e >= low) & (e <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when((e >= 0) & (e <= MAX_VALID_AGE), expr)


def capitalized(c: Column | str) -> Column:
    """Trimmed text with a capital first letter and the rest lower case."""
    t = F.trim(col_of(c))
    return F.when(
        t.isNotNull() & (F.length(t) > 0),
        F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30))),
    )


def severity_level(c: Column | str, cuts: Sequence[float], labels: Sequence[str]) -> Column:
    """Label by strict ``>`` cuts, highest first: ``labels[i]`` when value > ``cuts[i]``,
    the last label otherwise; null stays null."""
    x = col_of(c)
    expr = None
    for cut, label in zip(cuts, labels):
        expr = F.when(x > cut, label) if expr is None else expr.when(x > cut, label)
    return F.when(x.isNotNull(), expr.otherwise(labels[len(cuts)]))


def rate_band(c: Column | str) -> Column:
    """Filter band of a rate: high above 80, medium from 50 to 80 inclusive, low below 50."""
    x = col_of(c)
    return (
        F.when(x > 80, "high").when(x >= 50, "medium").when(x.isNotNull(), "low")
    )


def signed_gap_text(gap: Column | str, digits: int = 1) -> Column:
    """A gap written with ``digits`` decimals and a ``+`` sign when positive."""
    g = col_of(gap)
    body = F.format_string(f"%.{digits}f", F.when(g == 0, F.lit(0.0)).otherwise(g))
    return F.when(g > 0, F.concat(F.lit("+"), body)).when(g.isNotNull(), body)


def split_group_label(label: Column | str) -> tuple[Column, Column]:
    """Split 'A – Pobreza extrema' at the first en dash into trimmed code and name.

    Without a dash the code is null and the name is the whole label.
    """
    x = col_of(label)
    has_dash = F.instr(x, "–") > 0
    code = F.when(has_dash, F.trim(F.substring_index(x, "–", 1)))
    name = F.when(
        has_dash, F.trim(F.substring(x, F.instr(x, "–") + 1, 1 << 30))
    ).otherwise(x)
    return code, name


def label_slug(c: Column | str) -> Column:
    """Lower-case slug: ó to o, ñ to n, white-space runs to '-'; other accents stay."""
    return F.regexp_replace(F.translate(F.lower(col_of(c)), "óñ", "on"), r"\s+", "-")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_month_key(ts: Column | str) -> Column:
    """yyyymm of a timestamp in UTC."""
    d = utc_day(ts)
    return F.year(d) * 100 + F.month(d)


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional days from ``earlier`` to ``later``."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / F.lit(86_400_000_000.0)


def late_delivery(survey_ts: Column | str, load_ts: Column | str, grace_days: int = 60) -> Column:
    """True when a delivery loads more than ``grace_days`` after the start of the UTC month
    that follows its survey."""
    next_month = F.add_months(F.trunc(utc_day(survey_ts), "MM"), 1)
    deadline_micros = (F.unix_date(next_month).cast("long") + grace_days) * F.lit(86_400_000_000)
    return F.unix_micros(col_of(load_ts)) > deadline_micros


def spanish_sort_key(c: Column | str) -> Column:
    """Collated text for Spanish alphabetical order, ignoring case and accents."""
    return F.collate(col_of(c), "es_CI_AI")
