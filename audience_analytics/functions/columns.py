"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

MICROS_PER_DAY = 86_400 * 1_000_000


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: ColumnLike, scale: int) -> Column:
    """Round a double half away from zero, as a decimal would.

    The value is first fixed to ten decimal places, which absorbs the binary noise of a
    floating-point sum (``1234.5649999999998`` becomes ``1234.565``), and only then rounded
    to ``scale`` places. The result is a double again. NaN stays NaN.
    """
    rounded = F.round(_col(c).cast("decimal(38,10)"), scale).cast("double")
    return F.when(F.isnan(_col(c)), F.lit(float("nan"))).otherwise(rounded)


def fixed10(c: ColumnLike) -> Column:
    """A double fixed to ten decimal places, for comparisons that must ignore summation noise."""
    return _col(c).cast("decimal(38,10)")


def normalize_query(c: ColumnLike) -> Column:
    """Normalised search text: outer U+0020 spaces removed, then lower-cased.

    Tabs, no-break spaces, inner spacing, punctuation and accent forms are kept, so
    ``' New Drama '`` and ``'new drama'`` meet but ``'new  drama'`` does not.
    """
    return F.lower(F.trim(_col(c)))


def is_blank_query(c: ColumnLike) -> Column:
    """True when the query is NULL or holds nothing but U+0020 spaces."""
    return F.trim(F.coalesce(_col(c), F.lit(""))) == F.lit("")


def utc_date(ts: ColumnLike) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: ColumnLike) -> Column:
    """``yyyy-MM`` of a timestamp's UTC calendar day."""
    return month_of(utc_date(ts))


def month_of(day: ColumnLike) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(_col(day), "yyyy-MM")


def completion_ratio(minutes: ColumnLike, duration: ColumnLike) -> Column:
    """Share of the title watched, capped at 1 and unrounded.

    ``least`` skips NULL, so a missing duration (or a zero one, which ``try_divide`` turns
    into NULL) scores 1.0, as the cap alone would.
    """
    return F.least(F.try_divide(_col(minutes), _col(duration)), F.lit(1.0))

