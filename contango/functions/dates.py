"""Business-day arithmetic on date columns.

Business days are Monday to Friday with no holiday calendar.  Shifting a date
by n business days first rolls a Saturday or Sunday forward to Monday, then
moves n weekdays; n = 0 therefore coerces a date onto a business day.

The shift is closed-form integer arithmetic (no UDF, no calendar table): count
the business days since an origin Monday, add n, and convert back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# First date of stored history; windows never start earlier.
HISTORY_START = dt.date(1990, 1, 3)

# A Monday used as the origin of the business-day count.
_MONDAY = dt.date(1970, 1, 5)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit_int(n) -> Column:
    return F.lit(n) if isinstance(n, int) else _col(n)


def add_business_days(date, n) -> Column:
    """Shift ``date`` by ``n`` business days (``n`` an int or an integer column).

    With k = days since the origin Monday, the business ordinal is
    5 * floor(k / 7) + min(k mod 7, 5) + n; the result is the origin plus
    7 * floor(o / 5) + (o mod 5) days.  Weekend days map to the ordinal of the
    following Monday, which is the forward roll.  Shifts beyond 700,000 days
    (2,700 years) are cut to that, so a mistyped setting gives a remote date.
    """
    d = _col(date)
    k = F.datediff(d, F.lit(_MONDAY))
    day_in_week = F.pmod(k, F.lit(7))
    weeks = (k - day_in_week) / 7
    shift = F.greatest(F.least(_lit_int(n), F.lit(700_000)), F.lit(-700_000))
    ordinal = (weeks * 5 + F.least(day_in_week, F.lit(5)) + shift).cast("long")
    o_mod = F.pmod(ordinal, F.lit(5))
    days = ((ordinal - o_mod) / 5 * 7 + o_mod).cast("int")
    return F.date_add(F.lit(_MONDAY), days)


def previous_business_day(as_of) -> Column:
    """The business day before ``as_of``: the default end date of a refresh."""
    return add_business_days(F.lit(as_of) if isinstance(as_of, dt.date) else _col(as_of), -1)


def is_weekday(date) -> Column:
    """True for Monday to Friday."""
    return F.weekday(_col(date)) < 5


def business_calendar(spark, start: dt.date, end: dt.date):
    """All weekdays from ``start`` to ``end`` inclusive, one row each (column ``log_s``)."""
    if end < start:
        return spark.range(0).select(F.lit(None).cast("date").alias("log_s")).limit(0)
    days = spark.range((end - start).days + 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("log_s")
    )
    return days.where(is_weekday("log_s"))
