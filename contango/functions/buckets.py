"""UTC calendar parts of timestamps and time-of-day buckets.

All parts are computed from the epoch microseconds, so they are UTC whatever
the session time zone is.  Buckets restart at UTC midnight: bucket =
minute_of_day div granularity, start_minute = bucket * granularity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_MINUTE = 60_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch_minutes(ts) -> Column:
    us = F.unix_micros(_col(ts))
    # Exact floor division: the numerator is a multiple of the divisor.
    return ((us - F.pmod(us, F.lit(_US_PER_MINUTE))) / _US_PER_MINUTE).cast("long")


def minute_of_day(ts) -> Column:
    """Minutes since UTC midnight, 0 to 1439."""
    return F.pmod(_epoch_minutes(ts), F.lit(1440)).cast("int")


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    m = _epoch_minutes(ts)
    days = ((m - F.pmod(m, F.lit(1440))) / 1440).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def time_bucket(ts, granularity) -> Column:
    """The time-of-day bucket of ``ts`` at ``granularity`` minutes (int or column)."""
    g = F.lit(granularity) if isinstance(granularity, int) else _col(granularity)
    mod = minute_of_day(ts)
    return ((mod - F.pmod(mod, g)) / g).cast("int")
