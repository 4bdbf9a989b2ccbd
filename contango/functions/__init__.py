"""Column expressions: business days, time buckets and setting text typing."""

from contango.functions.buckets import minute_of_day, time_bucket, utc_date
from contango.functions.dates import (
    HISTORY_START,
    add_business_days,
    business_calendar,
    is_weekday,
    previous_business_day,
)
from contango.functions.values import nan_to_null, parse_iso_date

__all__ = [
    "HISTORY_START",
    "add_business_days",
    "business_calendar",
    "is_weekday",
    "minute_of_day",
    "nan_to_null",
    "parse_iso_date",
    "previous_business_day",
    "time_bucket",
    "utc_date",
]
