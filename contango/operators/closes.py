"""Daily closes: scans of the daily price table and the usable closes per window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contango.functions.dates import HISTORY_START, is_weekday
from contango.operators.windows import in_windows


def clean_closes(current: DataFrame, windows: DataFrame) -> DataFrame:
    """Weekday closes inside the contract's window; missing and exactly-zero closes dropped.

    Negative closes stay.  Contracts without a window give no rows; the
    security is that of the covering window.
    """
    q = current.where(is_weekday("log_s") & F.col("close").isNotNull() & (F.col("close") != 0))
    q = q.select("contract", "log_s", "close")
    kept = in_windows(q, windows, "log_s", window_security="security")
    return kept.select("security", "contract", "log_s", "close")


def clean_closes_of_versions(parsed: DataFrame, windows: DataFrame) -> DataFrame:
    """:func:`clean_closes` of the current versions, from parsed quotes that hold every version.

    Weekdays and windows depend on contract and date alone, so they filter the
    quotes before the shuffle that chooses the current version.
    """
    q = parsed.where(is_weekday("log_s")).select("contract", "log_s", "close", "revised_at")
    kept = in_windows(q, windows, "log_s", window_security="security")
    current = F.max(F.struct("revised_at", "close"))["close"].alias("close")
    return kept.groupBy("security", "contract", "log_s").agg(current).where(F.col("close") != 0)


def quotes_in_text_range(quotes: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Raw quotes whose ``log_s`` text lies in [start, end].

    Valid YYYY-MM-DD text orders like the date, so this literal range on the
    raw column reaches the Parquet scan before the rows are parsed.
    """
    return quotes.where(F.col("log_s").between(start.isoformat(), end.isoformat()))


def scan_daily(current: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Close and volume of every contract on weekdays within [start, end]."""
    q = current.where(F.col("log_s").between(F.lit(start), F.lit(end)) & is_weekday("log_s"))
    return q.select("contract", "log_s", "close", "volume")


def align_close_volume(current: DataFrame, as_of: dt.date, history_start: dt.date = HISTORY_START) -> DataFrame:
    """Per (contract, weekday log_s) in [history start, as_of], close and volume where either exists."""
    q = current.where(
        F.col("log_s").between(F.lit(history_start), F.lit(as_of))
        & is_weekday("log_s")
        & (F.col("close").isNotNull() | F.col("volume").isNotNull())
    )
    return q.select("contract", "log_s", "close", "volume")
