"""Retention windows: the span of dates in which a contract's prices are kept.

A contract's window runs from N business days before its expiry (never
earlier than the history start) through one business day after it, where N is
the security's effective ``bdays_per_contract``.  Inception is deliberately
not used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contango.functions.buckets import utc_date
from contango.functions.dates import HISTORY_START, add_business_days
from contango.operators.catalog import catalog_entries
from contango.operators.joins import small_side


def contract_windows(
    securities: DataFrame, resolved: DataFrame, history_start: dt.date = HISTORY_START
) -> DataFrame:
    """One window per catalog (security, contract) with a known expiry.

    ``resolved`` is :func:`contango.operators.settings.resolve_settings` output.
    """
    entries = catalog_entries(securities).where(F.col("expiry").isNotNull())
    n = resolved.select("security", "bdays_per_contract")
    e = entries.join(small_side(n, "settings"), "security", "left")
    bdays = F.coalesce(F.col("bdays_per_contract"), F.lit(290))
    return e.select(
        "security",
        "contract",
        "expiry",
        F.greatest(F.lit(history_start), add_business_days("expiry", -bdays)).alias("start_date"),
        add_business_days("expiry", 1).alias("end_date"),
    )


def in_windows(
    facts: DataFrame,
    windows: DataFrame,
    date_col: str | None,
    key: str = "contract",
    window_security: str | None = None,
    covers=None,
) -> DataFrame:
    """Rows of ``facts`` covered by some window of their ``key``, each kept once.

    A window covers a row when ``date_col`` lies in [start_date, end_date], or
    when ``covers(window)`` is true (a function of the window struct).  The
    windows are collapsed to one row per key holding an array of
    (security, start, end) sorted by security, broadcast after a size check,
    and equi-joined on the key; a row survives if any of its key's windows
    covers it.  The fact side is never shuffled (a hot contract causes no
    skew) and a row covered by several windows is still returned once.  With
    ``window_security`` set, that column receives the security of the first
    covering window.
    """
    if covers is None:
        d = F.col(date_col)

        def covers(w):
            return d.between(w["start_date"], w["end_date"])

    per_key = windows.groupBy(F.col(key).alias("_wkey")).agg(
        F.array_sort(F.collect_list(F.struct("security", "start_date", "end_date"))).alias("_w")
    )
    j = facts.join(small_side(per_key, "windows"), F.col(key) == F.col("_wkey"), "inner")
    j = j.where(F.exists("_w", covers))
    if window_security is not None:
        j = j.withColumn(window_security, F.try_element_at(F.filter("_w", covers), F.lit(1))["security"])
    cols = list(facts.columns) + ([window_security] if window_security and window_security not in facts.columns else [])
    return j.select(*cols)


def window_time_range(windows: DataFrame):
    """(first start_date, last end_date) over all windows, or None without windows.

    Two dates come back to the driver.
    """
    lo, hi = windows.agg(F.min("start_date"), F.max("end_date")).first()
    return None if lo is None else (lo, hi)


def _utc_midnight(date_col):
    """00:00 UTC of a date, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("long") * 86400)


def ticks_in_windows(clean: DataFrame, windows: DataFrame, end_bound: str = "day") -> DataFrame:
    """Clean prints inside their contract's window.

    ``end_bound="day"``: start_date 00:00 <= ts < end_date + 1 day 00:00 UTC,
    that is the UTC trade date lies within the window and the whole end day
    counts.  ``end_bound="midnight"``: start_date 00:00 <= ts <= end_date
    00:00 UTC, so of the end day only its first instant counts.

    The overall time range of the windows is also applied as literal bounds
    on ``ts``, which reach the Parquet scan and skip row groups outside every
    window (for instance all history older than a refresh plan).
    """
    if end_bound not in ("day", "midnight"):
        raise ValueError(f"end_bound must be 'day' or 'midnight', not {end_bound!r}")
    span = window_time_range(windows)
    if span is None:
        return clean.limit(0)
    lo, hi = span
    start = dt.datetime.combine(lo, dt.time(), tzinfo=dt.timezone.utc)
    end = dt.datetime.combine(hi + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    t = clean.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))
    if "trade_date" in clean.columns:
        # A loaded tick table is partitioned by trade date: prune its partitions too.
        t = t.where(F.col("trade_date").between(F.lit(lo), F.lit(hi)))
    if end_bound == "day":
        t = t.withColumn("_log_s", utc_date("ts"))
        return in_windows(t, windows, "_log_s").drop("_log_s")
    ts = F.col("ts")
    return in_windows(
        t, windows, None, covers=lambda w: (ts >= _utc_midnight(w["start_date"])) & (ts <= _utc_midnight(w["end_date"]))
    )
