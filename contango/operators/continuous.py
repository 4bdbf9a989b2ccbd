"""Continuous series: roll schedules and stitching contracts into one long series.

A roll schedule gives, per contract, the inclusive date range in which it
feeds the series.  Windows of successive contracts overlap, and an overlap
date appears once per contract; prices are not adjusted at a roll.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contango.functions.dates import add_business_days
from contango.operators.windows import in_windows


def roll_schedule(
    contracts: DataFrame, enter_bdays: int = 6, exit_bdays: int = 4, first_from: dt.date | None = None
) -> DataFrame:
    """When each contract takes over from the previous one of its security.

    from_date = previous contract's expiry shifted -enter_bdays business days;
    to_date = own expiry shifted -exit_bdays business days, plus one calendar
    day.  The first contract of a security gets no row, unless ``first_from``
    gives its from_date.  The window is per security, whose contract count is
    bounded by its listing history.
    """
    c = contracts.where(F.col("expiration").isNotNull())
    w = Window.partitionBy("security").orderBy("expiration", "contract")
    prev = F.lag("expiration").over(w)
    s = c.select("security", "contract", "expiration", prev.alias("_prev"))
    from_date = add_business_days("_prev", -enter_bdays)
    if first_from is None:
        s = s.where(F.col("_prev").isNotNull())
    else:
        from_date = F.coalesce(from_date, F.lit(first_from))
    return s.select(
        "security",
        "contract",
        from_date.alias("from_date"),
        F.date_add(add_business_days("expiration", -exit_bdays), 1).alias("to_date"),
    )


def as_windows(schedule: DataFrame, key: str = "contract") -> DataFrame:
    """A schedule in the window layout used by :func:`in_windows`."""
    sec = F.col("security") if "security" in schedule.columns else F.lit(None).cast("string")
    return schedule.select(
        F.col(key), sec.alias("security"), F.col("from_date").alias("start_date"), F.col("to_date").alias("end_date")
    )


def stitch(prices: DataFrame, schedule: DataFrame, key: str = "contract") -> DataFrame:
    """Price rows inside their contract's scheduled window, each kept once (by symbol or id)."""
    return in_windows(prices, as_windows(schedule, key), "log_s", key=key)
