"""The price history: every version of a daily price with the time in which it was current."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contango.sources.feeds import MEASURES, version_order


def price_history(parsed: DataFrame) -> DataFrame:
    """One row per version of each (contract, log_s), current from ``valid_from`` until before ``valid_to``.

    ``parsed`` holds parsed quotes with every version.  Of rows revised at the
    same time, the one that the daily price table would choose counts.  The
    newest version has no ``valid_to``.

    From newest to oldest, the row before a version's first row belongs to the
    next newer version, so one sort per contract-day finds versions and ends.
    """
    newest_first = Window.partitionBy("contract", "log_s").orderBy(*version_order())
    placed = parsed.where(F.col("log_s").isNotNull()).select(
        "security",
        "contract",
        "log_s",
        *MEASURES,
        F.col("revised_at").alias("valid_from"),
        F.lag("revised_at").over(newest_first).alias("valid_to"),
        F.row_number().over(newest_first).alias("_n"),
    )
    return placed.where((F.col("_n") == 1) | ~F.col("valid_from").eqNullSafe(F.col("valid_to"))).drop("_n")


def known_at(history: DataFrame, time: dt.datetime) -> DataFrame:
    """The daily prices as they were known at ``time``, one row per (contract, log_s)."""
    current = (F.col("valid_from") <= F.lit(time)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(time)))
    return history.where(current).drop("valid_from", "valid_to")
