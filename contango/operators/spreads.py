"""Pairs of a security's contracts that can be traded against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overlapping_contracts(windows: DataFrame) -> DataFrame:
    """Pairs of contracts of a security whose windows share a day: (security, near, far, overlap_start, overlap_end).

    ``near`` expires first (tie: the smaller name).  Windows are laid out over
    the months they touch and meet month by month; a pair is kept only in the
    first month it shares, so it comes once and no window meets all others.
    """
    month = F.explode(F.sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"), F.expr("INTERVAL 1 MONTH")))
    laid = windows.where(F.col("start_date") <= F.col("end_date")).select("security", month.alias("month"), "contract", "expiry", "start_date", "end_date")
    near, far = laid.alias("a"), laid.alias("b")
    before = F.struct("a.expiry", "a.contract") < F.struct("b.expiry", "b.contract")
    start, end = F.greatest("a.start_date", "b.start_date"), F.least("a.end_date", "b.end_date")
    met = near.join(far, (F.col("a.security") == F.col("b.security")) & (F.col("a.month") == F.col("b.month")) & before)
    return met.where((start <= end) & (F.trunc(start, "month") == F.col("a.month"))).select(
        F.col("a.security").alias("security"),
        F.col("a.contract").alias("near"),
        F.col("b.contract").alias("far"),
        start.alias("overlap_start"),
        end.alias("overlap_end"),
    )


def calendar_spreads(pairs: DataFrame, closes: DataFrame) -> DataFrame:
    """The pairs with their days of overlap, and over the dates that both have a close on, how many and the mean of far minus near.

    ``pairs`` and ``closes`` (contract, log_s, close) are stored tables.
    """
    names = pairs.select("near", "far").distinct()
    first = names.join(closes.select(F.col("contract").alias("near"), "log_s", F.col("close").alias("near_close")), "near")
    both = first.join(closes.select(F.col("contract").alias("far"), "log_s", F.col("close").alias("far_close")), ["far", "log_s"])
    spread = F.avg(F.col("far_close") - F.col("near_close")).alias("mean_spread")
    shared = both.groupBy("near", "far").agg(F.count("*").alias("shared_closes"), spread)
    return pairs.join(shared, ["near", "far"], "left").select(
        "security",
        "near",
        "far",
        "overlap_start",
        "overlap_end",
        (F.datediff("overlap_end", "overlap_start") + 1).alias("overlap_days"),
        F.coalesce("shared_closes", F.lit(0)).alias("shared_closes"),
        "mean_spread",
    )
