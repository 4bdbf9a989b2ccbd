"""Vendor closes set against the prints of their day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contango.functions.buckets import utc_date


def daily_ranges(prints: DataFrame) -> DataFrame:
    """Number of prints, lowest and highest price of each contract and UTC date: (contract, log_s, n_prints, low, high).

    Prints may be replayed.  Removing replays spreads a hot contract over the
    shuffle, and the ranges are then built from partial ones.
    """
    once = prints.select("tick_id", "contract", utc_date("ts").alias("log_s"), "value").distinct()
    return once.groupBy("contract", "log_s").agg(
        F.count("*").alias("n_prints"), F.min("value").alias("low"), F.max("value").alias("high")
    )


def reconcile_closes(closes: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each close or day of prints with a ``finding``.

    ``no_prints`` and ``no_close`` name what is missing; otherwise the close
    lies ``inside`` or ``outside`` the range of the day's prints.  Both sides
    hold at most one row per (contract, log_s).
    """
    finding = (
        F.when(F.col("n_prints").isNull(), "no_prints")
        .when(F.col("close").isNull(), "no_close")
        .when(F.col("close").between(F.col("low"), F.col("high")), "inside")
        .otherwise("outside")
    )
    return closes.join(ranges, ["contract", "log_s"], "full").select(
        "contract", "log_s", "close", F.coalesce("n_prints", F.lit(0)).alias("n_prints"), "low", "high", finding.alias("finding")
    )
