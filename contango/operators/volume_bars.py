"""Bars that close after a fixed traded volume.

A print's bar follows from the volume traded before it in its contract.  That running
sum is built in two steps, so that a contract with many prints spans many tasks: inside
each hour of a contract, then over the hours' totals, of which a contract has few.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contango.operators.joins import small_side


def hourly_running_lots(priced: DataFrame) -> DataFrame:
    """Prints, replays removed, with their ``lots`` and the lots traded ``before`` them in their contract and ``hour``.

    Lots are the volume without its fraction; missing and negative volumes are none.
    Prints are ordered by time, then ``tick_id``.
    """
    volume = F.col("volume")
    lots = F.when(~F.isnan(volume) & (volume > 0), volume.cast("long")).otherwise(0)
    hour = F.floor(F.unix_seconds("ts") / 3600)
    prints = priced.select("contract", hour.alias("hour"), "tick_id", "ts", "value", F.coalesce(lots, F.lit(0)).alias("lots"))
    # In this order a replay follows its print, so one sort that can spill serves both the replays
    # and the running sum.  A distinct would hold the task's prints a second time.
    order = ["ts", "tick_id", "value", "lots"]
    ordered = Window.partitionBy("contract", "hour").orderBy(*order)
    same = [F.col(c).eqNullSafe(F.lag(c).over(ordered)) for c in order]  # never for the first print: its lots are not null
    marked = prints.withColumn("replay", reduce(and_, same))
    traded = F.when(~F.col("replay"), F.col("lots"))
    before = F.coalesce(F.sum(traded).over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return marked.withColumn("before", before).where(~F.col("replay")).drop("replay")


def volume_bars(running: DataFrame, size: int) -> DataFrame:
    """One row per contract and bar of ``size`` lots that holds a print.

    ``running`` is a stored result of :func:`hourly_running_lots`.  No print is
    split, and a large one can skip bar numbers.
    """
    hours = running.groupBy("contract", "hour").agg(F.sum("lots").alias("lots"))
    earlier = Window.partitionBy("contract").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    offsets = hours.select("contract", "hour", F.coalesce(F.sum("lots").over(earlier), F.lit(0)).alias("offset"))
    # Too many hours to broadcast are hashed in each task, so the prints need no sort.
    placed = running.join(small_side(offsets, "hours of contracts", large="shuffle_hash"), ["contract", "hour"])
    bar = F.floor((F.col("offset") + F.col("before")) / size)
    return placed.groupBy("contract", bar.alias("bar")).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("n_prints"),
        F.sum("lots").alias("volume"),
        F.avg("value").alias("twap"),
        F.try_divide(F.sum(F.col("value") * F.col("lots")), F.sum("lots")).alias("vwap"),
    )
