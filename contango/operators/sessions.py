"""Trading sessions found from the pauses between prints.

Two prints of one aligned stretch as long as the pause can't be a pause apart, so all
prints of a stretch belong to one session.  Prints are therefore added up per security
and stretch, in every task first, and only these sums are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def activity_by_stretch(clean: DataFrame, minutes: int = 60) -> DataFrame:
    """First and last print, number and volume per security and aligned stretch of ``minutes``."""
    stretch = F.floor(F.unix_seconds("ts") / (minutes * 60)).alias("stretch")
    return clean.groupBy("security", stretch).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("n_prints"), F.sum("volume").alias("volume")
    )


def trading_sessions(stretches: DataFrame, minutes: int = 60) -> DataFrame:
    """Sessions of each security, which a pause of ``minutes`` or more ends; they may run past midnight."""
    order = Window.partitionBy("security").orderBy("stretch")
    pause = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(order))
    opens = F.when(pause < minutes * 60_000_000, 0).otherwise(1)
    numbered = stretches.withColumn("opens", opens).withColumn("session", F.sum("opens").over(order))
    return numbered.groupBy("security", "session").agg(
        F.min("first_ts").alias("session_start"),
        F.max("last_ts").alias("session_end"),
        F.sum("n_prints").alias("n_prints"),
        F.sum("volume").cast("long").alias("volume"),
    ).drop("session")
