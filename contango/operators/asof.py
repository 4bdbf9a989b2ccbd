"""As-of join: each row of a large table with the latest earlier value of its key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_values_before(days: DataFrame, values: DataFrame, key: str, date: str) -> DataFrame:
    """For each (key, date) of ``days``, the latest row of ``values`` dated before it, as a struct ``last``.

    ``values`` holds at most one row per (key, date).  The struct is null where
    there is no earlier value, however long the gap may be.  Both tables have a
    row per key and day, so the window of a key never holds the large table's rows.
    """
    value = F.struct(F.col(date), *[F.col(c) for c in values.columns if c not in (key, date)])
    both = days.select(key, date, F.lit(True).alias("_asked"), F.lit(None).cast(values.select(value).schema[0].dataType).alias("_value"))
    both = both.unionByName(values.select(key, date, F.lit(False).alias("_asked"), value.alias("_value")))
    # Structs compare by date first, so the largest one is the latest.
    earlier = Window.partitionBy(key).orderBy(F.unix_date(date)).rangeBetween(Window.unboundedPreceding, -1)
    return both.withColumn("last", F.max("_value").over(earlier)).where("_asked").select(key, date, "last")


def join_last_values(rows: DataFrame, last: DataFrame, key: str, date: Column) -> DataFrame:
    """Add ``last`` to every row by its key and ``date``; ``last`` has one row per key and day."""
    day = last.columns[1]
    found = last.select(F.col(key).alias("_key"), F.col(day).alias("_day"), "last")
    return rows.join(found, (F.col(key) == F.col("_key")) & (date == F.col("_day")), "left").drop("_key", "_day")
