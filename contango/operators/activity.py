"""Traded volume and turnover at several levels from one pass over the prints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contango.functions.buckets import utc_date

# Column groups of each level, from the finest on.
LEVELS = {
    "contract_month": ("security", "contract", "month"),
    "contract": ("security", "contract"),
    "security_month": ("security", "month"),
    "security": ("security",),
    "month": ("month",),
    "total": (),
}


def activity_report(clean: DataFrame) -> DataFrame:
    """Prints, volume and turnover (value times volume) per level and group; a missing volume counts as none.

    Prints are first added up per contract and month, and that small result is
    grouped at every level, so no print is copied.
    """
    month = F.trunc(utc_date("ts"), "month").alias("month")
    volume = F.coalesce(F.nanvl("volume", F.lit(0.0)), F.lit(0.0))
    rows = clean.select("security", "contract", month, volume.alias("volume"), (F.col("value") * volume).alias("turnover"))
    finest = rows.groupBy("security", "contract", "month").agg(
        F.count("*").alias("n_prints"), F.sum("volume").alias("volume"), F.sum("turnover").alias("turnover")
    )
    columns = ("security", "contract", "month")
    sets = [[F.col(c) for c in group] for group in LEVELS.values()]
    # Each level leaves out its own columns; the grouping number has a bit for every one left out.
    names = {sum(4 >> k for k, c in enumerate(columns) if c not in group): level for level, group in LEVELS.items()}
    level = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])[F.grouping_id().cast("int")]
    sums = [F.sum(c).alias(c) for c in ("n_prints", "volume", "turnover")]
    found = finest.groupingSets(sets, *[F.col(c) for c in columns]).agg(level.alias("level"), *sums)
    return found.where(F.col("n_prints") > 0).select("level", *columns, "n_prints", "volume", "turnover")
