"""Daily futures curves: a security's live contracts in order of expiry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contango.operators.joins import small_side


def futures_curve(closes: DataFrame, windows: DataFrame) -> DataFrame:
    """The closes up to each contract's expiry, numbered along the curve, with the step from the close before.

    A contract without a close on a date takes no position on that date's
    curve.  Contracts that expire together are in order of their names.  A
    curve holds a security's contracts of one date, so no window grows with
    the history.
    """
    expiries = windows.select("security", "contract", "expiry")
    live = closes.join(small_side(expiries, "expiries"), ["security", "contract"]).where(F.col("log_s") <= F.col("expiry"))
    along = Window.partitionBy("security", "log_s").orderBy("expiry", "contract")
    return live.select(
        "security",
        "log_s",
        F.row_number().over(along).alias("position"),
        "contract",
        "expiry",
        F.datediff("expiry", "log_s").alias("days_to_expiry"),
        "close",
        (F.col("close") - F.lag("close").over(along)).alias("step"),
    )
