"""Completeness of stored series, and the trading calendar they are measured against."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contango.functions.dates import HISTORY_START, is_weekday, previous_business_day
from contango.operators.joins import small_side
from contango.operators.rolls import holiday_lists
from contango.plans.context import DEFAULT_AS_OF, Inputs
from contango.plans.daily import CLOSE_STORE_CTES, tradable_closes


def _weekdays_until(date: Column) -> Column:
    """Number of weekdays from Monday 1970-01-05 to ``date``, both included."""
    days = F.datediff(date, F.lit(dt.date(1970, 1, 5)))
    return F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)) + 1, F.lit(5))


def series_coverage(values: DataFrame) -> DataFrame:
    """Dates, row count and calendar gaps of every (series_key, field)."""
    keys = ["series_key", "field"]
    following = F.lead("log_s").over(Window.partitionBy(*keys).orderBy("log_s"))
    steps = values.select(*keys, "log_s", following.alias("next"))
    gap = F.datediff("next", "log_s") - 1
    weekdays = _weekdays_until(F.date_sub("next", 1)) - _weekdays_until(F.col("log_s"))
    return steps.groupBy(*keys).agg(
        F.min("log_s").alias("first_date"),
        F.max("log_s").alias("last_date"),
        F.count("*").alias("n_rows"),
        F.coalesce(F.sum(gap), F.lit(0)).cast("long").alias("missing_days"),
        F.coalesce(F.sum(weekdays), F.lit(0)).cast("long").alias("missing_weekdays"),
        F.coalesce(F.max(gap), F.lit(0)).cast("long").alias("longest_gap"),
    )


def security_calendar(securities: DataFrame, holidays: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Every weekday from ``start`` to the business day before ``as_of`` per security, marking its holidays."""
    days = F.explode(F.sequence(F.lit(start), previous_business_day(as_of))).alias("log_s")
    calendar = securities.select("security", days).where(is_weekday("log_s"))
    listed = holidays.select("security", F.col("holiday").alias("log_s"), F.lit(True).alias("listed")).distinct()
    return calendar.join(listed, ["security", "log_s"], "left").select(
        "security", "log_s", F.coalesce("listed", F.lit(False)).alias("is_holiday")
    )


def missing_closes(closes: DataFrame, windows: DataFrame, holidays: DataFrame, through: dt.date) -> DataFrame:
    """Runs of trading days without a close, after a contract's first close and up to its expiry or ``through``.

    Each close looks ahead to the next one, so days are listed only where some
    are missing.  A close on a holiday ends no gap.
    """
    ends = windows.select("security", "contract", F.least("expiry", F.lit(through)).alias("end"))
    rows = closes.join(small_side(ends, "contract ends"), ["security", "contract"])
    rows = rows.join(small_side(holiday_lists(holidays), "holidays"), "security", "left")
    rows = rows.withColumn("holidays", F.coalesce("holidays", F.array().cast("array<date>")))
    series = Window.partitionBy("security", "contract").orderBy("log_s")
    rows = rows.withColumn("place", F.row_number().over(series))
    rows = rows.where((F.col("place") == 1) | ~F.array_contains("holidays", F.col("log_s")))
    until = F.least(F.date_sub(F.lead("log_s").over(series), 1), F.col("end"))
    rows = rows.withColumn("until", until).where(F.col("until") > F.col("log_s"))
    between = F.array_except(F.sequence(F.date_add("log_s", 1), F.col("until")), F.col("holidays"))
    gaps = rows.select("security", "contract", F.filter(between, is_weekday).alias("days")).where(F.size("days") > 0)
    return gaps.select(
        "security",
        "contract",
        F.element_at("days", 1).alias("first_missing"),
        F.element_at("days", -1).alias("last_missing"),
        F.size("days").cast("long").alias("missing_days"),
    )


def series_coverage_job(spark: SparkSession, base: str) -> DataFrame:
    """How complete each stored derived series is."""
    return series_coverage(Inputs(spark, base).table("series_values"))


def business_calendar_job(spark: SparkSession, base: str) -> DataFrame:
    """Business days of every security from the start of the history to the day before the run."""
    i = Inputs(spark, base)
    return security_calendar(i.securities, spark.read.parquet(f"{base}/holidays.parquet"), HISTORY_START, DEFAULT_AS_OF)


def missing_closes_job(spark: SparkSession, base: str) -> DataFrame:
    """Gaps in the closes that the store keeps, up to the business day before the run."""
    i = Inputs(spark, base)
    through = np.busday_offset(i.as_of, -1, roll="forward").astype(dt.date)
    return missing_closes(tradable_closes(i), i.windows, spark.read.parquet(f"{base}/holidays.parquet"), through)


# Every expected day of a contract, and the runs of those without a close.
MISSING_CLOSES_SQL = (
    "WITH "
    + CLOSE_STORE_CTES
    + """,
spans AS (
  SELECT c.security, c.contract, min(c.log_s) AS first_day, least(min(w.expiry), DATE '2026-11-30') AS last_day
  FROM close_store c JOIN windows w ON w.security = c.security AND w.contract = c.contract
  GROUP BY c.security, c.contract
),
days AS (
  SELECT security, contract, first_day,
         CAST(unnest(generate_series(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM spans
),
expected AS (
  SELECT d.security, d.contract, d.day, c.contract IS NULL AS missing,
         row_number() OVER (PARTITION BY d.security, d.contract ORDER BY d.day) AS n
  FROM days d LEFT JOIN close_store c ON c.contract = d.contract AND c.log_s = d.day
  WHERE d.day > d.first_day AND isodow(d.day) <= 5
    AND NOT EXISTS (SELECT 1 FROM holidays h WHERE h.security = d.security AND h.holiday = d.day)
),
runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY security, contract ORDER BY day) AS run FROM expected WHERE missing
)
SELECT security, contract, min(day) AS first_missing, max(day) AS last_missing, count(*) AS missing_days
FROM runs GROUP BY security, contract, run
"""
)
