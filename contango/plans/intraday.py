"""Intraday jobs: clean prints, time buckets, retention windows and bars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from contango.operators import bars
from contango.operators.windows import ticks_in_windows
from contango.plans.context import Inputs
from contango.plans.sqltext import CLEAN_TICKS_CTE, utc_ts, windows_cte
from contango.sources import feeds

# The contract with the most prints; its bucket series is the standard report.
HOT_CONTRACT = "ZVXG27_COMDTY"


def clean_ticks_job(spark: SparkSession, base: str) -> DataFrame:
    """Prints usable for bars: one per tick_id, missing and NaN prices removed."""
    return Inputs(spark, base).clean_ticks


def tick_time_buckets_job(spark: SparkSession, base: str) -> DataFrame:
    """Each clean print's UTC trading date and 15 and 120 minute buckets."""
    return bars.tick_time_buckets(Inputs(spark, base).clean_ticks, (15, 120))


def contract_windows_job(spark: SparkSession, base: str) -> DataFrame:
    """Retention window of every catalog contract with an expiry."""
    return Inputs(spark, base).windows


def ticks_in_windows_job(spark: SparkSession, base: str) -> DataFrame:
    """Clean prints inside their contract's retention window."""
    i = Inputs(spark, base)
    return i.clean_ticks_where(lambda t: ticks_in_windows(t, i.windows))


def intraday_bars_job(spark: SparkSession, base: str) -> DataFrame:
    """15 minute bars over all clean prints."""
    return bars.intraday_bars(Inputs(spark, base).clean_ticks, (15,))


def multi_granularity_bars_job(spark: SparkSession, base: str) -> DataFrame:
    """Bars at each security's configured granularities from prints inside windows."""
    i = Inputs(spark, base)
    return bars.multi_granularity_bars(i.clean_ticks_where(lambda t: ticks_in_windows(t, i.windows)), i.resolved)


def bucket_vwap_series_job(spark: SparkSession, base: str, contract: str = HOT_CONTRACT) -> DataFrame:
    """Per 15 minute bucket, the daily vwap and volume series of one contract."""
    return bars.bucket_vwap_series(Inputs(spark, base).clean_ticks, contract, 15)


def scan_ticks_job(
    spark: SparkSession,
    base: str,
    security: str = "ZVX_COMDTY",
    start: dt.datetime = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc),
    end: dt.datetime = dt.datetime(2026, 11, 7, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """One security's prints over a time range, for all its contracts."""
    return feeds.scan_ticks(Inputs(spark, base).ticks, start, end, security=security)


def late_print_report_job(spark: SparkSession, base: str) -> DataFrame:
    """How late prints arrive, per contract and trade date."""
    return bars.late_print_report(feeds.distinct_ticks(Inputs(spark, base).ticks))


def load_ticks_frame(spark: SparkSession, base: str) -> DataFrame:
    """The tick table: one row per print id, NaN values read as null, late prints kept."""
    return feeds.distinct_ticks(Inputs(spark, base).ticks)


def _bars_sql(source: str, granularity_join: str) -> str:
    ts = utc_ts("t.ts")
    mod = f"(hour({ts}) * 60 + minute({ts}))"
    return f"""
SELECT min(security) AS security, contract, CAST(granularity AS INTEGER) AS granularity, log_s,
       CAST(bucket AS INTEGER) AS bucket, CAST(bucket * granularity AS INTEGER) AS start_minute,
       avg(value) AS twap,
       sum(value * volume) / nullif(sum(volume), 0) AS vwap,
       CAST(trunc(sum(volume)) AS BIGINT) AS volume
FROM (
  SELECT t.security, t.contract, t.value, t.volume, g.granularity,
         CAST({ts} AS DATE) AS log_s, {mod} // g.granularity AS bucket
  FROM {source} t {granularity_join}
)
GROUP BY contract, granularity, log_s, bucket
"""


# 15 minute bars over all clean prints.
INTRADAY_BARS_SQL = (
    "WITH " + CLEAN_TICKS_CTE + _bars_sql("clean_ticks", "CROSS JOIN (SELECT 15 AS granularity) g")
)

# Granularities per security and clean prints inside retention windows.
_WINDOWED_CTES = (
    CLEAN_TICKS_CTE
    + ","
    + windows_cte()
    + """,
gran_text AS (
  SELECT s.security,
         coalesce((SELECT max(value) FROM settings x WHERE x.security = s.security AND key = 'intraday_granularities'),
                  (SELECT max(value) FROM settings WHERE security IS NULL AND key = 'intraday_granularities'),
                  '15:120') AS txt
  FROM securities s
),
grans AS (
  SELECT DISTINCT security, CAST(trim(p) AS INTEGER) AS granularity
  FROM (SELECT security, unnest(string_split(txt, ':')) AS p FROM gran_text)
  WHERE regexp_matches(p, '^\\s*[+-]?[0-9]+\\s*$') AND CAST(trim(p) AS BIGINT) BETWEEN 1 AND 1440
),
in_windows AS (
  SELECT * FROM clean_ticks t
  WHERE EXISTS (SELECT 1 FROM windows w WHERE w.contract = t.contract
                AND CAST(timezone('UTC', t.ts) AS DATE) BETWEEN w.start_date AND w.end_date)
)"""
)

# Bars at each security's granularities, as a CTE named mg_bars.
MULTI_BARS_CTES = _WINDOWED_CTES + ",\nmg_bars AS (" + _bars_sql("in_windows", "JOIN grans g ON g.security = t.security") + ")"

# Bars at each security's granularities from clean prints inside retention windows.
MULTI_GRANULARITY_BARS_SQL = "WITH " + MULTI_BARS_CTES + "\nSELECT * FROM mg_bars"

# Clean prints.
CLEAN_TICKS_SQL = "WITH " + CLEAN_TICKS_CTE + "\nSELECT * FROM clean_ticks"

# Each clean print's date, minute of day and bucket at 15 and 120 minutes.
TICK_TIME_BUCKETS_SQL = (
    "WITH "
    + CLEAN_TICKS_CTE
    + f"""
SELECT tick_id, CAST(g AS INTEGER) AS granularity, CAST({utc_ts('ts')} AS DATE) AS log_s,
       CAST(hour({utc_ts('ts')}) * 60 + minute({utc_ts('ts')}) AS INTEGER) AS minute_of_day,
       CAST((hour({utc_ts('ts')}) * 60 + minute({utc_ts('ts')})) // g AS INTEGER) AS bucket,
       CAST((hour({utc_ts('ts')}) * 60 + minute({utc_ts('ts')})) // g * g AS INTEGER) AS start_minute
FROM clean_ticks CROSS JOIN (VALUES (15), (120)) v(g)
"""
)

# Retention windows.
CONTRACT_WINDOWS_SQL = "WITH " + windows_cte() + "\nSELECT security, contract, expiry, start_date, end_date FROM windows"

# Clean prints inside their contract's window.
TICKS_IN_WINDOWS_SQL = "WITH " + _WINDOWED_CTES + "\nSELECT * FROM in_windows"

# The hot contract's 15 minute vwap and volume per bucket and date.
BUCKET_VWAP_SERIES_SQL = (
    "WITH "
    + CLEAN_TICKS_CTE
    + ", b AS ("
    + _bars_sql("clean_ticks", "CROSS JOIN (SELECT 15 AS granularity) g")
    + ")\nSELECT bucket, start_minute, log_s, vwap, volume FROM b WHERE contract = 'ZVXG27_COMDTY'"
)

# Bars at 15 and 120 minutes over all clean prints: what the print stream ends with.
STREAMING_INTRADAY_BARS_SQL = (
    "WITH " + CLEAN_TICKS_CTE + _bars_sql("clean_ticks", "CROSS JOIN (VALUES (15), (120)) g(granularity)")
)

# One security's prints over 2026-11-02 .. 2026-11-07 (exclusive).
SCAN_TICKS_SQL = """
SELECT DISTINCT tick_id, contract, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, volume
FROM ticks
WHERE security = 'ZVX_COMDTY' AND ts >= TIMESTAMPTZ '2026-11-02 00:00:00+00' AND ts < TIMESTAMPTZ '2026-11-07 00:00:00+00'
"""

# Prints per contract and trade date, those arriving after the day ended, and the longest delay.
LATE_PRINT_REPORT_SQL = """
SELECT min(security) AS security, contract, log_s, count(*) AS n_prints,
       count(*) FILTER (WHERE ingest_ts >= CAST(log_s + 1 AS TIMESTAMP) AT TIME ZONE 'UTC') AS n_late,
       max(floor((epoch_us(ingest_ts) - epoch_us(ts)) / 1000000))::BIGINT AS max_delay_seconds
FROM (SELECT DISTINCT tick_id, security, contract, ts, ingest_ts, CAST(timezone('UTC', ts) AS DATE) AS log_s FROM ticks)
GROUP BY contract, log_s
"""
