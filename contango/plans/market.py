"""Reports that set prints against closes and volumes: last closes, reconciliation, volume bars, activity, curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contango.functions.buckets import utc_date
from contango.functions.dates import is_weekday
from contango.operators import asof
from contango.operators.activity import activity_report
from contango.operators.closes import clean_closes_of_versions, quotes_in_text_range
from contango.operators.curve import futures_curve
from contango.operators.joins import small_side
from contango.operators.reconcile import daily_ranges, reconcile_closes
from contango.operators.spreads import calendar_spreads, overlapping_contracts
from contango.operators.trade_sizes import daily_sizes, size_quantiles
from contango.operators.volume_bars import hourly_running_lots, volume_bars
from contango.plans.context import Inputs
from contango.plans.daily import CLOSE_STORE_CTES, tradable_closes
from contango.plans.sqltext import CLEAN_TICKS_CTE, CURRENT_QUOTES_CTE, clean_closes_cte, utc_ts, windows_cte
from contango.sources import feeds
from contango.sources.store import Store


def weekday_closes(quotes: DataFrame) -> DataFrame:
    """The current close of each contract and weekday that has one other than exactly zero."""
    parsed = feeds.parsed_quotes(quotes).where(F.col("log_s").isNotNull() & is_weekday("log_s"))
    current = F.max(F.struct("revised_at", "close"))["close"].alias("close")
    return parsed.groupBy("contract", "log_s").agg(current).where(F.col("close") != 0)


def ticks_with_last_close_job(spark: SparkSession, base: str) -> DataFrame:
    """Each clean print with its contract's latest earlier close, to find prints far from the market."""
    i = Inputs(spark, base)
    days = feeds.priced_ticks(i.ticks).select("contract", utc_date("ts").alias("log_s")).distinct()
    last = i.stored("last_closes", asof.last_values_before(days, weekday_closes(i.quotes), "contract", "log_s"))
    prints = i.clean_ticks.select("tick_id", "contract", "ts", "value")
    joined = asof.join_last_values(prints, small_side(last, "last closes"), "contract", utc_date("ts"))
    return joined.select(
        "tick_id",
        "contract",
        "ts",
        "value",
        F.col("last.log_s").alias("close_date"),
        F.col("last.close").alias("last_close"),
        (F.col("value") - F.col("last.close")).alias("change"),
    )


def reconcile_closes_job(spark: SparkSession, base: str) -> DataFrame:
    """Each weekday close against the range of its day's prints, to find wrong closes and missing data.

    Covers the dates from the first print to the last one.
    """
    i = Inputs(spark, base)
    first, last = i.ticks.agg(F.min(utc_date("ts")), F.max(utc_date("ts"))).first()
    # Without prints there is no period to compare, and an empty range of dates keeps no close.
    closes = weekday_closes(quotes_in_text_range(i.quotes, first, last) if first else i.quotes.limit(0))
    prints = feeds.priced_ticks(i.ticks).where((F.col("value") != 0) & is_weekday(utc_date("ts")))
    return reconcile_closes(closes, daily_ranges(prints))


def futures_curve_job(spark: SparkSession, base: str) -> DataFrame:
    """Each security's daily curve of tradable contracts, with the price step from one to the next."""
    i = Inputs(spark, base)
    return futures_curve(tradable_closes(i), i.windows)


def volume_bars_job(spark: SparkSession, base: str, size: int = 500) -> DataFrame:
    """Bars of 500 lots, so that busy hours get more bars."""
    i = Inputs(spark, base)
    return volume_bars(i.stored("running_lots", hourly_running_lots(feeds.priced_ticks(i.ticks))), size)


def activity_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Traded volume and turnover per contract and month, with subtotals and a grand total."""
    return activity_report(Inputs(spark, base).clean_ticks)


def trade_size_quantiles_job(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Write a summary of trade sizes per security and day, and answer each month's quantiles from the summaries."""
    i = Inputs(spark, base)
    store = store or Store.fresh(spark)
    store.write("trade_sizes", daily_sizes(feeds.distinct_ticks(i.ticks)))
    if not store.exists("trade_sizes"):
        return spark.createDataFrame([], "security string, month date, n_prints bigint, p50 double, p90 double, p99 double")
    month = F.trunc("log_s", "month").alias("month")
    return size_quantiles(store.read("trade_sizes"), "security", month)


def calendar_spreads_job(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of a security's contracts with overlapping windows and their average price difference."""
    i = Inputs(spark, base)
    pairs = i.stored("pairs", overlapping_contracts(i.windows))
    closes = i.stored("closes", clean_closes_of_versions(feeds.parsed_quotes(i.quotes), i.windows))
    return calendar_spreads(pairs, closes)


# Weekday closes and prints of every contract and date between the first print and the last one.
RECONCILE_CLOSES_SQL = (
    "WITH "
    + CLEAN_TICKS_CTE
    + ","
    + CURRENT_QUOTES_CTE
    + f""",
days AS (
  SELECT contract, CAST({utc_ts("ts")} AS DATE) AS log_s, count(*) AS n_prints, min(value) AS low, max(value) AS high
  FROM clean_ticks WHERE value <> 0 GROUP BY ALL
),
period AS (SELECT CAST(min({utc_ts("ts")}) AS DATE) AS first_day, CAST(max({utc_ts("ts")}) AS DATE) AS last_day FROM ticks),
closes AS (SELECT contract, log_s, close FROM current_quotes WHERE close <> 0)
SELECT contract, log_s, close, coalesce(n_prints, 0) AS n_prints, low, high,
       CASE WHEN n_prints IS NULL THEN 'no_prints' WHEN close IS NULL THEN 'no_close'
            WHEN close >= low AND close <= high THEN 'inside' ELSE 'outside' END AS finding
FROM closes FULL JOIN days USING (contract, log_s), period
WHERE isodow(log_s) <= 5 AND log_s BETWEEN first_day AND last_day
"""
)

# Stored closes up to expiry; a contract's position counts those that expire no later.
FUTURES_CURVE_SQL = (
    "WITH "
    + CLOSE_STORE_CTES
    + """,
live AS (
  SELECT c.*, w.expiry FROM close_store c JOIN windows w ON w.security = c.security AND w.contract = c.contract
  WHERE c.log_s <= w.expiry
),
placed AS (
  SELECT a.security, a.log_s, a.contract, a.expiry, a.close, CAST(count(*) AS INTEGER) AS position
  FROM live a JOIN live b ON b.security = a.security AND b.log_s = a.log_s
    AND (b.expiry < a.expiry OR (b.expiry = a.expiry AND CAST(b.contract AS BLOB) <= CAST(a.contract AS BLOB)))
  GROUP BY ALL
)
SELECT a.security, a.log_s, a.position, a.contract, a.expiry, CAST(a.expiry - a.log_s AS INTEGER) AS days_to_expiry,
       a.close, a.close - b.close AS step
FROM placed a LEFT JOIN placed b ON b.security = a.security AND b.log_s = a.log_s AND b.position = a.position - 1
"""
)

# Trade sizes of every month in order: the exact number, and the value at each quantile's rank.
TRADE_SIZES_SQL = f"""
SELECT security, CAST(date_trunc('month', {utc_ts("ts")}) AS DATE) AS month, list_sort(list(volume)) AS sizes
FROM (SELECT DISTINCT tick_id, security, ts, volume FROM ticks WHERE volume IS NOT NULL AND NOT isnan(volume))
GROUP BY 1, 2
"""

# Every pair of windows of a security that share a day, compared pairwise.
CALENDAR_SPREADS_SQL = (
    "WITH "
    + CURRENT_QUOTES_CTE
    + ","
    + windows_cte()
    + ","
    + clean_closes_cte()
    + """,
pairs AS (
  SELECT a.security, a.contract AS near, b.contract AS far, greatest(a.start_date, b.start_date) AS overlap_start,
         least(a.end_date, b.end_date) AS overlap_end
  FROM windows a JOIN windows b ON a.security = b.security
    AND (a.expiry < b.expiry OR (a.expiry = b.expiry AND CAST(a.contract AS BLOB) < CAST(b.contract AS BLOB)))
    AND greatest(a.start_date, b.start_date) <= least(a.end_date, b.end_date)
)
SELECT p.security, near, far, overlap_start, overlap_end, CAST(overlap_end - overlap_start + 1 AS INTEGER) AS overlap_days,
       count(y.close) AS shared_closes, avg(y.close - x.close) AS mean_spread
FROM pairs p LEFT JOIN clean_closes x ON x.contract = p.near LEFT JOIN clean_closes y ON y.contract = p.far AND y.log_s = x.log_s
GROUP BY ALL
"""
)

# The latest earlier weekday close of each clean print.
TICKS_WITH_LAST_CLOSE_SQL = (
    "WITH "
    + CLEAN_TICKS_CTE
    + ","
    + CURRENT_QUOTES_CTE
    + f"""
SELECT t.tick_id, t.contract, {utc_ts("t.ts")} AS ts, t.value, q.log_s AS close_date, q.close AS last_close,
       t.value - q.close AS change
FROM (SELECT *, CAST({utc_ts("ts")} AS DATE) AS day FROM clean_ticks) t
ASOF LEFT JOIN (
  SELECT * FROM current_quotes WHERE isodow(log_s) <= 5 AND close IS NOT NULL AND close <> 0
) q ON t.contract = q.contract AND t.day > q.log_s
"""
)

# Bars of 500 lots from one running sum per contract.
VOLUME_BARS_SQL = (
    "WITH "
    + CLEAN_TICKS_CTE
    + f""",
counted AS (
  SELECT *, CASE WHEN volume > 0 AND NOT isnan(volume) THEN CAST(trunc(volume) AS BIGINT) ELSE 0 END AS lots
  FROM clean_ticks
),
placed AS (
  SELECT *, coalesce(sum(lots) OVER (PARTITION BY contract ORDER BY ts, tick_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) // 500 AS bar
  FROM counted
)
SELECT contract, CAST(bar AS BIGINT) AS bar, min({utc_ts("ts")}) AS first_ts, max({utc_ts("ts")}) AS last_ts,
       count(*) AS n_prints, CAST(sum(lots) AS BIGINT) AS volume, avg(value) AS twap,
       sum(value * lots) / nullif(sum(lots), 0) AS vwap
FROM placed GROUP BY contract, bar
"""
)

# Six levels of totals over the clean prints.
ACTIVITY_REPORT_SQL = (
    "WITH "
    + CLEAN_TICKS_CTE
    + f""",
rows_ AS (
  SELECT security, contract, CAST(date_trunc('month', {utc_ts("ts")}) AS DATE) AS month, value,
         CASE WHEN isnan(volume) THEN 0 ELSE coalesce(volume, 0) END AS volume
  FROM clean_ticks
)
SELECT CASE grouping(security, contract, month) WHEN 0 THEN 'contract_month' WHEN 1 THEN 'contract' WHEN 2 THEN 'security_month'
            WHEN 3 THEN 'security' WHEN 6 THEN 'month' ELSE 'total' END AS level,
       security, contract, month, count(*) AS n_prints, sum(volume) AS volume, sum(value * volume) AS turnover
FROM rows_
GROUP BY GROUPING SETS ((security, contract, month), (security, contract), (security, month), (security), (month), ())
HAVING count(*) > 0
"""
)
