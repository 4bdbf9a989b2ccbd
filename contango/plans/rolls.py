"""Roll jobs: price gaps at rolls, back-adjusted and derived series, and the schedule check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contango.operators import rolls
from contango.plans.context import Inputs
from contango.plans.normalize import SCHEDULE_CTES, Normalized
from contango.plans.sqltext import add_bdays
from contango.sources.store import Store


def _gaps(n: Normalized, store: Store) -> DataFrame:
    """The rolls of all loaded contracts with their gaps, staged because several joins read them."""
    return store.stage("rolls", rolls.roll_gaps(rolls.contract_rolls(n.contracts), rolls.usable_closes(n.priced_contracts)))


def roll_gaps_job(spark: SparkSession, base: str) -> DataFrame:
    """Closes of the outgoing and incoming contract of every roll on the first date they share."""
    return _gaps(Normalized(Inputs(spark, base)), Store.fresh(spark)).select(
        "security", "outgoing", "incoming", "shared_date", "outgoing_close", "incoming_close", "gap"
    )


def _adjusted(spark: SparkSession, base: str, store: Store) -> DataFrame:
    n = Normalized(Inputs(spark, base))
    return rolls.back_adjusted_series(_gaps(n, store), rolls.usable_closes(n.priced_contracts))


def back_adjusted_series_job(spark: SparkSession, base: str) -> DataFrame:
    """One price series per security without jumps at rolls, for backtests."""
    return _adjusted(spark, base, Store.fresh(spark))


def build_front_series_job(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Write the front-contract close and return series to the store of derived series; return them as stored."""
    store = store or Store.fresh(spark)
    values = rolls.front_series(_adjusted(spark, base, store))
    store.write("series_values", values)
    return store.read("series_values", schema=values.schema)


def rolling_volatility_job(spark: SparkSession, base: str) -> DataFrame:
    """Volatility and average volume of each security's series over the last 30 days, for sizing positions."""
    store = Store.fresh(spark)
    adjusted = store.stage("adjusted", _adjusted(spark, base, store))
    values = rolls.front_series(adjusted, suffix="").where("field = 'return'")
    returns = values.select(F.col("series_key").alias("security"), "log_s", "value")
    volumes = Inputs(spark, base).current_quotes.select("contract", "log_s", "volume")
    return rolls.rolling_volatility(adjusted, returns, volumes)


def roll_schedule_check_job(spark: SparkSession, base: str) -> DataFrame:
    """The hand-kept roll schedule against the one that expiries and holidays imply."""
    i = Inputs(spark, base)
    return rolls.roll_schedule_check(i.table("roll_windows"), Normalized(i).contracts, i.table("holidays"))


_GAPS_CTES = (
    SCHEDULE_CTES
    + f""",
placed AS (
  SELECT security, contract, expiration, lag(contract) OVER w AS outgoing, lag(expiration) OVER w AS prev,
         row_number() OVER w AS n
  FROM contracts WHERE expiration IS NOT NULL
  WINDOW w AS (PARTITION BY security ORDER BY expiration, CAST(contract AS BLOB))
),
rolls AS (
  SELECT security, outgoing, contract AS incoming, n, {add_bdays('prev', '-6')} AS from_date,
         {add_bdays('prev', '-4')} + 1 AS outgoing_to, {add_bdays('expiration', '-4')} + 1 AS to_date
  FROM placed WHERE prev IS NOT NULL
),
usable AS (SELECT contract, log_s, close FROM prices_view WHERE isodow(log_s) <= 5 AND close <> 0),
shared AS (
  SELECT r.incoming, min(a.log_s) AS shared_date
  FROM rolls r JOIN usable a ON a.contract = r.outgoing AND a.log_s BETWEEN r.from_date AND r.outgoing_to
  JOIN usable b ON b.contract = r.incoming AND b.log_s = a.log_s
  GROUP BY r.incoming
),
gaps AS (
  SELECT r.*, s.shared_date, a.close AS outgoing_close, b.close AS incoming_close, b.close - a.close AS gap
  FROM rolls r LEFT JOIN shared s ON s.incoming = r.incoming
  LEFT JOIN usable a ON a.contract = r.outgoing AND a.log_s = s.shared_date
  LEFT JOIN usable b ON b.contract = r.incoming AND b.log_s = s.shared_date
)"""
)

# Closes on the first shared date of every roll.
ROLL_GAPS_SQL = (
    _GAPS_CTES + "\nSELECT security, outgoing, incoming, shared_date, outgoing_close, incoming_close, gap FROM gaps"
)

# For every date of a security, the last contract that has taken over, and the gaps of the rolls after it.
_ADJUSTED_CTES = (
    _GAPS_CTES
    + """,
dates AS (SELECT DISTINCT g.security, u.log_s FROM usable u JOIN gaps g ON g.incoming = u.contract),
holding AS (
  SELECT d.security, d.log_s, max(g.n) AS n
  FROM dates d JOIN gaps g ON g.security = d.security AND coalesce(g.shared_date, g.from_date) <= d.log_s
  GROUP BY d.security, d.log_s
),
held AS (
  SELECT h.security, h.log_s, h.n, g.incoming AS contract, u.close
  FROM holding h JOIN gaps g ON g.security = h.security AND g.n = h.n AND h.log_s <= g.to_date
  JOIN usable u ON u.contract = g.incoming AND u.log_s = h.log_s
),
newest AS (SELECT security, arg_max(n, log_s) AS last_n FROM held GROUP BY security),
later AS (
  SELECT a.security, a.n, coalesce(sum(b.gap), 0) AS gap, count(*) FILTER (WHERE b.n IS NOT NULL AND b.gap IS NULL) AS missing
  FROM gaps a JOIN newest k ON k.security = a.security
  LEFT JOIN gaps b ON b.security = a.security AND b.n > a.n AND b.n <= k.last_n
  GROUP BY a.security, a.n
),
adjusted AS (
  SELECT h.security, h.log_s, h.contract, h.close, h.close + l.gap AS adjusted_close, l.missing AS missing_gaps
  FROM held h JOIN later l ON l.security = h.security AND l.n = h.n
)"""
)

BACK_ADJUSTED_SERIES_SQL = _ADJUSTED_CTES + "\nSELECT * FROM adjusted"

# Returns and volumes of the 30 days up to each date, joined by range.
ROLLING_VOLATILITY_SQL = (
    _ADJUSTED_CTES
    + """,
steps AS (
  SELECT a.*, v.volume, lag(a.close) OVER w AS c0, lag(adjusted_close) OVER w AS a0, lag(missing_gaps) OVER w AS m0
  FROM adjusted a LEFT JOIN prices_view v ON v.contract = a.contract AND v.log_s = a.log_s
  WINDOW w AS (PARTITION BY a.security ORDER BY a.log_s)
),
valued AS (SELECT *, CASE WHEN m0 = missing_gaps AND c0 > 0 THEN (adjusted_close - a0) / c0 END AS r FROM steps)
SELECT a.security, a.log_s, count(b.r) AS n_returns, stddev_samp(b.r) AS volatility, avg(b.volume) AS average_volume
FROM valued a JOIN valued b ON b.security = a.security AND b.log_s BETWEEN a.log_s - 29 AND a.log_s
GROUP BY a.security, a.log_s
"""
)

# Close and return rows of every security.
BUILD_FRONT_SERIES_SQL = (
    _ADJUSTED_CTES
    + """,
steps AS (
  SELECT *, lag(close) OVER w AS c0, lag(adjusted_close) OVER w AS a0, lag(missing_gaps) OVER w AS m0
  FROM adjusted WINDOW w AS (PARTITION BY security ORDER BY log_s)
)
SELECT security || ':FRONT:V1' AS series_key, 'close' AS field, log_s, close AS value FROM steps
UNION ALL
SELECT security || ':FRONT:V1', 'return', log_s, CASE WHEN m0 = missing_gaps AND c0 > 0 THEN (adjusted_close - a0) / c0 END
FROM steps
"""
)
