"""Daily price jobs: loading quotes, scans, usable closes and the close store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from contango.operators import closes
from contango.operators.catalog import drop_bad_contracts
from contango.operators.history import price_history
from contango.operators.joins import small_side
from contango.plans.context import Inputs
from contango.plans.sqltext import (
    CURRENT_QUOTES_CTE,
    UNIVERSE_CTE,
    clean_closes_cte,
    close_store_cte,
    windows_cte,
)
from contango.sources import feeds
from contango.sources.store import Store


def load_daily_quotes_job(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Load quotes into the daily price table (current version per contract and date).

    Writes the table partitioned by security and the unreadable-date rows to a
    quarantine, then returns the table as stored.
    """
    i = Inputs(spark, base)
    store = store or Store.fresh(spark)
    store.write("daily_prices", feeds.daily_price_table(i.quotes))
    store.write("quarantine_quotes", feeds.unreadable_quotes(i.quotes))
    return store.read("daily_prices").select(
        "security", "contract", "log_s", "open", "close", "volume", "high", "low", "open_interest"
    )


def quote_history_job(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Write every version of each daily price with its time of validity; return the history as stored.

    :func:`contango.operators.history.known_at` reads from it what was known at some time.
    """
    store = store or Store.fresh(spark)
    history = price_history(feeds.parsed_quotes(Inputs(spark, base).quotes))
    store.write("price_history", history)
    return store.read("price_history", schema=history.schema).select(*history.columns)


def quarantined_quotes_job(spark: SparkSession, base: str) -> DataFrame:
    """Quote rows whose trading date is not a valid YYYY-MM-DD date, as the daily load sets them aside."""
    return feeds.unreadable_quotes(Inputs(spark, base).quotes)


def price_key_violations_job(spark: SparkSession, base: str) -> DataFrame:
    """(contract, log_s) pairs of the quotes that occur more than once."""
    return feeds.price_key_violations(Inputs(spark, base).quotes)


def clean_closes_job(spark: SparkSession, base: str) -> DataFrame:
    """Usable weekday closes of each contract inside its retention window."""
    i = Inputs(spark, base)
    return closes.clean_closes_of_versions(feeds.parsed_quotes(i.quotes), i.windows)


def scan_daily_job(
    spark: SparkSession, base: str, start: dt.date = dt.date(2026, 1, 1), end: dt.date = dt.date(2026, 11, 30)
) -> DataFrame:
    """Close and volume of every contract on business days within a date range."""
    i = Inputs(spark, base)
    raw = closes.quotes_in_text_range(i.quotes, start, end)
    return closes.scan_daily(feeds.current_quotes(raw), start, end)


def align_close_volume_job(spark: SparkSession, base: str) -> DataFrame:
    """Non-missing closes and volumes of each contract aligned on trading date."""
    i = Inputs(spark, base)
    return closes.align_close_volume(i.current_quotes, i.as_of)


def tradable_closes(i: Inputs, quotes: DataFrame | None = None, contracts: DataFrame | None = None) -> DataFrame:
    """Clean closes of universe, non-blacklisted securities and non-excluded contracts.

    ``quotes`` replaces the raw quote table, for instance the revisions known
    at some earlier time, to rebuild the store as the feed stood then.
    ``contracts`` (a frame with a ``contract`` column) limits the work to
    those contracts: raw quotes are filtered by a broadcast semi-join before
    the current version is chosen, so an incremental refresh shuffles only
    the quotes of the contracts it recomputes.
    """
    raw = i.quotes if quotes is None else quotes
    if contracts is not None:
        names = contracts.select("contract").distinct()
        raw = raw.join(small_side(names, "contracts"), "contract", "left_semi")
    c = closes.clean_closes_of_versions(feeds.parsed_quotes(raw), i.windows)
    c = c.join(i.kept, "security", "left_semi")
    return drop_bad_contracts(c, i.bad_contracts)


def daily_close_store_job(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Write the daily close store partitioned by security and return it as stored."""
    i = Inputs(spark, base)
    store = store or Store.fresh(spark)
    c = tradable_closes(i)
    store.write("daily_close", c)
    return store.read("daily_close", schema=c.schema).select("security", "contract", "log_s", "close")


# Usable closes inside retention windows.
CLEAN_CLOSES_SQL = (
    "WITH "
    + CURRENT_QUOTES_CTE
    + ","
    + windows_cte()
    + """
SELECT min(w.security) AS security, q.contract, q.log_s, any_value(q.close) AS close
FROM current_quotes q JOIN windows w
  ON w.contract = q.contract AND q.log_s BETWEEN w.start_date AND w.end_date
WHERE isodow(q.log_s) <= 5 AND q.close IS NOT NULL AND q.close <> 0
GROUP BY q.contract, q.log_s
"""
)

# Close and volume on business days in 2026-01-01 .. 2026-11-30.
SCAN_DAILY_SQL = (
    "WITH "
    + CURRENT_QUOTES_CTE
    + """
SELECT contract, log_s, close, volume FROM current_quotes
WHERE log_s BETWEEN DATE '2026-01-01' AND DATE '2026-11-30' AND isodow(log_s) <= 5
"""
)

# Aligned close and volume for the audit.
ALIGN_CLOSE_VOLUME_SQL = (
    "WITH "
    + CURRENT_QUOTES_CTE
    + """
SELECT contract, log_s, close, volume FROM current_quotes
WHERE log_s BETWEEN DATE '1990-01-03' AND DATE '2026-12-01' AND isodow(log_s) <= 5
  AND (close IS NOT NULL OR volume IS NOT NULL)
"""
)

# The daily price table.
LOAD_DAILY_QUOTES_SQL = (
    "WITH "
    + CURRENT_QUOTES_CTE
    + """
SELECT security, contract, log_s, open, close, volume, high, low, open_interest FROM current_quotes
"""
)

# Every version of a daily price: the current one among the quotes revised up to its time.
QUOTE_HISTORY_SQL = """
WITH q AS (
  SELECT * REPLACE (CAST(try_strptime(log_s, '%Y-%m-%d') AS DATE) AS log_s, nullif(open, 'nan') AS open,
                    nullif(close, 'nan') AS close, nullif(volume, 'nan') AS volume, nullif(high, 'nan') AS high,
                    nullif(low, 'nan') AS low, nullif(open_interest, 'nan') AS open_interest)
  FROM daily_quotes
  WHERE regexp_full_match(log_s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(log_s, '%Y-%m-%d') IS NOT NULL
),
versions AS (
  SELECT DISTINCT ON (contract, log_s, revised_at) * FROM q
  ORDER BY close DESC NULLS LAST, open DESC NULLS LAST, volume DESC NULLS LAST, high DESC NULLS LAST,
           low DESC NULLS LAST, open_interest DESC NULLS LAST, security
)
SELECT security, contract, log_s, open, close, volume, high, low, open_interest, timezone('UTC', revised_at) AS valid_from,
       timezone('UTC', (SELECT min(n.revised_at) FROM versions n
                        WHERE n.contract = v.contract AND n.log_s = v.log_s AND n.revised_at > v.revised_at)) AS valid_to
FROM versions v
"""

# Duplicate (contract, log_s) pairs of the raw quotes.
PRICE_KEY_VIOLATIONS_SQL = """
WITH q AS (
  SELECT contract, security, CAST(try_strptime(log_s, '%Y-%m-%d') AS DATE) AS log_s,
         obs, op, open, close, volume, high, low, open_interest, revised_at
  FROM daily_quotes
)
SELECT contract, log_s, count(*) AS n_rows,
       count(DISTINCT (security, obs, op, open, close, volume, high, low, open_interest)) AS n_versions,
       max(revised_at) AS latest_revised_at
FROM q GROUP BY contract, log_s HAVING count(*) > 1
"""

# Quote rows whose trading date cannot be read.
QUARANTINED_QUOTES_SQL = """
SELECT * FROM daily_quotes
WHERE NOT coalesce(regexp_full_match(log_s, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND try_strptime(log_s, '%Y-%m-%d') IS NOT NULL, false)
"""

# Clean closes, retention windows, the universe and the close store, as CTEs.
CLOSE_STORE_CTES = (
    CURRENT_QUOTES_CTE + "," + windows_cte() + "," + clean_closes_cte() + "," + UNIVERSE_CTE + "," + close_store_cte()
)

# The daily close store.
DAILY_CLOSE_STORE_SQL = "WITH " + CLOSE_STORE_CTES + "\nSELECT security, contract, log_s, close FROM close_store"
