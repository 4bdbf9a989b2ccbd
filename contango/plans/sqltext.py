"""SQL fragments for the DuckDB statements that state what some jobs return.

The statements are independent checks of the Spark plans: tests run them over
the same input tables, registered as views under their table names, and
compare results.  These helpers spell out business-day shifts, which DuckDB
has no function for, with the same closed-form rule as the Spark code.
"""

from __future__ import annotations


def pmod(a: str, m: int) -> str:
    return f"((({a}) % {m} + {m}) % {m})"


def add_bdays(date_expr: str, n: str) -> str:
    """A DuckDB expression shifting ``date_expr`` by ``n`` business days (weekends roll forward)."""
    k = f"(CAST({date_expr} AS DATE) - DATE '1970-01-05')"
    o = f"((({k}) - {pmod(k, 7)}) // 7 * 5 + least({pmod(k, 7)}, 5) + ({n}))"
    days = f"((({o}) - {pmod(o, 5)}) // 5 * 7 + {pmod(o, 5)})"
    return f"(DATE '1970-01-05' + CAST({days} AS INTEGER))"


def utc_ts(col: str) -> str:
    """A timestamptz column as a naive UTC timestamp."""
    return f"timezone('UTC', {col})"


# Current quotes: latest revised_at per (contract, log_s), ties on largest close, then on the
# other measures (largest first, nulls last) so that the choice is deterministic.
def current_quotes_cte(source: str = "daily_quotes", name: str = "current_quotes") -> str:
    return f"""
{name} AS (
  SELECT security, contract, log_s, open, close, volume, high, low, open_interest, revised_at
  FROM (
    SELECT security, contract,
           CAST(try_strptime(log_s, '%Y-%m-%d') AS DATE) AS log_s,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(open_interest) THEN NULL ELSE open_interest END AS open_interest,
           revised_at,
           row_number() OVER (
             PARTITION BY contract, CAST(try_strptime(log_s, '%Y-%m-%d') AS DATE)
             ORDER BY revised_at DESC,
                      CASE WHEN isnan(close) THEN NULL ELSE close END DESC NULLS LAST,
                      CASE WHEN isnan(open) THEN NULL ELSE open END DESC NULLS LAST,
                      CASE WHEN isnan(volume) THEN NULL ELSE volume END DESC NULLS LAST,
                      CASE WHEN isnan(high) THEN NULL ELSE high END DESC NULLS LAST,
                      CASE WHEN isnan(low) THEN NULL ELSE low END DESC NULLS LAST,
                      CASE WHEN isnan(open_interest) THEN NULL ELSE open_interest END DESC NULLS LAST,
                      security ASC NULLS LAST
           ) AS rn
    FROM {source}
    WHERE regexp_full_match(log_s, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      AND try_strptime(log_s, '%Y-%m-%d') IS NOT NULL
  ) WHERE rn = 1
)"""


CURRENT_QUOTES_CTE = current_quotes_cte()

# Clean prints: one per tick_id, NaN read as null, null values dropped.
CLEAN_TICKS_CTE = """
clean_ticks AS (
  SELECT DISTINCT tick_id, security, contract, ts,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value, volume
  FROM ticks
  WHERE value IS NOT NULL AND NOT isnan(value)
)"""


def resolved_setting_cte(name: str, key: str) -> str:
    """Per catalog security, the resolved text of one key (own row, else global row)."""
    return f"""
{name} AS (
  SELECT s.security,
         coalesce(o.value, (SELECT max(value) FROM settings WHERE security IS NULL AND key = '{key}')) AS value
  FROM securities s
  LEFT JOIN (SELECT security, max(value) AS value FROM settings
             WHERE security IS NOT NULL AND key = '{key}' GROUP BY security) o
    ON o.security = s.security
)"""


# Catalog entries: first expiry_map entry per contract, with its position.
CATALOG_ENTRIES_CTE = """
catalog_entries AS (
  SELECT security, contract, expiry FROM (
    SELECT security, e.contract AS contract, e.expiry AS expiry,
           row_number() OVER (PARTITION BY security, e.contract ORDER BY pos) AS rn
    FROM (SELECT security, unnest(expiry_map) AS e, generate_subscripts(expiry_map, 1) AS pos
          FROM securities)
  ) WHERE rn = 1
)"""

INT_TEXT = r"'^\s*[+-]?[0-9]+\s*$'"


def windows_cte() -> str:
    """Retention windows, as contract_windows defines them."""
    n = "coalesce(CASE WHEN regexp_matches(b.value, " + INT_TEXT + ") THEN CAST(trim(b.value) AS BIGINT) END, 290)"
    return (
        CATALOG_ENTRIES_CTE
        + ","
        + resolved_setting_cte("bdays", "bdays_per_contract")
        + f""",
windows AS (
  SELECT c.security, c.contract, c.expiry,
         greatest(DATE '1990-01-03', {add_bdays('c.expiry', '-' + n)}) AS start_date,
         {add_bdays('c.expiry', '1')} AS end_date
  FROM catalog_entries c LEFT JOIN bdays b ON b.security = c.security
  WHERE c.expiry IS NOT NULL
)"""
    )


def _truthy(v: str) -> str:
    return (
        f"CASE WHEN {v} IS NULL THEN NULL WHEN contains({v}, ':') THEN true "
        f"WHEN regexp_matches({v}, {INT_TEXT}) THEN CAST(trim({v}) AS BIGINT) <> 0 "
        f"WHEN {v} = 'True' THEN true WHEN {v} = 'False' THEN false WHEN {v} = 'None' THEN false "
        f"ELSE length({v}) > 0 END"
    )


def _int_or(v: str, default: int) -> str:
    return f"coalesce(CASE WHEN NOT contains({v}, ':') AND regexp_matches({v}, {INT_TEXT}) THEN CAST(trim({v}) AS BIGINT) END, {default})"


RESOLVED_CTE = ",".join(
    resolved_setting_cte(f"r_{k}", k)
    for k in (
        "intraday_granularities",
        "bdays_per_contract",
        "correction_days",
        "blacklist",
        "intraday_blacklist",
        "intraday",
        "current_through",
    )
) + f""",
resolved AS (
  SELECT s.security,
         coalesce(g.value, '15:120') AS intraday_granularities,
         {_int_or('b.value', 290)} AS bdays_per_contract,
         {_int_or('c.value', 35)} AS correction_days,
         coalesce({_truthy('bl.value')}, false) AS blacklist,
         coalesce({_truthy('ib.value')}, false) AS intraday_blacklist,
         CASE WHEN i.value = 'None' THEN NULL ELSE {_truthy('i.value')} END AS intraday,
         CASE WHEN regexp_full_match(ct.value, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(ct.value, '%Y-%m-%d') AS DATE) END AS current_through
  FROM securities s
  JOIN r_intraday_granularities g ON g.security = s.security
  JOIN r_bdays_per_contract b ON b.security = s.security
  JOIN r_correction_days c ON c.security = s.security
  JOIN r_blacklist bl ON bl.security = s.security
  JOIN r_intraday_blacklist ib ON ib.security = s.security
  JOIN r_intraday i ON i.security = s.security
  JOIN r_current_through ct ON ct.security = s.security
)"""


# Securities the stores cover (universe minus blacklist) and those eligible for bars.
UNIVERSE_CTE = RESOLVED_CTE + """,
kept AS (
  SELECT u.security FROM securities u JOIN resolved r ON r.security = u.security
  WHERE starts_with(u.security_type, 'Future') AND NOT r.blacklist
),
eligible AS (
  SELECT r.security FROM resolved r
  WHERE CASE WHEN r.intraday_blacklist THEN false
             WHEN r.intraday IS NOT NULL THEN r.intraday
             ELSE r.security IN (SELECT security FROM intraday_allowlist) END
)"""


def clean_closes_cte(quotes: str = "current_quotes", name: str = "clean_closes") -> str:
    """Usable weekday closes inside retention windows (needs the windows CTE)."""
    return f"""
{name} AS (
  SELECT min(w.security) AS security, q.contract, q.log_s, any_value(q.close) AS close
  FROM {quotes} q JOIN windows w
    ON w.contract = q.contract AND q.log_s BETWEEN w.start_date AND w.end_date
  WHERE isodow(q.log_s) <= 5 AND q.close IS NOT NULL AND q.close <> 0
  GROUP BY q.contract, q.log_s
)"""


def close_store_cte(closes: str = "clean_closes", name: str = "close_store") -> str:
    """Closes of kept securities and non-excluded contracts (needs the universe CTE)."""
    return f"""
{name} AS (
  SELECT * FROM {closes}
  WHERE security IN (SELECT security FROM kept)
    AND contract NOT IN (SELECT contract FROM bad_contracts WHERE contract IS NOT NULL)
)"""


# Stale securities and the refresh plan for the run date 2026-12-01.
REFRESH_CTE = """,
stale AS (
  SELECT k.security, r.current_through FROM kept k JOIN resolved r ON r.security = k.security
  WHERE r.current_through IS NULL OR r.current_through < DATE '2026-11-30'
),
plan AS (
  SELECT * FROM (
    SELECT w.security, w.contract, w.start_date, w.end_date,
           CASE WHEN s.current_through IS NULL THEN DATE '1990-01-03'
                ELSE greatest(DATE '1990-01-03',
                              least(""" + add_bdays("DATE '2026-12-01' - CAST(r.correction_days AS INTEGER)", "0") + """,
                                    """ + add_bdays("s.current_through", "0") + """)) END AS threshold
    FROM windows w JOIN stale s ON s.security = w.security JOIN resolved r ON r.security = w.security
    WHERE w.contract NOT IN (SELECT contract FROM bad_contracts WHERE contract IS NOT NULL)
  ) WHERE end_date >= threshold
)"""
