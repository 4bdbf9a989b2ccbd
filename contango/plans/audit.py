"""Audit jobs: lifetime checks of daily prices for every catalog contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contango.operators import audit, catalog, closes
from contango.plans.context import Inputs
from contango.plans.sqltext import CURRENT_QUOTES_CTE, add_bdays


def _parts(spark: SparkSession, base: str):
    i = Inputs(spark, base)
    aligned = closes.align_close_volume(i.current_quotes, i.as_of)
    defaulted = catalog.default_lifetimes(i.lifetimes, i.as_of)
    return i, aligned, defaulted


def audit_zero_prices_job(spark: SparkSession, base: str) -> DataFrame:
    """Zero closes within each contract's lifetime."""
    _, aligned, defaulted = _parts(spark, base)
    return audit.single_finding(aligned, defaulted, "zero_price")


def audit_too_old_job(spark: SparkSession, base: str) -> DataFrame:
    """Rows so far before expiry that they suggest a mistyped year."""
    _, aligned, defaulted = _parts(spark, base)
    return audit.single_finding(aligned, defaulted, "too_old")


def audit_too_recent_job(spark: SparkSession, base: str) -> DataFrame:
    """Rows outside the lifetime at least H business days after inception."""
    _, aligned, defaulted = _parts(spark, base)
    return audit.single_finding(aligned, defaulted, "too_recent")


def audit_before_inception_job(spark: SparkSession, base: str) -> DataFrame:
    """Rows before inception that are neither too old nor too recent."""
    _, aligned, defaulted = _parts(spark, base)
    return audit.single_finding(aligned, defaulted, "before_inception")


def audit_after_expiry_job(spark: SparkSession, base: str) -> DataFrame:
    """Rows after expiry that are neither too old nor too recent."""
    _, aligned, defaulted = _parts(spark, base)
    return audit.single_finding(aligned, defaulted, "after_expiry")


def audit_missing_job(spark: SparkSession, base: str) -> DataFrame:
    """Missing lifetimes, missing inception maps and contracts without prices."""
    i, aligned, _ = _parts(spark, base)
    priced = i.stored("priced_contracts", aligned.select("contract").distinct())
    return audit.missing_findings(i.securities, i.lifetimes, priced)


def audit_report_job(spark: SparkSession, base: str) -> DataFrame:
    """All findings of every check in one table."""
    i, aligned, defaulted = _parts(spark, base)
    return audit.audit_report(i.securities, i.lifetimes, defaulted, i.stored("aligned", aligned))


def default_lifetimes_job(spark: SparkSession, base: str) -> DataFrame:
    """Catalog lifetimes with missing dates filled for the audit."""
    i = Inputs(spark, base)
    return catalog.default_lifetimes(i.lifetimes, i.as_of)


LIFETIMES_CTE = f"""
entries AS (
  SELECT security, e.contract AS contract, e.expiry AS expiry, inception_map,
         row_number() OVER (PARTITION BY security, e.contract ORDER BY pos) AS rn
  FROM (SELECT security, inception_map, unnest(expiry_map) AS e, generate_subscripts(expiry_map, 1) AS pos
        FROM securities)
),
incs AS (
  SELECT security, contract, inception FROM (
    SELECT security, i.contract AS contract, i.inception AS inception,
           row_number() OVER (PARTITION BY security, i.contract ORDER BY pos) AS rn
    FROM (SELECT security, unnest(inception_map) AS i, generate_subscripts(inception_map, 1) AS pos
          FROM securities WHERE inception_map IS NOT NULL)
  ) WHERE rn = 1
),
lifetimes AS (
  SELECT e.security, e.contract, {add_bdays('e.expiry', '0')} AS expiry, {add_bdays('i.inception', '0')} AS inception
  FROM entries e LEFT JOIN incs i ON i.security = e.security AND i.contract = e.contract
  WHERE e.rn = 1
),
defaulted AS (
  SELECT security, contract, coalesce(expiry, DATE '2026-12-01') AS expiry,
         coalesce(inception, DATE '1990-01-03') AS inception,
         expiry IS NULL AS expiry_missing, inception IS NULL AS inception_missing
  FROM lifetimes
),
aligned AS (
  SELECT contract, log_s, close, volume FROM current_quotes
  WHERE log_s BETWEEN DATE '1990-01-03' AND DATE '2026-12-01' AND isodow(log_s) <= 5
    AND (close IS NOT NULL OR volume IS NOT NULL)
),
flagged AS (
  SELECT d.security, d.contract, a.log_s, a.close, a.volume,
         (a.log_s BETWEEN d.inception AND d.expiry) AND a.close = 0 AS zero_price,
         (a.log_s < d.inception OR a.log_s > d.expiry) AND a.log_s <= {add_bdays('d.expiry', '-2560')} AS too_old,
         (a.log_s < d.inception OR a.log_s > d.expiry) AND a.log_s >= {add_bdays('d.inception', '2560')} AS too_recent
  FROM aligned a JOIN defaulted d ON d.contract = a.contract
),
findings AS (
  SELECT security, contract, 'zero_price' AS finding, volume FROM flagged WHERE zero_price
  UNION ALL SELECT security, contract, 'too_old', volume FROM flagged WHERE too_old
  UNION ALL SELECT security, contract, 'too_recent', volume FROM flagged WHERE too_recent
  UNION ALL SELECT f.security, f.contract, 'before_inception', f.volume FROM flagged f
    JOIN defaulted d ON d.security = f.security AND d.contract = f.contract
    WHERE f.log_s < d.inception AND NOT f.too_old AND NOT f.too_recent
  UNION ALL SELECT f.security, f.contract, 'after_expiry', f.volume FROM flagged f
    JOIN defaulted d ON d.security = f.security AND d.contract = f.contract
    WHERE f.log_s > d.expiry AND NOT f.too_old AND NOT f.too_recent
),
counted AS (
  SELECT security, contract, finding, count(*) AS n_rows,
         count(*) FILTER (WHERE volume > 0) AS n_positive_volume
  FROM findings GROUP BY security, contract, finding
),
missing AS (
  SELECT security, contract, 'no_expiry' AS finding FROM lifetimes l
    WHERE expiry IS NULL AND EXISTS (SELECT 1 FROM aligned a WHERE a.contract = l.contract)
  UNION ALL SELECT security, contract, 'no_inception' FROM lifetimes l
    WHERE inception IS NULL AND EXISTS (SELECT 1 FROM aligned a WHERE a.contract = l.contract)
  UNION ALL SELECT security, NULL, 'no_inception_map' FROM securities WHERE inception_map IS NULL
  UNION ALL SELECT security, contract, 'no_prices' FROM lifetimes l
    WHERE NOT EXISTS (SELECT 1 FROM aligned a WHERE a.contract = l.contract)
)"""

_AUDIT = "WITH " + CURRENT_QUOTES_CTE + "," + LIFETIMES_CTE


def _one(finding: str) -> str:
    return _AUDIT + f"\nSELECT security, contract, n_rows, n_positive_volume FROM counted WHERE finding = '{finding}'"


AUDIT_ZERO_PRICES_SQL = _one("zero_price")
AUDIT_TOO_OLD_SQL = _one("too_old")
AUDIT_TOO_RECENT_SQL = _one("too_recent")
AUDIT_BEFORE_INCEPTION_SQL = _one("before_inception")
AUDIT_AFTER_EXPIRY_SQL = _one("after_expiry")
AUDIT_MISSING_SQL = _AUDIT + "\nSELECT security, contract, finding FROM missing"
AUDIT_REPORT_SQL = (
    _AUDIT
    + """
SELECT security, contract, finding, n_rows, n_positive_volume FROM counted
UNION ALL
SELECT security, contract, finding, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT) FROM missing
"""
)
DEFAULT_LIFETIMES_SQL = (
    "WITH " + CURRENT_QUOTES_CTE + "," + LIFETIMES_CTE
    + "\nSELECT security, contract, expiry, inception, expiry_missing, inception_missing FROM defaulted"
)
EXPLODE_CONTRACTS_SQL = (
    "WITH " + CURRENT_QUOTES_CTE + "," + LIFETIMES_CTE + "\nSELECT security, contract, expiry, inception FROM lifetimes"
)
