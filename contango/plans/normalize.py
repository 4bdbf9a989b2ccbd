"""Normalization jobs: clean contracts, dimensions, the price fact, its view and stitching."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from contango.operators import continuous, normalize
from contango.operators.joins import small_side
from contango.plans.context import Inputs
from contango.plans.sqltext import CURRENT_QUOTES_CTE, add_bdays
from contango.sources import feeds
from contango.sources.store import Store


class Normalized:
    """The normalized tables of one run, built once and shared by the jobs."""

    def __init__(self, i: Inputs):
        self.i = i
        self.contracts, self.quarantine = feeds.load_contract_sheet(i.contract_sheet)

    @cached_property
    def security_dim(self) -> DataFrame:
        return normalize.build_security_dim(self.i.contract_sheet)

    @cached_property
    def contract_dim(self) -> DataFrame:
        return normalize.build_contract_dim(self.contracts, self.security_dim)

    @cached_property
    def fact(self) -> DataFrame:
        # Numbering rows counts them in blocks first, so the current quotes are chosen once and stored.
        current = self.i.stored("current_quotes", self.i.current_quotes.drop("security", "revised_at"))
        return normalize.build_price_fact(current, self.contract_dim)

    @property
    def view(self) -> DataFrame:
        return normalize.prices_view(self.fact, self.contract_dim, self.security_dim)

    @property
    def priced_contracts(self) -> DataFrame:
        """Fact rows by symbol, without ids: (contract, security, log_s, close).

        Every loaded contract has a security, so the fact holds exactly the
        current quotes of loaded contracts.  The stitches need no dense ids,
        and numbering rows is the costly part of the fact, so they read this
        instead of the view.
        """
        loaded = self.contracts.select("contract", "security")
        q = self.i.current_quotes.select("contract", "log_s", "close")
        return q.join(small_side(loaded, "loaded contracts"), "contract", "inner")

    @property
    def priced_ids(self) -> DataFrame:
        """Fact rows keyed by contract id, without the price id: (contract_id, log_s, close)."""
        ids = self.contract_dim.select("contract", "contract_id")
        q = self.i.current_quotes.select("contract", "log_s", "close")
        return q.join(small_side(ids, "contract dimension"), "contract", "inner").drop("contract")


def load_contract_sheet_job(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Write the clean contracts table and the quarantine of conflicting contracts; return the table."""
    n = Normalized(Inputs(spark, base))
    store = store or Store.fresh(spark)
    store.write("contracts", n.contracts)
    store.write("quarantine_contracts", n.quarantine)
    return store.read("contracts").select("contract", "security", "expiration", "inception")


def quarantined_contracts_job(spark: SparkSession, base: str) -> DataFrame:
    """Every sheet row of a contract whose rows disagree, as the contract load sets them aside."""
    return Normalized(Inputs(spark, base)).quarantine


def contract_key_violations_job(spark: SparkSession, base: str) -> DataFrame:
    """Sheet contracts occurring in more than one row, with row and version counts."""
    return feeds.contract_key_violations(Inputs(spark, base).contract_sheet)


def build_security_dim_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct sheet securities with dense ids in binary order."""
    return Normalized(Inputs(spark, base)).security_dim


def build_contract_dim_job(spark: SparkSession, base: str) -> DataFrame:
    """Loaded contracts with security ids and dense contract ids."""
    return Normalized(Inputs(spark, base)).contract_dim


def build_price_fact_job(spark: SparkSession, base: str) -> DataFrame:
    """Current quotes of known contracts, keyed by contract id and date, with dense price ids."""
    return Normalized(Inputs(spark, base)).fact


def prices_view_job(spark: SparkSession, base: str) -> DataFrame:
    """The price fact with security and contract symbols."""
    return Normalized(Inputs(spark, base)).view


def stitch_contracts_job(spark: SparkSession, base: str) -> DataFrame:
    """Closes inside the given roll windows, by symbol, ordered by date then contract."""
    i = Inputs(spark, base)
    n = Normalized(i)
    rows = continuous.stitch(n.priced_contracts, i.table("roll_windows"), key="contract")
    return rows.select("log_s", "contract", "close").orderBy("log_s", "contract")


def stitch_contracts_by_id_job(spark: SparkSession, base: str) -> DataFrame:
    """The same stitch matched by contract id."""
    i = Inputs(spark, base)
    n = Normalized(i)
    ids = n.contract_dim.select("contract", "contract_id")
    sched = i.table("roll_windows").join(small_side(ids, "contract dimension"), "contract", "inner")
    rows = continuous.stitch(n.priced_ids, sched.drop("contract"), key="contract_id")
    return rows.select("log_s", "contract_id", "close").orderBy("log_s", "contract_id")


def roll_schedule_job(spark: SparkSession, base: str) -> DataFrame:
    """Roll windows built from the expiries of the loaded contracts."""
    return continuous.roll_schedule(Normalized(Inputs(spark, base)).contracts)


def continuous_series_job(spark: SparkSession, base: str) -> DataFrame:
    """Each security's long close series from the schedule built from expiries."""
    n = Normalized(Inputs(spark, base))
    sched = continuous.roll_schedule(n.contracts)
    rows = continuous.stitch(n.priced_contracts, sched.drop("security"), key="contract")
    return rows.select("security", "log_s", "contract", "close").orderBy("security", "log_s", "contract")


# Contracts with exactly one distinct version.
_SHEET_CTE = """
versions AS (SELECT DISTINCT contract, security, expiration, inception FROM contract_sheet),
contracts AS (
  SELECT contract, any_value(security) AS security, any_value(expiration) AS expiration,
         any_value(inception) AS inception
  FROM versions GROUP BY contract HAVING count(*) = 1
)"""

# Dimensions, fact and view over the clean contracts and current quotes.
_CONTRACTS_CTE = _SHEET_CTE + """,
security_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY CAST(security AS BLOB)) AS BIGINT) AS security_id, security
  FROM (SELECT DISTINCT security FROM contract_sheet WHERE security IS NOT NULL)
),
contract_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY d.security_id, c.expiration NULLS LAST, CAST(c.contract AS BLOB)) AS BIGINT)
           AS contract_id,
         c.contract, d.security_id, c.inception, c.expiration
  FROM contracts c JOIN security_dim d ON d.security = c.security
),
fact AS (
  SELECT CAST(row_number() OVER (ORDER BY d.contract_id, q.log_s) AS BIGINT) AS price_id,
         d.contract_id, q.log_s, q.open, q.close, q.volume, q.high, q.low, q.open_interest
  FROM current_quotes q JOIN contract_dim d ON d.contract = q.contract
),
prices_view AS (
  SELECT s.security, c.contract, f.*
  FROM fact f JOIN contract_dim c ON c.contract_id = f.contract_id
  JOIN security_dim s ON s.security_id = c.security_id
)"""

_NORMALIZED = "WITH " + CURRENT_QUOTES_CTE + "," + _CONTRACTS_CTE

LOAD_CONTRACT_SHEET_SQL = "WITH " + _SHEET_CTE + """
SELECT contract, security, expiration, inception FROM contracts
"""

BUILD_SECURITY_DIM_SQL = _NORMALIZED + "\nSELECT security_id, security FROM security_dim"

BUILD_CONTRACT_DIM_SQL = _NORMALIZED + "\nSELECT contract_id, contract, security_id, inception, expiration FROM contract_dim"

BUILD_PRICE_FACT_SQL = _NORMALIZED + "\nSELECT * FROM fact"

PRICES_VIEW_SQL = (
    _NORMALIZED
    + "\nSELECT security, contract, price_id, contract_id, log_s, open, close, volume, high, low, open_interest"
    + " FROM prices_view"
)

CONTRACT_KEY_VIOLATIONS_SQL = """
SELECT contract, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT security, expiration, inception FROM contract_sheet x
                              WHERE x.contract = s.contract)) AS n_versions
FROM contract_sheet s GROUP BY contract HAVING count(*) > 1
"""

STITCH_CONTRACTS_SQL = (
    _NORMALIZED
    + """
SELECT log_s, contract, close FROM prices_view p
WHERE EXISTS (SELECT 1 FROM roll_windows w WHERE w.contract = p.contract AND p.log_s BETWEEN w.from_date AND w.to_date)
"""
)

STITCH_CONTRACTS_BY_ID_SQL = (
    _NORMALIZED
    + """
SELECT log_s, contract_id, close FROM fact f
WHERE EXISTS (SELECT 1 FROM roll_windows w JOIN contract_dim d ON d.contract = w.contract
              WHERE d.contract_id = f.contract_id AND f.log_s BETWEEN w.from_date AND w.to_date)
"""
)

_SCHEDULE_CTE = f""",
ordered AS (
  SELECT security, contract, expiration,
         lag(expiration) OVER (PARTITION BY security ORDER BY expiration, CAST(contract AS BLOB)) AS prev
  FROM contracts WHERE expiration IS NOT NULL
),
schedule AS (
  SELECT security, contract, {add_bdays('prev', '-6')} AS from_date,
         {add_bdays('expiration', '-4')} + 1 AS to_date
  FROM ordered WHERE prev IS NOT NULL
)"""

# Everything up to the schedule, for statements of other modules.
SCHEDULE_CTES = _NORMALIZED + _SCHEDULE_CTE

ROLL_SCHEDULE_SQL = SCHEDULE_CTES + "\nSELECT security, contract, from_date, CAST(to_date AS DATE) AS to_date FROM schedule"

CONTINUOUS_SERIES_SQL = (
    _NORMALIZED
    + _SCHEDULE_CTE
    + """
SELECT security, log_s, contract, close FROM prices_view p
WHERE EXISTS (SELECT 1 FROM schedule w WHERE w.contract = p.contract AND p.log_s BETWEEN w.from_date AND w.to_date)
"""
)

# Sheet rows of contracts with two or more versions.
QUARANTINED_CONTRACTS_SQL = "WITH " + _SHEET_CTE + """
SELECT * FROM contract_sheet s
WHERE s.contract IN (SELECT contract FROM versions GROUP BY contract HAVING count(*) > 1)
"""
