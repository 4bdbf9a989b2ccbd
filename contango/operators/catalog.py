"""Contract lifetimes from the security catalog.

Each catalog row holds a security's contracts as arrays of (contract, date)
entries.  A contract named twice in one array keeps its first entry.  Entries
are exploded with their positions and grouped by contract, so the work grows in
proportion to their number, however many contracts one security has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contango.functions.dates import HISTORY_START, add_business_days, previous_business_day
from contango.operators.joins import is_measured as _is_measured
from contango.operators.joins import small_side


def catalog_contracts(securities: DataFrame) -> DataFrame:
    """One row per (security, contract) of either map: listed (in expiry_map), expiry and inception."""

    def entries(column: str, date: str) -> DataFrame:
        e = securities.select("security", F.posexplode(column).alias("pos", "e"))
        other = "inception" if date == "expiry" else "expiry"
        return e.select(
            "security",
            "pos",
            F.col("e.contract").alias("contract"),
            F.lit(date == "expiry").alias("listed"),
            F.col(f"e.{date}").alias(date),
            F.lit(None).cast("date").alias(other),
        )

    both = entries("expiry_map", "expiry").unionByName(entries("inception_map", "inception"))
    listed = F.col("listed")
    found = both.groupBy("security", "contract").agg(
        F.bool_or("listed").alias("listed"),
        F.min_by("expiry", F.when(listed, F.col("pos"))).alias("expiry"),
        F.min_by("inception", F.when(~listed, F.col("pos"))).alias("inception"),
    )
    # An unnamed contract of expiry_map has no inception of its own.
    named = F.col("contract").isNotNull() | ~listed
    return found.withColumn("inception", F.when(named, F.col("inception")))


def catalog_entries(securities: DataFrame) -> DataFrame:
    """One row per first expiry_map entry: security, contract, raw expiry, raw inception."""
    return catalog_contracts(securities).where("listed").select("security", "contract", "expiry", "inception")


def explode_contracts(securities: DataFrame) -> DataFrame:
    """Lifetime row per catalog contract, both dates moved onto business days."""
    return catalog_entries(securities).select(
        "security",
        "contract",
        add_business_days("expiry", 0).alias("expiry"),
        add_business_days("inception", 0).alias("inception"),
    )


def scan_contracts(securities: DataFrame, security=None) -> DataFrame:
    """Every security's contracts with expiry as stored, sorted by security then contract."""
    df = securities if security is None else securities.where(F.col("security") == security)
    return catalog_entries(df).select("security", "contract", "expiry").orderBy("security", "contract")


def securities_snapshot(securities: DataFrame) -> DataFrame:
    """Catalog attributes with contract maps as rows.

    Rows are the expiry_map entries plus entries found only in inception_map.
    A security with neither gives one row with a null contract.
    """
    rows = catalog_contracts(securities).select("security", "contract", "expiry", "inception")
    return securities.select("security", "security_type", "description").join(rows, "security", "left")


# Business days of a contract's listed life assumed when its inception is guessed.
GUESSED_LIFE_BDAYS = 1820


def default_lifetimes(
    lifetimes: DataFrame, as_of: dt.date, history_start: dt.date = HISTORY_START, guess_inception: bool = False
) -> DataFrame:
    """Fill missing lifetimes for the audit: expiry becomes ``as_of``, inception the history start.

    With ``guess_inception`` a missing inception is instead the (filled) expiry
    moved back ``GUESSED_LIFE_BDAYS`` business days.
    """
    expiry = F.coalesce("expiry", F.lit(as_of))
    fallback = add_business_days(expiry, -GUESSED_LIFE_BDAYS) if guess_inception else F.lit(history_start)
    return lifetimes.select(
        "security",
        "contract",
        expiry.alias("expiry"),
        F.coalesce(F.col("inception"), fallback).alias("inception"),
        F.col("expiry").isNull().alias("expiry_missing"),
        F.col("inception").isNull().alias("inception_missing"),
    )


def excluded_names(bad: DataFrame) -> DataFrame:
    """The exclusion list as distinct contract names, size-checked for broadcasting."""
    return small_side(bad.select("contract").where(F.col("contract").isNotNull()).distinct(), "excluded contracts")


def drop_bad_contracts(lifetimes: DataFrame, bad: DataFrame) -> DataFrame:
    """Remove contracts on the exclusion list (exact names).

    ``bad`` is the exclusion table, or the output of :func:`excluded_names`.
    """
    names = bad if _is_measured(bad) and bad.columns == ["contract"] else excluded_names(bad)
    return lifetimes.join(names, "contract", "left_anti").select(lifetimes.columns)


def contract_business_dates(securities: DataFrame, as_of: dt.date, bdays: int = 290) -> DataFrame:
    """Business-day dates used across jobs for each catalog contract with an expiry."""
    e = catalog_entries(securities).where(F.col("expiry").isNotNull())
    return e.select(
        "security",
        "contract",
        "expiry",
        add_business_days("expiry", 0).alias("expiry_bday"),
        add_business_days("expiry", -bdays).alias(f"minus_{bdays}"),
        add_business_days("expiry", 1).alias("plus_1"),
        previous_business_day(as_of).alias("besterday"),
    )
