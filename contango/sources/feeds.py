"""Cleaning the vendor feeds: daily quotes, trade prints and the contract sheet.

* Daily quotes arrive with corrections: a (contract, log_s) may be published
  again later with a corrected close and volume.  The current version is the
  row with the latest ``revised_at`` (ties: largest close, nulls last).
* Trade prints may be replayed; a replay repeats the whole row, so one row per
  ``tick_id`` is the whole-row distinct.
* The contract sheet may list a contract with conflicting lifetimes; such
  contracts are set aside rather than guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contango.functions.values import nan_to_null, parse_iso_date
from contango.operators.joins import small_side

MEASURES = ("open", "close", "volume", "high", "low", "open_interest")


def parsed_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes with ``log_s`` parsed as a date (null if unreadable) and NaN read as null."""
    return quotes.select(
        "security",
        "contract",
        F.col("log_s").alias("log_s_text"),
        parse_iso_date("log_s").alias("log_s"),
        *[nan_to_null(m).alias(m) for m in MEASURES],
        "revised_at",
    )


def unreadable_quotes(quotes: DataFrame) -> DataFrame:
    """Quote rows whose ``log_s`` is not a valid YYYY-MM-DD date (the quarantine)."""
    return quotes.where(parse_iso_date("log_s").isNull())


def version_order() -> list:
    """The order that makes a quote version current: latest revised_at, then largest close.

    Remaining ties fall back to the other measures and the security so that
    the choice never depends on arrival order.
    """
    return [F.col("revised_at").desc_nulls_last(), F.col("close").desc_nulls_last()] + [
        F.col(m).desc_nulls_last() for m in MEASURES if m != "close"
    ] + [F.col("security").asc_nulls_last()]


def pick_current(parsed: DataFrame) -> DataFrame:
    """One row per (contract, log_s) of parsed quotes: the first in :func:`version_order`.

    One hash shuffle on (contract, log_s) and a sort within each key; the key
    is a contract-day, so no single key is hot.  Choosing the maximum is
    idempotent and order-free, so it also merges new versions into stored ones.
    """
    w = Window.partitionBy("contract", "log_s").orderBy(*version_order())
    ranked = parsed.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def current_quotes(quotes: DataFrame) -> DataFrame:
    """The current version of each readable (contract, log_s), with revised_at."""
    p = parsed_quotes(quotes).where(F.col("log_s").isNotNull())
    return pick_current(p).select("security", "contract", "log_s", *MEASURES, "revised_at")


def daily_price_table(quotes: DataFrame) -> DataFrame:
    """The daily price table: current quotes without the publication columns."""
    return current_quotes(quotes).select("security", "contract", "log_s", *MEASURES)


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    """One row per print: replays are whole-row copies, so a whole-row distinct is exact.

    Hashing on the whole row spreads even a hot contract evenly over the shuffle.
    """
    return ticks.select(
        "tick_id", "security", "contract", "ts", nan_to_null("value").alias("value"), "volume", "ingest_ts"
    ).distinct()


def priced_ticks(ticks: DataFrame) -> DataFrame:
    """Prints with a price (NaN read as missing), replays not yet removed; zeros stay."""
    t = ticks.select("tick_id", "security", "contract", "ts", nan_to_null("value").alias("value"), "volume")
    return t.where(F.col("value").isNotNull())


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """Prints usable for bars: one per tick_id, missing or NaN prices removed; zeros stay."""
    return priced_ticks(ticks).distinct()


def scan_ticks(ticks: DataFrame, start, end, security=None, contracts=None) -> DataFrame:
    """Prints of one security or some contracts with start <= ts < end; replays once.

    The bounds and names are literals, so they reach the Parquet scan.
    """
    t = ticks.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))
    if security is not None:
        t = t.where(F.col("security") == security)
    if contracts is not None:
        t = t.where(F.col("contract").isin(list(contracts)))
    return t.select("tick_id", "contract", "ts", nan_to_null("value").alias("value"), "volume").distinct()


def _versions(sheet: DataFrame) -> DataFrame:
    return sheet.select("contract", "security", "expiration", "inception").distinct()


def conflicting_contracts(sheet: DataFrame) -> DataFrame:
    """Contracts with two or more distinct (security, expiration, inception) versions."""
    return _versions(sheet).groupBy("contract").count().where(F.col("count") > 1).select("contract")


def load_contract_sheet(sheet: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the sheet into clean contracts (one version each) and the quarantine.

    Returns ``(contracts, quarantine)``; the quarantine holds every sheet row of
    a conflicting contract.  One aggregation over the distinct versions decides
    both sides.
    """
    counted = _versions(sheet).groupBy("contract").agg(
        F.count("*").alias("_n"),
        F.first("security").alias("security"),
        F.first("expiration").alias("expiration"),
        F.first("inception").alias("inception"),
    )
    contracts = counted.where(F.col("_n") == 1).select("contract", "security", "expiration", "inception")
    bad = counted.where(F.col("_n") > 1).select("contract")
    quarantine = sheet.join(small_side(bad, "conflicting contracts"), "contract", "left_semi")
    return contracts, quarantine


def contract_key_violations(sheet: DataFrame) -> DataFrame:
    """Contracts occurring in more than one sheet row, with row and version counts."""
    rows = sheet.groupBy("contract").agg(F.count("*").alias("n_rows"))
    versions = _versions(sheet).groupBy("contract").agg(F.count("*").alias("n_versions"))
    repeated = rows.where(F.col("n_rows") > 1)
    return repeated.join(small_side(versions, "contract versions"), "contract").select("contract", "n_rows", "n_versions")


def price_key_violations(quotes: DataFrame) -> DataFrame:
    """(contract, log_s) pairs of the quotes occurring more than once.

    n_versions counts distinct rows apart from revised_at, NaN equal to NaN and
    null equal to null (grouping semantics give both).
    """
    q = quotes.withColumn("log_s", parse_iso_date("log_s"))
    rest = [c for c in q.columns if c != "revised_at"]
    per_version = q.groupBy(*rest).agg(F.count("*").alias("_n"), F.max("revised_at").alias("_latest"))
    return (
        per_version.groupBy("contract", "log_s")
        .agg(
            F.sum("_n").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.max("_latest").alias("latest_revised_at"),
        )
        .where(F.col("n_rows") > 1)
    )
