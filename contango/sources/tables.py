"""Input tables of the engine, one Parquet dataset each under a base folder.

Readers select only the columns a job needs so that Parquet column pruning
and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contango.functions.values import nan_to_null

TABLES = (
    "securities",
    "contract_sheet",
    "daily_quotes",
    "ticks",
    "settings",
    "setting_changes",
    "roll_windows",
    "bad_contracts",
    "intraday_allowlist",
    "series_values",
    "holidays",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns=None) -> DataFrame:
    """Read one input table; ``columns`` limits the scan to what the caller uses."""
    df = spark.read.parquet(table_path(base, name))
    if columns is not None:
        df = df.select(*columns)
    return df


class Tables:
    """Lazy access to the input tables under one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)


def read_series(series_values: DataFrame, series_key: str, field: str = "return") -> DataFrame:
    """One stored derived series field as (log_s, value); key and field match exactly.

    Both filters are literals on the scanned table, so they reach Parquet.
    """
    return series_values.where((F.col("series_key") == series_key) & (F.col("field") == field)).select(
        "log_s", "value"
    )


def read_contract_series(spark: SparkSession, folder: str) -> DataFrame:
    """Price series stored one per contract, in folders ``contract=<name>``, as one table.

    One scan reads all series and takes each row's contract from its folder.
    The declared type keeps names that look like numbers as they are; an empty
    name, which a folder cannot have, is stored as a missing one.
    """
    df = spark.read.schema("ts timestamp, value double, volume double, contract string").parquet(folder)
    return df.select(F.coalesce("contract", F.lit("")).alias("contract"), "ts", nan_to_null("value").alias("value"), "volume")
