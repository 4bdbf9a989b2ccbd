"""Shared inputs of the jobs: tables read once per job and the derived dimensions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contango.operators import catalog, settings, windows
from contango.operators.joins import small_side
from contango.session import apply_job_conf, new_run_dir
from contango.sources import feeds
from contango.sources.tables import read_table

# The run date of the jobs unless a caller passes another.
DEFAULT_AS_OF = dt.date(2026, 12, 1)


class Inputs:
    """Lazily built inputs of one job run over the tables under ``base``.

    ``prints`` replaces the raw print table with a loaded tick table (one row
    per print, as ``load_ticks`` writes it, partitioned by trade date): bar
    jobs then skip removing replays, and window bounds prune its partitions.
    """

    def __init__(self, spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF, prints: DataFrame | None = None):
        apply_job_conf(spark)
        self.spark = spark
        self.base = base
        self.as_of = as_of
        self.prints = prints

    def table(self, name: str, columns=None) -> DataFrame:
        return read_table(self.spark, self.base, name, columns)

    @cached_property
    def securities(self) -> DataFrame:
        return self.table("securities")

    @cached_property
    def settings(self) -> DataFrame:
        return self.table("settings", ["setting_id", "security", "key", "value"])

    # The catalog dimensions below are small (one row per security or per
    # contract) and feed several joins of a job, so each is stored once, in a
    # folder of this run, instead of being recomputed by every plan that reads
    # it.  The next run reads the tables anew.

    @cached_property
    def _folder(self) -> str:
        return new_run_dir(self.spark, "dimensions")

    def stored(self, name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{self._folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self._folder}/{name}")

    @cached_property
    def resolved(self) -> DataFrame:
        return self.stored("resolved", settings.resolve_settings(self.securities, self.settings))

    @cached_property
    def windows(self) -> DataFrame:
        return self.stored("windows", windows.contract_windows(self.securities, self.resolved))

    @cached_property
    def lifetimes(self) -> DataFrame:
        return self.stored("lifetimes", catalog.explode_contracts(self.securities))

    @cached_property
    def bad_contracts(self) -> DataFrame:
        """The exclusion list as distinct names, measured once for broadcasting."""
        return catalog.excluded_names(self.table("bad_contracts", ["contract"]))

    @cached_property
    def kept(self) -> DataFrame:
        """Universe securities that are not blacklisted, measured once for broadcasting."""
        universe = settings.select_universe(self.securities)
        return small_side(settings.drop_blacklisted(universe, self.resolved), "kept securities")

    @cached_property
    def eligible(self) -> DataFrame:
        """Kept securities whose intraday bars are built, measured once for broadcasting."""
        flags = settings.intraday_eligible(self.resolved, self.table("intraday_allowlist"))
        flagged = small_side(flags.where(F.col("eligible")).select("security"), "eligibility flags")
        ok = self.kept.join(flagged, "security", "left_semi")
        return small_side(ok, "eligible securities")

    @cached_property
    def ticks(self) -> DataFrame:
        return self.table("ticks") if self.prints is None else self.prints

    @cached_property
    def clean_ticks(self) -> DataFrame:
        if self.prints is None:
            return feeds.clean_ticks(self.ticks)
        # Loaded prints are already one row per print with NaN read as null.
        keep = [c for c in ("tick_id", "security", "contract", "ts", "value", "volume", "trade_date") if c in self.prints.columns]
        return self.prints.where(F.col("value").isNotNull()).select(*keep)

    def clean_ticks_where(self, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Clean prints that pass ``keep`` (from frame to frame).

        They are filtered before replays are removed, so only they are shuffled.
        """
        if self.prints is None:
            return keep(feeds.priced_ticks(self.ticks)).distinct()
        return keep(self.clean_ticks)

    @cached_property
    def quotes(self) -> DataFrame:
        return self.table("daily_quotes")

    @cached_property
    def current_quotes(self) -> DataFrame:
        return feeds.current_quotes(self.quotes)

    @cached_property
    def contract_sheet(self) -> DataFrame:
        return self.table("contract_sheet")
