"""The incremental store refresh and its parts.

A refresh plans the contracts to recompute, rebuilds their daily closes and
intraday bars, merges them into the store (replacing only refreshed spans),
snapshots the catalog, maps contracts to securities and saves progress last.
Every write goes through a staging folder and replaces whole partitions, so a
run that stops part way leaves no partial partition and can simply be run
again: the plan is unchanged until progress is saved, and re-merging the same
fresh rows gives the same store.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contango.operators import catalog, refresh, settings
from contango.operators.joins import small_side
from contango.plans.context import DEFAULT_AS_OF, Inputs
from contango.plans.daily import CLOSE_STORE_CTES, tradable_closes
from contango.plans.series import BAR_STORE_CTES, securities_with_bars, store_bars
from contango.plans.sqltext import REFRESH_CTE
from contango.sources.store import Store


class Refresh:
    """One refresh of ``store`` from the tables under ``base``.

    ``prints`` may give a loaded tick table in place of the raw prints (see
    :class:`contango.plans.context.Inputs`).
    """

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        store: Store,
        as_of: dt.date = DEFAULT_AS_OF,
        symbols=None,
        daily: bool = True,
        intraday: bool = True,
        prints: DataFrame | None = None,
    ):
        self.i = Inputs(spark, base, as_of, prints)
        if store.exists("settings"):  # edited since: the store's settings decide
            self.i.settings = store.read("settings").select("security", "key", "value")
        self.store = store
        self.as_of = as_of
        self.symbols = symbols
        self.daily = daily
        self.intraday = intraday

    @cached_property
    def progress(self) -> DataFrame:
        """Current progress of every catalog security (stored progress, else settings)."""
        stored = self.store.read("progress") if self.store.exists("progress") else None
        return refresh.effective_progress(self.i.resolved, stored)

    @cached_property
    def kept(self) -> DataFrame:
        if self.symbols is None:
            return self.i.kept
        return settings.drop_blacklisted(settings.select_universe(self.i.securities, self.symbols), self.i.resolved)

    @cached_property
    def stale(self) -> DataFrame:
        return refresh.stale_securities(self.kept, self.progress, self.as_of)

    @cached_property
    def windows(self) -> DataFrame:
        return catalog.drop_bad_contracts(self.i.windows, self.i.bad_contracts)

    def plan_frame(self) -> DataFrame:
        return refresh.refresh_plan(self.stale, self.windows, self.i.resolved, self.as_of)

    @cached_property
    def plan(self) -> DataFrame:
        """The plan, staged once so every step of the run uses the same contracts."""
        return self.store.stage("plan", self.plan_frame())

    @cached_property
    def restarting(self) -> DataFrame:
        """Stale securities without progress: their stored series start over."""
        return self.stale.where(F.col("current_through").isNull()).select("security")

    def fresh_closes(self) -> DataFrame:
        """Closes of the planned contracts, over their whole windows."""
        c = tradable_closes(self.i, contracts=self.plan)
        return c.join(small_side(self.plan.select("security", "contract"), "plan"), ["security", "contract"], "left_semi")

    @cached_property
    def fresh_bars(self) -> DataFrame:
        """Bars of the planned contracts (eligible securities only) over their whole windows, staged once."""
        return self.store.stage("fresh-bars", store_bars(self.i, self.plan.select("contract")))

    def _merge(self, table: str, fresh: DataFrame, keys) -> None:
        stored = self.store.read(table) if self.store.exists(table) else None
        if stored is None:
            self.store.write(table, fresh)
            return
        touched = self.stale.select("security")
        existing = stored.join(small_side(touched, "stale securities"), "security", "left_semi")
        merged = refresh.upsert_series(existing, fresh, keys, self.restarting)
        self.store.replace(table, merged, rewritten=existing)

    def write_closes(self) -> None:
        if self.daily:
            self._merge("daily_close", self.store.stage("fresh-closes", self.fresh_closes()), ["contract"])

    def write_bars(self) -> None:
        if self.intraday:
            self._merge("bars", self.fresh_bars, ["contract", "granularity", "bucket"])

    def write_snapshot(self) -> None:
        snap = catalog.securities_snapshot(self.i.securities).join(
            small_side(self.stale.select("security"), "stale securities"), "security", "left_semi"
        )
        if self.store.exists("securities"):
            others = self.store.read("securities").join(
                small_side(self.stale.select("security"), "stale securities"), "security", "left_anti"
            )
            snap = others.unionByName(snap)
        self.store.replace("securities", snap)

    def write_contract_map(self) -> None:
        new = refresh.contract_security_map(self.windows_lifetimes, self.stale)
        if self.store.exists("contract_map"):
            names = small_side(new.select("contract"), "mapped contracts")
            old = self.store.read("contract_map").join(names, "contract", "left_anti")
            new = old.unionByName(new)
        self.store.replace("contract_map", new)

    @cached_property
    def windows_lifetimes(self) -> DataFrame:
        return catalog.drop_bad_contracts(self.i.lifetimes, self.i.bad_contracts)

    def advanced_progress(self, bars: DataFrame) -> DataFrame:
        """Progress after the refresh; ``bars`` names the securities for which it writes bars."""
        return refresh.advance_progress(self.progress, self.stale, bars, self.as_of, daily=self.daily, intraday=self.intraday)

    def save_progress(self) -> None:
        self.store.replace("progress", self.advanced_progress(self.fresh_bars if self.intraday else self.stale.limit(0)))

    def run(self, dry_run: bool = False) -> DataFrame:
        """Run every step; progress is saved last.  A dry run returns the plan and writes nothing.

        The staging folders this run made are removed once progress is saved,
        so a refresh object runs once.  A run that stops earlier leaves its
        staging folders; they are never read again, and a new run makes new ones.
        """
        if dry_run:
            return self.plan_frame()
        self.write_closes()
        self.write_bars()
        self.write_snapshot()
        self.write_contract_map()
        self.save_progress()
        self.store.drop_staging()
        closes = self.store.read("daily_close", schema="security string, contract string, log_s date, close double")
        return closes.select("security", "contract", "log_s", "close")


def apply_settings_to_store(spark: SparkSession, base: str, store: Store) -> None:
    """Merge confirmed setting edits into the store's settings and route progress edits.

    The settings table gets :func:`contango.operators.settings.apply_settings`;
    saved progress (if any) gets the ``current_through`` edits, so removing
    that key forces a rebuild of the security on the next refresh.  Progress
    is written last.
    """
    i = Inputs(spark, base)
    changes = i.table("setting_changes")
    store.replace("settings", settings.apply_settings(i.settings, changes))
    if store.exists("progress"):
        store.replace("progress", refresh.route_progress_edits(store.read("progress"), changes))


def stale_securities_job(spark: SparkSession, base: str) -> DataFrame:
    """Kept securities not yet current through the business day before the run date."""
    i = Inputs(spark, base)
    return refresh.stale_securities(i.kept, refresh.effective_progress(i.resolved, None), i.as_of)


def refresh_plan_job(spark: SparkSession, base: str) -> DataFrame:
    """Contracts an incremental refresh recomputes, with the threshold that chose them."""
    r = Refresh(spark, base, Store.fresh(spark))
    return r.run(dry_run=True)


def contract_security_map_job(spark: SparkSession, base: str) -> DataFrame:
    """Non-excluded contracts of the refreshed securities with their security."""
    r = Refresh(spark, base, Store.fresh(spark))
    return refresh.contract_security_map(r.windows_lifetimes, r.stale)


def advance_progress_job(spark: SparkSession, base: str) -> DataFrame:
    """Progress of every catalog security after a refresh with both stages on.

    Computed without writing: stale securities move to the business day
    before the run date, and become intraday when the refresh writes bars
    for them, that is when a planned contract of theirs has bars.
    """
    r = Refresh(spark, base, Store.fresh(spark))
    return r.advanced_progress(securities_with_bars(r.i, r.plan.select("contract")))


def update_store_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the whole refresh into an empty store and return the daily close store."""
    store = Store.fresh(spark)
    out = Refresh(spark, base, store).run()
    return out


def refresh_after_edits_job(spark: SparkSession, base: str) -> DataFrame:
    """Refresh, apply the confirmed setting edits, and refresh again under them; returns the close store.

    The first refresh records its progress in the settings before the edits
    apply, so removing a security's current_through rebuilds it.
    """
    store = Store.fresh(spark)
    first = Refresh(spark, base, store)
    refreshed = Store.fresh(spark).stage("refreshed", first.stale.select("security"))
    first.run()
    recorded = refresh.record_progress(first.i.settings, refreshed, store.read("progress"))
    store.replace("settings", settings.apply_settings(recorded, first.i.table("setting_changes")))
    edited = settings.resolve_settings(first.i.securities, store.read("settings"))
    store.replace("progress", edited.select("security", "current_through", "intraday"))
    return Refresh(spark, base, store).run()


STALE_SECURITIES_SQL = "WITH " + CLOSE_STORE_CTES + REFRESH_CTE + "\nSELECT security, current_through FROM stale"

REFRESH_PLAN_SQL = (
    "WITH " + CLOSE_STORE_CTES + REFRESH_CTE + "\nSELECT security, contract, start_date, end_date, threshold FROM plan"
)

CONTRACT_SECURITY_MAP_SQL = (
    "WITH "
    + CLOSE_STORE_CTES
    + REFRESH_CTE
    + """
SELECT contract, max(security) AS security FROM (
  SELECT security, contract FROM (
    SELECT security, x.contract AS contract,
           row_number() OVER (PARTITION BY security, x.contract ORDER BY pos) AS rn
    FROM (SELECT security, unnest(expiry_map) AS x, generate_subscripts(expiry_map, 1) AS pos FROM securities)
  ) WHERE rn = 1
) c
WHERE security IN (SELECT security FROM stale)
  AND contract NOT IN (SELECT contract FROM bad_contracts WHERE contract IS NOT NULL)
GROUP BY contract
"""
)

UPDATE_STORE_SQL = (
    "WITH "
    + CLOSE_STORE_CTES
    + REFRESH_CTE
    + """
SELECT security, contract, log_s, close FROM close_store c
WHERE EXISTS (SELECT 1 FROM plan p WHERE p.security = c.security AND p.contract = c.contract)
"""
)

ADVANCE_PROGRESS_SQL = (
    "WITH "
    + BAR_STORE_CTES
    + REFRESH_CTE
    + """
SELECT r.security,
       CASE WHEN s.security IS NOT NULL THEN DATE '2026-11-30' ELSE r.current_through END AS current_through,
       CASE WHEN s.security IS NOT NULL AND h.security IS NOT NULL THEN true ELSE r.intraday END AS intraday
FROM resolved r
LEFT JOIN stale s ON s.security = r.security
LEFT JOIN (SELECT DISTINCT security FROM bar_store WHERE contract IN (SELECT contract FROM plan)) h ON h.security = r.security
"""
)
