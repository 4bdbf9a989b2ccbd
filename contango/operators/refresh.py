"""Incremental refresh: which securities and contracts to recompute, and how results merge.

A refresh recomputes only contracts whose retention window reaches past a
threshold.  On a security's first refresh the threshold is the history
start; later it is the later of the history start and the earlier of
(as_of minus the correction lookback, on a business day) and the date the
security is current through, so late corrections inside the lookback are
picked up.  A kept contract is recomputed over its whole window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contango.functions.dates import HISTORY_START, add_business_days, previous_business_day
from contango.functions.values import parse_iso_date
from contango.operators.joins import small_side


def effective_progress(resolved: DataFrame, progress: DataFrame | None) -> DataFrame:
    """Per security, current_through and intraday: from stored progress if it lists the security, else the settings.

    A security whose progress was cleared has none, whatever its settings say,
    and is rebuilt.
    """
    base = resolved.select("security", "current_through", "intraday")
    if progress is None:
        return base
    p = progress.select(
        "security",
        F.col("current_through").alias("_p_through"),
        F.col("intraday").alias("_p_intraday"),
        F.lit(True).alias("_listed"),
    )
    j = base.join(small_side(p, "progress"), "security", "left")
    return j.select(
        "security",
        F.when(F.col("_listed"), F.col("_p_through")).otherwise(F.col("current_through")).alias("current_through"),
        F.coalesce("_p_intraday", "intraday").alias("intraday"),
    )


def stale_securities(kept: DataFrame, progress: DataFrame, as_of: dt.date) -> DataFrame:
    """Securities of ``kept`` not yet current through the business day before ``as_of``."""
    j = kept.select("security").join(small_side(progress, "progress"), "security", "left")
    through = previous_business_day(as_of)
    return j.where(F.col("current_through").isNull() | (F.col("current_through") < through)).select(
        "security", "current_through"
    )


def refresh_plan(
    stale: DataFrame,
    windows: DataFrame,
    resolved: DataFrame,
    as_of: dt.date,
    history_start: dt.date = HISTORY_START,
) -> DataFrame:
    """Contracts of stale securities whose window ends on or after the threshold.

    ``windows`` should already exclude bad contracts.  Columns: security,
    contract, start_date, end_date, threshold.
    """
    lookback = resolved.select("security", "correction_days")
    s = stale.join(small_side(lookback, "settings"), "security", "left")
    lookback_day = add_business_days(F.date_sub(F.lit(as_of), F.col("correction_days").cast("int")), 0)
    threshold = F.when(F.col("current_through").isNull(), F.lit(history_start)).otherwise(
        F.greatest(F.lit(history_start), F.least(lookback_day, add_business_days("current_through", 0)))
    )
    t = s.select("security", threshold.alias("threshold"))
    w = windows.join(small_side(t, "stale securities"), "security", "inner")
    return w.where(F.col("end_date") >= F.col("threshold")).select(
        "security", "contract", "start_date", "end_date", "threshold"
    )


def upsert_series(existing: DataFrame, fresh: DataFrame, keys, discard_securities: DataFrame | None = None) -> DataFrame:
    """Merge recomputed series into stored ones, replacing only the refreshed spans.

    For each fresh series (``keys``), stored rows dated from its first to its
    last fresh date are replaced by the fresh rows; stored rows outside that
    span and other series stay.  Stored rows of ``discard_securities`` (those
    starting over) are dropped first.
    """
    keys = list(keys)
    spans = fresh.groupBy(*keys).agg(F.min("log_s").alias("_lo"), F.max("log_s").alias("_hi"))
    s = spans.select(*[F.col(k).alias(f"_s_{k}") for k in keys], "_lo", "_hi")
    cond = None
    for k in keys:
        c = F.col(k) == F.col(f"_s_{k}")
        cond = c if cond is None else cond & c
    cond = cond & F.col("log_s").between(F.col("_lo"), F.col("_hi"))
    kept = existing
    if discard_securities is not None:
        kept = kept.join(small_side(discard_securities.select("security"), "restarting securities"), "security", "left_anti")
    kept = kept.join(small_side(s, "fresh spans"), cond, "left_anti")
    return kept.select(*fresh.columns).unionByName(fresh)


def advance_progress(
    progress: DataFrame,
    stale: DataFrame,
    bars: DataFrame | None,
    as_of: dt.date,
    daily: bool = True,
    intraday: bool = True,
) -> DataFrame:
    """Progress after a refresh: one row per security of ``progress``.

    Stale securities move to the business day before ``as_of`` only when both
    stages ran; a stale security in ``bars``, those this refresh wrote bars for,
    becomes intraday if the intraday stage ran.  Others keep their values.
    """
    flagged = stale.select("security").withColumn("_stale", F.lit(True))
    p = progress.join(small_side(flagged, "stale securities"), "security", "left")
    is_stale = F.coalesce(F.col("_stale"), F.lit(False))
    if intraday and bars is not None:
        with_bars = bars.select("security").distinct().withColumn("_bars", F.lit(True))
        p = p.join(small_side(with_bars, "securities with bars"), "security", "left")
        has_bars = F.coalesce(F.col("_bars"), F.lit(False))
    else:
        has_bars = F.lit(False)
    moved = previous_business_day(as_of) if (daily and intraday) else F.col("current_through")
    return p.select(
        "security",
        F.when(is_stale, moved).otherwise(F.col("current_through")).alias("current_through"),
        F.when(is_stale & has_bars, F.lit(True)).otherwise(F.col("intraday")).alias("intraday"),
    )


def contract_security_map(lifetimes: DataFrame, stale: DataFrame) -> DataFrame:
    """Every non-excluded contract of the refreshed securities with its security.

    ``lifetimes`` should already exclude bad contracts.  A contract of two
    securities maps to the later security in name order.
    """
    j = lifetimes.join(small_side(stale.select("security"), "stale securities"), "security", "left_semi")
    return j.groupBy("contract").agg(F.max("security").alias("security"))


def route_progress_edits(progress: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply confirmed ``current_through`` edits to saved progress.

    Progress is kept apart from the other settings, so an edit of that key
    must reach it: per security, the last confirmed change (by changed_at,
    then change_id) sets current_through to its date, and ``None`` (or text
    that is not a date) clears it, which makes the next refresh rebuild the
    security from the history start.  Global edits do not move any security.
    """
    edits = (
        changes.where(F.col("confirmed") & (F.col("key") == "current_through") & F.col("security").isNotNull())
        .groupBy("security")
        .agg(F.max_by("value", F.struct("changed_at", "change_id")).alias("_value"))
        .withColumn("_edited", F.lit(True))
    )
    j = progress.join(small_side(edits, "progress edits"), "security", "left")
    return j.select(
        "security",
        F.when(F.col("_edited"), parse_iso_date("_value")).otherwise(F.col("current_through")).alias("current_through"),
        "intraday",
    )


def record_progress(settings: DataFrame, refreshed: DataFrame, progress: DataFrame) -> DataFrame:
    """The settings with current_through and intraday of the refreshed securities taken from their progress."""
    names = small_side(refreshed.select("security").distinct(), "refreshed securities")
    flagged = settings.select("security", "key", "value").join(names.withColumn("_refreshed", F.lit(True)), "security", "left")
    replaced = F.col("_refreshed").isNotNull() & F.col("key").isin("current_through", "intraday")
    values = F.array(
        F.struct(F.lit("current_through").alias("key"), F.col("current_through").cast("string").alias("value")),
        F.struct(F.lit("intraday").alias("key"), F.when(F.col("intraday"), "True").when(~F.col("intraday"), "False").alias("value")),
    )
    new = progress.join(names, "security", "left_semi").select("security", F.inline(values))
    return flagged.where(~replaced).drop("_refreshed").unionByName(new.where(F.col("value").isNotNull()))


def differing_closes(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Closes that only one side has or that differ, with both values (null where a side has no row)."""
    a = stored.select("contract", "log_s", F.col("security").alias("_a"), F.col("close").alias("stored_close"))
    b = rebuilt.select("contract", "log_s", F.col("security").alias("_b"), F.col("close").alias("rebuilt_close"))
    both = a.join(b, ["contract", "log_s"], "full").where(~F.col("stored_close").eqNullSafe(F.col("rebuilt_close")))
    return both.select(F.coalesce("_a", "_b").alias("security"), "contract", "log_s", "stored_close", "rebuilt_close")
