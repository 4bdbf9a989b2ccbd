"""Stored settings: typing, per-security resolution, edits and the security universe.

Settings rows are (security, key, value) with a null security meaning the
global default.  A security's effective value for a key is its own row, else
the global row, else the built-in default.  All tables here are small
dimensions; the global defaults are read as scalar subqueries, so resolution
is one broadcastable left join and no cross product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contango.functions.settings_text import int_text, truthy_text, typed_value
from contango.functions.values import parse_iso_date
from contango.operators.joins import small_side

# Built-in defaults used when no stored setting decides.
DEFAULT_GRANULARITIES = "15:120"
DEFAULT_BDAYS_PER_CONTRACT = 290
DEFAULT_CORRECTION_DAYS = 35

# Global rows seeded into the settings when missing.
SEEDED_DEFAULTS = (
    ("intraday_granularities", DEFAULT_GRANULARITIES),
    ("bdays_per_contract", str(DEFAULT_BDAYS_PER_CONTRACT)),
    ("correction_days", str(DEFAULT_CORRECTION_DAYS)),
)

RESOLVED_KEYS = (
    "intraday_granularities",
    "bdays_per_contract",
    "correction_days",
    "blacklist",
    "intraday_blacklist",
    "intraday",
    "current_through",
)


def typed_settings(settings: DataFrame) -> DataFrame:
    """One row per settings row with its text typed (kind, scalar values, tuple parts)."""
    tv = typed_value("value")
    return settings.select(
        "setting_id",
        "security",
        "key",
        tv["kind"].alias("kind"),
        tv["int_value"].alias("int_value"),
        tv["bool_value"].alias("bool_value"),
        tv["text_value"].alias("text_value"),
        tv["parts"].alias("parts"),
    )


def _resolved_text(securities: DataFrame, settings: DataFrame, keys=RESOLVED_KEYS) -> DataFrame:
    """Per security, the resolved text of each key (own row, else global row, else null).

    Own rows are widened to one row per security and joined to the catalog;
    the global rows become one struct-valued scalar subquery, evaluated once.
    """
    wanted = settings.where(F.col("key").isin(*keys))
    own = (
        wanted.where(F.col("security").isNotNull())
        .groupBy("security")
        .agg(*[F.max(F.when(F.col("key") == k, F.col("value"))).alias(f"_own_{k}") for k in keys])
    )
    glob = (
        wanted.where(F.col("security").isNull())
        .agg(F.struct(*[F.max(F.when(F.col("key") == k, F.col("value"))).alias(k) for k in keys]).alias("g"))
        .scalar()
    )
    out = securities.select("security").join(small_side(own, "own settings"), "security", "left")
    out = out.withColumn("_global", glob)
    return out.select("security", *[F.coalesce(F.col(f"_own_{k}"), F.col("_global")[k]).alias(k) for k in keys])


def resolve_settings(securities: DataFrame, settings: DataFrame) -> DataFrame:
    """Every catalog security with its effective settings, typed."""
    r = _resolved_text(securities, settings)
    return r.select(
        "security",
        F.coalesce("intraday_granularities", F.lit(DEFAULT_GRANULARITIES)).alias("intraday_granularities"),
        F.coalesce(int_text("bdays_per_contract"), F.lit(DEFAULT_BDAYS_PER_CONTRACT).cast("bigint")).alias(
            "bdays_per_contract"
        ),
        F.coalesce(int_text("correction_days"), F.lit(DEFAULT_CORRECTION_DAYS).cast("bigint")).alias(
            "correction_days"
        ),
        F.coalesce(truthy_text("blacklist"), F.lit(False)).alias("blacklist"),
        F.coalesce(truthy_text("intraday_blacklist"), F.lit(False)).alias("intraday_blacklist"),
        F.when(F.col("intraday") != "None", truthy_text("intraday")).alias("intraday"),
        parse_iso_date("current_through").alias("current_through"),
    )


def select_universe(securities: DataFrame, symbols=None) -> DataFrame:
    """Securities the store covers: type starting with ``Future`` (case kept), or an explicit list."""
    if symbols is not None:
        cond = F.col("security").isin(list(symbols))
    else:
        cond = F.col("security_type").startswith("Future")
    return securities.where(cond).select("security", "security_type")


def drop_blacklisted(universe: DataFrame, resolved: DataFrame) -> DataFrame:
    """Remove securities whose resolved blacklist is truthy, even if named explicitly."""
    keep = resolved.where(~F.col("blacklist")).select("security")
    return universe.join(small_side(keep, "non-blacklisted securities"), "security", "left_semi").select("security")


def intraday_eligible(resolved: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Whether intraday bars are built: blacklist first, then an explicit flag, then the allow list."""
    listed = allowlist.select("security").distinct().withColumn("_listed", F.lit(True))
    j = resolved.join(small_side(listed, "allow list"), "security", "left")
    eligible = (
        F.when(F.col("intraday_blacklist"), F.lit(False))
        .when(F.col("intraday").isNotNull(), F.col("intraday"))
        .otherwise(F.coalesce(F.col("_listed"), F.lit(False)))
    )
    return j.select("security", eligible.alias("eligible"))


def view_settings(settings: DataFrame, security=None, key=None, defaults_only: bool = False) -> DataFrame:
    """Select everything, the global defaults only, one security's overrides, or one key."""
    out = settings
    if defaults_only:
        out = out.where(F.col("security").isNull())
    elif security is not None:
        out = out.where(F.col("security") == security)
    if key is not None:
        out = out.where(F.col("key") == key)
    if security is not None and not defaults_only:
        return out.select("key", "value")
    return out.select("security", "key", "value")


def apply_settings(settings: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge confirmed edits into the settings and seed missing global defaults.

    Per (security, key), null security meaning global, the last confirmed change
    in (changed_at, change_id) order applies; ``None`` removes the key.  Rows
    without a change stay as they are.
    """
    confirmed = changes.where(F.col("confirmed"))
    last = (
        confirmed.groupBy("security", "key")
        .agg(F.max_by("value", F.struct("changed_at", "change_id")).alias("value"))
    )
    key_match = F.col("s.security").eqNullSafe(F.col("c.security")) & (F.col("s.key") == F.col("c.key"))
    kept = settings.alias("s").join(small_side(last, "setting edits").alias("c"), key_match, "left_anti")
    kept = kept.select("security", "key", "value")
    merged = kept.unionByName(last.where(F.col("value") != "None").select("security", "key", "value"))
    seeds = merged.sparkSession.createDataFrame(
        [(None, k, v) for k, v in SEEDED_DEFAULTS],
        T.StructType(
            [
                T.StructField("security", T.StringType()),
                T.StructField("key", T.StringType()),
                T.StructField("value", T.StringType()),
            ]
        ),
    )
    have_global = merged.where(F.col("security").isNull()).select("key")
    missing = seeds.join(small_side(have_global, "global keys"), "key", "left_anti").select("security", "key", "value")
    return merged.unionByName(missing)
