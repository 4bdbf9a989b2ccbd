"""Store jobs: the bar store, tick table, stored-series reads and dense series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contango.functions.buckets import utc_date
from contango.operators import bars, catalog, reshape
from contango.operators.joins import small_side
from contango.operators.windows import ticks_in_windows
from contango.plans.context import Inputs
from contango.plans.daily import CLOSE_STORE_CTES, tradable_closes
from contango.plans.intraday import MULTI_BARS_CTES
from contango.plans.sqltext import UNIVERSE_CTE
from contango.sources import feeds
from contango.sources.store import Store
from contango.sources.tables import read_series


def storable(i: Inputs, prints: DataFrame, contracts: DataFrame | None = None) -> DataFrame:
    """The prints of eligible securities and non-excluded contracts inside retention windows.

    ``contracts`` (a frame with a ``contract`` column) further limits the
    prints to those contracts.  The small filters are applied before the
    window join, so excluded prints never reach the aggregation.
    """
    t = prints.join(i.eligible, "security", "left_semi")
    t = catalog.drop_bad_contracts(t, i.bad_contracts)
    w = i.windows
    if contracts is not None:
        names = small_side(contracts.select("contract").distinct(), "contracts")
        t = t.join(names, "contract", "left_semi")
        # Only these contracts' windows matter, which also narrows the time
        # bounds pushed to the scan.
        w = w.join(names, "contract", "left_semi")
    return ticks_in_windows(t, w)


def store_bars(i: Inputs, contracts: DataFrame | None = None) -> DataFrame:
    """Multi-granularity bars of eligible, kept securities and non-excluded contracts."""
    return bars.multi_granularity_bars(i.clean_ticks_where(lambda t: storable(i, t, contracts)), i.resolved)


def securities_with_bars(i: Inputs, contracts: DataFrame | None = None) -> DataFrame:
    """Securities for which the bar store holds at least one bar, of the given ``contracts`` if any are given.

    A security has bars when one of its storable prints falls in a window and
    its configured granularity list is not empty.  A replayed print changes
    nothing here, so replays are not removed, and the distinct runs map-side:
    no print is shuffled, only one row per security per task.
    """
    lists = bars.granularity_lists(i.resolved).where(F.size("granularities") > 0).select("security")
    t = storable(i, feeds.priced_ticks(i.ticks), contracts).select("security")
    return t.join(small_side(lists, "granularity lists"), "security", "left_semi").distinct()


def bar_store_job(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Write the bar store partitioned by security and granularity; return it as stored."""
    i = Inputs(spark, base)
    store = store or Store.fresh(spark)
    b = store_bars(i)
    store.write("bars", b)
    return store.read("bars", schema=b.schema).select(*bars.BAR_COLUMNS)


def load_ticks_job(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Write the tick table (replays removed) partitioned by security and trade date; return it."""
    i = Inputs(spark, base)
    store = store or Store.fresh(spark)
    t = feeds.distinct_ticks(i.ticks).withColumn("trade_date", utc_date("ts"))
    store.write("ticks", t)
    return store.read("ticks", schema=t.schema).select("tick_id", "security", "contract", "ts", "value", "volume", "ingest_ts")


def append_ticks(store: Store, prints: DataFrame) -> None:
    """Add newly arrived prints to the store's tick table.

    ``prints`` are the rows to add, such as the feed's new files.  They are
    merged into the (security, trade date) partitions they touch with a
    distinct, so a replay, a repeated run or rows already loaded add nothing,
    and no arrival time is too old.  Other partitions are neither read nor written.
    """
    fresh = feeds.distinct_ticks(prints).withColumn("trade_date", utc_date("ts"))
    store.merge("ticks", fresh, lambda current, new: current.unionByName(new).distinct())
    store.drop_staging()


def read_series_job(
    spark: SparkSession, base: str, series_key: str = "ZVX_COMDTY:FRONT:V1", field: str = "return"
) -> DataFrame:
    """One stored derived series field as a dated series (filters reach the scan)."""
    return read_series(Inputs(spark, base).table("series_values"), series_key, field)


def read_store(store: Store, table: str, security=None, contract=None, granularity=None, bucket=None, columns=None):
    """Stored closes or bars of a security, contract or bucket.

    Security and granularity are partition columns and are pruned; contract
    and bucket filters reach the Parquet scan.
    """
    filters = {"security": security, "contract": contract}
    if table == "bars":
        filters.update({"granularity": granularity, "bucket": bucket})
    return store.read_where(table, columns=columns, **filters)


def read_store_job(spark: SparkSession, base: str, security: str = "ZVX_COMDTY", granularity: int = 15) -> DataFrame:
    """Build the bar store, then read one security's bars at one granularity from it."""
    i = Inputs(spark, base)
    store = Store.fresh(spark)
    store.write("bars", store_bars(i))
    return read_store(store, "bars", security=security, granularity=granularity).select(*bars.BAR_COLUMNS)


def densify_series_job(spark: SparkSession, base: str) -> DataFrame:
    """The close store with a row for every calendar day of each contract's span."""
    c = tradable_closes(Inputs(spark, base))
    return reshape.densify_series(c, ["contract"], ["close"], carry=["security"]).select(
        "security", "contract", "log_s", "close"
    )


def packed_closes(i: Inputs) -> DataFrame:
    return reshape.pack_series(tradable_closes(i), ["contract"], ["close"], ["closes"], carry=["security"])


def pack_series_job(spark: SparkSession, base: str) -> DataFrame:
    """Each contract's close series as a first date plus one slot per calendar day."""
    return packed_closes(Inputs(spark, base))


def unpack_series_job(spark: SparkSession, base: str) -> DataFrame:
    """Packed close series expanded back into dated rows."""
    p = packed_closes(Inputs(spark, base))
    return reshape.unpack_series(p, ["security", "contract"], ["closes"], ["close"])


def pack_bars_job(spark: SparkSession, base: str) -> DataFrame:
    """Each bar series (contract, granularity, bucket) as a first date plus daily arrays."""
    b = store_bars(Inputs(spark, base))
    return reshape.pack_series(
        b,
        ["contract", "granularity", "bucket"],
        ["vwap", "twap", "volume"],
        ["vwaps", "twaps", "volumes"],
        carry=["security"],
    )


# Bars of kept, eligible securities and non-excluded contracts, as a CTE named bar_store.
BAR_STORE_CTES = (
    MULTI_BARS_CTES
    + ","
    + UNIVERSE_CTE
    + """,
bar_store AS (
  SELECT * FROM mg_bars
  WHERE security IN (SELECT security FROM kept) AND security IN (SELECT security FROM eligible)
    AND contract NOT IN (SELECT contract FROM bad_contracts WHERE contract IS NOT NULL)
)"""
)

# The bar store.
BAR_STORE_SQL = "WITH " + BAR_STORE_CTES + "\nSELECT * FROM bar_store"

# The tick table: one row per print, NaN read as null.
LOAD_TICKS_SQL = """
SELECT DISTINCT tick_id, security, contract, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
       volume, ingest_ts
FROM ticks
"""

# One stored series field.
READ_SERIES_SQL = "SELECT log_s, value FROM series_values WHERE series_key = 'ZVX_COMDTY:FRONT:V1' AND field = 'return'"

# The close store with a row for every calendar day of each contract's span.
_DENSE_CTE = """,
spans AS (SELECT contract, min(log_s) AS lo, max(log_s) AS hi FROM close_store GROUP BY contract),
days AS (
  SELECT contract, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE)
         AS log_s
  FROM spans
),
dense AS (
  SELECT last_value(o.security IGNORE NULLS) OVER (
           PARTITION BY d.contract ORDER BY d.log_s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS security,
         d.contract, d.log_s, o.close
  FROM days d LEFT JOIN close_store o ON o.contract = d.contract AND o.log_s = d.log_s
)"""

DENSIFY_SERIES_SQL = "WITH " + CLOSE_STORE_CTES + _DENSE_CTE + "\nSELECT security, contract, log_s, close FROM dense"

UNPACK_SERIES_SQL = DENSIFY_SERIES_SQL

# Each contract's closes as a first date plus one slot per calendar day.
PACK_SERIES_SQL = (
    "WITH "
    + CLOSE_STORE_CTES
    + _DENSE_CTE
    + """
SELECT security, contract, min(log_s) AS first_date, list(close ORDER BY log_s) AS closes
FROM dense GROUP BY security, contract
"""
)

# Each bar series as a first date plus daily arrays.
PACK_BARS_SQL = (
    "WITH "
    + BAR_STORE_CTES
    + """,
bspans AS (
  SELECT security, contract, granularity, bucket, min(log_s) AS lo, max(log_s) AS hi
  FROM bar_store GROUP BY security, contract, granularity, bucket
),
bar_days AS (
  SELECT security, contract, granularity, bucket,
         CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS log_s
  FROM bspans
)
SELECT d.security, d.contract, d.granularity, d.bucket, min(d.log_s) AS first_date,
       list(b.vwap ORDER BY d.log_s) AS vwaps, list(b.twap ORDER BY d.log_s) AS twaps,
       list(b.volume ORDER BY d.log_s) AS volumes
FROM bar_days d LEFT JOIN bar_store b
  ON b.contract = d.contract AND b.granularity = d.granularity AND b.bucket = d.bucket AND b.log_s = d.log_s
GROUP BY d.security, d.contract, d.granularity, d.bucket
"""
)
