"""Intraday bars: TWAP, VWAP and volume per contract, trading date and time bucket.

Per (contract, granularity, log_s, bucket):

* twap   = mean of value (an unweighted mean of prints);
* vwap   = sum(value * volume) / sum(volume) over prints with a volume,
           null when that sum is zero or absent;
* volume = sum of volumes truncated toward zero, null if all are null.

All granularities are computed in one aggregation: prints are expanded once
per granularity and grouped together, so the prints are read once and the
partial aggregation runs map-side before the single shuffle (a hot contract
is pre-aggregated to one row per bar per task before it moves).
Coarser bars are never derived from finer ones: both divide raw sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contango.functions.buckets import minute_of_day, time_bucket, utc_date
from contango.functions.settings_text import int_parts_in_range
from contango.operators.joins import small_side

BAR_KEY = ("contract", "granularity", "log_s", "bucket")
BAR_COLUMNS = (
    "security", "contract", "granularity", "log_s", "bucket", "start_minute", "twap", "vwap", "volume",
)


def _sums() -> list[Column]:
    v, w = F.col("value"), F.col("volume")
    return [
        F.count(v).alias("_n"),
        F.sum(v).alias("_sv"),
        F.sum(v * w).alias("_svw"),
        F.sum(w).alias("_sw"),
    ]


def with_granularities(ticks: DataFrame, granularities) -> DataFrame:
    """Expand each print once per granularity.

    ``granularities`` is a list of ints, or the name of an ``array<int>`` column.
    """
    if isinstance(granularities, str):
        g = F.col(granularities)
    else:
        g = F.array(*[F.lit(int(x)) for x in granularities])
    return ticks.withColumn("granularity", F.explode(g))


def bucketed(ticks: DataFrame) -> DataFrame:
    """Add log_s, bucket and start_minute for the row's granularity column."""
    return ticks.withColumn("log_s", utc_date("ts")).withColumn(
        "bucket", time_bucket("ts", F.col("granularity"))
    ).withColumn("start_minute", (F.col("bucket") * F.col("granularity")).cast("int"))


def aggregate_bars(expanded: DataFrame) -> DataFrame:
    """Bars from prints that already carry a ``granularity`` column.

    The prints are first summed per bar and security: numeric sums only, so
    the aggregation is hash based and runs map-side before the shuffle.  A
    second, bar-sized aggregation takes the smallest security of a bar (a
    contract's prints normally carry one) and divides the sums.
    """
    keys = [*BAR_KEY, "start_minute"]
    per_security = bucketed(expanded).groupBy(*keys, "security").agg(*_sums())
    out = per_security.groupBy(*keys).agg(
        F.min("security").alias("security"),
        F.try_divide(F.sum("_sv"), F.sum("_n")).alias("twap"),
        F.try_divide(F.sum("_svw"), F.sum("_sw")).alias("vwap"),
        F.sum("_sw").cast("long").alias("volume"),
    )
    return out.select(*BAR_COLUMNS)


def intraday_bars(clean: DataFrame, granularities=(15,)) -> DataFrame:
    """Bars at fixed granularities over all clean prints (no window filter)."""
    return aggregate_bars(with_granularities(clean, list(granularities)))


def tick_time_buckets(clean: DataFrame, granularities=(15, 120)) -> DataFrame:
    """Each clean print's trading date and time bucket at each granularity."""
    e = with_granularities(clean.select("tick_id", "ts"), list(granularities))
    return e.select(
        "tick_id",
        F.col("granularity").cast("int").alias("granularity"),
        utc_date("ts").alias("log_s"),
        minute_of_day("ts").alias("minute_of_day"),
        time_bucket("ts", F.col("granularity")).alias("bucket"),
        (time_bucket("ts", F.col("granularity")) * F.col("granularity")).cast("int").alias("start_minute"),
    )


def granularity_lists(resolved: DataFrame) -> DataFrame:
    """Per security, the configured granularities: integer parts 1..1440 of the text, repeats once."""
    return resolved.select(
        "security", int_parts_in_range("intraday_granularities", 1, 1440).alias("granularities")
    )


def multi_granularity_bars(windowed: DataFrame, resolved: DataFrame, default_text: str = "15:120") -> DataFrame:
    """Bars at every granularity configured for each print's security.

    ``windowed`` holds clean prints inside retention windows; ``resolved`` is
    the resolved settings table.  Securities without a settings row get the
    default granularities.
    """
    lists = granularity_lists(resolved)
    default = int_parts_in_range(F.lit(default_text), 1, 1440)
    t = windowed.join(small_side(lists, "granularities"), "security", "left").withColumn(
        "granularities", F.coalesce(F.col("granularities"), default)
    )
    return aggregate_bars(with_granularities(t, "granularities").drop("granularities"))


def bucket_vwap_series(clean: DataFrame, contract: str, granularity: int = 15, bucket=None) -> DataFrame:
    """For one contract, per time bucket, the daily series of vwap and volume."""
    t = clean.where(F.col("contract") == contract)
    bars = intraday_bars(t, [granularity])
    if bucket is not None:
        bars = bars.where(F.col("bucket") == bucket)
    return bars.select("bucket", "start_minute", "log_s", "vwap", "volume")


def late_print_report(prints: DataFrame) -> DataFrame:
    """Per contract and UTC trade date: prints, prints that arrived after the day ended, longest delay.

    ``prints`` holds one row per print (replays removed) with ``ts`` and
    ``ingest_ts``.  A print is late when it arrived at or after 00:00 UTC of
    the day after its trade date.  Sums are numeric and aggregate map-side;
    the security (the smallest if several) is taken at contract-day level.
    """
    day = utc_date("ts")
    next_midnight = F.timestamp_seconds((F.unix_date(day).cast("long") + 1) * 86400)
    delay_us = F.unix_micros("ingest_ts") - F.unix_micros("ts")
    keyed = prints.select(
        "security",
        "contract",
        day.alias("log_s"),
        (F.col("ingest_ts") >= next_midnight).alias("_late"),
        F.floor(delay_us / 1_000_000).cast("long").alias("_delay"),
    )
    per_security = keyed.groupBy("contract", "log_s", "security").agg(
        F.count("*").alias("_n"), F.count_if("_late").alias("_n_late"), F.max("_delay").alias("_max_delay")
    )
    return per_security.groupBy("contract", "log_s").agg(
        F.min("security").alias("security"),
        F.sum("_n").alias("n_prints"),
        F.sum("_n_late").alias("n_late"),
        F.max("_max_delay").alias("max_delay_seconds"),
    ).select("security", "contract", "log_s", "n_prints", "n_late", "max_delay_seconds")
