"""Intraday bars kept current from the print stream.

Prints arrive in ingest order, some of them days after their trade time, and a
replayed print repeats its whole row.  Each micro-batch:

1. adds its prints to the stored print table, in partitions of their trade date
   that are named after the batch, so a batch that runs again after a restart
   replaces its own rows;
2. recomputes the bars of every contract and day it touched, from all stored
   prints of that day with replays removed;
3. upserts them into the bar table, rewriting only the trade dates touched.

A late print therefore updates its own trade-time bar however late it is, and a
wrongly dated print harms no other.  No streaming state is needed; the stored
prints are the state.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contango.functions.buckets import utc_date
from contango.operators.bars import BAR_COLUMNS, BAR_KEY, intraday_bars
from contango.operators.joins import small_side
from contango.sources import feeds
from contango.sources.store import Store
from contango.streaming.schemas import TICK_SCHEMA

TABLE = "live_bars"
PRINTS = "live_ticks"


def _replace_bars(current: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fresh bars replace stored bars with the same key; other stored bars stay."""
    return current.join(fresh.select(*BAR_KEY), list(BAR_KEY), "left_anti").unionByName(fresh)


def arrival_name(origin: str, batch_id: int) -> str:
    """A micro-batch's name in the stored prints; ``origin`` tells streams apart that write to one store."""
    return f"{zlib.crc32(origin.encode()):08x}-{batch_id}"


def touched_days(store: Store, batch: DataFrame, arrival: str, key: str) -> DataFrame | None:
    """Store the batch's prints and return all stored prints of the days it touched, for each ``key`` it holds."""
    prints = feeds.distinct_ticks(batch).withColumns({"trade_date": utc_date("ts"), "arrival": F.lit(arrival)})
    store.write(PRINTS, prints, replace_partitions=True)
    if not store.exists(PRINTS):
        return None
    stored = store.read(PRINTS)
    touched = stored.where(F.col("arrival") == arrival).select("trade_date", key).distinct()
    return stored.join(small_side(touched, f"touched {key} days"), ["trade_date", key], "left_semi")


class BarSink:
    """``foreachBatch`` sink storing prints and upserting the bars they touch.

    ``origin`` tells streams apart that write to one store: batch numbers are
    unique within a checkpoint only.
    """

    def __init__(self, store: Store, granularities=(15, 120), origin: str = ""):
        self.store = store
        self.granularities = granularities
        self.origin = origin

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        days = touched_days(self.store, batch, arrival_name(self.origin, batch_id), "contract")
        if days is None:
            return
        self.store.merge(TABLE, intraday_bars(feeds.clean_ticks(days), self.granularities), _replace_bars)
        self.store.drop_staging()


def start_bar_stream(
    spark: SparkSession,
    source: str,
    store: Store,
    checkpoint: str,
    granularities=(15, 120),
    available_now: bool = True,
    trigger_interval: str = "15 minutes",
    name: str | None = None,
) -> StreamingQuery:
    """Start the bar stream over the Parquet print files arriving in ``source``.

    ``available_now`` processes what has arrived and stops (a scheduled
    catch-up run); otherwise the query keeps running on ``trigger_interval``.
    Either way it resumes from ``checkpoint``.
    """
    prints = spark.readStream.schema(TICK_SCHEMA).parquet(source)
    w = prints.writeStream.option("checkpointLocation", checkpoint)
    w = w.foreachBatch(BarSink(store, granularities, checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger_interval)
    return (w.queryName(name) if name else w).start()


def live_bars(store: Store) -> DataFrame:
    """The bar table the stream keeps current."""
    return store.read(TABLE).select(*BAR_COLUMNS)
