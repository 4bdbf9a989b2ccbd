"""The daily price table kept current from the stream of vendor quotes.

Quotes arrive in publication order; a correction of a (contract, log_s)
arrives up to weeks later with a later ``revised_at`` and replaces the
earlier version.  Each micro-batch:

1. parses ``log_s``; rows whose date cannot be read go to a quarantine
   partition named after the batch;
2. keeps the current version of each key within the batch;
3. merges it with the stored versions of the same month partitions, keeping
   per key the version that is current (latest ``revised_at``, then largest
   close), and rewrites only those partitions.

Choosing the current version is a maximum, so it is idempotent and does not
depend on arrival order: a micro-batch replayed after a restart, an exact
repeat or an older revision arriving late changes nothing, and no correction
is lost.  No streaming state is needed; the stored table is the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contango.functions.values import parse_iso_date
from contango.sources import feeds
from contango.sources.store import Store
from contango.streaming.schemas import QUOTE_SCHEMA

TABLE = "live_prices"
QUARANTINE = "live_quarantine_quotes"
PRICE_COLUMNS = ("security", "contract", "log_s", *feeds.MEASURES)


def _keep_current(current: DataFrame, fresh: DataFrame) -> DataFrame:
    return feeds.pick_current(current.unionByName(fresh))


class QuoteSink:
    """``foreachBatch`` sink merging a batch of quotes into the live price table."""

    def __init__(self, store: Store):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = feeds.parsed_quotes(batch)
        unreadable = batch.where(parse_iso_date("log_s").isNull()).withColumn("batch_id", F.lit(batch_id))
        self.store.write(QUARANTINE, unreadable, replace_partitions=True)
        readable = parsed.where(F.col("log_s").isNotNull()).drop("log_s_text")
        fresh = feeds.pick_current(readable).withColumn("log_month", F.trunc("log_s", "month"))
        self.store.merge(TABLE, fresh, _keep_current)
        self.store.drop_staging()


def start_quote_stream(
    spark: SparkSession,
    source: str,
    store: Store,
    checkpoint: str,
    available_now: bool = True,
    trigger_interval: str = "1 minute",
    name: str | None = None,
) -> StreamingQuery:
    """Start the quote stream over the Parquet quote files arriving in ``source``."""
    quotes = spark.readStream.schema(QUOTE_SCHEMA).parquet(source)
    w = quotes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(QuoteSink(store))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger_interval)
    return (w.queryName(name) if name else w).start()


def live_prices(store: Store) -> DataFrame:
    """The daily price table the stream keeps current, as the batch load returns it."""
    return store.read(TABLE).select(*PRICE_COLUMNS)
