"""Trading sessions kept current from the print stream.

Prints arrive up to days late and may be replayed.  Each micro-batch stores its prints,
as the bar stream does, and adds up again the stretches of the security days it touched,
from all their prints with replays removed.  Sessions follow from the stretches, so a
late print joins two sessions or opens one whenever it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contango.functions.buckets import utc_date
from contango.operators.sessions import activity_by_stretch, trading_sessions
from contango.sources import feeds
from contango.sources.store import Store
from contango.streaming.bars import arrival_name, touched_days
from contango.streaming.schemas import TICK_SCHEMA

TABLE = "live_stretches"
KEY = ["security", "stretch"]


def start_session_stream(
    spark: SparkSession, source: str, store: Store, checkpoint: str, minutes: int = 60, available_now: bool = True
) -> StreamingQuery:
    """Keep sessions current from the Parquet print files arriving in ``source``; ``minutes`` must divide a day."""

    def replace(current: DataFrame, fresh: DataFrame) -> DataFrame:
        return current.join(fresh.select(*KEY), KEY, "left_anti").unionByName(fresh)

    def update(batch: DataFrame, batch_id: int) -> None:
        days = touched_days(store, batch, arrival_name(checkpoint, batch_id), "security")
        if days is not None:
            stretches = activity_by_stretch(feeds.clean_ticks(days), minutes)
            store.merge(TABLE, stretches.withColumn("log_s", utc_date("first_ts")), replace)
        store.drop_staging()

    prints = spark.readStream.schema(TICK_SCHEMA).parquet(source)
    w = prints.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    return (w.trigger(availableNow=True) if available_now else w).start()


def live_sessions(store: Store, minutes: int = 60) -> DataFrame:
    """The sessions of all prints that have arrived."""
    return trading_sessions(store.read(TABLE).drop("log_s"), minutes)
