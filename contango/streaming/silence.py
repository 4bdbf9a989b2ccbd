"""Alerts for contracts that stop printing, from keyed state with timers.

Each contract keeps the arrival of its last print and a timer.  When the stream's
watermark passes the timer, the contract has been silent for too long and an alert is
raised while the silence lasts; the next print closes it.  Only arrival times matter,
so replays change nothing.  Prints must come in the order of their arrival.

Every micro-batch writes its events to a partition of its own, and state and progress
are in the stream's checkpoint.  A batch that runs again after a restart replaces its
own events, so no alert is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from contango.functions.buckets import utc_date
from contango.operators.joins import small_side
from contango.sources.store import Store
from contango.streaming.schemas import TICK_SCHEMA

TABLE = "live_silences"
EVENTS = "contract string, silent_since long, resumed_at long"


def long_gaps(times: Iterable[np.ndarray], last: int | None, limit: int) -> tuple[list[tuple[int, int]], int]:
    """Gaps of more than ``limit`` between successive times, from ``last`` on, and the latest time.

    Times come in any order and in pieces.  No such gap lies within an aligned
    stretch of ``limit``, so only the ends of each stretch are kept.
    """
    ends: dict[int, tuple[int, int]] = {}
    for piece in times:
        for slot, group in pd.Series(piece).groupby(piece // limit):
            lo, hi = ends.get(slot, (group.min(), group.max()))
            ends[slot] = (min(lo, int(group.min())), max(hi, int(group.max())))
    found = []
    for _, (lo, hi) in sorted(ends.items()):
        if last is not None and lo - last > limit:
            found.append((last, int(lo)))
        last = int(hi) if last is None else max(last, int(hi))
    return found, last


def silence_watcher(limit: int):
    """The state function: events of one contract in one micro-batch, for a limit in microseconds."""

    def watch(key: tuple, prints: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (last,) = state.get if state.exists else (None,)
        if state.hasTimedOut:
            events = [(last, None)]  # silent now; the next print will tell until when
        else:
            events, last = long_gaps((p["arrival"].to_numpy() for p in prints), last, limit)
            state.update((last,))
            state.setTimeoutTimestamp(max((last + limit) // 1000, state.getCurrentWatermarkMs() + 1))
        if events:
            silent_since, resumed_at = (pd.array(column, dtype="Int64") for column in zip(*events))
            yield pd.DataFrame({"contract": key[0], "silent_since": silent_since, "resumed_at": resumed_at})

    return watch


def start_silence_stream(
    spark: SparkSession, source: str, store: Store, checkpoint: str, hours: int = 96, available_now: bool = True
) -> StreamingQuery:
    """Watch the Parquet print files arriving in ``source`` for contracts silent for more than ``hours``.

    ``available_now`` processes what has arrived and stops; otherwise the query keeps running.
    """

    def write(events: DataFrame, batch_id: int) -> None:
        store.write(TABLE, events.withColumn("batch_id", F.lit(batch_id).cast("long")), replace_partitions=True)

    prints = spark.readStream.schema(TICK_SCHEMA).parquet(source).select("contract", "ingest_ts").withWatermark("ingest_ts", "0 seconds")
    arrivals = prints.select("contract", "ingest_ts", F.unix_micros("ingest_ts").alias("arrival"))
    events = arrivals.groupBy("contract").applyInPandasWithState(
        silence_watcher(hours * 3_600_000_000), EVENTS, "last long", "append", GroupStateTimeout.EventTimeTimeout
    )
    w = events.writeStream.option("checkpointLocation", checkpoint).outputMode("append").foreachBatch(write)
    return (w.trigger(availableNow=True) if available_now else w).start()


def silence_alerts(store: Store, securities: DataFrame, hours: int = 96) -> DataFrame:
    """Alerts so far, one per silence: (contract, silent_since, alert_at, resumed_at); ``resumed_at`` is null while it lasts.

    Alerts dated after the contract's latest expiry in the catalog are left out.
    """
    events = store.read(TABLE, schema=f"{EVENTS}, batch_id long")
    # A silence that raised an alert and then ended has two events.
    silences = events.groupBy("contract", "silent_since").agg(F.max("resumed_at").alias("resumed_at"))
    expiries = securities.select(F.inline("expiry_map")).groupBy("contract").agg(F.max("expiry").alias("expiry"))
    found = silences.join(small_side(expiries, "expiries"), "contract", "left").select(
        "contract",
        F.timestamp_micros("silent_since").alias("silent_since"),
        F.timestamp_micros(F.col("silent_since") + hours * 3_600_000_000).alias("alert_at"),
        F.timestamp_micros("resumed_at").alias("resumed_at"),
        "expiry",
    )
    return found.where(F.col("expiry").isNull() | (utc_date("alert_at") <= F.col("expiry"))).drop("expiry")
