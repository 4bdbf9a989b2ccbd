"""The streams: late prints, replays, corrections and restarts from the checkpoint.

The prints and quotes here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from contango.operators import bars
from contango.session import new_run_dir
from contango.sources import feeds
from contango.sources.store import Store
from contango.streaming import bars as bar_stream
from contango.streaming import quotes as quote_stream
from contango.streaming.schemas import QUOTE_SCHEMA, TICK_SCHEMA

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def tick(i, contract, trade, value, volume, ingest):
    return (i, "S_X", contract, trade, value, volume, ingest)


def quote(log_s, close, volume, revised):
    return ("C1_X", "S_X", log_s, None, None, None, close, volume, None, None, None, revised)


def test_bar_stream_counts_late_prints_and_replays_once(spark):
    source = new_run_dir(spark, "test-ticks-src")
    checkpoint = new_run_dir(spark, "test-ticks-ckpt")
    store = Store.fresh(spark, "test-live-bars")
    arrivals = [
        [
            tick(1, "C1_X", ts(2026, 6, 1, 9, 1), 10.0, 1.0, ts(2026, 6, 1, 9, 1)),
            tick(2, "C1_X", ts(2026, 6, 1, 9, 5), 20.0, 3.0, ts(2026, 6, 1, 9, 5)),
            tick(3, "C1_X", ts(2026, 6, 1, 9, 6), float("nan"), 3.0, ts(2026, 6, 1, 9, 6)),
        ],
        [
            tick(1, "C1_X", ts(2026, 6, 1, 9, 1), 10.0, 1.0, ts(2026, 6, 1, 9, 1)),  # replay
            tick(4, "C1_X", ts(2026, 6, 1, 9, 7), 30.0, None, ts(2026, 6, 9, 8)),  # eight days late
            tick(5, "C2_X", ts(2026, 6, 9, 23, 59), 5.0, 2.0, ts(2026, 6, 9, 23, 59)),
        ],
        [],  # a restart with nothing new
    ]
    seen = []
    for rows in arrivals:
        if rows:
            spark.createDataFrame(rows, TICK_SCHEMA).write.mode("append").parquet(source)
            seen += rows
        bar_stream.start_bar_stream(spark, source, store, checkpoint).awaitTermination()
    got = bar_stream.live_bars(store)
    want = bars.intraday_bars(feeds.clean_ticks(spark.createDataFrame(seen, TICK_SCHEMA)), (15, 120))
    assert got.count() == want.count() == 4
    assert got.exceptAll(want).count() == 0
    r = got.where("contract = 'C1_X' AND granularity = 15").first()
    assert (r.twap, r.vwap, r.volume) == (20.0, 17.5, 4)


def test_quote_stream_applies_corrections_as_upserts(spark):
    source = new_run_dir(spark, "test-quotes-src")
    checkpoint = new_run_dir(spark, "test-quotes-ckpt")
    store = Store.fresh(spark, "test-live-prices")
    arrivals = [
        [quote("2026-06-01", 5.0, 1.0, ts(2026, 6, 1)), quote("2026-06-02", 6.0, 1.0, ts(2026, 6, 2)),
         quote("2026-13-01", 1.0, 1.0, ts(2026, 6, 2))],
        [quote("2026-06-01", 7.0, 2.0, ts(2026, 7, 1)),  # correction
         quote("2026-06-02", 9.0, 9.0, ts(2026, 5, 1)),  # an older revision arriving late
         quote("2026-06-01", 7.0, 2.0, ts(2026, 7, 1))],  # exact repeat
        [],
    ]
    seen = []
    for rows in arrivals:
        if rows:
            spark.createDataFrame(rows, QUOTE_SCHEMA).write.mode("append").parquet(source)
            seen += rows
        quote_stream.start_quote_stream(spark, source, store, checkpoint).awaitTermination()
    got = {(r.log_s.isoformat(), r.close, r.volume) for r in quote_stream.live_prices(store).collect()}
    assert got == {("2026-06-01", 7.0, 2.0), ("2026-06-02", 6.0, 1.0)}
    batch = feeds.daily_price_table(spark.createDataFrame(seen, QUOTE_SCHEMA))
    assert quote_stream.live_prices(store).exceptAll(batch).count() == 0
    assert store.read(quote_stream.QUARANTINE).count() == 1


def test_bar_stream_loses_no_print_however_late_or_wrongly_dated(spark):
    source = new_run_dir(spark, "test-late-src")
    checkpoint = new_run_dir(spark, "test-late-ckpt")
    store = Store.fresh(spark, "test-late-bars")
    rows = [
        tick(1, "C1_X", ts(2026, 6, 10, 9), 1.0, 1.0, ts(2026, 6, 10, 9)),
        tick(2, "C1_X", ts(2027, 6, 10, 9), 2.0, 1.0, ts(2026, 6, 10, 10)),  # dated a year ahead
        tick(3, "C1_X", ts(2026, 6, 10, 9, 1), 3.0, 1.0, ts(2026, 6, 10, 11)),
        tick(4, "C1_X", ts(2026, 5, 10, 9), 4.0, 1.0, ts(2026, 6, 10, 12)),  # a month late
    ]
    for row in rows:
        spark.createDataFrame([row], TICK_SCHEMA).write.mode("append").parquet(source)
        bar_stream.start_bar_stream(spark, source, store, checkpoint, (15,)).awaitTermination()
    got = {(r.log_s, r.twap, r.volume) for r in bar_stream.live_bars(store).collect()}
    assert got == {(dt.date(2026, 6, 10), 2.0, 2), (dt.date(2027, 6, 10), 2.0, 1), (dt.date(2026, 5, 10), 4.0, 1)}


def test_replaying_a_micro_batch_changes_nothing(spark):
    store = Store.fresh(spark, "test-replay")
    quotes = spark.createDataFrame(
        [quote("2026-06-01", 5.0, 1.0, ts(2026, 6, 1)), quote("2026-06-02", 6.0, 1.0, ts(2026, 6, 2)),
         quote("bad-date", 1.0, 1.0, ts(2026, 6, 2))],
        QUOTE_SCHEMA,
    )
    sink = quote_stream.QuoteSink(store)
    sink(quotes, 7)
    first = sorted(map(tuple, quote_stream.live_prices(store).collect()))
    sink(quotes, 7)  # the same batch again, as after a restart
    assert sorted(map(tuple, quote_stream.live_prices(store).collect())) == first
    assert store.read(quote_stream.QUARANTINE).count() == 1

    prints = spark.createDataFrame(
        [tick(1, "C1_X", ts(2026, 6, 1, 9, 1), 10.0, 1.0, ts(2026, 6, 1, 9, 1))], TICK_SCHEMA
    )
    bar_sink = bar_stream.BarSink(store, (15,))
    bar_sink(prints, 3)
    once = sorted(map(tuple, bar_stream.live_bars(store).collect()))
    bar_sink(prints, 3)
    assert sorted(map(tuple, bar_stream.live_bars(store).collect())) == once and len(once) == 1


def test_silence_alert_is_raised_closed_and_not_repeated(spark, tmp_path):
    from contango.streaming import silence

    store, source = Store(spark, str(tmp_path / "store")), str(tmp_path / "source")

    def day(n, hour=12):
        return dt.datetime(2026, 6, n, hour, tzinfo=dt.timezone.utc)

    expiries = [("S", [("A", None), ("B", dt.date(2026, 6, 12))])]
    securities = spark.createDataFrame(expiries, "security string, expiry_map array<struct<contract string, expiry date>>")

    def arrive(*prints):
        rows = [(k, "S", c, t, None, 1.0, t) for k, (c, t) in enumerate(prints)]
        spark.createDataFrame(rows, TICK_SCHEMA).write.mode("append").parquet(source)
        return found()

    def found():
        silence.start_silence_stream(spark, source, store, str(tmp_path / "checkpoint")).awaitTermination()
        rows = silence.silence_alerts(store, securities).orderBy("silent_since").collect()
        return [(r.contract, r.silent_since.day, r.alert_at.day, r.resumed_at and r.resumed_at.day) for r in rows]

    assert arrive(("A", day(1)), ("A", day(3)), ("B", day(5))) == []
    assert arrive(("B", day(7)), ("B", day(7, 13))) == [("A", 3, 7, None)]  # still silent
    assert found() == [("A", 3, 7, None)]  # a restart without new prints
    assert arrive(("A", day(9)), ("A", day(9))) == [("A", 3, 7, 9)]
    assert arrive(("A", day(20))) == [("A", 3, 7, 9), ("B", 7, 11, None), ("A", 9, 13, 20)]
