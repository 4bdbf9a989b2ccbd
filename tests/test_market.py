"""Worked cases of prints set against closes and volumes."""

from __future__ import annotations

import datetime as dt
from functools import partial

import numpy as np
import pandas as pd
import pytest

from contango.operators import activity, asof, curve, history, reconcile, rolls, sessions, spreads, volume_bars
from contango.operators.joins import small_side
from contango.plans import market
from contango.sources import feeds
from tests.conftest import data_dir, duck_for

D = dt.date
PRINTS = "tick_id long, security string, contract string, ts timestamp, value double, volume double"


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 6, day, hour, minute, tzinfo=dt.timezone.utc)


def test_last_value_before_a_date(spark):
    closes = spark.createDataFrame(
        [("C", D(2026, 6, 4), 10.0), ("C", D(2026, 6, 8), 11.0), ("X", D(2026, 6, 1), 5.0)], "contract string, log_s date, close double"
    )
    asked = [("C", D(2026, 6, 8)), ("C", D(2026, 6, 9)), ("C", D(2027, 6, 9)), ("C", D(2026, 6, 4)), ("Y", D(2026, 6, 9))]
    days = spark.createDataFrame(asked, "contract string, log_s date")
    found = asof.last_values_before(days, closes, "contract", "log_s").collect()
    got = {(r.contract, r.log_s): r["last"] and (r["last"].log_s, r["last"].close) for r in found}
    assert got == dict(zip(asked, [(D(2026, 6, 4), 10.0), (D(2026, 6, 8), 11.0), (D(2026, 6, 8), 11.0), None, None]))


def test_closes_against_prints(spark):
    rows = [(1, "S", "C", at(1, 9), 10.0, 1.0), (2, "S", "C", at(1, 23, 59), 12.0, 1.0), (3, "S", "C", at(2, 0), 9.0, 1.0)]
    rows += [rows[0], (4, "S", "D", at(1, 9), -2.0, None)]
    closes = spark.createDataFrame(
        [("C", D(2026, 6, 1), 12.0), ("C", D(2026, 6, 2), 9.5), ("D", D(2026, 6, 2), -1.0)], "contract string, log_s date, close double"
    )
    found = reconcile.reconcile_closes(closes, reconcile.daily_ranges(spark.createDataFrame(rows, PRINTS))).collect()
    assert {(r.contract, r.log_s.day): (r.close, r.n_prints, r.low, r.high, r.finding) for r in found} == {
        ("C", 1): (12, 2, 10, 12, "inside"), ("C", 2): (9.5, 1, 9, 9, "outside"),
        ("D", 1): (None, 1, -2, -2, "no_close"), ("D", 2): (-1, 0, None, None, "no_prints"),
    }


def test_curve_steps_over_a_contract_without_a_close(spark):
    day = D(2026, 6, 1)
    names = [("S", c, day + dt.timedelta(n)) for c, n in (("Z", 10), ("B", 40), ("A", 71), ("C", 71), ("X", -1))]
    closes = [("S", "Z", day, 70.0), ("S", "A", day, 72.0), ("S", "C", day, -1.0), ("S", "X", day, 5.0), ("S", "B", D(2026, 6, 2), 1.0)]
    found = curve.futures_curve(
        spark.createDataFrame(closes, "security string, contract string, log_s date, close double"),
        spark.createDataFrame(names, "security string, contract string, expiry date"),
    ).collect()
    assert sorted((r.position, r.contract, r.days_to_expiry, r.step) for r in found if r.log_s == day) == [
        (1, "Z", 10, None), (2, "A", 71, 2), (3, "C", 71, -73)
    ]


def test_history_tells_what_was_known(spark):
    """At any time, the history holds what the daily price table would have been."""
    quotes = spark.read.parquet(f"{data_dir('odd')}/daily_quotes.parquet")
    kept = history.price_history(feeds.parsed_quotes(quotes)).cache()
    times = quotes.selectExpr("percentile_approx(revised_at, array(0.0, 0.3, 0.9, 1.0))").first()[0]
    for t in times:
        want = feeds.daily_price_table(quotes.where(quotes.revised_at <= t))
        got = history.known_at(kept, t)
        assert got.count() == want.count() > 0 and got.exceptAll(want).isEmpty()
    kept.unpersist()


def test_volume_bars_split_no_print(spark):
    lots = [4.0, 7.9, 0.0, 9.0, 25.0, 1.0]
    rows = [(k, "S", "C", at(1 + k, 10), float(k), v) for k, v in enumerate(lots)]
    rows += rows[3:5]  # replays
    rows += [(20, "S", "N", at(1, 9), 3.0, None), (21, "S", "N", at(1, 9), 5.0, -4.0), (22, "S", "N", at(1, 9), 7.0, float("nan"))]
    running = volume_bars.hourly_running_lots(spark.createDataFrame(rows, PRINTS))
    got = {(r.contract, r.bar): r for r in volume_bars.volume_bars(running, 10).collect()}
    assert {k: (r.n_prints, r.volume) for k, r in got.items()} == {
        ("C", 0): (2, 11), ("C", 1): (2, 9), ("C", 2): (1, 25), ("C", 4): (1, 1), ("N", 0): (3, 0)
    }
    assert (got["C", 0].twap, got["C", 0].vwap) == (0.5, 7 / 11)
    assert got["N", 0].twap == 5 and got["N", 0].vwap is None


def test_volume_bars_hold_no_print_twice(spark, monkeypatch):
    """Replays are found in the order of the running sum, and many hours are joined without sorting the prints."""
    rows = [(k, "S", "C", at(1, hour), float(k), 4.0) for hour in (9, 10) for k in range(3 * hour, 3 * hour + 3)]
    rows += [*rows, *rows[1:3], (26, "S", "C", at(1, 8), 1.0, 9.0)]  # replays, between prints of the same time
    running = volume_bars.hourly_running_lots(spark.createDataFrame(rows, PRINTS))
    plan = running._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan
    found = sorted((r.ts.hour, r.tick_id, r.before) for r in running.collect())
    assert found == [(8, 26, 0), (9, 27, 0), (9, 28, 4), (9, 29, 8), (10, 30, 0), (10, 31, 4), (10, 32, 8)]

    monkeypatch.setattr(volume_bars, "small_side", partial(small_side, limit=0))
    bars = volume_bars.volume_bars(running, 10)
    plan = bars._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert {r.bar: (r.n_prints, r.volume) for r in bars.collect()} == {0: (2, 13), 1: (2, 8), 2: (3, 12)}


def test_activity_adds_up_at_every_level(spark):
    rows = [(1, "S", "C", at(1, 9), 10.0, 2.0), (2, "S", "C", dt.datetime(2026, 7, 1), 20.0, 1.0), (3, "T", "E", at(2, 9), -1.0, None)]
    found = activity.activity_report(spark.createDataFrame(rows, PRINTS)).collect()
    got = {(r.level, r.security, r.contract, r.month): (r.n_prints, r.volume, r.turnover) for r in found}
    assert got["contract", "S", "C", None] == (2, 3, 40) and got["month", None, None, D(2026, 6, 1)] == (2, 2, 20)
    for level in activity.LEVELS:
        assert tuple(map(sum, zip(*[v for k, v in got.items() if k[0] == level]))) == (3, 3, 40)


def test_a_late_print_joins_sessions(spark):
    def found(*times):
        rows = [(k, "S", "C" if k % 2 else "D", t, 1.0, 2.5) for k, t in enumerate(times)]
        stretches = sessions.activity_by_stretch(spark.createDataFrame(rows, PRINTS))
        out = sessions.trading_sessions(stretches).orderBy("session_start").collect()
        return [(r.session_start.strftime("%H:%M"), r.session_end.strftime("%H:%M"), r.n_prints, r.volume) for r in out]

    on_time = at(1, 10), at(1, 10, 50), at(1, 12, 10)
    assert found(*on_time) == [("10:00", "10:50", 2, 5), ("12:10", "12:10", 1, 2)]
    assert found(*on_time, at(1, 11, 30)) == [("10:00", "12:10", 4, 10)]
    assert len(found(at(1, 23, 30), at(2, 0, 29), at(2, 1, 29))) == 2  # past midnight; a pause of exactly an hour ends it


def test_overlapping_contracts(spark):
    rows = [("S", "A", D(2026, 3, 10), D(2026, 3, 1), D(2026, 3, 10)), ("S", "B", D(2026, 6, 1), D(2026, 3, 10), D(2026, 6, 20)),
            ("S", "C", D(2026, 6, 1), D(2026, 3, 11), D(2026, 6, 20)), ("T", "E", D(2026, 6, 1), D(2026, 1, 1), D(2026, 6, 20))]
    windows = spark.createDataFrame(rows, "security string, contract string, expiry date, start_date date, end_date date")
    closes = spark.createDataFrame(
        [("B", D(2026, 4, 1), 10.0), ("C", D(2026, 4, 1), 12.0), ("B", D(2026, 4, 2), 9.0)], "contract string, log_s date, close double"
    )
    got = {(r.near, r.far): (r.overlap_days, r.shared_closes, r.mean_spread)
           for r in spreads.calendar_spreads(spreads.overlapping_contracts(windows), closes).collect()}
    assert got == {("A", "B"): (1, 0, None), ("B", "C"): (102, 1, 2.0)}


def test_rolling_volatility(spark):
    days = [D(2026, 6, 1), D(2026, 6, 2), D(2026, 6, 30), D(2026, 7, 1)]
    adjusted = spark.createDataFrame([("S", d, "A" if k < 2 else "B") for k, d in enumerate(days)], "security string, log_s date, contract string")
    returns = spark.createDataFrame([("S", d, r) for d, r in zip(days, [None, 0.01, 0.03, 0.5])], "security string, log_s date, value double")
    volumes = spark.createDataFrame(
        [("A", days[0], 100.0), ("A", days[1], None), ("B", days[2], 300.0), ("B", days[0], 9e9)], "contract string, log_s date, volume double"
    )
    got = {r.log_s: r for r in rolls.rolling_volatility(adjusted, returns, volumes).collect()}
    r = got[days[2]]
    assert (r.n_returns, round(r.volatility, 7), r.average_volume) == (2, 0.0141421, 200)
    assert got[days[1]].volatility is None and (got[days[3]].n_returns, got[days[3]].average_volume) == (3, 300)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_size_quantiles_stay_within_their_error(spark, folder):
    base = data_dir(folder)
    got = {(r.security, r.month): r for r in market.trade_size_quantiles_job(spark, base).collect()}
    want = duck_for(base).execute(market.TRADE_SIZES_SQL).df()
    assert len(got) == len(want)
    for _, row in want.iterrows():
        found, sizes = got[row.security, pd.Timestamp(row.month).date()], np.array(row.sizes)
        assert found.n_prints == len(sizes) and found.p50 <= found.p90 <= found.p99
        for q, v in ((0.5, found.p50), (0.9, found.p90), (0.99, found.p99)):
            assert (sizes <= v).sum() >= (q - 0.01) * len(sizes) and (sizes < v).sum() <= (q + 0.01) * len(sizes)
            assert sizes[0] <= v <= sizes[-1]
