"""Worked cases: each operator on a few rows with the result spelled out."""

from __future__ import annotations

import datetime as dt

import pytest

from contango.operators import audit, bars, catalog, closes, continuous, normalize, refresh, settings
from contango.sources import feeds

D = dt.date
UTC = dt.timezone.utc
TICKS = "tick_id long, security string, contract string, ts timestamp, value double, volume double"


def at(*a):
    return dt.datetime(*a, tzinfo=UTC)


def test_bar_table(spark):
    rows = [
        (1, at(2024, 1, 2, 0, 0), 10.0, 1.0),
        (2, at(2024, 1, 2, 0, 14), 20.0, 3.0),
        (3, at(2024, 1, 2, 0, 15), 30.0, 0.0),
        (4, at(2024, 1, 2, 0, 30), 40.0, None),
        (5, at(2024, 1, 2, 0, 45), None, 9.0),
        (6, at(2024, 1, 2, 0, 46), float("nan"), 9.0),
        (7, at(2024, 1, 2, 23, 59), 50.0, 2.5),
        (8, at(2024, 1, 3, 0, 0), 0.0, 2.0),
    ]
    t = feeds.clean_ticks(spark.createDataFrame([(i, "S", "C", ts, v, w) for i, ts, v, w in rows], TICKS))
    got = {(r.log_s, r.bucket): (r.twap, r.vwap, r.volume) for r in bars.intraday_bars(t, (15,)).collect()}
    assert got == {
        (D(2024, 1, 2), 0): (15.0, 17.5, 4),
        (D(2024, 1, 2), 1): (30.0, None, 0),
        (D(2024, 1, 2), 2): (40.0, None, None),
        (D(2024, 1, 2), 95): (50.0, 50.0, 2),
        (D(2024, 1, 3), 0): (0.0, 0.0, 2),
    }
    b120 = {(r.log_s, r.bucket): (r.twap, r.vwap, r.volume) for r in bars.intraday_bars(t, (120,)).collect()}
    assert b120[(D(2024, 1, 2), 0)] == (25.0, 17.5, 4)


def test_audit_boundaries(spark):
    life = spark.createDataFrame(
        [("S", "C", D(2024, 3, 15), D(2023, 3, 15))], "security string, contract string, expiry date, inception date"
    )
    aligned = spark.createDataFrame(
        [("C", D(2014, 5, 23), 1.0, 1.0), ("C", D(2014, 5, 26), 1.0, 1.0),
         ("C", D(2033, 1, 5), 1.0, None), ("C", D(2033, 1, 4), 1.0, None)],
        "contract string, log_s date, close double, volume double",
    )
    got = {r.finding: r.n_rows for r in audit.lifetime_findings(aligned, life).collect()}
    assert got == {"too_old": 1, "before_inception": 1, "too_recent": 1, "after_expiry": 1}
    rows = {r.log_s: r for r in audit.classified(aligned, life).collect()}
    assert rows[D(2014, 5, 23)].too_old and rows[D(2014, 5, 26)].before_inception
    assert rows[D(2033, 1, 5)].too_recent and rows[D(2033, 1, 4)].after_expiry


def test_stitch_overlap_and_repeated_window(spark):
    c = spark.createDataFrame(
        [("AG24", "A", D(2024, 2, 15)), ("AH24", "A", D(2024, 3, 15)), ("AJ24", "A", D(2024, 4, 18))],
        "contract string, security string, expiration date",
    )
    sched = continuous.roll_schedule(c)
    prices = spark.createDataFrame(
        [("AH24", D(2024, 3, 8), 1.0), ("AJ24", D(2024, 3, 8), 2.0), ("AG24", D(2024, 3, 8), 3.0)],
        "contract string, log_s date, close double",
    )
    got = sorted((r.contract, r.close) for r in continuous.stitch(prices, sched).collect())
    assert got == [("AH24", 1.0), ("AJ24", 2.0)]
    twice = sched.unionByName(sched)
    assert continuous.stitch(prices, twice).count() == 2


def test_refresh_thresholds(spark):
    w = spark.createDataFrame(
        [("S", "E1", D(2023, 1, 1), D(2024, 3, 15)), ("S", "E2", D(2023, 1, 1), D(2024, 3, 18))],
        "security string, contract string, start_date date, end_date date",
    )
    resolved = spark.createDataFrame([("S", 35)], "security string, correction_days long")
    with_progress = spark.createDataFrame([("S", D(2024, 4, 18))], "security string, current_through date")
    plan = refresh.refresh_plan(with_progress, w, resolved, D(2024, 4, 22)).collect()
    assert [(r.contract, r.threshold) for r in plan] == [("E2", D(2024, 3, 18))]
    first = spark.createDataFrame([("S", None)], "security string, current_through date")
    assert sorted(r.contract for r in refresh.refresh_plan(first, w, resolved, D(2024, 4, 22)).collect()) == ["E1", "E2"]


def test_upsert_replaces_the_fresh_span(spark):
    stored = spark.createDataFrame(
        [("S", "C", D(2024, 1, d), float(d)) for d in range(1, 6)], "security string, contract string, log_s date, close double"
    )
    fresh = spark.createDataFrame([("S", "C", D(2024, 1, 3), 30.0), ("S", "C", D(2024, 1, 5), 50.0)], stored.schema)
    got = sorted((r.log_s.day, r.close) for r in refresh.upsert_series(stored, fresh, ["contract"]).collect())
    assert got == [(1, 1.0), (2, 2.0), (3, 30.0), (5, 50.0)]
    restarting = spark.createDataFrame([("S",)], "security string")
    got = sorted(r.log_s.day for r in refresh.upsert_series(stored, fresh, ["contract"], restarting).collect())
    assert got == [3, 5]


def test_progress_with_intraday_stage_off(spark):
    progress = spark.createDataFrame([("S", D(2024, 4, 1), None)], "security string, current_through date, intraday boolean")
    stale = spark.createDataFrame([("S", D(2024, 4, 1))], "security string, current_through date")
    with_bars = spark.createDataFrame([("S",)], "security string")
    (off,) = refresh.advance_progress(progress, stale, with_bars, D(2024, 4, 22), intraday=False).collect()
    assert off.current_through == D(2024, 4, 1) and off.intraday is None
    (on,) = refresh.advance_progress(progress, stale, with_bars, D(2024, 4, 22)).collect()
    assert on.current_through == D(2024, 4, 19) and on.intraday is True


SHEET = "contract string, security string, expiration date, inception date"
QUOTES = "security string, contract string, log_s date, open double, close double, volume double, high double, low double, open_interest double"


def quote(contract, day, close, volume=None):
    return ("feed", contract, day, None, close, volume, None, None, None)


def test_dimensions_and_price_fact(spark):
    """Ids follow byte order of securities, then expiration with missing ones last, then names."""
    rows = [("b2", "b", D(2024, 6, 1), None), ("b1", "b", None, None), ("Z1", "Z", D(2024, 3, 1), D(2023, 1, 2)), ("b3", "b", D(2024, 6, 1), None)]
    sheet = spark.createDataFrame(rows + rows[:1] + [("n1", None, None, None)], SHEET)
    securities = normalize.build_security_dim(sheet)
    assert {r.security: r.security_id for r in securities.collect()} == {"Z": 1, "b": 2}
    contracts = normalize.build_contract_dim(spark.createDataFrame(rows, SHEET), securities)
    assert {r.contract: (r.contract_id, r.security_id) for r in contracts.collect()} == {"Z1": (1, 1), "b2": (2, 2), "b3": (3, 2), "b1": (4, 2)}

    quotes = [quote("b1", D(2024, 1, 2), 1.0), quote("Z1", D(2024, 1, 2), 2.0), quote("Z1", D(2023, 12, 29), None, 5.0), quote("other", D(2024, 1, 2), 9.0)]
    fact = normalize.build_price_fact(spark.createDataFrame(quotes, QUOTES), contracts)
    assert sorted((r.price_id, r.contract_id, r.log_s, r.close, r.volume) for r in fact.collect()) == [
        (1, 1, D(2023, 12, 29), None, 5.0), (2, 1, D(2024, 1, 2), 2.0, None), (3, 4, D(2024, 1, 2), 1.0, None)
    ]
    named = normalize.prices_view(fact, contracts, securities).collect()
    assert {r.price_id: (r.security, r.contract) for r in named} == {1: ("Z", "Z1"), 2: ("Z", "Z1"), 3: ("b", "b1")}


def test_daily_scans(spark):
    friday, saturday, monday = D(2024, 1, 5), D(2024, 1, 6), D(2024, 1, 8)
    rows = [quote("C", friday, 0.0), quote("C", saturday, 1.0, 1.0), quote("C", monday, None, 3.0), quote("D", monday, None), quote("D", D(2024, 1, 9), 1.0)]
    current = spark.createDataFrame(rows, QUOTES)
    scanned = closes.scan_daily(current, friday, monday).collect()
    assert sorted((r.contract, r.log_s, r.close, r.volume) for r in scanned if r.close is not None) == [("C", friday, 0.0, None)]
    assert len(scanned) == 3  # rows without close and volume stay, the weekend goes
    aligned = closes.align_close_volume(current, monday).collect()
    assert sorted((r.contract, r.log_s) for r in aligned) == [("C", friday), ("C", monday)]


def test_catalog_scans_and_missing_data(spark):
    entry = "array<struct<contract:string,expiry:date>>"
    start = "array<struct<contract:string,inception:date>>"
    catalog_rows = [
        ("S", [("S2", D(2024, 6, 1)), ("S1", None), ("S1", D(2024, 3, 1))], [("S2", D(2024, 1, 2))]),
        ("R", [("R1", D(2024, 3, 4))], None),
    ]
    securities = spark.createDataFrame(catalog_rows, f"security string, expiry_map {entry}, inception_map {start}")
    listed = [(r.security, r.contract, r.expiry) for r in catalog.scan_contracts(securities).collect()]
    assert listed == [("R", "R1", D(2024, 3, 4)), ("S", "S1", None), ("S", "S2", D(2024, 6, 1))]
    lifetimes = catalog.explode_contracts(securities)
    assert {r.contract: r.expiry for r in lifetimes.collect()}["S2"] == D(2024, 6, 3)  # a Saturday moves on

    priced = spark.createDataFrame([("S1",), ("S1",), ("R1",)], "contract string")
    found = {(r.security, r.contract, r.finding) for r in audit.missing_findings(securities, lifetimes, priced).collect()}
    assert found == {
        ("S", "S1", "no_expiry"), ("S", "S1", "no_inception"), ("S", "S2", "no_prices"),
        ("R", "R1", "no_inception"), ("R", None, "no_inception_map"),
    }
    excluded = spark.createDataFrame([("S1",), ("S1",), ("s2",), (None,)], "contract string")
    assert {r.contract for r in catalog.drop_bad_contracts(lifetimes, excluded).collect()} == {"S2", "R1"}


def test_settings_views(spark):
    rows = [("S", "bdays", "10"), (None, "bdays", "20"), ("T", "intraday", "True")]
    stored = spark.createDataFrame(rows, "security string, key string, value string")
    assert [tuple(r) for r in settings.view_settings(stored, "S").collect()] == [("bdays", "10")]
    assert [tuple(r) for r in settings.view_settings(stored, defaults_only=True).collect()] == [(None, "bdays", "20")]
    assert settings.view_settings(stored, key="bdays").count() == 2 and settings.view_settings(stored).count() == 3
