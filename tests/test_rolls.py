"""Rolls, back-adjusted series, gaps in closes and schedule checks on small written-out cases."""

from __future__ import annotations

import datetime as dt

import pytest

from contango.operators import rolls
from contango.operators.refresh import differing_closes
from contango.plans.coverage import missing_closes

D = dt.date


def closes(spark, rows):
    return spark.createDataFrame(rows, "contract string, log_s date, close double")


def test_back_adjusted_changes_are_the_held_contracts(spark):
    # Made-up closes: B takes over from A on Wednesday, when A stands at 12 and B at 15.
    days = [D(2026, 6, d) for d in (1, 2, 3, 4)]
    gaps = spark.createDataFrame(
        [("S", "A", 2, days[0], D(2026, 6, 9), None, None), ("S", "B", 3, days[1], D(2026, 7, 9), days[2], 3.0),
         ("S", "C", 4, D(2026, 7, 1), D(2026, 8, 9), None, None)],
        "security string, incoming string, position int, from_date date, to_date date, shared_date date, gap double",
    )
    prices = closes(spark, [("A", d, c) for d, c in zip(days, (10.0, 11.0, 12.0, 13.0))] + [("B", days[2], 15.0), ("B", days[3], 16.0)])
    adjusted = rolls.back_adjusted_series(gaps, prices)
    got = sorted(tuple(r)[1:] for r in adjusted.collect())
    assert got == [(days[0], "A", 10.0, 13.0, 0), (days[1], "A", 11.0, 14.0, 0), (days[2], "B", 15.0, 15.0, 0), (days[3], "B", 16.0, 16.0, 0)]

    front = {(r.field, r.log_s): r.value for r in rolls.front_series(adjusted).collect()}
    assert [front["close", d] for d in days] == [10.0, 11.0, 15.0, 16.0]
    assert front["return", days[0]] is None
    assert [front["return", d] for d in days[1:]] == pytest.approx([0.1, 1 / 11, 1 / 15])


def test_roll_gap_on_first_shared_date(spark):
    contracts = spark.createDataFrame(
        [("A", "S", D(2026, 6, 15)), ("B", "S", D(2026, 7, 15)), ("C", "S", D(2026, 8, 14)), ("N", "S", None)],
        "contract string, security string, expiration date",
    )
    # A's last ten days: it rolls from 2026-06-05 to 2026-06-10; on the 5th B has a zero close.
    prices = closes(
        spark,
        [("A", D(2026, 6, 5), 10.0), ("B", D(2026, 6, 5), 0.0), ("A", D(2026, 6, 8), 11.0), ("B", D(2026, 6, 8), -2.0),
         ("A", D(2026, 6, 9), 12.0), ("B", D(2026, 6, 9), 14.0)],
    )
    got = {r.incoming: r for r in rolls.roll_gaps(rolls.contract_rolls(contracts), rolls.usable_closes(prices)).collect()}
    assert set(got) == {"B", "C"} and got["B"].outgoing == "A"
    assert (got["B"].shared_date, got["B"].outgoing_close, got["B"].incoming_close, got["B"].gap) == (D(2026, 6, 8), 11.0, -2.0, -13.0)
    assert got["C"].shared_date is None and got["C"].gap is None


def test_schedule_check_respects_holidays(spark):
    contracts = spark.createDataFrame(
        [("A", "S", D(2024, 3, 1)), ("B", "S", D(2024, 4, 3)), ("C", "S", D(2024, 5, 3)), ("D", "S", D(2024, 6, 3))],
        "contract string, security string, expiration date",
    )
    holidays = spark.createDataFrame([("S", D(2024, 3, 29)), ("S", D(2024, 4, 1)), ("S", D(2024, 4, 1))], "security string, holiday date")
    listed = spark.createDataFrame(
        [("B", D(2024, 2, 22), D(2024, 3, 27)), ("B", D(2024, 2, 22), D(2024, 3, 27)), ("C", D(2024, 1, 1), D(2024, 1, 2)),
         ("X", D(2024, 1, 1), D(2024, 1, 2))],
        "contract string, from_date date, to_date date",
    )
    got = {r.contract: r for r in rolls.roll_schedule_check(listed, contracts, holidays).collect()}
    assert {k: r.finding for k, r in got.items()} == {"B": "same", "C": "differs", "D": "unlisted", "X": "unexpected"}
    assert got["B"].expected_to == D(2024, 3, 27)


def test_gap_over_weekend_and_holiday(spark):
    # Thursday, then Wednesday; Friday is a holiday.  B's only close is its last expected day.
    stored = spark.createDataFrame(
        [("S", "A", D(2026, 7, 2), 1.0), ("S", "A", D(2026, 7, 8), 1.0), ("S", "B", D(2026, 7, 8), 1.0)],
        "security string, contract string, log_s date, close double",
    )
    windows = spark.createDataFrame([("S", "A", D(2026, 7, 8)), ("S", "B", D(2026, 7, 8))], "security string, contract string, expiry date")
    holidays = spark.createDataFrame([("S", D(2026, 7, 3))], "security string, holiday date")
    got = [tuple(r) for r in missing_closes(stored, windows, holidays, D(2026, 11, 30)).collect()]
    assert got == [("S", "A", D(2026, 7, 6), D(2026, 7, 7), 2)]


def test_differing_closes(spark):
    schema = "security string, contract string, log_s date, close double"
    a, b, c = D(2026, 7, 1), D(2026, 7, 2), D(2026, 7, 3)
    stored = spark.createDataFrame([("S", "A", a, 1.0), ("S", "A", b, 2.0)], schema)
    rebuilt = spark.createDataFrame([("S", "A", a, 1.0), ("S", "A", b, 2.5), ("S", "A", c, 3.0)], schema)
    assert sorted(tuple(r) for r in differing_closes(stored, rebuilt).collect()) == [("S", "A", b, 2.0, 2.5), ("S", "A", c, None, 3.0)]
