"""Series coverage and the trading calendar on small written-out cases."""

from __future__ import annotations

import datetime as dt

from contango.plans.coverage import security_calendar, series_coverage

D = dt.date


def test_gaps_of_a_series(spark):
    days = [D(2026, 7, 2), D(2026, 7, 3), D(2026, 7, 7)]  # Thursday, Friday, Tuesday
    rows = [("A", "close", d, None) for d in days] + [("B", "close", D(2026, 7, 4), 1.0)]
    df = spark.createDataFrame(rows, "series_key string, field string, log_s date, value double")
    got = {r[0]: tuple(r[2:]) for r in series_coverage(df).collect()}
    assert got["A"] == (days[0], days[-1], 3, 3, 1, 3)
    assert got["B"] == (D(2026, 7, 4), D(2026, 7, 4), 1, 0, 0, 0)


def test_calendar_marks_holidays(spark):
    securities = spark.createDataFrame([("A",), ("B",)], "security string")
    listed = [("A", D(2026, 7, 3)), ("A", D(2026, 7, 3)), ("A", D(2026, 7, 4))]
    holidays = spark.createDataFrame(listed, "security string, holiday date")
    got = sorted(security_calendar(securities, holidays, D(2026, 7, 2), D(2026, 7, 7)).collect())
    days = [D(2026, 7, 2), D(2026, 7, 3), D(2026, 7, 6)]
    assert [tuple(r) for r in got] == [(s, d, s == "A" and d == D(2026, 7, 3)) for s in "AB" for d in days]
