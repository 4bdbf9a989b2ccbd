"""Flat-file loaders and operator variants: midnight window end, guessed inception, key checks."""

from __future__ import annotations

import datetime as dt

from contango.functions.dates import add_business_days
from contango.operators import catalog, continuous, normalize, windows
from contango.sources import feeds
from contango.sources.flat_files import read_contracts_csv, read_prices_csv
from contango.sources.tables import read_series

D = dt.date
UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def test_contract_sheet_csv(spark, tmp_path):
    # Made-up contract rows; one date is impossible and one field empty.
    (tmp_path / "a.csv").write_text(
        "contract,security,expiration,inception\n"
        "AF20_X,A_X,2020-01-15,2019-01-15\n"
        "AG20_X,A_X,2020-02-30,\n"
        "AF20_X,A_X,2020-01-15,2019-01-15\n"
    )
    (tmp_path / "b.csv").write_text("security,contract,inception,expiration\nB_X,BF20_X,2019-02-01,2020-01-20\n")
    df = read_contracts_csv(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")])
    rows = sorted((r.contract, r.security, r.expiration, r.inception) for r in df.collect())
    assert rows == [
        ("AF20_X", "A_X", D(2020, 1, 15), D(2019, 1, 15)),
        ("AF20_X", "A_X", D(2020, 1, 15), D(2019, 1, 15)),
        ("AG20_X", "A_X", None, None),
        ("BF20_X", "B_X", D(2020, 1, 20), D(2019, 2, 1)),
    ]
    contracts, quarantine = feeds.load_contract_sheet(df)
    assert contracts.count() == 3 and quarantine.count() == 0


def test_price_csv_by_header_name(spark, tmp_path):
    # Daily prices invented for this test, without a security column and with empty fields.
    (tmp_path / "p.csv").write_text(
        "contract,log_s,obs,op,open,close,volume,high,low,open_interest\n"
        "AF20_X,2031-03-04,2031-03-04 08:30:00,2031-03-04 09:15:00,101.5,102.25,640.0,103.75,100.5,7.0\n"
        "AF20_X,2031-03-05,2031-03-05 08:30:00,2031-03-05 09:15:00,,99.125,,,,7.0\n"
        "AF20_X,2031-03-06,,,NaN,x,,,,\n"
    )
    df = read_prices_csv(spark, str(tmp_path / "p.csv"))
    r = {x.log_s: x for x in df.collect()}
    assert r["2031-03-04"].close == 102.25 and r["2031-03-04"].obs == dt.datetime(2031, 3, 4, 8, 30)
    assert r["2031-03-05"].open is None and r["2031-03-05"].volume is None and r["2031-03-05"].open_interest == 7.0
    assert r["2031-03-06"].open is None and r["2031-03-06"].close is None and r["2031-03-06"].security is None
    current = feeds.current_quotes(df.fillna({"security": "A_X"}).withColumn("revised_at", df.obs))
    assert current.count() == 3


def test_midnight_end_bound(spark):
    w = spark.createDataFrame(
        [("S", "C", D(2026, 6, 1), D(2026, 6, 3))], "security string, contract string, start_date date, end_date date"
    )
    t = spark.createDataFrame(
        [(1, "S", "C", ts(2026, 6, 1, 0, 0), 1.0, 1.0), (2, "S", "C", ts(2026, 6, 3, 0, 0), 1.0, 1.0),
         (3, "S", "C", ts(2026, 6, 3, 0, 0, 1), 1.0, 1.0), (4, "S", "C", ts(2026, 5, 31, 23, 59), 1.0, 1.0),
         (5, "S", "C", ts(2026, 6, 2, 13, 0), 1.0, 1.0)],
        "tick_id long, security string, contract string, ts timestamp, value double, volume double",
    )
    assert sorted(r.tick_id for r in windows.ticks_in_windows(t, w, end_bound="midnight").collect()) == [1, 2, 5]
    assert sorted(r.tick_id for r in windows.ticks_in_windows(t, w).collect()) == [1, 2, 3, 5]


def test_guessed_inception(spark):
    life = spark.createDataFrame(
        [("S", "C", D(2024, 3, 15), None), ("S", "E", None, None)],
        "security string, contract string, expiry date, inception date",
    )
    got = {r.contract: r for r in catalog.default_lifetimes(life, D(2026, 12, 1), guess_inception=True).collect()}
    want = spark.createDataFrame([(D(2024, 3, 15),), (D(2026, 12, 1),)], "d date").select(
        add_business_days("d", -1820).alias("x")
    ).collect()
    assert got["C"].inception == want[0].x and got["E"].inception == want[1].x and got["E"].expiry == D(2026, 12, 1)
    assert got["C"].inception_missing and not got["C"].expiry_missing


def test_key_violations(spark):
    df = spark.createDataFrame(
        [("C", D(2026, 6, 1)), ("C", D(2026, 6, 1)), ("C", D(2026, 6, 2)), (None, D(2026, 6, 2))],
        "contract string, log_s date",
    )
    got = sorted((r.contract or "", r.log_s, r.n_rows, r.has_null) for r in normalize.key_violations(df, ["contract", "log_s"]).collect())
    assert got == [("", D(2026, 6, 2), 1, True), ("C", D(2026, 6, 1), 2, False)]


def test_first_contract_window_with_start(spark):
    c = spark.createDataFrame(
        [("AG24", "A", D(2024, 2, 15)), ("AH24", "A", D(2024, 3, 15))], "contract string, security string, expiration date"
    )
    got = sorted((r.contract, r.from_date, r.to_date) for r in continuous.roll_schedule(c, first_from=D(2024, 1, 2)).collect())
    assert got == [("AG24", D(2024, 1, 2), D(2024, 2, 10)), ("AH24", D(2024, 2, 7), D(2024, 3, 12))]


def test_read_series_exact_key(spark):
    s = spark.createDataFrame(
        [("K:FRONT:V1", "return", D(2026, 6, 1), 0.1), ("K:FRONT:V1", "close", D(2026, 6, 1), 5.0),
         ("k:FRONT:V1", "return", D(2026, 6, 1), 0.2), ("K:FRONT:V1", "return", D(2026, 6, 2), None)],
        "series_key string, field string, log_s date, value double",
    )
    assert sorted((r.log_s, r.value) for r in read_series(s, "K:FRONT:V1").collect()) == [
        (D(2026, 6, 1), 0.1), (D(2026, 6, 2), None)
    ]
    assert read_series(s, "missing").count() == 0
