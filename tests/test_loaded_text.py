"""Names survive loading exactly, and progress is recorded in the settings."""

from __future__ import annotations

import datetime as dt

from contango.operators.refresh import record_progress
from contango.sources.flat_files import read_contracts_csv
from contango.sources.tables import read_contract_series


def test_csv_names_keep_white_space_and_quotes(spark, tmp_path):
    # Names made up for this test: spaces at both ends, a comma, quotes and a backslash.
    (tmp_path / "a.csv").write_text('contract,security,expiration,inception\n A ,"B, ""x"" \\",2026-01-05,\n,c,,2026-01-06\n')
    rows = {r.security: r for r in read_contracts_csv(spark, str(tmp_path)).collect()}
    assert set(rows) == {'B, "x" \\', "c"}
    assert rows['B, "x" \\'].contract == " A " and rows["c"].contract is None
    assert rows["c"].expiration is None and rows["c"].inception == dt.date(2026, 1, 6)


def test_series_names_come_back_exactly(spark, tmp_path):
    # Names made up for this test, among them one like a number and one with a slash.
    names = ["007", "a/b", "A/b", " x ", "é=1%", ""]
    prints = spark.createDataFrame([(n, float("nan"), 1.0) for n in names] * 2, "contract string, value double, volume double")
    prints.selectExpr("contract", "current_timestamp() ts", "value", "volume").write.partitionBy("contract").parquet(f"{tmp_path}/s")
    rows = read_contract_series(spark, f"{tmp_path}/s").collect()
    assert sorted(r.contract for r in rows) == sorted(names * 2) and all(r.value is None for r in rows)


def test_refreshed_securities_record_their_progress(spark):
    settings = spark.createDataFrame(
        [("A", "current_through", "2026-01-05"), ("A", "note", "x"), ("B", "intraday", "True"), (None, "intraday", "False")],
        "security string, key string, value string",
    )
    progress = spark.createDataFrame(
        [("A", dt.date(2026, 11, 30), True), ("B", None, False)], "security string, current_through date, intraday boolean"
    )
    refreshed = spark.createDataFrame([("A",)], "security string")
    got = {tuple(r) for r in record_progress(settings, refreshed, progress).collect()}
    assert got == {
        ("A", "current_through", "2026-11-30"), ("A", "intraday", "True"), ("A", "note", "x"),
        ("B", "intraday", "True"), (None, "intraday", "False"),
    }
