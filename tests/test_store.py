"""The store and the incremental refresh: round trips, pruning and the refresh laws."""

from __future__ import annotations

import datetime as dt
import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from contango.plans import daily, normalize, series
from contango.plans.context import Inputs
from contango.plans.refresh import Refresh, apply_settings_to_store
from contango.sources.store import Store
from tests.conftest import data_dir

TABLES = ("daily_close", "bars", "progress", "securities", "contract_map")


def snapshot(store: Store) -> dict:
    return {t: store.read(t).toPandas() for t in TABLES}


def same_rows(a, b) -> bool:
    cols = sorted(a.columns)
    x = a[cols].astype(str).sort_values(cols).reset_index(drop=True)
    y = b[cols].astype(str).sort_values(cols).reset_index(drop=True)
    return x.equals(y)


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def refreshed(spark, small):
    store = Store.fresh(spark, "test-store")
    Refresh(spark, small, store).run()
    return store


def test_dry_run_writes_nothing(spark, small):
    store = Store.fresh(spark, "test-dry")
    plan = Refresh(spark, small, store).run(dry_run=True)
    assert plan.count() > 0
    assert not any(store.exists(t) for t in TABLES)


def test_second_run_changes_nothing(spark, small, refreshed):
    before = snapshot(refreshed)
    assert Refresh(spark, small, refreshed).plan_frame().count() == 0
    Refresh(spark, small, refreshed).run()
    after = snapshot(refreshed)
    for t in TABLES:
        assert same_rows(before[t], after[t]), t


def test_restart_equals_one_run(spark, small, refreshed):
    store = Store.fresh(spark, "test-restart")
    first = Refresh(spark, small, store)
    first.write_closes()
    first.write_bars()
    assert not store.exists("progress")
    Refresh(spark, small, store).run()
    a, b = snapshot(store), snapshot(refreshed)
    for t in TABLES:
        assert same_rows(a[t], b[t]), t
    closes = store.read("daily_close")
    assert closes.count() == closes.select("contract", "log_s").distinct().count()


def test_progress_advances_only_stale_securities(spark, small, refreshed):
    p = {r.security: r for r in refreshed.read("progress").collect()}
    stale = {r.security for r in Refresh(spark, small, Store.fresh(spark)).stale.collect()}
    resolved = {r.security: r for r in Inputs(spark, small).resolved.collect()}
    assert set(p) == set(resolved)
    for s, r in p.items():
        if s in stale:
            assert str(r.current_through) == "2026-11-30"
        else:
            assert r.current_through == resolved[s].current_through


def test_stage_switched_off_keeps_progress(spark, small):
    store = Store.fresh(spark, "test-daily-only")
    Refresh(spark, small, store, intraday=False).run()
    p = {r.security: r.current_through for r in store.read("progress").collect()}
    resolved = {r.security: r.current_through for r in Inputs(spark, small).resolved.collect()}
    assert p == resolved
    assert not store.exists("bars")


def test_close_store_round_trip_and_pruned_read(spark, small):
    store = Store.fresh(spark, "test-closes")
    i = Inputs(spark, small)
    want = daily.tradable_closes(i)
    got = daily.daily_close_store_job(spark, small, store)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    one = series.read_store(store, "daily_close", security="ZVX_COMDTY", columns=["contract", "log_s", "close"])
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(security" in plan and "ZVX_COMDTY" in plan
    assert one.count() == want.where(F.col("security") == "ZVX_COMDTY").count()


def test_bar_store_read_prunes_security_and_granularity(spark, small):
    store = Store.fresh(spark, "test-bars")
    bars = series.bar_store_job(spark, small, store)
    one = series.read_store(store, "bars", security="ZVX_COMDTY", granularity=120, bucket=5)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "granularity" in plan.split("PartitionFilters:")[1].split("]")[0]
    want = bars.where("security = 'ZVX_COMDTY' AND granularity = 120 AND bucket = 5")
    assert one.select(want.columns).exceptAll(want).count() == 0 and one.count() == want.count()


def test_tick_table_has_one_row_per_print(spark, small):
    store = Store.fresh(spark, "test-ticks")
    got = series.load_ticks_job(spark, small, store)
    raw = Inputs(spark, small).ticks
    assert got.count() == raw.select("tick_id").distinct().count()


def test_bars_from_loaded_ticks_prune_trade_dates(spark, small):
    store = Store.fresh(spark, "test-loaded-ticks")
    series.load_ticks_job(spark, small, store)
    loaded = store.read("ticks")
    assert dict(loaded.dtypes)["trade_date"] == "date" and dict(loaded.dtypes)["security"] == "string"
    from_loaded = series.store_bars(Inputs(spark, small, prints=loaded))
    from_raw = series.store_bars(Inputs(spark, small))
    assert from_loaded.count() > 0
    assert from_loaded.exceptAll(from_raw).count() == 0 and from_raw.exceptAll(from_loaded).count() == 0
    plan = from_loaded._jdf.queryExecution().executedPlan().toString()
    assert "trade_date" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_numeric_looking_security_keeps_its_name(spark):
    store = Store.fresh(spark, "test-partition-types")
    rows = [("00123", "C1", dt.date(2026, 6, 1), 1.0)]
    df = spark.createDataFrame(rows, "security string, contract string, log_s date, close double")
    store.write("daily_close", df)
    (r,) = store.read("daily_close").collect()
    assert r.security == "00123"


def test_appending_ticks_equals_one_load(spark, small):
    import datetime as _dt

    cutoff = _dt.datetime(2026, 9, 1, tzinfo=_dt.timezone.utc)
    raw = Inputs(spark, small).ticks
    store = Store.fresh(spark, "test-append-ticks")
    series.append_ticks(store, raw.where(F.col("ingest_ts") >= F.lit(cutoff)))
    # Older arrivals may follow newer ones, and rows already loaded change nothing.
    series.append_ticks(store, raw)
    series.append_ticks(store, raw.where(F.col("ingest_ts") < F.lit(cutoff)))
    once = Store.fresh(spark, "test-load-ticks-once")
    want = series.load_ticks_job(spark, small, once)
    got = store.read("ticks").select(want.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_empty_result_writes_nothing(spark):
    store = Store.fresh(spark, "test-empty")
    empty = spark.createDataFrame([], "security string, contract string, log_s date, close double")
    store.write("daily_close", empty)
    assert not store.exists("daily_close")
    assert store.read("daily_close", schema=empty.schema).count() == 0


def test_replaced_table_changes_the_next_result(spark, small, tmp_path):
    shutil.copytree(small, tmp_path / "t", copy_function=shutil.copyfile)
    base = str(tmp_path / "t")
    before = normalize.build_security_dim_job(spark, base).count()
    sheet = spark.read.parquet(f"{base}/contract_sheet.parquet").toPandas()
    # A contract invented for this test.
    extra = sheet.iloc[:1].assign(contract="QQF31_NEW", security="QQ_NEW")
    pd.concat([sheet, extra]).to_parquet(f"{base}/contract_sheet.parquet")
    spark.catalog.refreshByPath(base)
    assert normalize.build_security_dim_job(spark, base).count() == before + 1
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0


def test_partition_that_ends_up_empty_is_cleared(spark):
    store = Store.fresh(spark, "test-emptied")
    row = "security string, contract string, log_s date, close double"
    rows = [(s, s + "1", dt.date(2020, 1, 1), 1.0) for s in ("A B_X", "C_X")]
    store.write("daily_close", spark.createDataFrame(rows, row))
    stored = store.read("daily_close")
    store.replace("daily_close", stored.where("security = 'C_X'"), rewritten=stored)
    assert [r.security for r in store.read("daily_close").collect()] == ["C_X"]


def test_refresh_obeys_edited_settings(spark, small, tmp_path):
    shutil.copytree(small, tmp_path / "t", copy_function=shutil.copyfile)
    base = str(tmp_path / "t")
    store = Store.fresh(spark, "test-edited-settings")
    first = Refresh(spark, base, store)
    before = {r.security for r in first.run().select("security").distinct().collect()}
    gone = sorted(before)[0]
    changes = spark.read.parquet(f"{base}/setting_changes.parquet")
    # An edit invented for this test.
    edit = {"change_id": 10**6, "security": gone, "key": "blacklist", "value": "True", "confirmed": True}
    edit["changed_at"] = changes.agg(F.max("changed_at")).first()[0]
    row = [tuple(edit.get(c) for c in changes.columns)]
    edited = spark.createDataFrame(row, changes.schema).toPandas()
    edited.to_parquet(f"{base}/setting_changes.parquet", coerce_timestamps="us")
    apply_settings_to_store(spark, base, store)
    kept = {r.security for r in Refresh(spark, base, store).kept.collect()}
    assert gone not in kept and before - {gone} <= kept


def test_stopped_write_leaves_the_table_as_it_was(spark):
    store = Store.fresh(spark, "test-stopped-write")
    rows = spark.range(3).selectExpr("concat('S', id) AS security", "date'2026-11-30' AS current_through", "true AS intraday")
    stopped = rows.withColumn("intraday", F.expr("if(security = 'S2', raise_error('stopped'), false)").cast("boolean"))
    with pytest.raises(Exception, match="stopped"):
        store.write("progress", stopped)
    assert not store.exists("progress")
    store.write("progress", rows)
    with pytest.raises(Exception, match="stopped"):
        store.write("progress", stopped)
    assert store.read("progress").where("intraday").count() == 3
    store.write("progress", store.read("progress").where("security <> 'S0'"))  # from its own contents
    assert {r.security for r in store.read("progress").collect()} == {"S1", "S2"}
