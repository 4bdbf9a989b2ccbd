"""Operators on small hand-built rows, including odd ones (NaN, nulls, weekends, repeats)."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contango.functions.buckets import minute_of_day, time_bucket
from contango.functions.dates import add_business_days
from contango.operators import audit, bars, catalog, closes, continuous, refresh, settings, windows
from contango.sources import feeds

D = dt.date
UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


TICK_SCHEMA = "tick_id long, security string, contract string, ts timestamp, value double, volume double"
QUOTE_SCHEMA = (
    "contract string, security string, log_s string, obs timestamp, op timestamp, open double, close double, "
    "volume double, high double, low double, open_interest double, revised_at timestamp"
)
SETTINGS_SCHEMA = "setting_id long, security string, key string, value string"


def securities_frame(spark, rows):
    """rows: (security, type, [(contract, expiry)], [(contract, inception)] or None)."""
    schema = T.StructType(
        [
            T.StructField("security", T.StringType()),
            T.StructField("security_type", T.StringType()),
            T.StructField("description", T.StringType()),
            T.StructField(
                "expiry_map",
                T.ArrayType(T.StructType([T.StructField("contract", T.StringType()), T.StructField("expiry", T.DateType())])),
            ),
            T.StructField(
                "inception_map",
                T.ArrayType(
                    T.StructType([T.StructField("contract", T.StringType()), T.StructField("inception", T.DateType())])
                ),
            ),
        ]
    )
    return spark.createDataFrame([(s, t, None, e, i) for s, t, e, i in rows], schema)


def test_business_day_examples(spark):
    df = spark.createDataFrame([(D(2024, 3, 16),)], "d date")
    r = df.select(
        add_business_days("d", 0).alias("a"), add_business_days("d", 1).alias("b"), add_business_days("d", -1).alias("c")
    ).first()
    assert (r.a, r.b, r.c) == (D(2024, 3, 18), D(2024, 3, 19), D(2024, 3, 15))
    # A defaulted inception of 1990-01-03 makes rows from 1999-10-27 on "too recent".
    h = spark.createDataFrame([(D(1990, 1, 3),)], "d date").select(add_business_days("d", 2560).alias("x")).first()
    assert h.x == D(1999, 10, 27)


def test_business_days_match_numpy_on_random_pairs(spark):
    rng = random.Random(7)
    pairs = [(D(1960, 1, 1) + dt.timedelta(days=rng.randrange(0, 40000)), rng.randrange(-3000, 3000)) for _ in range(3000)]
    pairs += [(D(2024, 3, 16), 0), (D(2024, 3, 17), -1), (D(1969, 12, 28), 5), (D(1970, 1, 4), -7)]
    df = spark.createDataFrame(pairs, "d date, n int")
    got = df.select("d", "n", add_business_days("d", F.col("n")).alias("r")).collect()
    for row in got:
        want = np.busday_offset(np.datetime64(row.d), row.n, roll="forward").astype(dt.date)
        assert row.r == want, (row.d, row.n, row.r, want)


def test_time_buckets_restart_at_midnight(spark):
    df = spark.createDataFrame([(ts(2026, 6, 1, 23, 59, 30),), (ts(2026, 6, 2, 0, 0, 0),)], "ts timestamp")
    r = df.select(
        minute_of_day("ts").alias("m"), time_bucket("ts", 15).alias("b15"), time_bucket("ts", 120).alias("b120")
    ).collect()
    assert [(x.m, x.b15, x.b120) for x in r] == [(1439, 95, 11), (0, 0, 0)]


def test_retention_window_example(spark):
    sec = securities_frame(spark, [("A_X", "Future", [("AH24_X", D(2024, 3, 15)), ("AM24_X", None)], None)])
    resolved = settings.resolve_settings(sec, spark.createDataFrame([], SETTINGS_SCHEMA))
    w = windows.contract_windows(sec, resolved).collect()
    assert [(r.contract, r.start_date, r.end_date) for r in w] == [("AH24_X", D(2023, 2, 3), D(2024, 3, 18))]


def test_window_start_never_before_history_start(spark):
    sec = securities_frame(spark, [("A_X", "Future", [("AF91_X", D(1991, 1, 15))], None)])
    resolved = settings.resolve_settings(sec, spark.createDataFrame([], SETTINGS_SCHEMA))
    (r,) = windows.contract_windows(sec, resolved).collect()
    assert r.start_date == D(1990, 1, 3)


def test_roll_schedule_example(spark):
    c = spark.createDataFrame(
        [("AG24", "A", D(2024, 2, 15), None), ("AH24", "A", D(2024, 3, 15), None), ("AJ24", "A", D(2024, 4, 18), None),
         ("AX24", "A", None, None)],
        "contract string, security string, expiration date, inception date",
    )
    got = sorted((r.contract, r.from_date, r.to_date) for r in continuous.roll_schedule(c).collect())
    assert got == [("AH24", D(2024, 2, 7), D(2024, 3, 12)), ("AJ24", D(2024, 3, 7), D(2024, 4, 13))]


def test_bar_examples(spark):
    t = spark.createDataFrame(
        [
            (1, "S", "C", ts(2026, 6, 1, 9, 1), 10.0, 1.0),
            (2, "S", "C", ts(2026, 6, 1, 9, 5), 20.0, 3.0),
            (3, "S", "C", ts(2026, 6, 1, 9, 20), 30.0, 0.0),
            (4, "S", "C", ts(2026, 6, 1, 9, 40), 40.0, None),
        ],
        TICK_SCHEMA,
    )
    b15 = {(r.bucket): r for r in bars.intraday_bars(t.where("tick_id <= 2"), (15,)).collect()}
    assert b15[36].twap == 15.0 and b15[36].vwap == 17.5 and b15[36].volume == 4 and b15[36].start_minute == 540
    (b120,) = bars.intraday_bars(t, (120,)).collect()
    assert (b120.twap, b120.vwap, b120.volume, b120.bucket, b120.start_minute) == (25.0, 17.5, 4, 4, 480)


def test_bar_volume_edge_cases(spark):
    t = spark.createDataFrame(
        [
            (1, "S", "Z", ts(2026, 6, 1, 9, 1), 10.0, 0.0),  # volume sums to zero: vwap null
            (2, "S", "Z", ts(2026, 6, 1, 9, 2), 12.0, 0.0),
            (3, "S", "N", ts(2026, 6, 1, 9, 1), 10.0, None),  # all volumes missing: vwap and volume null
            (4, "S", "F", ts(2026, 6, 1, 9, 1), 10.0, 2.7),  # volume truncated toward zero
            (5, "S", "F", ts(2026, 6, 1, 9, 2), 0.0, 0.5),  # a zero price stays
        ],
        TICK_SCHEMA,
    )
    r = {x.contract: x for x in bars.intraday_bars(t, (15,)).collect()}
    assert r["Z"].vwap is None and r["Z"].volume == 0 and r["Z"].twap == 11.0
    assert r["N"].vwap is None and r["N"].volume is None
    assert r["F"].volume == 3 and r["F"].twap == 5.0 and math.isclose(r["F"].vwap, 27.0 / 3.2)


def test_clean_ticks_drops_missing_and_nan_keeps_zero_and_replays_once(spark):
    t = spark.createDataFrame(
        [
            (1, "S", "C", ts(2026, 6, 1, 9), 1.0, 1.0, ts(2026, 6, 1, 9)),
            (1, "S", "C", ts(2026, 6, 1, 9), 1.0, 1.0, ts(2026, 6, 1, 9)),  # replayed print
            (2, "S", "C", ts(2026, 6, 1, 9), float("nan"), 1.0, ts(2026, 6, 1, 9)),
            (3, "S", "C", ts(2026, 6, 1, 9), None, 1.0, ts(2026, 6, 1, 9)),
            (4, "S", "C", ts(2026, 6, 1, 9), 0.0, None, ts(2026, 6, 1, 9)),
        ],
        TICK_SCHEMA + ", ingest_ts timestamp",
    )
    assert sorted(r.tick_id for r in feeds.clean_ticks(t).collect()) == [1, 4]
    loaded = feeds.distinct_ticks(t)
    assert loaded.count() == 4 and loaded.where("tick_id = 2").first().value is None


def test_ticks_in_windows_whole_end_day_and_duplicate_windows(spark):
    w = spark.createDataFrame(
        [("S1", "C", D(2026, 6, 1), D(2026, 6, 3)), ("S2", "C", D(2026, 6, 2), D(2026, 6, 5))],
        "security string, contract string, start_date date, end_date date",
    )
    t = spark.createDataFrame(
        [
            (1, "S1", "C", ts(2026, 5, 31, 23, 59), 1.0, 1.0),
            (2, "S1", "C", ts(2026, 6, 1, 0, 0), 1.0, 1.0),
            (3, "S1", "C", ts(2026, 6, 2, 12), 1.0, 1.0),  # covered by both windows: kept once
            (4, "S1", "C", ts(2026, 6, 5, 23, 59, 59), 1.0, 1.0),
            (5, "S1", "C", ts(2026, 6, 6, 0, 0), 1.0, 1.0),
            (6, "S1", "D", ts(2026, 6, 2, 12), 1.0, 1.0),  # no window
        ],
        TICK_SCHEMA,
    )
    assert sorted(r.tick_id for r in windows.ticks_in_windows(t, w).collect()) == [2, 3, 4]


def test_current_quote_is_latest_revision_then_largest_close(spark):
    q = spark.createDataFrame(
        [
            ("C", "S", "2026-06-01", None, None, None, 5.0, 1.0, None, None, None, ts(2026, 6, 1)),
            ("C", "S", "2026-06-01", None, None, None, 6.0, 2.0, None, None, None, ts(2026, 6, 20)),  # correction
            ("C", "S", "2026-06-02", None, None, None, 7.0, 1.0, None, None, None, ts(2026, 6, 2)),
            ("C", "S", "2026-06-02", None, None, None, None, 1.0, None, None, None, ts(2026, 6, 2)),  # tie: close wins
            ("C", "S", "2026-06-03", None, None, None, float("nan"), 1.0, None, None, None, ts(2026, 6, 3)),
            ("C", "S", "2026-02-30", None, None, None, 1.0, 1.0, None, None, None, ts(2026, 6, 3)),  # unreadable
        ],
        QUOTE_SCHEMA,
    )
    got = {r.log_s: r for r in feeds.current_quotes(q).collect()}
    assert set(got) == {D(2026, 6, 1), D(2026, 6, 2), D(2026, 6, 3)}
    assert got[D(2026, 6, 1)].close == 6.0 and got[D(2026, 6, 2)].close == 7.0 and got[D(2026, 6, 3)].close is None
    assert feeds.unreadable_quotes(q).count() == 1
    older = spark.createDataFrame(
        [("C", "S", "2026-06-01", None, None, None, 9.0, 9.0, None, None, None, ts(2026, 5, 1))], QUOTE_SCHEMA
    )
    again = {r.log_s: r.close for r in feeds.current_quotes(q.unionByName(older)).collect()}
    assert again == {k: v.close for k, v in got.items()}


def test_clean_closes_example(spark):
    w = spark.createDataFrame(
        [("S", "C", D(2026, 6, 1), D(2026, 6, 30))], "security string, contract string, start_date date, end_date date"
    )
    current = spark.createDataFrame(
        [("C", D(2026, 6, 1), 5.0), ("C", D(2026, 6, 2), 0.0), ("C", D(2026, 6, 3), None), ("C", D(2026, 6, 4), None),
         ("C", D(2026, 6, 5), -3.0), ("C", D(2026, 6, 6), 4.0), ("C", D(2026, 7, 1), 4.0), ("X", D(2026, 6, 1), 4.0)],
        "contract string, log_s date, close double",
    )
    got = sorted((r.log_s, r.close) for r in closes.clean_closes(current, w).collect())
    assert got == [(D(2026, 6, 1), 5.0), (D(2026, 6, 5), -3.0)]  # 2026-06-06 is a Saturday


def test_typed_settings_examples(spark):
    texts = ["35", "True", "true", "None", "1.5", "15:120", "15:", " 250", "-0", "False"]
    df = spark.createDataFrame([(i, None, "k", v) for i, v in enumerate(texts)], SETTINGS_SCHEMA)
    got = {r.setting_id: r for r in settings.typed_settings(df).collect()}
    kinds = [got[i].kind for i in range(len(texts))]
    assert kinds == ["int", "bool", "string", "none", "string", "tuple", "tuple", "int", "int", "bool"]
    assert got[0].int_value == 35 and got[7].int_value == 250 and got[1].bool_value is True
    assert got[2].text_value == "true" and got[4].text_value == "1.5"
    assert [(p.kind, p.int_value, p.text_value) for p in got[6].parts] == [("int", 15, None), ("string", None, "")]
    assert [p.int_value for p in got[5].parts] == [15, 120]


def test_resolution_precedence_and_eligibility(spark):
    sec = securities_frame(
        spark,
        [("A", "Future", [], None), ("B", "Future", [], None), ("C", "Future", [], None), ("D", "Future", [], None),
         ("E", "FUTURE", [], None)],
    )
    st = spark.createDataFrame(
        [
            (1, None, "bdays_per_contract", "250"),
            (2, "A", "bdays_per_contract", "1.5"),  # not an integer: falls back to the global row
            (3, "A", "intraday_blacklist", "True"),
            (4, "A", "intraday", "True"),
            (5, "B", "intraday", "False"),
            (6, "C", "blacklist", "true"),  # a non-empty string is truthy
            (7, "D", "intraday", "None"),
            (8, None, "intraday_granularities", "15:abc:120:15:0"),
        ],
        SETTINGS_SCHEMA,
    )
    r = {x.security: x for x in settings.resolve_settings(sec, st).collect()}
    assert r["A"].bdays_per_contract == 290 and r["B"].bdays_per_contract == 250
    assert r["C"].blacklist is True and r["A"].blacklist is False and r["D"].intraday is None
    allow = spark.createDataFrame([("B",), ("D",)], "security string")
    e = {x.security: x.eligible for x in settings.intraday_eligible(settings.resolve_settings(sec, st), allow).collect()}
    assert e == {"A": False, "B": False, "C": False, "D": True, "E": False}
    lists = {x.security: x.granularities for x in bars.granularity_lists(settings.resolve_settings(sec, st)).collect()}
    assert lists["A"] == [15, 120]
    universe = settings.select_universe(sec)
    kept = {x.security for x in settings.drop_blacklisted(universe, settings.resolve_settings(sec, st)).collect()}
    assert kept == {"A", "B", "D"}


def test_apply_settings_merges_confirmed_edits(spark):
    st = spark.createDataFrame(
        [(1, None, "bdays_per_contract", "250"), (2, "A", "blacklist", "True"), (3, "A", "note", "x")], SETTINGS_SCHEMA
    )
    ch = spark.createDataFrame(
        [
            (1, "A", "blacklist", "None", True, ts(2026, 1, 1)),  # removes the key
            (2, "A", "note", "y", False, ts(2026, 1, 1)),  # not confirmed
            (3, None, "correction_days", "20", True, ts(2026, 1, 1, 1)),
            (5, None, "correction_days", "30", True, ts(2026, 1, 1, 1)),  # same time: larger change_id wins
            (4, None, "correction_days", "40", True, ts(2026, 1, 1, 1)),
        ],
        "change_id long, security string, key string, value string, confirmed boolean, changed_at timestamp",
    )
    got = {(r.security, r.key): r.value for r in settings.apply_settings(st, ch).collect()}
    assert got == {
        (None, "bdays_per_contract"): "250",
        ("A", "note"): "x",
        (None, "correction_days"): "30",
        (None, "intraday_granularities"): "15:120",
    }


def test_audit_zero_price_example_and_independent_flags(spark):
    life = spark.createDataFrame(
        [("S", "C", D(2024, 3, 15), D(2023, 3, 15)), ("S", "R", D(2024, 1, 10), D(2024, 2, 10))],
        "security string, contract string, expiry date, inception date",
    )
    aligned = spark.createDataFrame(
        [
            ("C", D(2023, 3, 15), 0.0, 1.0),
            ("C", D(2024, 3, 15), 0.0, None),
            ("C", D(2023, 6, 1), 1.0, 5.0),
            ("R", D(2024, 1, 20), 2.0, 1.0),  # inception after expiry: before inception and after expiry
        ],
        "contract string, log_s date, close double, volume double",
    )
    got = {(r.contract, r.finding): (r.n_rows, r.n_positive_volume) for r in audit.lifetime_findings(aligned, life).collect()}
    assert got == {("C", "zero_price"): (2, 1), ("R", "before_inception"): (1, 1), ("R", "after_expiry"): (1, 1)}


def test_first_entry_wins_and_inception_lookup(spark):
    sec = securities_frame(
        spark,
        [("S", "Future", [("C1", D(2024, 3, 16)), ("C1", D(2025, 1, 1)), ("C2", None)], [("C1", D(2023, 1, 1)), ("C3", D(2023, 1, 1))]),
         ("T", "Future", [], None)],
    )
    got = sorted((r.contract, r.expiry, r.inception) for r in catalog.explode_contracts(sec).collect())
    assert got == [("C1", D(2024, 3, 18), D(2023, 1, 2)), ("C2", None, None)]
    snap = sorted(
        ((r.security, r.contract or "", r.expiry, r.inception) for r in catalog.securities_snapshot(sec).collect()),
    )
    assert snap == [
        ("S", "C1", D(2024, 3, 16), D(2023, 1, 1)),
        ("S", "C2", None, None),
        ("S", "C3", None, D(2023, 1, 1)),
        ("T", "", None, None),
    ]


def test_refresh_threshold_and_upsert_spans(spark):
    stale = spark.createDataFrame([("A", None), ("B", D(2026, 11, 20))], "security string, current_through date")
    w = spark.createDataFrame(
        [("A", "A1", D(1990, 1, 3), D(1995, 1, 1)), ("B", "B1", D(2026, 1, 1), D(2026, 10, 27)),
         ("B", "B2", D(2026, 1, 1), D(2026, 10, 26))],
        "security string, contract string, start_date date, end_date date",
    )
    resolved = spark.createDataFrame([("A", 35), ("B", 35)], "security string, correction_days long")
    plan = {r.contract: r.threshold for r in refresh.refresh_plan(stale, w, resolved, D(2026, 12, 1)).collect()}
    # 2026-12-01 minus 35 days is Monday 2026-10-27, earlier than 2026-11-20.
    assert plan == {"A1": D(1990, 1, 3), "B1": D(2026, 10, 27)}
    existing = spark.createDataFrame(
        [("B", "B1", D(2026, 10, d), float(d)) for d in (1, 2, 5, 6)], "security string, contract string, log_s date, close double"
    )
    fresh = spark.createDataFrame([("B", "B1", D(2026, 10, 2), 20.0), ("B", "B1", D(2026, 10, 5), 50.0)], existing.schema)
    got = sorted((r.log_s.day, r.close) for r in refresh.upsert_series(existing, fresh, ["contract"]).collect())
    assert got == [(1, 1.0), (2, 20.0), (5, 50.0), (6, 6.0)]


@pytest.mark.parametrize("granularity", [7, 100])
def test_buckets_align_to_midnight_not_epoch(spark, granularity):
    df = spark.createDataFrame([(ts(2026, 6, 2, 0, 3),)], "ts timestamp")
    assert df.select(time_bucket("ts", granularity).alias("b")).first().b == 3 // granularity


def test_late_print_boundary(spark):
    t = spark.createDataFrame(
        [
            (1, "S", "C", ts(2026, 6, 1, 23, 59), 1.0, 1.0, ts(2026, 6, 2, 0, 0)),  # arrives at the next midnight: late
            (2, "S", "C", ts(2026, 6, 1, 23, 59), 1.0, 1.0, dt.datetime(2026, 6, 1, 23, 59, 59, 999999, tzinfo=UTC)),
            (3, "S", "C", ts(2026, 6, 1, 9, 0), 1.0, 1.0, ts(2026, 6, 4, 9, 0, 30)),
        ],
        TICK_SCHEMA + ", ingest_ts timestamp",
    )
    (r,) = bars.late_print_report(t).collect()
    assert (r.n_prints, r.n_late, r.max_delay_seconds) == (3, 2, 3 * 86400 + 30)


def test_progress_edits_are_routed(spark):
    progress = spark.createDataFrame(
        [("A", D(2026, 11, 30), True), ("B", D(2026, 11, 30), None), ("C", D(2026, 11, 30), None)],
        "security string, current_through date, intraday boolean",
    )
    changes = spark.createDataFrame(
        [
            (1, "A", "current_through", "2026-10-01", True, ts(2026, 12, 1)),
            (2, "B", "current_through", "None", True, ts(2026, 12, 1)),
            (3, "C", "current_through", "None", False, ts(2026, 12, 1)),  # not confirmed
            (4, None, "current_through", "None", True, ts(2026, 12, 1)),  # global: moves nobody
        ],
        "change_id long, security string, key string, value string, confirmed boolean, changed_at timestamp",
    )
    got = {r.security: r.current_through for r in refresh.route_progress_edits(progress, changes).collect()}
    assert got == {"A": D(2026, 10, 1), "B": None, "C": D(2026, 11, 30)}
