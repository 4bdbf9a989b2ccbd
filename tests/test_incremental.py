"""An incremental refresh after an earlier one agrees with a rebuild from scratch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from contango.plans.refresh import Refresh
from contango.sources.store import Store
from contango.sources.tables import TABLES, read_table
from tests.conftest import data_dir

CUTOFF = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def earlier_tables(spark, base: str, folder: str) -> str:
    """The tables as they stood at the cutoff: quote revisions and prints known by then."""
    for name in TABLES:
        df = read_table(spark, base, name)
        if name == "daily_quotes":
            df = df.where(F.col("revised_at") < F.lit(CUTOFF))
        if name == "ticks":
            df = df.where(F.col("ingest_ts") < F.lit(CUTOFF))
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, cols):
    return sorted(tuple(str(r[c]) for c in cols) for r in df.collect())


def test_incremental_refresh_matches_rebuild(spark, tmp_path):
    full = data_dir("sf0.001")
    early = earlier_tables(spark, full, str(tmp_path / "early"))
    store = Store(spark, str(tmp_path / "store"))
    Refresh(spark, early, store, as_of=dt.date(2026, 11, 2)).run()
    before = store.read("daily_close").toPandas()
    second = Refresh(spark, full, store, as_of=dt.date(2026, 12, 1))
    planned = {r.contract for r in second.plan_frame().select("contract").collect()}
    second.run()
    rebuilt = Store(spark, str(tmp_path / "rebuilt"))
    Refresh(spark, full, rebuilt, as_of=dt.date(2026, 12, 1)).run()

    cols = ["security", "contract", "log_s", "close"]
    inc = store.read("daily_close")
    reb = rebuilt.read("daily_close")
    in_plan = F.col("contract").isin(sorted(planned))
    inc_rows, reb_rows = set(rows(inc.where(in_plan), cols)), set(rows(reb.where(in_plan), cols))
    assert planned and reb_rows <= inc_rows
    # Stored rows the refresh kept lie outside the span it recomputed.
    spans = reb.where(in_plan).groupBy("contract").agg(F.min("log_s").alias("lo"), F.max("log_s").alias("hi"))
    extra = inc.where(in_plan).join(reb, cols, "left_anti").join(spans, "contract")
    assert extra.where(F.col("log_s").between(F.col("lo"), F.col("hi"))).count() == 0
    # Contracts outside the plan are exactly as the earlier run left them.
    kept = inc.where(~in_plan).toPandas()
    earlier = before[~before["contract"].isin(planned)]
    assert sorted(map(tuple, kept[cols].astype(str).values)) == sorted(map(tuple, earlier[cols].astype(str).values))
    # Progress ends the same as after a rebuild.
    p_cols = ["security", "current_through", "intraday"]
    assert rows(store.read("progress"), p_cols) == rows(rebuilt.read("progress"), p_cols)
