"""Equivalent ways of asking the same question give the same rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import functions as F

from contango.operators import bars, continuous
from contango.plans import intraday, normalize
from contango.plans.context import Inputs
from tests.conftest import data_dir


def test_stitch_by_id_equals_stitch_by_symbol(spark):
    base = data_dir("sf0.01")
    n = normalize.Normalized(Inputs(spark, base))
    by_id = normalize.stitch_contracts_by_id_job(spark, base)
    named = by_id.join(n.contract_dim.select("contract_id", "contract"), "contract_id").select("log_s", "contract", "close")
    by_symbol = normalize.stitch_contracts_job(spark, base)
    assert named.exceptAll(by_symbol).count() == 0 and by_symbol.exceptAll(named).count() == 0
    assert by_symbol.count() > 0


def test_window_join_equals_literal_disjunction(spark):
    base = data_dir("sf0.001")
    i = Inputs(spark, base)
    windows = i.table("roll_windows").collect()
    priced = normalize.Normalized(i).priced_contracts
    # The schedule written out as one OR branch per window, as a hand-written query would.
    branches = [
        (F.col("contract") == w.contract) & F.col("log_s").between(F.lit(w.from_date), F.lit(w.to_date)) for w in windows
    ]
    literal = priced.where(reduce(lambda a, b: a | b, branches)).select("log_s", "contract", "close")
    joined = continuous.stitch(priced, i.table("roll_windows")).select("log_s", "contract", "close")
    assert literal.exceptAll(joined).count() == 0 and joined.exceptAll(literal).count() == 0


def test_bucket_series_is_a_slice_of_the_bars(spark):
    base = data_dir("sf0.01")
    series = intraday.bucket_vwap_series_job(spark, base)
    all_bars = bars.intraday_bars(Inputs(spark, base).clean_ticks, (15,))
    sliced = all_bars.where(F.col("contract") == intraday.HOT_CONTRACT).select(series.columns)
    assert series.exceptAll(sliced).count() == 0 and sliced.exceptAll(series).count() == 0
    one = bars.bucket_vwap_series(Inputs(spark, base).clean_ticks, intraday.HOT_CONTRACT, 15, bucket=40)
    assert one.select("bucket").distinct().collect() in ([], [(40,)])
