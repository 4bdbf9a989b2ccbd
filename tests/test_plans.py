"""Physical plans: built-in operators only, no pairwise joins, filters and columns reach the scan."""

from __future__ import annotations

import pytest

from contango.plans import audit, daily, intraday, normalize
from tests.conftest import data_dir

JOBS = [
    intraday.multi_granularity_bars_job,
    intraday.intraday_bars_job,
    daily.clean_closes_job,
    normalize.stitch_contracts_job,
    normalize.continuous_series_job,
    audit.audit_report_job,
]


def plan_text(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_pairwise_join(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, node


def test_scan_ticks_pushes_security_and_time_range(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    df = intraday.scan_ticks_job(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = text.split("PushedFilters: [")[1].split("]")[0]
    assert "EqualTo(security,ZVX_COMDTY)" in pushed and "GreaterThanOrEqual(ts" in pushed and "LessThan(ts" in pushed


def test_bars_read_only_the_columns_they_use(spark):
    text = plan_text(intraday.multi_granularity_bars_job(spark, data_dir("sf0.001")))
    ticks_scan = [s for s in text.split("FileScan parquet") if "ticks.parquet" in s][0]
    read_schema = ticks_scan.split("ReadSchema: struct<")[1].split(">")[0]
    assert "ingest_ts" not in read_schema and "value" in read_schema


def test_fact_side_not_shuffled_for_window_join(spark):
    text = plan_text(intraday.ticks_in_windows_job(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
