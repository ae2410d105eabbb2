"""Physical-plan checks: pruning and pushdown at the scan, no Python in native jobs, bounded exchanges."""

import re

import pytest

from eventide.operators import windows
from eventide.plans import access, behavior, keyed, sensors, streams


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [behavior.hot_items, behavior.page_views_hourly, access.hot_urls, sensors.window_avg_temp, keyed.late_windows_split,
     sensors.smoke_temp_alert, sensors.gated_readings],
)
def test_native_jobs_stay_in_jvm(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "Python" not in text and "ArrowEval" not in text


def test_hot_items_limits_before_exchange_and_prunes_columns(spark, sf001):
    df = behavior.hot_items(spark, sf001)
    text = plan(df)
    assert "WindowGroupLimit" in text
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "ReadSchema: struct<value:string>" in formatted


def test_filter_reaches_scan(spark, sf001):
    df = sensors.sql_tumble_count(spark, sf001)
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "PushedFilters" in formatted and "source_1" in formatted


def test_smoke_controls_are_broadcast(spark, sf001):
    assert "Broadcast" in plan(sensors.smoke_temp_alert(spark, sf001))


@pytest.mark.parametrize("job", [behavior.hot_items, behavior.hot_items_sql, behavior.sliding_item_counts])
def test_windows_are_counted_by_tasks_in_step_with_the_rows(spark, sf001, job, monkeypatch):
    lines = spark.read.parquet(f"{sf001}/behavior_lines.parquet").count()
    monkeypatch.setattr(windows, "ROWS_PER_TASK", lines // 10)
    assert re.search(rf"hashpartitioning\(item_id#\d+, {lines // (lines // 10) + 1}\)", plan(job(spark, sf001)))


def test_live_windows_are_counted_by_tasks_in_step_with_the_rows(spark, sf001, monkeypatch, tmp_path):
    """Each task that counts the windows of a batch writes a file of them."""
    monkeypatch.setattr(windows, "ROWS_PER_TASK", 1000)
    views = behavior.page_view_rows(spark, sf001).count()
    streams.hot_items_stream(spark, sf001, folder=str(tmp_path))
    assert len(list((tmp_path / "windows").rglob("*.parquet"))) == views // 1000 + 1
