"""Physical plan shape of the main jobs: one scan with the date range pushed
into Parquet, exact copies combined map-side before the first shuffle, then
the latest load or ingest, then one shuffle that builds the lags, and no
Python in the plan."""

from __future__ import annotations

import datetime as dt

from slopewise.plans import revenue, usage
from slopewise.sources.tables import read_table
from tests.conftest import tables_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count(text: str, word: str) -> int:
    return sum(1 for line in text.splitlines() if word in line)


def test_flagship_plan_has_one_scan_three_shuffles_and_pushed_dates(spark):
    df = revenue.revenue_trend_snapshots(spark, tables_dir("sf0.001"), anchor=dt.date(2024, 6, 1))
    text = plan_text(df)
    assert count(text, "FileScan parquet") == 1
    assert count(text, "Exchange hashpartitioning") == 3
    lines = text.splitlines()
    first_exchange = max(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    assert any("HashAggregate" in line for line in lines[first_exchange + 1:])
    assert "GreaterThanOrEqual(month_id,2023-09-01)" in text and "LessThanOrEqual(month_id,2024-06-30)" in text
    assert "register_status_date" not in text.split("ReadSchema:")[1].splitlines()[0]
    assert "Python" not in text


def test_usage_plan_prunes_columns_and_days(spark):
    df = usage.usage_trend_snapshots(spark, tables_dir("sf0.001"), anchor=dt.date(2024, 6, 30))
    text = plan_text(df)
    assert count(text, "FileScan parquet") == 1
    assert count(text, "Exchange hashpartitioning") == 2
    schema = text.split("ReadSchema:")[1].splitlines()[0]
    assert "device_model" not in schema and "rat:" not in schema
    assert "GreaterThanOrEqual(day_id," in text


def test_daily_snapshots_read_only_their_lookbacks(spark):
    """Four seven-day lookbacks a month apart are four ranges in the scan
    filter, not one range spanning three months."""
    df = usage.usage_trend_snapshots(spark, tables_dir("sf0.001"), anchor=dt.date(2024, 6, 30))
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        text = plan_text(df)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = text.split("PushedFilters:")[1].splitlines()[0]
    for lo, hi in [("2024-06-24", "2024-06-30"), ("2024-05-24", "2024-05-30"),
                   ("2024-04-24", "2024-04-30"), ("2024-03-24", "2024-03-30")]:
        assert f"GreaterThanOrEqual(day_id,{lo})" in pushed and f"LessThanOrEqual(day_id,{hi})" in pushed
    assert "2024-04-01" not in pushed
