"""Sums keep every digit, anchors see nothing later, and reruns take in new data."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

from pyspark.sql import functions as F

from slopewise.operators.lags import lag_table
from slopewise.plans import backfill, runs, usage
from slopewise.sources.tables import read_table
from tests.conftest import assert_same_rows, spark_rows, tables_dir

DAY = dt.date(2024, 5, 15)


def summed(spark, values, feature_range=1):
    rows = spark.createDataFrame([("a", DAY, v) for v in values], "k string, d date, v double")
    return lag_table(rows, ["k"], "d", ["v"], [DAY], feature_range, "daily").first()["v_tm0"]


def test_floating_sums_lose_neither_tiny_nor_huge_values(spark):
    for feature_range in (1, 40):  # both ways of building lags
        assert math.isclose(summed(spark, [3e-10, 4e-10], feature_range), 7e-10)
        assert summed(spark, [0.1, 0.2, None, math.nan], feature_range) == 0.3
        assert summed(spark, [3e30, 1.0], feature_range) == 3e30
        assert summed(spark, [math.inf, 1.0], feature_range) == math.inf
        assert summed(spark, [None, math.nan], feature_range) is None


def copy_of(spark, table, change):
    """A folder with the subscriber tables of which one is changed."""
    where, root = tables_dir("sf0.001"), tempfile.mkdtemp(prefix="slopewise-new-")
    for name in ("revenue_monthly", "usage_daily", "topup_events", "feature_runs"):
        rows = read_table(spark, where, name)
        (change(rows) if name == table else rows).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_monthly_features_of_a_day_inside_a_month_ignore_later_days(spark):
    hidden = copy_of(spark, "usage_daily", lambda rows: rows.where(F.col("day_id") <= F.lit(DAY)))
    got = usage.usage_monthly_trend_features(spark, tables_dir("sf0.001"), anchor=DAY)
    assert_same_rows(spark_rows(got), spark_rows(usage.usage_monthly_trend_features(spark, hidden, anchor=DAY)))


def test_backfill_computes_again_what_a_restating_load_changes(spark):
    def raised(rows):
        month = F.col("month_id").between(dt.date(2024, 6, 1), dt.date(2024, 6, 30))
        more = F.when(month, F.col("rev_voice") + 1).otherwise(F.col("rev_voice"))
        return rows.withColumn("rev_voice", more.cast(rows.schema["rev_voice"].dataType))

    out = tempfile.mkdtemp(prefix="slopewise-bf-")
    assert len(backfill.backfill(spark, tables_dir("sf0.001"), out)) > 1
    assert backfill.backfill(spark, tables_dir("sf0.001"), out) == []
    new = copy_of(spark, "revenue_monthly", raised)
    assert backfill.backfill(spark, new, out) == [dt.date(2024, 6, 1)]
    fresh = backfill.revenue_trend_backfill(spark, new, tempfile.mkdtemp(prefix="slopewise-bf-"))
    assert_same_rows(spark_rows(backfill.revenue_trend_backfill(spark, new, out)), spark_rows(fresh))


def test_measures_come_from_the_stored_table(spark):
    root = copy_of(spark, "usage_daily", lambda rows: rows.withColumn("video_min", F.lit(1.5)))
    found = {(r.table_name, r.column_name) for r in runs.measure_columns(spark, root).collect()}
    assert ("usage_daily", "video_min") in found and ("usage_daily", "day_id") not in found
