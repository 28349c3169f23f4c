"""Queries without reference SQL, checked against brute-force versions:
the batch of requested runs, approximate deciles and approximate distinct
entities."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
import time
from decimal import Decimal

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.plans import revenue, runs
from slopewise.sources.tables import SCHEMAS, read_table
from tests.conftest import assert_same_rows, spark_rows, tables_dir


def test_batch_writes_each_valid_run_and_resumes(spark):
    where = tables_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="slopewise-runs-")
    summary = {r.run_id: r for r in runs.feature_runs_batch(spark, where, out).collect()}
    valid = {r.run_id for r in runs.feature_run_validation(spark, where).where("valid").collect()}
    assert set(summary) == valid
    # Request 1468 asks for the default monthly revenue trends at the latest month.
    got = spark.read.parquet(os.path.join(out, "run_id=1468")).withColumn("month_id", F.col("month_id").cast("string"))
    want = revenue.revenue_trend_snapshots(spark, where)
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want))
    marker, = glob.glob(os.path.join(out, "run_id=1468", "_COMPLETE*"))
    before = os.path.getmtime(marker)
    time.sleep(1)
    again = {r.run_id: r.rows for r in runs.feature_runs_batch(spark, where, out).collect()}
    assert again == {k: v.rows for k, v in summary.items()}
    assert os.path.getmtime(marker) == before


def test_deciles_are_within_one_percent_in_rank(spark):
    where = tables_dir("sf0.01")
    got = revenue.revenue_trend_deciles(spark, where).collect()
    feats = revenue.revenue_trend_features(spark, where)
    for m in revenue.REVENUE_MEASURES:
        values = sorted(r[0] for r in feats.select(f"velo_m_window_{m}_wm0").collect())
        n = len(values)
        for row in (r for r in got if r.measure == m):
            below = sum(1 for v in values if v < row.value)
            at_most = sum(1 for v in values if v <= row.value)
            target = row.quantile * n
            assert below - 0.01 * n <= target <= at_most + 0.01 * n, (m, row.quantile)
    assert sorted({r.quantile for r in got}) == [i / 10 for i in range(1, 10)]


def test_usage_deciles_are_within_one_percent_in_rank(spark):
    from slopewise.plans import usage
    where = tables_dir("sf0.01")
    got = usage.usage_trend_deciles(spark, where).collect()
    feats = usage.usage_trend_features(spark, where)
    for m in ("data_mb", "voice_min", "sms_cnt"):
        values = sorted(r[0] for r in feats.select(f"velo_m_window_{m}_wm0").collect())
        n = len(values)
        for row in (r for r in got if r.measure == m):
            below = sum(1 for v in values if v < row.value)
            at_most = sum(1 for v in values if v <= row.value)
            assert below - 0.01 * n <= row.quantile * n <= at_most + 0.01 * n, (m, row.quantile)


def test_active_entities_within_five_percent(spark):
    where = tables_dir("sf0.01")
    got = {r.month_start: r.active_entities for r in revenue.monthly_active_entities_approx(spark, where).collect()}
    raw = spark.read.parquet(os.path.join(where, "revenue_monthly.parquet")).where("month_id IS NOT NULL")
    exact = raw.groupBy(F.trunc("month_id", "MM").alias("m")).agg(
        F.count_distinct(F.coalesce(F.col("analytic_id"), F.lit("")),
                         F.coalesce(F.col("register_date").cast("string"), F.lit("<null>"))).alias("n"))
    want = {r.m: r.n for r in exact.collect()}
    assert set(got) == set(want)
    for month, n in want.items():
        assert abs(got[month] - n) <= 0.05 * n, month


def test_measure_columns_lists_numeric_non_key_columns(spark):
    rows = runs.measure_columns(spark, tables_dir("sf0.001")).collect()
    assert [(r.table_name, r.column_name, r.data_type, r.position) for r in rows] == [
        ("revenue_monthly", "rev_voice", "decimal(12,2)", 5), ("revenue_monthly", "rev_sms", "decimal(12,2)", 6),
        ("revenue_monthly", "rev_data", "decimal(12,2)", 7), ("revenue_monthly", "rev_vas", "decimal(12,2)", 8),
        ("revenue_monthly", "rev_roaming", "decimal(12,2)", 9), ("usage_daily", "data_mb", "double", 5),
        ("usage_daily", "voice_min", "double", 6), ("usage_daily", "sms_cnt", "int", 7)]


def test_requests_over_a_shared_clean_table_equal_lone_ones(spark):
    """Every request of the batch, one source after another, against its features computed alone."""
    where = tables_dir("sf0.001")
    requests = {r.run_id: r for r in read_table(spark, where, "feature_runs").collect()}
    for row in runs.feature_runs_batch(spark, where, tempfile.mkdtemp(prefix="slopewise-runs-")).collect():
        r = requests[row.run_id]
        want = runs.run_features(spark, where, r.source_table, r.date_column, list(r.key_columns), runs.request_spec(r), r.scoring_day)
        got = spark.read.parquet(row.output_path).withColumn("month_id", F.col("month_id").cast("string"))
        assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want))


def test_requests_over_shared_series_move_no_rows(spark, monkeypatch, tmp_path):
    """Both requests cut and write their features where the entities of the shared series lie."""
    month = dt.date(2024, 6, 1)
    revenue_rows = [("A", None, 1, dates.add_months(month, -k), *[Decimal(k * i) for i in range(5)], month, None) for k in range(9)]
    asked = [(i, "revenue_monthly", "month_id", ["analytic_id", "register_date"], "monthly", 7, 3, i, 0, 2, None, None) for i in (1, 2)]
    for name, rows in (("revenue_monthly", revenue_rows), ("feature_runs", asked)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    written, write = [], DataFrameWriter.parquet

    def parquet(self, path, *args, **options):
        if "run_id=" in path:
            written.append(self._df._jdf.queryExecution().executedPlan().toString())
        write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    summary = runs.feature_runs_batch(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert {r.run_id: r.rows for r in summary} == {1: 2, 2: 2}
    assert len(written) == 2 and not any("Exchange" in plan or "Rebalance" in plan for plan in written)
