"""Churn scores, and requested runs that start again after their source has changed."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.plans import churn, revenue, runs
from slopewise.sources.tables import read_table
from tests.conftest import assert_same_rows, spark_rows, tables_dir

TABLES = ("revenue_monthly", "subscriptions", "subscription_versions")


def test_model_learns_what_leavers_have_in_common(spark):
    """Made-up subscriptions: most of those with falling revenue on plan b leave."""
    chance = random.Random(4)
    rows = []
    for i in range(3000):
        slope, plan = chance.gauss(0, 50), chance.choice(["a", "b", None])
        leaves = chance.random() < (0.7 if slope < -20 and plan == "b" else 0.05)
        rows.append((i, "A", None if i % 3 else dt.date(2020, 1, 1), "2024-01-01", "sme", plan, slope, leaves))
    table = spark.createDataFrame(rows, "crm_subscription_id int, analytic_id string, register_date date, month_id string, segment string, "
                                        "plan_code string, velo_m_window_x_wm0 double, churned boolean")
    scored = churn.fit_churn(table.where("crm_subscription_id % 2 = 0"))(table.where("crm_subscription_id % 2 = 1")).toPandas()
    left = scored.churned == 1
    assert abs(scored.score.mean() - left.mean()) < 0.05 and scored.score[left].mean() > 1.5 * scored.score[~left].mean()


def test_scores_know_nothing_of_later_days(spark, tmp_path):
    where = tables_dir("sf0.01")
    got = churn.churn_model_scores(spark, where, folder=str(tmp_path / "scores")).toPandas()
    latest = revenue.revenue_anchor(read_table(spark, where, "revenue_monthly"))
    past = dates.add_months(latest, -3)
    assert set(got.month_id) == {latest.isoformat(), past.isoformat()} and not got.duplicated(["crm_subscription_id", "month_id"]).any()
    assert got.score.between(0, 1).all() and got[got.month_id == latest.isoformat()].churned.isna().all()
    tried = got[got.month_id == past.isoformat()]
    left = tried.churned.astype(bool)
    assert len(tried) >= 200 and abs(tried.score.mean() - left.mean()) < 0.05

    # Made-up amounts in everything loaded after the past scoring day, and no version that begins after it.
    day = dates.add_months(past, 1) + dt.timedelta(days=6)
    revenue_rows = read_table(spark, where, "revenue_monthly")
    later = F.col("ddate") > F.lit(day)
    revenue_rows.withColumn("rev_voice", F.when(later, F.lit(77).cast("decimal(12,2)")).otherwise(F.col("rev_voice"))).write.parquet(str(tmp_path / "revenue_monthly.parquet"))
    read_table(spark, where, "subscription_versions").where(F.col("valid_from") <= F.lit(day)).write.parquet(str(tmp_path / "subscription_versions.parquet"))
    read_table(spark, where, "subscriptions").write.parquet(str(tmp_path / "subscriptions.parquet"))
    again = churn.churn_model_scores(spark, str(tmp_path), folder=str(tmp_path / "again")).toPandas()
    both = tried.merge(again[again.month_id == past.isoformat()], on="crm_subscription_id")
    assert len(both) == len(tried) and both.score_x.to_numpy() == pytest.approx(both.score_y.to_numpy(), abs=1e-6)


def test_scores_without_history_are_a_constant(spark, tmp_path):
    where = tables_dir("sf0.001")
    raw = read_table(spark, where, "revenue_monthly")
    newest = revenue.revenue_anchor(raw)
    raw.where(F.col("month_id") >= F.lit(newest)).write.parquet(str(tmp_path / "revenue_monthly.parquet"))
    for name in TABLES[1:]:
        read_table(spark, where, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = churn.churn_model_scores(spark, str(tmp_path), folder=str(tmp_path / "scores")).collect()
    assert got and {r.score for r in got} == {0.5}


def test_reruns_equal_fresh_runs_after_a_load_came_and_went(spark, tmp_path):
    where, store = tables_dir("sf0.001"), tmp_path / "tables"
    request = read_table(spark, where, "feature_runs").where("run_id = 1468")
    raw = read_table(spark, where, "revenue_monthly")
    newest = revenue.revenue_anchor(raw)
    request.write.parquet(str(store / "feature_runs.parquet"))
    target = store / "revenue_monthly.parquet"

    def run():
        summary = runs.feature_runs_batch(spark, str(store), str(tmp_path / "out")).first()
        stored = spark.read.parquet(summary.output_path).withColumn("month_id", F.col("month_id").cast("string"))
        want = revenue.revenue_trend_snapshots(spark, str(store))
        assert_same_rows(spark_rows(stored.select(*want.columns)), spark_rows(want))
        assert summary.rows == want.count()
        return summary.output_path

    raw.where(F.col("month_id") < F.lit(newest)).write.parquet(str(target))
    first = run()
    # Made-up bad load: a month that moves the anchor, then taken back by removing its file.
    raw.where(F.col("month_id") >= F.lit(newest)).coalesce(1).write.parquet(str(tmp_path / "load"))
    file = next(p for p in (tmp_path / "load").iterdir() if p.suffix == ".parquet")
    shutil.copy(file, target / "load.parquet")
    assert run() != first
    os.remove(target / "load.parquet")
    assert run() == first
