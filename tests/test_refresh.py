"""Refreshed features equal a full run, and the report leads from the old ones to the new."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.plans import refresh, revenue
from slopewise.sources.tables import read_table
from tests.conftest import assert_same_rows, spark_rows, tables_dir


def features(spark, rows, folder) -> dict:
    """Trend snapshots of exactly these rows, by entity and anchor."""
    rows.write.parquet(f"{folder}/revenue_monthly.parquet")
    return {r[:3]: r[3:] for r in spark_rows(revenue.revenue_trend_snapshots(spark, str(folder)))} if rows.count() else {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_leads_from_the_old_features_to_the_new(spark, folder, tmp_path):
    where = tables_dir(folder)
    raw = read_table(spark, where, "revenue_monthly")
    newest = revenue.revenue_anchor(raw)
    for since in (None, dates.add_months(newest, 2), dt.date(1999, 1, 1)):
        root = tmp_path / str(since)
        day = since or newest.replace(day=7)
        old = features(spark, raw.where(F.col("ddate") <= day), root / "old")
        new = features(spark, raw, root / "new")
        got = refresh.revenue_feature_refresh(spark, where, since, str(root / "store"))
        anchors = {dates.add_months(newest, -i).isoformat() for i in range(4)}
        want = []
        for key in {k for k in old if k[2] in anchors} | set(new):
            if old.get(key) != new.get(key):
                kind = "delete" if key not in new else "update" if key in old else "insert"
                want.append((*key, kind, *new.get(key, (None,) * 40)))
        assert want
        assert_same_rows(spark_rows(got), want)
        state = refresh.FeatureState.of(raw, str(root / "store"), revenue.DEFAULT)
        assert state.complete()
        assert_same_rows(spark_rows(state.features()), [(*k, *v) for k, v in new.items()])
    # Again from the stored state, with the same report.
    assert_same_rows(spark_rows(refresh.revenue_feature_refresh(spark, where, since, str(root / "store"))), want)


def test_a_moved_subscription_changes_both_customers(spark, tmp_path):
    month, load, late = dt.date(2024, 5, 1), dt.date(2024, 6, 2), dt.date(2024, 6, 20)
    row = lambda who, sub, day, loaded, money: (who, None, sub, day, money, None, 1, None, None, loaded, None)
    rows = [row("A", 1, month, load, 5), row("B", 2, month, load, 7), row("C", 3, month, load, 9),
            row("B", 1, month, late, 5), row("C", 3, dt.date(2024, 6, 1), late, 9)]
    from decimal import Decimal
    rows = [tuple(Decimal(v) if i in (4, 6) else v for i, v in enumerate(r)) for r in rows]
    spark.createDataFrame(rows, read_table(spark, tables_dir("odd"), "revenue_monthly").schema).write.parquet(str(tmp_path / "revenue_monthly.parquet"))
    got = refresh.revenue_feature_refresh(spark, str(tmp_path))
    changes = {(r.analytic_id, r.month_id): r.change for r in got.collect()}
    assert changes == {("A", "2024-05-01"): "delete", ("B", "2024-05-01"): "update", ("B", "2024-06-01"): "insert", ("C", "2024-06-01"): "insert"}
