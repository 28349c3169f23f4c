"""Feature separation and the backtest of trend settings against pandas."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from slopewise.functions import dates
from slopewise.plans import feature_choice, revenue_history, versions
from slopewise.plans.runs import trend_features_of
from slopewise.sources.tables import read_table
from slopewise.spec import TrendSpec
from tests.conftest import spark_rows, tables_dir


def pair_share(values, positive) -> float | None:
    left, right = values[positive][:, None], values[~positive][None, :]
    return float(((left > right) + (left == right) / 2).mean()) if left.size and right.size else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_separation_is_the_share_of_pairs(spark, folder):
    where = tables_dir(folder)
    rows = versions.churn_labelled_snapshots(spark, where).toPandas()
    got = feature_choice.churn_feature_separation(spark, where)
    assert got.columns == ["feature", "churned_rows", "stayed_rows", "auc"]
    found = {r.feature: r for r in got.collect()}
    assert len(found) == 40
    churned = rows.churned.to_numpy(bool)
    for name, r in found.items():
        assert (r.churned_rows, r.stayed_rows) == (churned.sum(), (~churned).sum())
        assert r.auc == pytest.approx(pair_share(rows[name].round(6).to_numpy(), churned), abs=1e-9)


def test_separation_without_rows_or_with_one_kind(spark):
    some = spark.createDataFrame([(1.0, 0.0, True), (2.0, -0.0, True)], "a double, b double, out boolean")
    assert {tuple(r) for r in feature_choice.separation(some, ["a", "b"], "out").collect()} == {("a", 2, 0, None), ("b", 2, 0, None)}
    assert {tuple(r) for r in feature_choice.separation(some.limit(0), ["a"], "out").collect()} == {("a", 0, 0, None)}


def test_backtest_ranks_every_setting_over_the_same_observations(spark):
    where = tables_dir("sf0.001")
    totals: dict = {}
    for r in revenue_history.month_totals(read_table(spark, where, "revenue_monthly")).collect():
        totals.setdefault((r.analytic_id, r.register_date), {})[dates.month_index(r.month_start)] = float(r.total)
    months = sorted({m for of in totals.values() for m in of})
    table = []
    for of in totals.values():
        for m in range(months[0] + 7, months[-1] + 1):
            y = [of.get(m - k, 0.0) for k in range(1, 8)]
            if any(m - k in of for k in range(1, 8)):
                row = {"outcome": of.get(m, 0.0) - np.mean(y)}
                for W in range(2, 7):
                    for S in range(1, 8 - W):
                        slopes = [np.polyfit(-np.arange(W), y[j:j + W], 1)[0] for j in range(0, 8 - W, S)]
                        row[W, S, 0], row[W, S, 1] = slopes[0], np.polyfit(-np.arange(len(slopes)), slopes, 1)[0]
                table.append(row)
    ranks = pd.DataFrame(table).round(6).rank().corr()["outcome"]
    got = spark_rows(feature_choice.trend_setting_backtest(spark, where))
    assert len(got) == 15 and {r[2] for r in got} == {len(table)}
    for W, S, _, *found in got:
        assert found == pytest.approx([ranks[W, S, 0], ranks[W, S, 1]], abs=1e-4)


def test_large_exact_values_do_not_overflow(spark):
    rows = [("a", f"2024-01-{d:02d}", Decimal(100_000_000 + d)) for d in range(1, 32)]
    table = spark.createDataFrame(rows, "k string, day string, v decimal(18,6)").selectExpr("k", "date(day) day", "v")
    got = trend_features_of(table, "day", ["k"], TrendSpec("daily", 90, 30, 30)).first()
    y = [float(100_000_031 - k) if k < 31 else 0.0 for k in range(90)]
    for j in range(3):
        slope, start = np.polyfit([90 - k for k in range(30 * j, 30 * j + 30)], y[30 * j:30 * j + 30], 1)
        assert (got[f"velo_m_window_v_wm{j}"], got[f"velo_b_window_v_wm{j}"]) == pytest.approx((slope, start), rel=1e-6, abs=1e-3)
