"""Velocity and acceleration on hand-checked series.

Each series has one entity with monthly values from 2019-01 to 2019-07 and
the anchor 2019-07-01; expected values are textbook least squares worked out
in exact fractions. ``None`` marks a month without a row.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction as Fr

import pytest
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.operators.lags import lag_table
from slopewise.operators.trend import TrendColumns, measure_types, trend_features
from slopewise.spec import TrendSpec

ANCHOR = dt.date(2019, 7, 1)
MONTHS = [dt.date(2019, m, 1) for m in range(1, 8)]
QUAD = [1, 4, 9, 16, 25, 36, 49]

# (case, y oldest first, W, S, velo_m by window, velo_b by window, accel_m, accel_b)
CASES = [
    ("linear", [10, 20, 30, 40, 50, 60, 70], 3, 2, [10, 10, 10], [0, 0, 0], 0, 10),
    ("falling", [70, 60, 50, 40, 30, 20, 10], 3, 2, [-10, -10, -10], [80, 80, 80], 0, -10),
    ("flat", [5] * 7, 3, 2, [0, 0, 0], [5, 5, 5], 0, 0),
    ("quadratic", QUAD, 3, 2, [12, 8, 4], [Fr(-106, 3), Fr(-46, 3), Fr(-10, 3)], 4, 0),
    ("new entity", [None] * 6 + [30], 3, 2, [15, 0, 0], [-80, 0, 0], Fr(15, 2), -10),
    ("gap", [10, 20, 30, 40, None, 60, 70], 3, 2, [35, -15, 10], [Fr(-500, 3), Fr(250, 3), 0], Fr(25, 2), -15),
    ("oldest lag unused", QUAD, 2, 2, [13, 9, 5], [-42, -20, -6], 4, 1),
    ("stride 1", QUAD, 3, 1, [12, 10, 8, 6, 4], [Fr(-106, 3), Fr(-73, 3), Fr(-46, 3), Fr(-25, 3), Fr(-10, 3)], 2, 2),
    ("stride 3", QUAD, 3, 3, [12, 6], [Fr(-106, 3), Fr(-25, 3)], 6, 0),
    ("wider window", QUAD, 4, 3, [11, 5], [-29, -5], 6, -1),
    ("one window", QUAD, 3, 0, [12], [Fr(-106, 3)], 0, None),
]


def series_lags(spark, ys, dtype="bigint"):
    rows = [("e1", d, y) for d, y in zip(MONTHS, ys) if y is not None]
    df = spark.createDataFrame(rows, "entity string, period date, y bigint").withColumn("y", F.col("y").cast(dtype))
    return lag_table(df, ["entity"], "period", ["y"], [ANCHOR], 7, "monthly")


def approx(value, expected):
    if expected is None:
        return value is None
    return value == pytest.approx(float(expected), rel=1e-12, abs=1e-12)


@pytest.mark.parametrize("dtype", ["bigint", "decimal(12,2)", "double"])
@pytest.mark.parametrize("case,ys,W,S,vm,vb,am,ab", CASES, ids=[c[0] for c in CASES])
def test_golden_series(spark, case, ys, W, S, vm, vb, am, ab, dtype):
    spec = TrendSpec("monthly", 7, W, S)
    row = trend_features(series_lags(spark, ys, dtype), ["entity"], ["y"], spec).first()
    assert spec.num_windows == len(vm)
    for j in range(spec.num_windows):
        assert approx(row[f"velo_m_window_y_wm{j}"], vm[j]), (case, "velo_m", j)
        assert approx(row[f"velo_b_window_y_wm{j}"], vb[j]), (case, "velo_b", j)
    assert approx(row["accel_m_window_y"], am)
    assert approx(row["accel_b_window_y"], ab)


def test_quadratic_sums(spark):
    spec = TrendSpec("monthly", 7, 3, 2)
    lags = series_lags(spark, QUAD)
    cols = TrendColumns(spec, ["y"], measure_types(lags, ["y"]))
    wide = cols.with_window_stats(lags)
    kinds = ("xy", "x", "x2", "y", "y2")
    row = wide.select(*[c for k in kinds for c in cols.velocity_sums(k)],
                      *[c for k in kinds for c in cols.accel_sums(k)]).first()
    expected = {0: (684, 18, 110, 110, 4322), 1: (216, 12, 50, 50, 962), 2: (36, 6, 14, 14, 98)}
    for j, values in expected.items():
        for kind, v in zip(kinds, values):
            assert row[f"sumv_{kind}_window_y_pm{j}"] == v, (kind, j)
    for kind, v in zip(kinds, (56, 6, 14, 24, 224)):
        assert row[f"suma_{kind}_window_y"] == v, kind


def test_start_period_shifts_labels_only(spark):
    lags = series_lags(spark, QUAD)
    plain = trend_features(lags, ["entity"], ["y"], TrendSpec("monthly", 7, 3, 2)).first()
    shifted = trend_features(lags, ["entity"], ["y"], TrendSpec("monthly", 7, 3, 2, start_period=5)).first()
    for j in range(3):
        assert shifted[f"velo_m_window_y_wm{j + 5}"] == plain[f"velo_m_window_y_wm{j}"]


def test_matches_regression_on_zero_filled_points(spark):
    """An independent fit: Spark's regr_slope and regr_intercept over the
    zero-filled points of each window agree with the closed forms."""
    ys = [3, None, 17, 4, 22, None, 9]
    spec = TrendSpec("monthly", 7, 3, 2)
    row = trend_features(series_lags(spark, ys), ["entity"], ["y"], spec).first()
    filled = [0 if y is None else y for y in ys]
    for j in range(spec.num_windows):
        pts = [(float(7 - k), float(filled[6 - k])) for k in spec.window_lags(j)]
        df = spark.createDataFrame(pts, "x double, y double")
        fit = df.agg(F.regr_slope("y", "x").alias("m"), F.regr_intercept("y", "x").alias("b")).first()
        assert row[f"velo_m_window_y_wm{j}"] == pytest.approx(fit["m"], rel=1e-12)
        assert row[f"velo_b_window_y_wm{j}"] == pytest.approx(fit["b"], rel=1e-12)


def test_month_end_anchor_uses_calendar_lags(spark):
    """A month-end anchor still gives seven calendar-month lags; a row seven
    months back never enters a lag column."""
    rows = [("e1", dt.date(2018, 7, 31), 100), ("e1", dt.date(2019, 2, 28), 5)]
    df = spark.createDataFrame(rows, "entity string, period date, y bigint").withColumn(
        "month", F.trunc("period", "MM"))
    lags = lag_table(df, ["entity"], "month", ["y"], [dt.date(2019, 2, 28)], 7, "monthly").first()
    assert lags["y_tm0"] == 5
    assert all(lags[f"y_tm{k}"] is None for k in range(1, 7))


def test_snapshot_anchors_clamp_to_month_end():
    got = dates.snapshot_anchors(dt.date(2019, 3, 31), 3)
    assert got == [dt.date(2019, 3, 31), dt.date(2019, 2, 28), dt.date(2019, 1, 31)]
