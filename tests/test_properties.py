"""Randomised checks of the closed-form fits against numpy least squares, and
the same results with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from slopewise.operators.lags import lag_table
from slopewise.operators.trend import trend_features
from slopewise.plans import revenue, usage
from slopewise.spec import TrendSpec
from tests.conftest import assert_same_rows, spark_rows, tables_dir

SPECS = [(7, 3, 2), (7, 2, 1), (12, 4, 3), (15, 5, 0), (10, 3, 4), (9, 9, 2)]


def fit(xs, ys):
    slope, intercept = np.polyfit(np.array(xs, dtype=float), np.array(ys, dtype=float), 1)
    return slope, intercept


@pytest.mark.parametrize("R,W,S", SPECS)
def test_fits_match_numpy_on_random_series(spark, R, W, S):
    rng = random.Random(R * 100 + W * 10 + S)
    anchor = dt.date(2020, 1, 1)
    rows, series = [], {}
    for e in range(60):
        ys = [rng.choice([None, rng.randint(-500, 5000)]) for _ in range(R)]
        series[e] = ys
        for k, y in enumerate(ys):
            if y is not None:
                rows.append((e, anchor - dt.timedelta(days=k), y))
    df = spark.createDataFrame(rows, "e int, d date, y bigint").withColumn("y", F.col("y").cast("decimal(12,2)"))
    spec = TrendSpec("daily", R, W, S)
    got = {r.e: r for r in trend_features(lag_table(df, ["e"], "d", ["y"], [anchor], R, "daily"),
                                          ["e"], ["y"], spec).collect()}
    K = spec.num_windows
    for e, ys in series.items():
        if all(y is None for y in ys):
            assert e not in got
            continue
        filled = [0 if y is None else y for y in ys]
        velos = []
        for j in range(K):
            lags = spec.window_lags(j)
            m, b = fit([R - k for k in lags], [filled[k] for k in lags])
            velos.append(m)
            assert got[e][f"velo_m_window_y_wm{j}"] == pytest.approx(m, rel=1e-9, abs=1e-7)
            assert got[e][f"velo_b_window_y_wm{j}"] == pytest.approx(b, rel=1e-9, abs=1e-6)
        if K > 1:
            am, ab = fit([K - j for j in range(K)], velos)
            assert got[e]["accel_m_window_y"] == pytest.approx(am, rel=1e-9, abs=1e-7)
            assert got[e]["accel_b_window_y"] == pytest.approx(ab, rel=1e-9, abs=1e-6)
        else:
            assert got[e]["accel_m_window_y"] == 0.0 and got[e]["accel_b_window_y"] is None


@pytest.mark.parametrize("job", [revenue.revenue_trend_snapshots, revenue.revenue_lag_snapshots,
                                 usage.usage_trend_snapshots, usage.usage_lag_table])
def test_same_result_with_ansi_mode_off(spark, job):
    where = tables_dir("odd")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        on = spark_rows(job(spark, where))
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = spark_rows(job(spark, where))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert_same_rows(off, on, rel=0)


def test_latest_day_of_an_empty_table_is_an_error(spark):
    from slopewise.operators.periods import latest_day_text
    empty = spark.createDataFrame([], "day_id date")
    with pytest.raises(Exception):
        latest_day_text(empty, "day_id").collect()
    only_null = spark.createDataFrame([(None,)], "day_id date")
    with pytest.raises(Exception):
        latest_day_text(only_null, "day_id").collect()


def test_partitioning_and_row_order_do_not_change_a_bit(spark):
    """Floating measures are summed in fixed point, so the same rows in any
    order and any number of partitions give identical doubles."""
    from slopewise.operators.dedup import nan_to_null
    from slopewise.sources.tables import read_table
    raw = read_table(spark, tables_dir("odd"), "usage_daily")
    rows = nan_to_null(raw.where("day_id IS NOT NULL"), ["data_mb", "voice_min"])
    anchor = dt.date(2024, 6, 30)
    spec = TrendSpec("daily", 7, 3, 2)

    def feats(df):
        lags = lag_table(df, ["analytic_id", "register_date"], "day_id", ["data_mb", "voice_min", "sms_cnt"],
                         [anchor], 7, "daily")
        return trend_features(lags, ["analytic_id", "register_date"], ["data_mb", "voice_min", "sms_cnt"], spec)

    def key(r):
        return (r[0] or "", str(r[1]))

    one = sorted(spark_rows(feats(rows.coalesce(1))), key=key)
    shuffled = sorted(spark_rows(feats(rows.repartition(7).orderBy(F.rand(seed=3)))), key=key)
    assert len(one) == len(shuffled) > 0
    assert one == shuffled
