"""Edge cases of lookbacks, lag tables and parameters, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slopewise.operators import periods as P
from slopewise.operators.lags import lag_names, lag_table, zero_fill
from slopewise.operators.trend import trend_features
from slopewise.plans.runs import infer_measures
from slopewise.spec import InvalidSpec, TrendSpec

SCHEMA = "k1 bigint, k2 string, d date, seq int, a double, b decimal(12,2), note string"
D = dt.date


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("mode,lower", [("daily", D(2019, 6, 1)), ("monthly", D(2019, 3, 30))])
def test_lookback_keeps_only_inside_rows(spark, mode, lower):
    anchor = D(2019, 6, 30)
    periods = 29 if mode == "daily" else 3
    rows = [(1, "x", lower, 1, 1.0, None, None), (2, "x", anchor, 1, 1.0, None, None),
            (3, "x", anchor + dt.timedelta(days=1), 1, 1.0, None, None), (4, "x", None, 1, 1.0, None, None)]
    kept = P.lookback(frame(spark, rows), "d", anchor, periods, mode).select("k1").collect()
    assert [r.k1 for r in kept] == [2]


def test_date_timestamp_and_text_give_the_same_lookback(spark):
    rows = [(1, "x", D(2019, 6, 29), 1, 1.0, None, None), (2, "x", D(2019, 5, 1), 1, 1.0, None, None)]
    base = frame(spark, rows)
    variants = [base, base.withColumn("d", F.col("d").cast("timestamp")),
                base.withColumn("d", F.date_format("d", "yyyy-MM-dd"))]
    got = [sorted(r.k1 for r in P.lookback(v, "d", D(2019, 6, 30), 30, "daily").collect()) for v in variants]
    assert got == [[1], [1], [1]]


def test_latest_date_of_empty_input_is_an_error(spark):
    with pytest.raises(ValueError):
        P.latest_date(frame(spark, []), "d")


def test_empty_input_with_anchor_gives_empty_frame_with_schema(spark):
    lags = lag_table(frame(spark, []), ["k1", "k2"], "d", ["a", "b"], [D(2019, 6, 30)], 7, "daily")
    out = trend_features(lags, ["k1", "k2"], ["a", "b"], TrendSpec("daily", 7, 3, 2))
    assert out.count() == 0
    assert len(out.columns) == 3 + 2 * (3 + 3 + 1 + 1)


def test_odd_measure_names_are_preserved(spark):
    df = spark.createDataFrame([(1, D(2019, 6, 30), 2.0)], "k bigint, d date, `rev(a,b).x` double")
    lags = lag_table(df, ["k"], "d", ["rev(a,b).x"], [D(2019, 6, 30)], 3, "daily")
    assert lags.columns[-1] == "rev(a,b).x_tm0"
    out = trend_features(lags, ["k"], ["rev(a,b).x"], TrendSpec("daily", 3, 2, 1)).first()
    assert out["velo_m_window_rev(a,b).x_wm0"] == 2.0


def test_period_absent_for_everyone_is_null_then_zero(spark):
    rows = [(1, "x", D(2019, 6, 30), 1, 4.0, None, None), (1, "x", D(2019, 6, 28), 1, 2.0, None, None)]
    lags = lag_table(frame(spark, rows), ["k1"], "d", ["a"], [D(2019, 6, 30)], 3, "daily")
    row = lags.first()
    assert row["a_tm1"] is None
    feats = trend_features(lags, ["k1"], ["a"], TrendSpec("daily", 3, 2, 1)).first()
    assert feats["velo_m_window_a_wm0"] == 4.0 and feats["velo_m_window_a_wm1"] == -2.0


def test_duplicate_entity_period_first_and_sum(spark):
    rows = [(1, "x", D(2019, 6, 30), 2, 5.0, None, None), (1, "x", D(2019, 6, 30), 1, None, None, None),
            (1, "x", D(2019, 6, 30), 3, 7.0, None, None)]
    df = frame(spark, rows)
    first = lag_table(df, ["k1"], "d", ["a"], [D(2019, 6, 30)], 2, "daily", how="first",
                      order_by=F.col("seq")).first()
    assert first["a_tm0"] is None
    total = lag_table(df, ["k1"], "d", ["a"], [D(2019, 6, 30)], 2, "daily").first()
    assert total["a_tm0"] == 12.0


def test_null_and_nan_count_as_zero(spark):
    rows = [(1, "x", D(2019, 6, 30), 1, float("nan"), None, None), (1, "x", D(2019, 6, 29), 1, 3.0, None, None)]
    lags = lag_table(frame(spark, rows), ["k1"], "d", ["a", "b"], [D(2019, 6, 30)], 2, "daily")
    feats = trend_features(lags, ["k1"], ["a", "b"], TrendSpec("daily", 2, 2, 0)).first()
    assert feats["velo_m_window_a_wm0"] == -3.0
    assert feats["velo_m_window_b_wm0"] == 0.0
    filled = zero_fill(lags, lag_names(["a", "b"], 2)).first()
    assert filled["a_tm0"] == 0.0 and filled["b_tm0"] == 0


def test_null_key_is_its_own_entity_and_stays_null(spark):
    rows = [(None, "x", D(2019, 6, 30), 1, 1.0, None, None), (0, "x", D(2019, 6, 30), 1, 2.0, None, None)]
    lags = zero_fill(lag_table(frame(spark, rows), ["k1"], "d", ["a"], [D(2019, 6, 30)], 2, "daily"),
                     lag_names(["a"], 2))
    got = sorted(((r.k1, r.a_tm0) for r in lags.collect()), key=lambda t: (t[0] is not None, t[0]))
    assert got == [(None, 1.0), (0, 2.0)]


def test_entity_only_in_older_lookback_appears_only_there(spark):
    rows = [(1, "x", D(2019, 4, 10), 1, 1.0, None, None), (2, "x", D(2019, 6, 10), 1, 1.0, None, None)]
    df = frame(spark, rows).withColumn("m", F.trunc("d", "MM"))
    anchors = [D(2019, 6, 1), D(2019, 5, 1), D(2019, 4, 1)]
    lags = lag_table(df, ["k1"], "m", ["a"], anchors, 1, "monthly")
    got = sorted((r.k1, r.month_id) for r in lags.collect())
    assert got == [(1, "2019-04-01"), (2, "2019-06-01")]


def test_snapshots_equal_union_of_single_runs(spark):
    rows = [(k, "x", D(2019, m, 1), 1, float(k * m), None, None) for k in (1, 2, 3) for m in range(1, 8)]
    df = frame(spark, rows)
    anchors = [D(2019, 7, 1), D(2019, 6, 1), D(2019, 5, 1)]
    spec = TrendSpec("monthly", 4, 2, 1)
    many = trend_features(lag_table(df, ["k1"], "d", ["a"], anchors, 4, "monthly"), ["k1"], ["a"], spec)
    singles = None
    for a in anchors:
        one = trend_features(lag_table(df, ["k1"], "d", ["a"], [a], 4, "monthly"), ["k1"], ["a"], spec)
        singles = one if singles is None else singles.unionByName(one)
    assert sorted(map(tuple, many.collect())) == sorted(map(tuple, singles.collect()))


def test_facts_after_an_anchor_do_not_change_it(spark):
    rows = [(1, "x", D(2019, m, 1), 1, float(m * m), None, None) for m in range(1, 8)]
    later = rows + [(1, "x", D(2019, 8, 1), 1, 1000.0, None, None), (9, "x", D(2019, 9, 1), 1, 5.0, None, None)]
    spec = TrendSpec("monthly", 7, 3, 2)
    a = trend_features(lag_table(frame(spark, rows), ["k1"], "d", ["a"], [D(2019, 7, 1)], 7, "monthly"),
                       ["k1"], ["a"], spec)
    b = trend_features(lag_table(frame(spark, later), ["k1"], "d", ["a"], [D(2019, 7, 1)], 7, "monthly"),
                       ["k1"], ["a"], spec)
    assert a.collect() == b.collect()


def test_shift_and_scale(spark):
    rows = [(1, "x", D(2019, m, 1), 1, float(m % 3 + m), None, None) for m in range(1, 8)]
    df = frame(spark, rows)
    spec = TrendSpec("monthly", 7, 3, 2)

    def feats(d):
        return trend_features(lag_table(d, ["k1"], "d", ["a"], [D(2019, 7, 1)], 7, "monthly"),
                              ["k1"], ["a"], spec).first()
    base = feats(df)
    shifted = feats(df.withColumn("a", F.col("a") + 10))
    scaled = feats(df.withColumn("a", F.col("a") * 3))
    for j in range(3):
        assert shifted[f"velo_m_window_a_wm{j}"] == pytest.approx(base[f"velo_m_window_a_wm{j}"])
        assert scaled[f"velo_m_window_a_wm{j}"] == pytest.approx(3 * base[f"velo_m_window_a_wm{j}"])
    assert scaled["accel_m_window_a"] == pytest.approx(3 * base["accel_m_window_a"])


def test_measure_inference_skips_text_keys_and_dates():
    from slopewise.sources.tables import SCHEMAS
    assert [n for n, _, _ in infer_measures(SCHEMAS["revenue_monthly"])] == [
        "rev_voice", "rev_sms", "rev_data", "rev_vas", "rev_roaming"]
    assert [(n, t, p) for n, t, p in infer_measures(SCHEMAS["usage_daily"])] == [
        ("data_mb", "double", 5), ("voice_min", "double", 6), ("sms_cnt", "int", 7)]


def test_text_measure_is_rejected_for_trends(spark):
    rows = [(1, "x", D(2019, 6, 30), 1, 1.0, None, "hello")]
    lags = lag_table(frame(spark, rows), ["k1"], "d", ["note"], [D(2019, 6, 30)], 2, "daily", how="max")
    with pytest.raises(ValueError):
        trend_features(lags, ["k1"], ["note"], TrendSpec("daily", 2, 2, 0))


@pytest.mark.parametrize("args,reason", [
    (("weekly", 7, 3, 2, 0, 1), "bad_mode"),
    (("monthly", 1, 3, 2, 0, 1), "range_too_small"),
    (("monthly", 7, 3, -1, 0, 1), "negative_stride"),
    (("monthly", 7, 1, 2, 0, 1), "window_too_small"),
    (("monthly", 7, 9, 2, 0, 1), "window_exceeds_range"),
    (("monthly", 7, 3, 2, 0, 0), "no_snapshots"),
])
def test_bad_parameters_fail_before_any_job(args, reason):
    with pytest.raises(InvalidSpec) as err:
        TrendSpec(*args)
    assert err.value.reason == reason
    assert isinstance(err.value, ValueError)



def test_unknown_mode_in_a_lookback_is_an_error(spark):
    with pytest.raises(ValueError):
        P.lookback(frame(spark, []), "d", D(2019, 6, 30), 7, "weekly")


def test_catalog_tables_read_like_folders(spark):
    from slopewise.plans import revenue
    from tests.conftest import assert_same_rows, spark_rows, tables_dir
    import os
    where = tables_dir("sf0.001")
    spark.read.parquet(os.path.join(where, "revenue_monthly.parquet")).createOrReplaceTempView("revenue_monthly")
    try:
        got = revenue.revenue_lag_table(spark, "catalog:")
        assert_same_rows(spark_rows(got), spark_rows(revenue.revenue_lag_table(spark, where)))
    finally:
        spark.catalog.dropTempView("revenue_monthly")


def test_infinite_and_huge_values_fall_back_to_double_sums(spark):
    rows = [(1, "x", D(2019, 6, 30), 1, float("inf"), None, None), (1, "x", D(2019, 6, 30), 2, 1.0, None, None),
            (2, "x", D(2019, 6, 30), 1, 3e30, None, None), (3, "x", D(2019, 6, 30), 1, 0.1, None, None),
            (3, "x", D(2019, 6, 30), 2, 0.2, None, None)]
    lags = lag_table(frame(spark, rows), ["k1"], "d", ["a"], [D(2019, 6, 30)], 2, "daily")
    got = {r.k1: r.a_tm0 for r in lags.collect()}
    assert got[1] == float("inf") and got[2] == 3e30
    assert got[3] == 0.3
