"""Jobs around a model's inputs, each against a plain version in pandas over
the same tables: churn labels, plan changes, rank correlation, lookback
coverage, supplier sales and the revenue forecast."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from slopewise.functions import dates
from slopewise.plans import correlation, forecast, revenue, runs, sales, versions
from slopewise.spec import InvalidSpec, TrendSpec
from tests.conftest import assert_same_rows, spark_rows, tables_dir

FOLDERS = ["sf0.001", "odd"]


def table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(tables_dir(folder), f"{name}.parquet"), dtype_backend="pyarrow")


def stored(frame, folder) -> str:
    """A folder with `frame` as its only table, revenue_monthly."""
    frame.write.parquet(os.path.join(folder, "revenue_monthly.parquet"))
    return str(folder)


def tuples(frame: pd.DataFrame) -> list[tuple]:
    return [tuple(None if v is pd.NA or v is None else v for v in row) for row in frame.astype(object).itertuples(index=False)]


def state(history: list[dict], day: dt.date) -> dict | None:
    """The version in force on `day`."""
    begun = [v for v in history if v["valid_from"] <= day]
    newest = max(begun, key=lambda v: v["valid_from"], default=None)
    return None if newest is None or (newest["valid_to"] and newest["valid_to"] <= day) else newest


def histories(folder: str) -> dict[int, list[dict]]:
    found: dict[int, dict] = {}
    for row in table(folder, "subscription_versions").astype(object).replace({pd.NA: None}).to_dict("records"):
        found.setdefault(row["crm_subscription_id"], {})[row["valid_from"]] = row
    return {key: [of[day] for day in sorted(of)] for key, of in found.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_churn_rows_know_only_what_was_loaded_by_the_scoring_day(spark, folder, tmp_path):
    where = tables_dir(folder)
    got = versions.churn_labelled_snapshots(spark, where)
    raw = spark.read.parquet(os.path.join(where, "revenue_monthly.parquet"))
    latest, past = revenue.revenue_anchor(raw), histories(folder)
    subscriptions = tuples(table(folder, "subscriptions")[["crm_subscription_id", "analytic_id", "register_date"]])
    want = []
    for back in (3, 4, 5, 6):
        anchor = dates.add_months(latest, -back)
        day = dates.add_months(anchor, 1) + dt.timedelta(days=6)
        end = dates.add_months(anchor, 4) - dt.timedelta(days=1)
        known = stored(raw.where(raw.ddate <= day), tmp_path / str(back))
        features = {r[:2]: r[3:] for r in spark_rows(revenue.revenue_trend_features(spark, known, anchor))}
        for key, *entity in subscriptions:
            then, after = state(past.get(key, []), day), state(past.get(key, []), end)
            if then and then["register_status"].strip().upper() == "ACTIVE" and tuple(entity) in features:
                left = bool(after) and after["register_status"].strip().upper() == "TERMINATED"
                want.append((key, *entity, anchor.isoformat(), then["segment"], then["plan_code"], *features[tuple(entity)], left))
    assert want and {row[-1] for row in want} == {True, False}
    assert_same_rows(spark_rows(got), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_plan_changes_compare_three_months_on_either_side(spark, folder):
    where = tables_dir(folder)
    raw = spark.read.parquet(os.path.join(where, "revenue_monthly.parquet"))
    months = [dates.month_start(r[0]) for r in raw.select("month_id").distinct().collect() if r[0]]
    totals: dict = {}
    for r in revenue.revenue_rows(raw).collect():
        at = (r.crm_subscription_id, r.month_start)
        totals[at] = totals.get(at, 0.0) + sum(float(r[m] or 0) for m in revenue.REVENUE_MEASURES)
    sides: dict = {}
    for key, history in histories(folder).items():
        for old, new in zip(history, history[1:]):
            month = dates.month_start(new["valid_from"])
            if old["plan_code"] == new["plan_code"] or dates.add_months(month, -3) < min(months) or dates.add_months(month, 3) > max(months):
                continue
            y = [totals.get((key, dates.add_months(month, k)), 0.0) for k in (-3, -2, -1, 1, 2, 3)]
            figures = [np.mean(y[:3]), np.mean(y[3:]), np.polyfit(range(3), y[:3], 1)[0], np.polyfit(range(3), y[3:], 1)[0]]
            sides.setdefault((old["plan_code"], new["plan_code"]), []).append(figures)
    want = [(*plans, len(of), *map(float, np.mean(of, axis=0))) for plans, of in sides.items()]
    assert want
    assert_same_rows(spark_rows(versions.plan_change_revenue_impact(spark, where)), want, rel=1e-7)


def test_no_plan_is_a_plan_and_a_repeated_version_no_change(spark):
    day = dt.date(2024, 1, 1)
    rows = [(1, day, "a"), (1, day, "a"), (1, dt.date(2024, 2, 9), None), (1, dt.date(2024, 3, 1), None), (1, dt.date(2024, 4, 1), "a"), (2, day, None)]
    got = versions.plan_changes(spark.createDataFrame(rows, "crm_subscription_id bigint, valid_from date, plan_code string"))
    assert_same_rows(spark_rows(got), [(1, "a", None, dt.date(2024, 2, 1)), (1, None, "a", dt.date(2024, 4, 1))])


def spearman(frame: pd.DataFrame) -> dict[tuple[str, str], float | None]:
    found = frame.round(6).rank().corr()
    names = sorted(frame.columns)
    return {(a, b): None if np.isnan(found.loc[a, b]) else found.loc[a, b] for i, a in enumerate(names) for b in names[i + 1:]}


def test_rank_correlation_of_revenue_features(spark):
    where = tables_dir("sf0.001")
    features = revenue.revenue_trend_snapshots(spark, where).drop("analytic_id", "register_date", "month_id").toPandas()
    got = {r[:2]: r[2] for r in spark_rows(correlation.feature_rank_correlation(spark, where))}
    want = spearman(features)
    assert got.keys() == want.keys() and len(got) == 780
    assert all(got[k] == pytest.approx(want[k], abs=1e-9) for k in want)


def test_rank_correlation_with_ties_constants_and_no_rows(spark):
    rows = pd.DataFrame({"b": [1.0, 1.0, 2.0, -0.0, 0.0], "a": [5.0, 4.0, 4.0, 9.0, 1.0], "same": [3.0] * 5})
    table = spark.createDataFrame(rows)
    got = {r[:2]: r[2] for r in spark_rows(correlation.rank_correlation(table, list(rows)))}
    assert got == pytest.approx({("a", "b"): spearman(rows)["a", "b"], ("a", "same"): None, ("b", "same"): None})
    none = spark_rows(correlation.rank_correlation(table.limit(0), list(rows)))
    assert [r[2] for r in none] == [None] * 3


@pytest.mark.parametrize("folder", FOLDERS)
def test_coverage_lists_the_periods_without_source_rows(spark, folder):
    where = tables_dir(folder)
    requests = {r.run_id: r for r in runs.read_table(spark, where, "feature_runs").collect()}
    days: dict = {}
    want = []
    for run, snapshot, anchor, _ in spark_rows(runs.feature_run_anchors(spark, where)):
        r = requests[run]
        source = r.source_table, r.date_column
        if source not in days:
            stamps = table(folder, source[0])[source[1]].dropna().astype(object)
            days[source] = stamps.map(lambda v: v.date() if isinstance(v, dt.datetime) else v).value_counts().to_dict()
        if r.mode == "daily":
            periods = [anchor - dt.timedelta(days=k) for k in range(r.feature_range)]
            of = {day: n for day, n in days[source].items() if day in set(periods)}
            present = set(of)
        else:
            periods = [dates.add_months(dates.month_start(anchor), -k) for k in range(r.feature_range)]
            of = {day: n for day, n in days[source].items() if day <= anchor and dates.month_start(day) in periods}
            present = {dates.month_start(day) for day in of}
        missing = sorted(set(periods) - present)
        want.append((run, snapshot, anchor, sum(of.values()), len(present), missing, not missing))
    assert {row[-1] for row in want} == {True, False}
    assert_same_rows(spark_rows(runs.feature_run_coverage(spark, where)), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_supplier_trends_fit_the_months_up_to_the_scoring_day(spark, folder):
    lines = table(folder, "lineitem").astype({"l_shipdate": "datetime64[ns]"}).dropna(subset="l_shipdate")
    got = sales.supplier_trend_snapshots(spark, tables_dir(folder))
    assert got.columns[:3] == ["l_suppkey", "month_id", "velo_m_window_l_quantity_wm0"] and len(got.columns) == 18
    want = []
    for back in range(4):
        anchor = dates.add_months(dt.date(2001, 10, 20), -back)
        lag = (anchor.year - lines.l_shipdate.dt.year) * 12 + anchor.month - lines.l_shipdate.dt.month
        near = lines.assign(lag=lag)[(lines.l_shipdate.dt.date <= anchor) & lag.between(0, 6)]
        for supplier, rows in near.groupby("l_suppkey", dropna=False):
            sums = rows.groupby("lag")[["l_quantity", "l_extendedprice"]].sum().astype(float).reindex(range(7)).fillna(0.0)
            fits = {m: [np.polyfit([7 - k for k in range(j, j + 3)], sums[m][j:j + 3], 1) for j in (0, 2, 4)] for m in sums}
            steps = [np.polyfit([3, 2, 1], [f[0] for f in fits[m]], 1) for m in sums]
            want.append((None if supplier is pd.NA or supplier != supplier else int(supplier), anchor.isoformat(),
                         *(float(f[i]) for i in (0, 1) for m in sums for f in fits[m]), *(float(s[i]) for i in (0, 1) for s in steps)))
    rounded = [[tuple(round(v, 4) + 0.0 if isinstance(v, float) else v for v in row) for row in rows] for rows in (spark_rows(got), want)]
    assert want
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    for a, b in zip(*(sorted(rows, key=key) for rows in rounded), strict=True):
        assert a[:2] == b[:2] and a[2:] == pytest.approx(b[2:], rel=1e-6, abs=1e-3)


def test_supplier_trends_refuse_bad_windows(spark):
    with pytest.raises(InvalidSpec):
        sales.supplier_trend_snapshots(spark, "no-such-folder", spec=TrendSpec("monthly", 3, 7, 2))


def test_forecast_beats_the_month_before_and_never_sees_its_own_month(spark, tmp_path):
    where = tables_dir("sf0.01")
    keys = ["analytic_id", "register_date"]
    got = forecast.revenue_forecast_holdout(spark, where).toPandas()
    assert len(got) >= 200 and np.isfinite(got.predicted).all() and not got.duplicated(keys).any()
    assert (got.predicted - got.actual).abs().mean() < (got.previous - got.actual).abs().mean()
    raw = spark.read.parquet(os.path.join(where, "revenue_monthly.parquet"))
    newest = revenue.revenue_anchor(raw)
    # Made-up amounts in the latest month.
    changed = raw.selectExpr("*", f"month_id >= date'{newest}' AS last").selectExpr(
        *[f"CASE WHEN last THEN 77.00BD ELSE {c} END AS {c}" if c == "rev_voice" else c for c in raw.columns])
    again = forecast.revenue_forecast_holdout(spark, stored(changed, tmp_path)).toPandas()
    both = got.merge(again, on=keys, suffixes=("", "_again"))
    assert len(both) == len(got) == len(again) and (both.actual != both.actual_again).any()
    assert np.allclose(both.predicted, both.predicted_again, rtol=1e-6, atol=1e-6)


def test_forecast_without_history_is_the_month_before(spark, tmp_path):
    raw = spark.read.parquet(os.path.join(tables_dir("sf0.001"), "revenue_monthly.parquet"))
    newest = revenue.revenue_anchor(raw)
    short = raw.where(raw.month_id >= dates.add_months(newest, -1))
    got = forecast.revenue_forecast_holdout(spark, stored(short, tmp_path)).toPandas()
    assert len(got) and (got.predicted == got.previous).all()
