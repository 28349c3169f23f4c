"""Jobs over whole histories, each against a plain version."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.operators.change_points import piece_starts
from slopewise.plans import revenue, revenue_history, usage, usage_history, versions
from slopewise.sources.tables import read_table
from tests.conftest import assert_same_rows, spark_rows, tables_dir

FOLDERS = ["sf0.001", "odd"]
MEASURES = ("data_mb", "voice_min", "sms_cnt")


def exact_cost(y: list[int]) -> Fraction:
    n = len(y)
    x = [Fraction(2 * i - n + 1, 2) for i in range(n)]
    middle = Fraction(sum(y), n)
    slope = sum(a * b for a, b in zip(x, y)) / sum(a * a for a in x)
    return sum((b - middle - slope * a) ** 2 for a, b in zip(x, y))


def all_splits(n: int):
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(3, n - 2), k) for k in range(n // 3)):
        if all(b - a >= 3 for a, b in itertools.pairwise((0, *cuts, n))):
            yield (0, *cuts)


def best_split(y: list[int]) -> tuple[int, ...]:
    noise = Fraction(sum((a - 2 * b + c) ** 2 for a, b, c in zip(y, y[1:], y[2:])), 6 * (len(y) - 2))
    penalty = Fraction(4 * math.log(len(y))) * noise
    return min(all_splits(len(y)), key=lambda s: (sum(exact_cost(y[a:b]) for a, b in itertools.pairwise((*s, len(y)))) + penalty * len(s), len(s), s))


def test_pieces_equal_exhaustive_search():
    chance = np.random.default_rng(2)
    series = [[0] * 4 + [50] * 5 + [0] * 4, [7 * i for i in range(13)], [0] * 6 + [9] + [0] * 6, [10] * 6 + [30, 50, 70, 90, 110, 130, 150]]
    series += [(chance.integers(-9, 9, 13) + np.abs(np.arange(13) - k) * 40).tolist() for k in range(3, 10)]
    found = piece_starts(np.array(series, float))
    for y, starts in zip(series, found, strict=True):
        assert tuple(np.flatnonzero(starts)) == best_split(y)
    for n in range(3, 9):
        ramp = [[i * i % 5 for i in range(n)], [3] * n]
        assert [tuple(np.flatnonzero(s)) for s in piece_starts(np.array(ramp, float))] == [best_split(y) for y in ramp]


@pytest.mark.parametrize("folder", FOLDERS)
def test_change_points_cover_each_history(spark, folder):
    where = tables_dir(folder)
    totals = defaultdict(dict)
    raw = read_table(spark, where, "revenue_monthly")
    for r in revenue.revenue_rows(raw).collect():
        months = totals[r.analytic_id, r.register_date]
        months[r.month_start] = months.get(r.month_start, 0) + sum(int((r[m] or 0) * 100) for m in revenue.REVENUE_MEASURES)
    newest, found = revenue.revenue_anchor(raw), defaultdict(list)
    for r in revenue_history.revenue_change_points(spark, where).orderBy("piece").collect():
        found[r.analytic_id, r.register_date].append(r)
    for entity, months in totals.items():
        begin = min(months)
        n = dates.month_index(newest) - dates.month_index(begin) + 1
        pieces = found.pop(entity, [])
        if n < 3:
            assert not pieces
            continue
        y = [months.get(dates.add_months(begin, i), 0) / 100 for i in range(n)]
        assert [p.piece for p in pieces] == list(range(1, len(pieces) + 1)) and pieces[0].first_month == begin and pieces[-1].last_month == newest
        for p, following in itertools.zip_longest(pieces, pieces[1:]):
            a, b = (dates.month_index(d) - dates.month_index(begin) for d in (p.first_month, p.last_month))
            assert following is None or following.first_month == dates.add_months(p.last_month, 1)
            slope, start = np.polyfit(range(b - a + 1), y[a:b + 1], 1)
            assert (p.slope, p.first_value, p.last_value) == pytest.approx((slope, start, start + slope * (b - a)), rel=1e-6, abs=1e-6)
        if n <= 14:
            assert [dates.month_index(p.first_month) - dates.month_index(begin) for p in pieces] == list(best_split([round(v * 100) for v in y]))
    assert not found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_lie_within_one_percent(spark, folder, tmp_path):
    where = tables_dir(folder)
    values = defaultdict(list)
    for r in revenue_history.month_totals(read_table(spark, where, "revenue_monthly")).collect():
        for period in (f"{r.month_start:%Y-%m}", f"{r.month_start:%Y}", "all"):
            values[period].append(float(r.total))
    got = revenue_history.revenue_quantile_periods(spark, where, str(tmp_path / "sketches")).orderBy("period", "percent").collect()
    assert {(r.period, r.percent) for r in got} == {(p, q) for p in values for q in revenue_history.PERCENTS} and len(got) == 6 * len(values)
    for r in got:
        of = np.array(values[r.period])
        assert r.n_values == len(of) and (of < r.value).mean() <= r.percent / 100 + 0.01 and (of <= r.value).mean() >= r.percent / 100 - 0.01
    assert all(a.value <= b.value for a, b in itertools.pairwise(got) if a.period == b.period)


@pytest.mark.parametrize("folder", FOLDERS)
def test_spells_fill_the_days_between_uses(spark, folder):
    where = tables_dir(folder)
    used, latest = defaultdict(set), dt.date.min
    for r in usage.usage_daily_dedup(spark, where).collect():
        latest = max(latest, r.day_id)
        if any(v is not None and v > 0 and v == v for v in (r.data_mb, r.voice_min, r.sms_cnt)):
            used[r.crm_subscription_id].add(r.day_id)
    want = []
    for key, days in used.items():
        stops = [*sorted(days), latest + dt.timedelta(days=1)]
        for i, (a, b) in enumerate(itertools.pairwise(stops)):
            if (b - a).days > 1:
                want.append((key, a + dt.timedelta(days=1), b - dt.timedelta(days=1), (b - a).days - 1, i == len(stops) - 2))
    assert want
    assert_same_rows(spark_rows(usage_history.usage_inactivity_spells(spark, where)), want)


def day_values(spark, where):
    """Day values of each entity: date to the three measures, missing ones zero."""
    found = defaultdict(lambda: defaultdict(lambda: np.zeros(3)))
    for r in usage.usage_rows(read_table(spark, where, "usage_daily")).collect():
        found[r.analytic_id, r.register_date][r.day_id] += [float(r[m] or 0) for m in MEASURES]
    return found


@pytest.mark.parametrize("folder", FOLDERS)
def test_robust_slopes_are_medians_of_all_pairs(spark, folder):
    where = tables_dir(folder)
    got = {r[:2]: r[3:] for r in spark_rows(usage_history.usage_robust_trend_features(spark, where))}
    today = usage.usage_anchor(read_table(spark, where, "usage_daily"))
    median = lambda y: np.median([(y[a] - y[b]) / (b - a) for a, b in itertools.combinations(range(len(y)), 2)], axis=0)
    want = {}
    for entity, days in day_values(spark, where).items():
        y = np.array([days[today - dt.timedelta(days=k)] if today - dt.timedelta(days=k) in days else np.zeros(3) for k in range(90)])
        if max(days) > today - dt.timedelta(days=90):
            slopes = [median(y[j:j + 30]) for j in (0, 30, 60)]
            want[entity] = (*(float(s[m]) for m in range(3) for s in slopes), *map(float, median(np.array(slopes))))
    assert got.keys() == want.keys() and got
    assert all(got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-9) for k in want)


def test_an_even_number_of_pairs_takes_the_mean_of_the_middle_two(spark):
    sql = usage_history.median_slope_sql("array(9D, 0D, 1D, 5D)", 4)
    assert spark.sql(f"SELECT {sql}").first()[0] == np.median([9, 4, 4 / 3, -1, -2.5, -4])


@pytest.mark.parametrize("folder", FOLDERS)
def test_smoothing_equals_the_day_by_day_recursion(spark, folder):
    where = tables_dir(folder)
    today = usage.usage_anchor(read_table(spark, where, "usage_daily"))
    want = []
    for (who, since), days in day_values(spark, where).items():
        day = min(days)
        level, trend = days[day], np.zeros(3)
        while day < today:
            day += dt.timedelta(days=1)
            before, y = level, days[day] if day in days else np.zeros(3)
            level = 0.3 * y + 0.7 * (level + trend)
            trend = 0.1 * (level - before) + 0.9 * trend
        want.append((who, since, today.isoformat(), *(float(v) for pair in zip(level, trend) for v in pair)))
    got = {r[:3]: r[3:] for r in spark_rows(usage_history.usage_smoothed_trends(spark, where))}
    assert len(got) == len(want) and all(got[r[:3]] == pytest.approx(r[3:], rel=1e-8, abs=1e-8) for r in want)


def test_survival_counts_running_subscriptions_as_at_risk(spark, tmp_path):
    day = lambda m, d=1: dt.date(2024, m, d)
    rows = [(1, day(1, 31), " terminated", "a"), (2, day(1), "ACTIVE", "a"), (2, day(3), "Terminated ", "b"), (2, day(4), "ACTIVE", "b"),
            (3, day(2), "ACTIVE", "a"), (3, day(2), "ACTIVE", "a"), (4, day(5), "ACTIVE", "a"), (5, day(1), "ACTIVE", None), (5, day(2), "TERMINATED", None)]
    schema = read_table(spark, tables_dir("odd"), "subscription_versions").schema
    table = spark.createDataFrame(rows, "crm_subscription_id bigint, valid_from date, register_status string, plan_code string")
    table.select(*[F.col(f.name) if f.name in table.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]).write.parquet(
        str(tmp_path / "subscription_versions.parquet"))
    got = spark_rows(versions.subscription_survival_by_plan(spark, str(tmp_path)))
    # Plan a: tenures 0 (ended), 2 (ended), 3 and 0 (both running at the last version, in May).
    want = [("a", 0, 4, 1, 0.75), ("a", 1, 2, 0, 0.75), ("a", 2, 2, 1, 0.375), ("a", 3, 1, 0, 0.375), (None, 0, 1, 0, 1.0), (None, 1, 1, 1, 0.0)]
    assert_same_rows(got, want)
