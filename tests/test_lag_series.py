"""Lags cut from one series per entity equal those summed snapshot by snapshot."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.operators import lags as L
from tests.conftest import assert_same_rows, spark_rows

MEASURES = ("x(1)", "units", "money")


def facts(spark):
    rows = [(None if i % 7 == 0 else f"k{i % 5}", dt.date(2024, 6, 30) - dt.timedelta(days=i * 13 % 500),
             None if i % 11 == 0 else float("nan") if i % 17 == 0 else i / 8, i if i % 3 else None, i * 5) for i in range(300)]
    frame = spark.createDataFrame(rows, "`my key` string, d date, `x(1)` double, units int, money int")
    return frame.withColumn("money", (F.col("money") / 100).cast("decimal(12,2)")).withColumn("m", F.trunc("d", "MM"))


@pytest.mark.parametrize("mode, span, count, ends", [
    ("daily", 40, 4, False), ("daily", 7, 6, False), ("monthly", 7, 12, False), ("monthly", 3, 5, True)])
def test_series_lags_equal_summed_lags(spark, monkeypatch, mode, span, count, ends):
    last_days = dates.snapshot_anchors(dt.date(2024, 6, 17), count)
    anchors = last_days if mode == "daily" else [dates.month_start(a) for a in last_days]
    found = []
    for limit in (0, 10**9):
        monkeypatch.setattr(L, "WIDE_SNAPSHOTS", limit)
        lags = L.lag_table(facts(spark), ["my key"], "d" if mode == "daily" else "m", MEASURES, anchors, span, mode,
                           presence=True, last_days=last_days if ends else None, day="d")
        found.append((lags.dtypes, spark_rows(lags)))
    assert found[0][0] == found[1][0]
    assert len(found[0][1]) > count
    assert_same_rows(found[0][1], found[1][1], rel=0)


@pytest.mark.parametrize("measures, months, count", [(MEASURES, 7, 12), (("money",), 8, 22)])
def test_facts_are_not_copied_before_a_shuffle(spark, measures, months, count):
    anchors = dates.snapshot_anchors(dt.date(2024, 6, 1), count)
    lags = L.lag_table(facts(spark), ["my key"], "m", measures, anchors, months, "monthly")
    lines = lags._jdf.queryExecution().executedPlan().toString().splitlines()
    assert max(i for i, line in enumerate(lines) if "Generate" in line) < min(i for i, line in enumerate(lines) if "Exchange" in line)
