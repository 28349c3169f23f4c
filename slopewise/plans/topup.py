"""Prepaid recharge jobs.

Each ``event_id`` counts once and only status exactly ``ok`` counts; the day
is the UTC date of ``event_ts``. The entity is the pair
``(analytic_id, crm_subscription_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.operators import lags as L
from slopewise.operators import periods as P
from slopewise.operators.trend import trend_features
from slopewise.plans.prepare import TOPUP_KEYS, TOPUP_MEASURES, ok_topups, restrict_instants, topup_rows
from slopewise.sources.tables import read_table
from slopewise.spec import TrendSpec

DEFAULT = TrendSpec("daily", 7, 3, 2, 0, 4)


def topup_anchor(topups: DataFrame, anchor=None):
    if anchor is not None:
        return dates.as_date(anchor)
    return P.latest_date(ok_topups(topups).select("event_day"), "event_day")


def topup_lags(spark: SparkSession, tables_dir: str, spec: TrendSpec = DEFAULT, anchor=None) -> DataFrame:
    """Daily lag snapshots of recharge amount and count per subscription."""
    topups = read_table(spark, tables_dir, "topup_events")
    anchors = dates.snapshot_anchors(topup_anchor(topups, anchor), spec.num_snapshots)
    spans = P.lookback_intervals(anchors, spec.feature_range, "daily")
    rows = topup_rows(restrict_instants(topups, "event_ts", spans))
    return L.lag_table(rows, list(TOPUP_KEYS), "event_day", list(TOPUP_MEASURES), anchors,
                       spec.feature_range, "daily")


def topup_trend_snapshots(spark: SparkSession, tables_dir: str, anchor=None, spec: TrendSpec = DEFAULT) -> DataFrame:
    """Velocity and acceleration of daily recharge amount and count for
    anchors a month apart."""
    lags = topup_lags(spark, tables_dir, spec, anchor)
    return trend_features(lags, TOPUP_KEYS, TOPUP_MEASURES, spec)


def topup_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscription and UTC day: summed amount and number of distinct
    successful recharges, over the whole event table."""
    return daily_topup_totals(read_table(spark, tables_dir, "topup_events"))


def daily_topup_totals(topups: DataFrame) -> DataFrame:
    """Per subscription and UTC day: summed amount and number of distinct
    successful events."""
    return totals_of_events(ok_topups(topups).dropDuplicates(["event_id"]))


def totals_of_events(events: DataFrame) -> DataFrame:
    """Summed amount and number of ``events`` per subscription and ``event_day``."""
    return events.groupBy("crm_subscription_id", "event_day").agg(
        F.sum("amount").alias("topup_amount"), F.count(F.lit(1)).alias("topup_count"))


def topup_trend_features(spark: SparkSession, tables_dir: str, anchor=None,
                         spec: TrendSpec = DEFAULT) -> DataFrame:
    """Velocity and acceleration of daily recharge amount and count at the
    latest recharge day only."""
    return topup_trend_snapshots(spark, tables_dir, anchor, spec.with_snapshots(1))


def topup_lag_snapshots(spark: SparkSession, tables_dir: str, anchor=None, spec: TrendSpec = DEFAULT) -> DataFrame:
    """Daily recharge amount and count lag tables for anchors a month apart,
    tagged ``month_id``: the input of :func:`topup_trend_snapshots`."""
    return topup_lags(spark, tables_dir, spec, anchor)
