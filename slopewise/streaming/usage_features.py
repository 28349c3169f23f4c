"""Usage lag tables and trend features kept current by the usage stream.

After each micro-batch is upserted into the clean usage table, the derived
table is recomputed from the clean table's last ``R`` days only (the day
filter prunes partitions), so the cost of a refresh does not grow with the
history kept. Each refresh is published into the slot readers are not
using (``sinks.publish``), so a reader never sees a half-written table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from slopewise.functions import dates
from slopewise.operators import lags as L
from slopewise.operators import periods as P
from slopewise.operators.dedup import nan_to_null
from slopewise.operators.trend import trend_features
from slopewise.plans.curate import read_clean_usage
from slopewise.plans.prepare import ENTITY, USAGE_MEASURES
from slopewise.sources import sinks
from slopewise.sources.storage import job_folder
from slopewise.spec import TrendSpec
from slopewise.streaming.feeds import usage_clean_stream

WEEK = TrendSpec("daily", 7, 3, 2, 0, 1)


def lags_from_clean(clean: DataFrame, spec: TrendSpec, anchor=None) -> DataFrame:
    """Wide lag table from a clean usage table (one row per subscription-day)."""
    base = dates.as_date(anchor) if anchor is not None else P.latest_date(clean, "day_id")
    anchors = dates.snapshot_anchors(base, spec.num_snapshots)
    raw = P.restrict_to_range(clean, "day_id", anchors, spec.feature_range, "daily")
    rows = nan_to_null(raw.select(*ENTITY, "day_id", *USAGE_MEASURES), ["data_mb", "voice_min"])
    return L.lag_table(rows, list(ENTITY), "day_id", list(USAGE_MEASURES), anchors, spec.feature_range, "daily")


def _refresh(table: str, out: str, build):
    def refresh(spark: SparkSession) -> None:
        sinks.publish(build(read_clean_usage(spark, table)), out)
    return refresh


def _lag_table(clean: DataFrame) -> DataFrame:
    return lags_from_clean(clean, WEEK).select(*ENTITY, *L.lag_names(USAGE_MEASURES, WEEK.feature_range))


def _trend_table(clean: DataFrame) -> DataFrame:
    return trend_features(lags_from_clean(clean, WEEK), ENTITY, USAGE_MEASURES, WEEK)


def _kept_current(spark, tables_dir, job, build) -> DataFrame:
    folder = job_folder(spark, job, tables_dir)
    table = os.path.join(folder, "table")
    out = os.path.join(folder, "derived")
    refresh = _refresh(table, out, build)
    usage_clean_stream(spark, tables_dir, folder, after=refresh)
    if sinks.published_slot(spark, out) is None:
        refresh(spark)
    return spark.read.parquet(sinks.published_slot(spark, out)[0])


def usage_stream_lag_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day usage lag table, recomputed as usage rows stream in."""
    return _kept_current(spark, tables_dir, "usage_stream_lag_table", _lag_table)


def usage_stream_trend_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day usage trend features at the latest day, recomputed as usage
    rows stream in."""
    return _kept_current(spark, tables_dir, "usage_stream_trend_features", _trend_table)
