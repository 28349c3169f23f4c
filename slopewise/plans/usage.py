"""Daily usage jobs: clean-up, lag tables and trend features.

Every job reads ``usage_daily`` under ``tables_dir``. A subscription-day
counts once, in its latest ingested version; the entity is
``(analytic_id, register_date)``. The default anchor is the latest usage day;
snapshots step back one calendar month each, the day clamped to the month's
end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.operators import lags as L
from slopewise.operators import periods as P
from slopewise.operators.dedup import latest_row, nan_to_null, one_per_key
from slopewise.operators.trend import TrendColumns, measure_types, newest_velocity_deciles, trend_features
from slopewise.plans.prepare import ENTITY, USAGE_MEASURES, usage_rows
from slopewise.sources.tables import SCHEMAS, read_table
from slopewise.spec import TrendSpec

DEFAULT = TrendSpec("daily", 7, 3, 2, 0, 4)
LATEST_ONLY = DEFAULT.with_snapshots(1)
LONG_RANGE = TrendSpec("daily", 90, 2, 0, 0, 1)
WEEKLY = TrendSpec("daily", 90, 7, 7, 0, 1)
MONTHLY = TrendSpec("monthly", 7, 3, 2, 0, 1)
# Scoring cutoff: rows count for an anchor only if ingested before noon UTC of the next day.
CUTOFF_HOUR_UTC = 12


def usage_anchor(usage: DataFrame, anchor=None) -> dt.date:
    return dates.as_date(anchor) if anchor is not None else P.latest_date(usage, "day_id")


def usage_lags(spark: SparkSession, tables_dir: str, spec: TrendSpec = DEFAULT, anchor=None) -> DataFrame:
    """Wide daily lag snapshots: keys, ``month_id``, ``<measure>_tm<k>``."""
    usage = read_table(spark, tables_dir, "usage_daily")
    anchors = dates.snapshot_anchors(usage_anchor(usage, anchor), spec.num_snapshots)
    raw = P.restrict_to_range(usage, "day_id", anchors, spec.feature_range, "daily")
    return L.lag_table(usage_rows(raw), list(ENTITY), "day_id", list(USAGE_MEASURES), anchors,
                       spec.feature_range, "daily")


# ---- clean-up ----------------------------------------------------------------


def clean_usage(usage: DataFrame) -> DataFrame:
    """One row per subscription and day: its latest ingested version, NaN
    ``data_mb`` as NULL; rows without a day are left out."""
    rows = nan_to_null(usage.where(F.col("day_id").isNotNull()), ["data_mb"])
    picked = one_per_key(rows, ["crm_subscription_id", "day_id"], [F.col("ingest_ts")])
    return picked.select(*SCHEMAS["usage_daily"].fieldNames())


def usage_daily_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw usage feed cleaned to one current row per subscription and day."""
    return clean_usage(read_table(spark, tables_dir, "usage_daily"))


def quarantine_reason() -> F.Column:
    """First failing rule: ``null_day``, then ``negative_usage``; NULL if none."""
    negative = (F.col("data_mb") < 0) | (F.col("voice_min") < 0) | (F.col("sms_cnt") < 0)
    return F.when(F.col("day_id").isNull(), "null_day").when(negative, "negative_usage")


def usage_daily_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw usage rows that may not enter the clean table, with the reason."""
    usage = read_table(spark, tables_dir, "usage_daily")
    return usage.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())


def latest_usage_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the greatest non-null ``day_id`` as ``yyyy-MM-dd``."""
    return P.latest_day_text(read_table(spark, tables_dir, "usage_daily"), "day_id")


def usage_lookback_rows(spark: SparkSession, tables_dir: str, anchor=None, feature_range: int = 90) -> DataFrame:
    """Raw rows with ``anchor - R days < day_id <= anchor``, repeats kept."""
    usage = read_table(spark, tables_dir, "usage_daily")
    return P.lookback(usage, "day_id", usage_anchor(usage, anchor), feature_range, "daily")


# ---- lag tables --------------------------------------------------------------


def usage_lag_table(spark: SparkSession, tables_dir: str, anchor=None, spec: TrendSpec = LONG_RANGE) -> DataFrame:
    """Per entity, one array per measure with the last R days, oldest first."""
    lags = usage_lags(spark, tables_dir, spec.with_snapshots(1), anchor)
    return lags.select(*ENTITY, *L.lag_arrays(USAGE_MEASURES, spec.feature_range))


def usage_lag_snapshots(spark: SparkSession, tables_dir: str, anchor=None,
                        spec: TrendSpec = LONG_RANGE.with_snapshots(4)) -> DataFrame:
    """The R-day lag arrays for several anchors a month apart, tagged ``month_id``."""
    lags = usage_lags(spark, tables_dir, spec, anchor)
    return lags.select(*ENTITY, "month_id", *L.lag_arrays(USAGE_MEASURES, spec.feature_range))


def usage_day_pivot(spark: SparkSession, tables_dir: str, first_day="2024-06-24", days: int = 7) -> DataFrame:
    """One column per day and measure (``<measure>_<yyyyMMdd>``) for ``days``
    calendar days from ``first_day``."""
    start = dates.as_date(first_day)
    span = [start + dt.timedelta(days=i) for i in range(days)]
    usage = read_table(spark, tables_dir, "usage_daily")
    raw = usage.where((F.col("day_id") >= F.lit(span[0])) & (F.col("day_id") <= F.lit(span[-1])))
    rows = usage_rows(raw)
    aggs = [L.value_sum(F.when(F.col("day_id") == F.lit(d), F.col(m)), rows.schema[m].dataType).alias(f"{m}_{d:%Y%m%d}")
            for d in span for m in USAGE_MEASURES]
    return rows.groupBy(*ENTITY).agg(*aggs)


# ---- trend features ------------------------------------------------------------


def usage_trend_snapshots(spark: SparkSession, tables_dir: str, anchor=None, spec: TrendSpec = DEFAULT) -> DataFrame:
    """Velocity and acceleration of daily usage for anchors a month apart."""
    lags = usage_lags(spark, tables_dir, spec, anchor)
    return trend_features(lags, ENTITY, USAGE_MEASURES, spec)


def usage_trend_features(spark: SparkSession, tables_dir: str, anchor=None, spec: TrendSpec = LATEST_ONLY) -> DataFrame:
    """Velocity and acceleration of daily usage at the latest day."""
    return usage_trend_snapshots(spark, tables_dir, anchor, spec.with_snapshots(1))


def usage_trend_week_windows(spark: SparkSession, tables_dir: str, anchor=None, spec: TrendSpec = WEEKLY) -> DataFrame:
    """Ninety days in twelve weekly windows; velocities as arrays by window."""
    lags = usage_lags(spark, tables_dir, spec.with_snapshots(1), anchor)
    cols = TrendColumns(spec, USAGE_MEASURES, measure_types(lags, USAGE_MEASURES))
    return cols.with_window_stats(lags).select(
        *ENTITY, "month_id", *cols.velocity_arrays("velo_m"), *cols.velocity_arrays("velo_b"),
                       *cols.family("accel_m"), *cols.family("accel_b"))


def usage_month_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per entity and calendar month: the summed counted usage per
    measure (NULL when no counted row has a value)."""
    rows = usage_rows(read_table(spark, tables_dir, "usage_daily")).withColumn(
        "month_start", dates.col_month_start(F.col("day_id")))
    return rows.groupBy(*ENTITY, "month_start").agg(
        *[L.value_sum(F.col(m), rows.schema[m].dataType).alias(m) for m in USAGE_MEASURES])


def usage_trend_deciles(spark: SparkSession, tables_dir: str, anchor=None, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of each usage measure's newest-window velocity at
    the latest day, for monitoring."""
    lags = usage_lags(spark, tables_dir, LATEST_ONLY, anchor)
    return newest_velocity_deciles(lags, USAGE_MEASURES, LATEST_ONLY, accuracy)


def usage_month_lags(spark: SparkSession, tables_dir: str, spec: TrendSpec = MONTHLY, anchor=None) -> DataFrame:
    """Usage rolled up to calendar months, as monthly lag snapshots.

    Each snapshot ends at its anchor's day, so an anchor inside a month sees
    nothing of what comes later in that month."""
    usage = read_table(spark, tables_dir, "usage_daily")
    last_days = dates.snapshot_anchors(usage_anchor(usage, anchor), spec.num_snapshots)
    anchors = [dates.month_start(day) for day in last_days]
    raw = P.restrict_to_range(usage, "day_id", anchors, spec.feature_range, "monthly")
    rows = usage_rows(raw).withColumn("month_start", dates.col_month_start(F.col("day_id")))
    return L.lag_table(rows, list(ENTITY), "month_start", list(USAGE_MEASURES), anchors,
                       spec.feature_range, "monthly", last_days=last_days, day="day_id")


def usage_monthly_trend_features(spark: SparkSession, tables_dir: str, anchor=None,
        spec: TrendSpec = MONTHLY) -> DataFrame:
    """Monthly velocity and acceleration of usage at the latest month.

    A month's value is the sum of its day values, which is the sum of all its
    counted rows, so no separate daily aggregation is needed.
    """
    lags = usage_month_lags(spark, tables_dir, spec, anchor)
    return trend_features(lags, ENTITY, USAGE_MEASURES, spec)


# ---- point-in-time views ---------------------------------------------------------


def scoring_cutoff(anchor: dt.date) -> dt.datetime:
    """The last ingest instant (exclusive) that counts for ``anchor``."""
    return dt.datetime.combine(anchor + dt.timedelta(days=1), dt.time(CUTOFF_HOUR_UTC), tzinfo=dt.timezone.utc)


def usage_asof_trend_snapshots(spark: SparkSession, tables_dir: str, anchor=None,
        spec: TrendSpec = DEFAULT) -> DataFrame:
    """Usage trends where each snapshot sees only rows ingested before its
    scoring cutoff, so later corrections and late rows stay invisible.

    Rows are tagged with their snapshots first and de-duplicated per snapshot,
    because the current version of a row depends on the cutoff.
    """
    usage = read_table(spark, tables_dir, "usage_daily")
    anchors = dates.snapshot_anchors(usage_anchor(usage, anchor), spec.num_snapshots)
    raw = P.restrict_to_range(usage, "day_id", anchors, spec.feature_range, "daily")
    raw = raw.where(F.col("ingest_ts") < dates.utc_instant(scoring_cutoff(max(anchors))))
    rows = nan_to_null(raw.select(*ENTITY, "crm_subscription_id", "day_id", "ingest_ts", *USAGE_MEASURES),
                       ["data_mb", "voice_min"])
    fanned = P.assign_snapshots(rows, "day_id", anchors, spec.feature_range, "daily")
    cutoffs = F.array(*[dates.utc_instant(scoring_cutoff(a)) for a in anchors])
    visible = fanned.where(F.col("ingest_ts") < F.element_at(cutoffs, F.col("snapshot") + 1))
    current = latest_row(visible, ["snapshot", "crm_subscription_id", "day_id"], "ingest_ts")
    lags = L.lags_from_fanned(current, list(ENTITY), list(USAGE_MEASURES), anchors, spec.feature_range)
    return trend_features(lags, ENTITY, USAGE_MEASURES, spec)


def late_usage_impact(spark: SparkSession, tables_dir: str, anchor=None, days: int = 7) -> DataFrame:
    """Entity-day values of the anchor's last ``days`` days that differ between
    the scoring cutoff and the final data, per measure."""
    usage = read_table(spark, tables_dir, "usage_daily")
    a = usage_anchor(usage, anchor)
    first = a - dt.timedelta(days=days - 1)
    cutoff = dates.utc_instant(scoring_cutoff(a))
    raw = usage.where((F.col("day_id") >= F.lit(first)) & (F.col("day_id") <= F.lit(a)))
    rows = nan_to_null(raw.select(*ENTITY, "crm_subscription_id", "day_id", "ingest_ts", *USAGE_MEASURES),
                       ["data_mb", "voice_min"])
    # Per subscription and day, the current version overall and the one
    # current at the cutoff; copies and older versions combine map-side.
    version = F.struct(*[F.col(c) for c in (*ENTITY, *USAGE_MEASURES)])
    before = F.when(F.col("ingest_ts") < cutoff, F.col("ingest_ts"))
    versions = rows.groupBy("crm_subscription_id", "day_id").agg(
        F.max_by(version, F.col("ingest_ts")).alias("_final"), F.max_by(version, before).alias("_asof"))
    # Each picked version counts for the entity it names.
    sides = [versions.where(F.col(f"_{side}").isNotNull()).select(
        *[F.col(f"_{side}.{k}").alias(k) for k in ENTITY], "day_id", F.lit(side).alias("side"),
        *[F.col(f"_{side}.{m}").alias(m) for m in USAGE_MEASURES]) for side in ("final", "asof")]
    picked = sides[0].unionByName(sides[1])
    types = {m: rows.schema[m].dataType for m in USAGE_MEASURES}
    values = picked.groupBy(*ENTITY, "day_id").agg(
        *[L.value_sum(F.when(F.col("side") == "asof", F.col(m)), types[m]).cast("double").alias(f"asof_{m}")
          for m in USAGE_MEASURES],
        *[L.value_sum(F.when(F.col("side") == "final", F.col(m)), types[m]).cast("double").alias(f"final_{m}")
          for m in USAGE_MEASURES],
    )
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"asof_{m}").alias("value_asof"),
                               F.col(f"final_{m}").alias("value_final")) for m in USAGE_MEASURES])
    long = values.select(*ENTITY, "day_id", F.inline(pairs))
    return long.where(~F.col("value_asof").eqNullSafe(F.col("value_final")))
