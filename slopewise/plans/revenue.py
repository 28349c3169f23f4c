"""Monthly revenue jobs: lag tables, velocity and acceleration features, and
the intermediate sums behind them.

Every job reads ``revenue_monthly`` under ``tables_dir``. The entity is
``(analytic_id, register_date)``, where a NULL ``register_date`` is its own
value. The default anchor is the first day of the latest month in the table;
snapshots step back one calendar month each.

Plan shape of the feature jobs: one scan with the month range pushed into
Parquet, one shuffle on (subscription, month) to keep the latest load, one
shuffle on (entity, snapshot) that builds every lag with partial aggregation,
then a single projection for all features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.operators import lags as L
from slopewise.operators import periods as P
from slopewise.operators.dedup import one_per_key
from slopewise.operators.joins import join_lookup_with_hot_keys
from slopewise.operators.trend import (
    TrendColumns,
    mean_of,
    measure_types,
    newest_velocity_deciles,
    std_pop_of,
    trend_features,
)
from slopewise.plans.prepare import ENTITY, REVENUE_MEASURES, revenue_rows
from slopewise.sources.tables import read_table
from slopewise.spec import TrendSpec

DEFAULT = TrendSpec("monthly", 7, 3, 2, 0, 4)
LATEST_ONLY = DEFAULT.with_snapshots(1)
TOTAL = "total"


def revenue_anchor(revenue: DataFrame, anchor=None) -> dt.date:
    """First day of the anchor month: the given day's month, else the latest."""
    day = dates.as_date(anchor) if anchor is not None else P.latest_date(revenue, "month_id")
    return dates.month_start(day)


def revenue_lags(
    spark: SparkSession,
    tables_dir: str,
    spec: TrendSpec = DEFAULT,
    anchor=None,
    keys=ENTITY,
    measures=REVENUE_MEASURES,
    total: bool = False,
    presence: bool = False,
) -> DataFrame:
    """Wide lag snapshots: keys, ``month_id``, ``<measure>_tm<k>`` (oldest first).

    With ``total`` the only measure is ``total``, the sum of all revenue
    measures with NULL parts as zero.
    """
    revenue = read_table(spark, tables_dir, "revenue_monthly")
    anchors = dates.snapshot_anchors(revenue_anchor(revenue, anchor), spec.num_snapshots)
    raw = P.restrict_to_range(revenue, "month_id", anchors, spec.feature_range, "monthly")
    rows = revenue_rows(raw)
    if total:
        rows = rows.withColumn(TOTAL, sum(F.coalesce(F.col(m), F.lit(0)) for m in measures))
        measures = (TOTAL,)
    return L.lag_table(rows, list(keys), "month_start", list(measures), anchors,
                       spec.feature_range, "monthly", presence=presence)


def _trend(spark, tables_dir, spec, anchor=None, **kw):
    lags = revenue_lags(spark, tables_dir, spec, anchor, **kw)
    measures = [TOTAL] if kw.get("total") else list(kw.get("measures", REVENUE_MEASURES))
    cols = TrendColumns(spec, measures, measure_types(lags, measures))
    return cols.with_window_stats(lags), cols


def _head(extra=()):
    return [F.col(k) for k in (*ENTITY, "month_id", *extra)]


# ---- lag tables -----------------------------------------------------------


def revenue_month_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per entity and month: the summed counted revenue per measure."""
    rows = revenue_rows(read_table(spark, tables_dir, "revenue_monthly"))
    return rows.groupBy(*ENTITY, "month_start").agg(*[F.sum(m).alias(m) for m in REVENUE_MEASURES])


def revenue_lag_table(spark: SparkSession, tables_dir: str, anchor=None, feature_range: int = 7) -> DataFrame:
    """One row per entity with the last ``feature_range`` months of each measure."""
    spec = TrendSpec("monthly", feature_range, 2, 0, 0, 1)
    lags = revenue_lags(spark, tables_dir, spec, anchor)
    return lags.select(*ENTITY, *L.lag_names(REVENUE_MEASURES, feature_range))


def revenue_lag_snapshots(spark: SparkSession, tables_dir: str, anchor=None, spec: TrendSpec = DEFAULT) -> DataFrame:
    """Lag tables for ``spec.num_snapshots`` monthly anchors, tagged ``month_id``."""
    return revenue_lags(spark, tables_dir, spec, anchor)


def revenue_zero_filled_lags(spark: SparkSession, tables_dir: str, anchor=None, spec: TrendSpec = DEFAULT) -> DataFrame:
    """The lag snapshots with every NULL lag cell set to zero; keys untouched."""
    lags = revenue_lags(spark, tables_dir, spec, anchor)
    return L.zero_fill(lags, L.lag_names(REVENUE_MEASURES, spec.feature_range))


def revenue_lag_long(spark: SparkSession, tables_dir: str, anchor=None, spec: TrendSpec = DEFAULT) -> DataFrame:
    """Lag snapshots in long form, one row per snapshot, entity, measure and present lag."""
    revenue = read_table(spark, tables_dir, "revenue_monthly")
    anchors = dates.snapshot_anchors(revenue_anchor(revenue, anchor), spec.num_snapshots)
    raw = P.restrict_to_range(revenue, "month_id", anchors, spec.feature_range, "monthly")
    return L.lag_long(revenue_rows(raw), list(ENTITY), "month_start", list(REVENUE_MEASURES),
                      anchors, spec.feature_range, "monthly")


def revenue_snapshot_counts(spark: SparkSession, tables_dir: str, anchor=None, spec: TrendSpec = DEFAULT) -> DataFrame:
    """Per snapshot: entities with a row, those with all lags present, and
    those present only at lag 0."""
    lags = revenue_lags(spark, tables_dir, spec, anchor, presence=True)
    return lags.groupBy("month_id").agg(
        F.count(F.lit(1)).alias("entities"),
        F.count(F.when(F.col("lags_present") == spec.feature_range, 1)).alias("full_history"),
        F.count(F.when((F.col("lags_present") == 1) & F.col("newest_present"), 1)).alias("only_newest"),
    )


# ---- feature tables --------------------------------------------------------


def revenue_trend_snapshots(spark: SparkSession, tables_dir: str, anchor=None, spec: TrendSpec = DEFAULT) -> DataFrame:
    """Velocity and acceleration of every revenue measure for each snapshot."""
    lags = revenue_lags(spark, tables_dir, spec, anchor)
    return trend_features(lags, ENTITY, REVENUE_MEASURES, spec)


def revenue_trend_features(spark: SparkSession, tables_dir: str, anchor=None,
        spec: TrendSpec = LATEST_ONLY) -> DataFrame:
    """Velocity and acceleration of every revenue measure at the latest month."""
    return revenue_trend_snapshots(spark, tables_dir, anchor, spec.with_snapshots(1))


def revenue_trend_year_windows(spark: SparkSession, tables_dir: str, anchor=None) -> DataFrame:
    """Twelve months cut into four quarterly windows, at the latest month."""
    return revenue_trend_snapshots(spark, tables_dir, anchor, TrendSpec("monthly", 12, 3, 3, 0, 1))


def revenue_sliding_windows(spark: SparkSession, tables_dir: str, anchor=None, spec: TrendSpec = DEFAULT) -> DataFrame:
    """Every point of every window: measure, window, lag, x and zero-filled y."""
    lags, cols = _trend(spark, tables_dir, spec, anchor)
    return lags.select(*_head(), F.inline(cols.window_points()))


def _velocity_sum(kind):
    def job(spark: SparkSession, tables_dir: str, anchor=None, spec: TrendSpec = DEFAULT) -> DataFrame:
        lags, cols = _trend(spark, tables_dir, spec, anchor)
        return lags.select(*_head(), *cols.velocity_sums(kind))
    return job


def _accel_sum(kind):
    def job(spark: SparkSession, tables_dir: str, anchor=None, spec: TrendSpec = DEFAULT) -> DataFrame:
        lags, cols = _trend(spark, tables_dir, spec, anchor)
        return lags.select(*_head(), *cols.accel_sums(kind))
    return job


def _family(name):
    def job(spark: SparkSession, tables_dir: str, anchor=None, spec: TrendSpec = DEFAULT) -> DataFrame:
        lags, cols = _trend(spark, tables_dir, spec, anchor)
        return lags.select(*_head(), *cols.family(name))
    return job


def _named(job, name, doc):
    job.__name__ = job.__qualname__ = name
    job.__doc__ = doc
    return job


revenue_velocity_sum_xy = _named(
    _velocity_sum("xy"), "revenue_velocity_sum_xy",
    "Per window, the sum of time coordinate times revenue.")
revenue_velocity_sum_y = _named(
    _velocity_sum("y"), "revenue_velocity_sum_y",
    "Per window, the summed revenue: a rolling W-month total.")
revenue_velocity_sum_y2 = _named(
    _velocity_sum("y2"), "revenue_velocity_sum_y2",
    "Per window, the sum of squared monthly revenue.")
revenue_velocity_sum_x = _named(
    _velocity_sum("x"), "revenue_velocity_sum_x",
    "Per window, the sum of time coordinates (a constant).")
revenue_velocity_sum_x2 = _named(
    _velocity_sum("x2"), "revenue_velocity_sum_x2",
    "Per window, the sum of squared time coordinates (a constant).")
revenue_velocity_slope = _named(
    _family("velo_m"), "revenue_velocity_slope",
    "Velocity: least-squares slope of revenue in each window.")
revenue_velocity_intercept = _named(
    _family("velo_b"), "revenue_velocity_intercept",
    "Least-squares intercept of revenue in each window, on the shared axis.")
revenue_accel_sum_xy = _named(
    _accel_sum("xy"), "revenue_accel_sum_xy",
    "Sum of window coordinate times velocity.")
revenue_accel_sum_y = _named(
    _accel_sum("y"), "revenue_accel_sum_y",
    "Sum of the window velocities.")
revenue_accel_sum_y2 = _named(
    _accel_sum("y2"), "revenue_accel_sum_y2",
    "Sum of squared window velocities.")
revenue_accel_sum_x = _named(
    _accel_sum("x"), "revenue_accel_sum_x",
    "Sum of window coordinates, K(K+1)/2.")
revenue_accel_sum_x2 = _named(
    _accel_sum("x2"), "revenue_accel_sum_x2",
    "Sum of squared window coordinates, K(K+1)(2K+1)/6.")
revenue_acceleration_slope = _named(
    _family("accel_m"), "revenue_acceleration_slope",
    "Acceleration: slope of the window velocities per window step.")
revenue_acceleration_intercept = _named(
    _family("accel_b"), "revenue_acceleration_intercept",
    "Intercept of the line through the window velocities.")


# ---- raw rows and small lookups -------------------------------------------


def latest_revenue_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the greatest non-null ``month_id`` as ``yyyy-MM-dd``."""
    return P.latest_day_text(read_table(spark, tables_dir, "revenue_monthly"), "month_id")


def revenue_lookback_rows(spark: SparkSession, tables_dir: str, anchor=None, feature_range: int = 7) -> DataFrame:
    """Raw rows with ``anchor - R months < month_id <= anchor``; the anchor
    defaults to the greatest ``month_id``."""
    revenue = read_table(spark, tables_dir, "revenue_monthly")
    day = dates.as_date(anchor) if anchor is not None else P.latest_date(revenue, "month_id")
    return P.lookback(revenue, "month_id", day, feature_range, "monthly")


def revenue_snapshot_rows(spark: SparkSession, tables_dir: str, anchor=None, feature_range: int = 7,
                          snapshots: int = 4) -> DataFrame:
    """Each raw row once per snapshot whose lookback holds it, with ``snapshot_id``."""
    revenue = read_table(spark, tables_dir, "revenue_monthly")
    day = dates.as_date(anchor) if anchor is not None else P.latest_date(revenue, "month_id")
    anchors = dates.snapshot_anchors(day, snapshots)
    lowers = [dates.add_months(a, -feature_range) for a in anchors]
    d = F.col("month_id")
    narrowed = revenue.where((d > F.lit(min(lowers))) & (d <= F.lit(max(anchors))))
    cand = F.array(*[F.struct(F.lit(lo).alias("lo"), F.lit(a).alias("hi"), F.lit(a.isoformat()).alias("tag"))
                     for lo, a in zip(lowers, anchors)])
    fanned = narrowed.withColumn("_s", F.explode(cand)).where((d > F.col("_s.lo")) & (d <= F.col("_s.hi")))
    return fanned.select(*revenue.columns, F.col("_s.tag").alias("snapshot_id"))


def revenue_month_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per entity and month copied from its first row in the order
    ddate descending, subscription ascending, month_id descending."""
    revenue = read_table(spark, tables_dir, "revenue_monthly").where(F.col("month_id").isNotNull())
    rows = revenue.select(*ENTITY, dates.col_month_start(F.col("month_id")).alias("month_start"),
                          "ddate", "crm_subscription_id", "month_id", *REVENUE_MEASURES)
    order = [F.col("ddate"), F.lit(0) - F.col("crm_subscription_id"), F.col("month_id")]
    picked = one_per_key(rows, [*ENTITY, "month_start"], order)
    return picked.select(*ENTITY, "month_start", *REVENUE_MEASURES)


def monthly_active_entities_approx(spark: SparkSession, tables_dir: str, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct entities per month, from mergeable sketches."""
    revenue = read_table(spark, tables_dir, "revenue_monthly").where(F.col("month_id").isNotNull())
    entity = F.struct(*[F.col(k) for k in ENTITY])
    return revenue.groupBy(dates.col_month_start(F.col("month_id")).alias("month_start")).agg(
        F.approx_count_distinct(entity, relative_error).alias("active_entities")
    )


# ---- reports over the features --------------------------------------------


def _total_trend(spark, tables_dir, spec, anchor=None, keys=ENTITY):
    lags, cols = _trend(spark, tables_dir, spec, anchor, keys=keys, total=True)
    return lags, cols


def revenue_rising_top100(spark: SparkSession, tables_dir: str, anchor=None, top: int = 100) -> DataFrame:
    """The ``top`` entities whose total revenue rises fastest in the newest
    window at the latest month, ranked 1..top."""
    lags, cols = _total_trend(spark, tables_dir, LATEST_ONLY, anchor)
    feats = lags.select(*_head(), cols.velo_m(TOTAL, 0).alias("velo_m_total_wm0"),
                        cols.accel_m(TOTAL).alias("accel_m_total"))
    order = [F.col("velo_m_total_wm0").desc(), F.col("analytic_id").asc(), F.col("register_date").asc_nulls_first()]
    best = feats.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *ENTITY, "month_id", "velo_m_total_wm0", "accel_m_total")


def revenue_decline_watchlist(spark: SparkSession, tables_dir: str, anchor=None,
        spec: TrendSpec = DEFAULT) -> DataFrame:
    """Entity snapshots whose total revenue falls in the newest window and
    falls faster than before."""
    lags, cols = _total_trend(spark, tables_dir, spec, anchor)
    feats = lags.select(*_head(), cols.velo_m(TOTAL, 0).alias("velo_m_total_wm0"),
                        cols.accel_m(TOTAL).alias("accel_m_total"))
    return feats.where((F.col("velo_m_total_wm0") < 0) & (F.col("accel_m_total") < 0))


def segment_trend_summary(spark: SparkSession, tables_dir: str, anchor=None, spec: TrendSpec = DEFAULT) -> DataFrame:
    """Mean newest-window velocity and acceleration of total revenue per
    subscription, by snapshot, segment and plan type."""
    lags, cols = _total_trend(spark, tables_dir, spec, anchor, keys=("crm_subscription_id",))
    (v, v_den), (a, a_den) = cols.velo_m_parts(TOTAL, 0), cols.accel_m_parts(TOTAL)
    per_sub = lags.select("crm_subscription_id", "month_id", v.alias("v"), a.alias("a"))
    subs = read_table(spark, tables_dir, "subscriptions").select("crm_subscription_id", "segment", "plan_code")
    plans = read_table(spark, tables_dir, "plans").select(
        "plan_code", F.lower(F.trim(F.col("plan_type"))).alias("plan_type"))
    joined = per_sub.join(subs, "crm_subscription_id", "left").join(plans, "plan_code", "left")
    return joined.groupBy("month_id", "segment", "plan_type").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        mean_of(F.col("v"), v_den).alias("avg_velo_m_wm0"),
        mean_of(F.col("a"), a_den).alias("avg_accel_m"),
    )


def revenue_trend_deciles(spark: SparkSession, tables_dir: str, anchor=None, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of each measure's newest-window velocity at the
    latest month, for monitoring."""
    lags = revenue_lags(spark, tables_dir, LATEST_ONLY, anchor)
    return newest_velocity_deciles(lags, REVENUE_MEASURES, LATEST_ONLY, accuracy)


def feature_drift_by_snapshot(spark: SparkSession, tables_dir: str, anchor=None,
        spec: TrendSpec = DEFAULT) -> DataFrame:
    """Mean and population standard deviation of newest-window velocity and of
    acceleration per snapshot and measure."""
    lags, cols = _trend(spark, tables_dir, spec, anchor)
    parts = {m: (cols.velo_m_parts(m, 0), cols.accel_m_parts(m)) for m in REVENUE_MEASURES}
    feats = lags.select(
        "month_id",
        *[parts[m][0][0].alias(f"nv_{m}") for m in REVENUE_MEASURES],
        *[parts[m][1][0].alias(f"na_{m}") for m in REVENUE_MEASURES],
    )
    stats = []
    for m in REVENUE_MEASURES:
        (_, v_den), (_, a_den) = parts[m]
        exact = cols.is_exact(m)
        stats += [mean_of(F.col(f"nv_{m}"), v_den).alias(f"mv_{m}"),
                  std_pop_of(F.col(f"nv_{m}"), v_den, exact).alias(f"sv_{m}"),
                  mean_of(F.col(f"na_{m}"), a_den).alias(f"ma_{m}"),
                  std_pop_of(F.col(f"na_{m}"), a_den, exact).alias(f"sa_{m}")]
    wide = feats.groupBy("month_id").agg(*stats)
    rows = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"mv_{m}").alias("mean_velo_m_wm0"),
                 F.col(f"sv_{m}").alias("std_velo_m_wm0"), F.col(f"ma_{m}").alias("mean_accel_m"),
                 F.col(f"sa_{m}").alias("std_accel_m"))
        for m in REVENUE_MEASURES
    ])
    return wide.select("month_id", F.inline(rows))


def scoring_feature_table(spark: SparkSession, tables_dir: str, anchor=None) -> DataFrame:
    """Each active subscription with its entity's revenue features at the
    latest month. NULL ``register_date`` matches NULL. An entity owning a
    large share of the subscriptions is joined by broadcasting its one
    feature row rather than shuffling all its subscriptions to one task."""
    feats = revenue_trend_features(spark, tables_dir, anchor)
    subs = read_table(spark, tables_dir, "subscriptions")
    active = subs.where(F.upper(F.trim(F.col("register_status"))) == "ACTIVE").select(
        "crm_subscription_id", *ENTITY)
    joined = join_lookup_with_hot_keys(active, feats, list(ENTITY), null_safe=["register_date"])
    return joined.select("crm_subscription_id", *feats.columns)


def revenue_trend_first_value(spark: SparkSession, tables_dir: str, anchor=None,
        spec: TrendSpec = DEFAULT) -> DataFrame:
    """Revenue trends where an entity's month takes the values of one row,
    the first by latest load, then lowest subscription, then latest month
    stamp, instead of the sum over subscriptions: the single-value pivot of
    a feature table that keeps one line per entity and month.

    The choice is made inside the lag aggregation (a conditional ``min_by``
    per lag), so it costs no extra shuffle and no de-duplication step.
    """
    revenue = read_table(spark, tables_dir, "revenue_monthly")
    anchors = dates.snapshot_anchors(revenue_anchor(revenue, anchor), spec.num_snapshots)
    raw = P.restrict_to_range(revenue, "month_id", anchors, spec.feature_range, "monthly")
    rows = raw.where(F.col("month_id").isNotNull()).select(
        *ENTITY, "crm_subscription_id", "month_id", "ddate", *REVENUE_MEASURES,
        dates.col_month_start(F.col("month_id")).alias("month_start"))
    order = F.struct(-F.unix_date("ddate"), F.col("crm_subscription_id"), -F.unix_date("month_id"))
    lags = L.lag_table(rows, list(ENTITY), "month_start", list(REVENUE_MEASURES), anchors, spec.feature_range,
                       "monthly", how="first", order_by=order)
    return trend_features(lags, ENTITY, REVENUE_MEASURES, spec)
