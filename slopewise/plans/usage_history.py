"""Usage jobs beyond least-squares trends: spells without use, robust slopes, smoothed levels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.functions.names import quoted
from slopewise.operators import lags as L
from slopewise.operators.trend import TrendColumns, measure_types
from slopewise.plans.prepare import ENTITY, USAGE_MEASURES, usage_rows
from slopewise.plans.usage import usage_anchor, usage_lags
from slopewise.sources.tables import read_table
from slopewise.spec import TrendSpec

MONTH_WINDOWS = TrendSpec("daily", 90, 30, 30)
LEVEL_WEIGHT, TREND_WEIGHT = 0.3, 0.1


def usage_inactivity_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unbroken run of days without use per subscription, up to the
    table's latest day; ``ongoing`` if no day of use has followed yet.

    A day of use has some measure above zero. Nothing before a subscription's
    first day of use counts."""
    usage = read_table(spark, tables_dir, "usage_daily")
    latest = usage.select(F.max("day_id")).scalar()
    used = usage_rows(usage).where(" OR ".join(f"{m} > 0" for m in USAGE_MEASURES)).select("crm_subscription_id", "day_id")
    following = F.lead("day_id").over(Window.partitionBy("crm_subscription_id").orderBy("day_id"))
    spells = used.withColumn("next", following).select(
        "crm_subscription_id", F.date_add("day_id", 1).alias("first_day"),
        F.coalesce(F.date_sub("next", 1), latest).alias("last_day"), F.col("next").isNull().alias("ongoing"))
    return spells.where("first_day <= last_day").select(
        "crm_subscription_id", "first_day", "last_day",
        (F.datediff("last_day", "first_day") + 1).cast("bigint").alias("days"), "ongoing")


def median_slope_sql(values: str, count: int) -> str:
    """Median of the slopes between all pairs of ``count`` equally spaced ``values``, newest first."""
    slopes = (f"sort_array(flatten(transform(sequence(0, {count - 2}), a -> transform(sequence(a + 1, {count - 1}), "
              f"b -> ({values}[a] - {values}[b]) / (b - a)))))")
    pairs = count * (count - 1) // 2
    if pairs % 2:
        return f"{slopes}[{pairs // 2}]"
    return f"aggregate(slice({slopes}, {pairs // 2}, 2), 0D, (total, slope) -> total + slope / 2)"


def usage_robust_trend_features(spark: SparkSession, tables_dir: str, anchor=None, spec: TrendSpec = MONTH_WINDOWS) -> DataFrame:
    """Usage trends that single wild days cannot distort: velocity is the
    median of all pairwise slopes in a window, acceleration that of the velocities."""
    lags = usage_lags(spark, tables_dir, spec, anchor)
    cols = TrendColumns(spec, USAGE_MEASURES, measure_types(lags, USAGE_MEASURES))
    places = [(m, j) for m in USAGE_MEASURES for j in range(spec.num_windows)]
    windows = [f"array({', '.join(cols.y_double(m, k) for k in spec.window_lags(j))}) AS {quoted(f'{m}_{j}')}" for m, j in places]
    head = [*ENTITY, "month_id"]
    velocities = [f"{median_slope_sql(quoted(f'{m}_{j}'), spec.window_size)} AS {quoted(f'velo_m_window_{m}_wm{spec.label(j)}')}" for m, j in places]
    found = lags.selectExpr(*head, *windows).selectExpr(*head, *velocities)
    steps = {m: f"array({', '.join(quoted(f'velo_m_window_{m}_wm{spec.label(j)}') for j in range(spec.num_windows))})" for m in USAGE_MEASURES}
    accelerations = [median_slope_sql(steps[m], spec.num_windows) if spec.num_windows > 1 else "0D" for m in USAGE_MEASURES]
    return found.selectExpr("*", *[f"{sql} AS {quoted(f'accel_m_window_{m}')}" for sql, m in zip(accelerations, USAGE_MEASURES)])


def smoothing_weights(days: int) -> dict[str, list[list[float]]]:
    """What a value adds to today's level and trend, by its age in days: as a first value, and as a later one."""
    weights = {}
    for kind, (level, trend) in {"first": (1.0, 0.0), "later": (LEVEL_WEIGHT, LEVEL_WEIGHT * TREND_WEIGHT)}.items():
        weights[kind] = [[], []]
        for _ in range(days):
            weights[kind][0].append(level)
            weights[kind][1].append(trend)
            moved = (1 - LEVEL_WEIGHT) * (level + trend)
            level, trend = moved, TREND_WEIGHT * (moved - level) + (1 - TREND_WEIGHT) * trend
    return weights


def usage_smoothed_trends(spark: SparkSession, tables_dir: str, anchor=None) -> DataFrame:
    """Level and trend of each entity's daily usage by double exponential
    smoothing over its whole history, on the latest day.

    Smoothing is linear in the values, so each value counts with a weight that
    only depends on its age. The whole recursion is one weighted sum per
    entity, which Spark adds up in any order; days without use add nothing."""
    usage = read_table(spark, tables_dir, "usage_daily")
    today = usage_anchor(usage, anchor)
    rows = usage_rows(usage.where(F.col("day_id") <= F.lit(today)))
    first = usage.agg(F.min("day_id")).first()[0]
    weights = smoothing_weights(max((today - first).days + 1, 1))
    daily = rows.groupBy(*ENTITY, "day_id").agg(*[
        F.coalesce(L.value_sum(F.col(m), rows.schema[m].dataType).cast("double"), F.lit(0.0)).alias(m) for m in USAGE_MEASURES])

    def weight(kind: str, part: int, day: Column) -> Column:
        return F.element_at(F.lit(weights[kind][part]), F.datediff(F.lit(today), day) + 1)

    sums = [F.sum(F.col(m) * weight("later", part, F.col("day_id"))).alias(f"{m}_{part}") for m in USAGE_MEASURES for part in (0, 1)]
    begin = F.min(F.struct("day_id", *USAGE_MEASURES)).alias("begin")
    states = daily.groupBy(*ENTITY).agg(begin, *sums)
    start = F.col("begin.day_id")
    return states.select(*ENTITY, F.lit(today.isoformat()).alias("month_id"), *[
        (F.col(f"{m}_{part}") + F.col("begin")[m] * (weight("first", part, start) - weight("later", part, start))).alias(f"{name}_{m}")
        for m in USAGE_MEASURES for part, name in enumerate(("level", "trend"))])
