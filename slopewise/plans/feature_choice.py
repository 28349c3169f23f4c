"""Choosing features and trend settings by what they foretell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.functions.names import col
from slopewise.operators.lags import lag_name
from slopewise.operators.trend import TrendColumns, measure_types
from slopewise.plans.correlation import mean_ranks, rank_correlation
from slopewise.plans.prepare import ENTITY
from slopewise.plans.revenue import TOTAL, revenue_lags
from slopewise.plans.versions import churn_labelled_snapshots
from slopewise.sources.storage import saved
from slopewise.sources.tables import read_table
from slopewise.spec import TrendSpec

HISTORY = 7


def separation(rows: DataFrame, features: list[str], outcome: str, decimals: int = 6) -> DataFrame:
    """How well each feature alone tells rows with the boolean ``outcome`` from
    the others: feature, positive_rows, negative_rows and auc.

    ``auc`` is the share of all pairs of one row of each kind in which the one
    with the outcome has the greater value, equal values counting half; NULL
    without such a pair. It follows from the sum of mean ranks, so no pairs are
    formed. Values are rounded to ``decimals`` first."""
    # Adding zero turns a negative zero into the ordinary one.
    points = F.array(*[F.struct(F.lit(name).alias("feature"), (F.round(col(name), decimals) + F.lit(0.0)).alias("value")) for name in features])
    long = rows.select(F.inline(points), F.col(outcome).cast("int").alias("outcome"))
    counts = saved(long.groupBy("feature", "value").agg(F.sum("outcome").alias("positive"), F.sum(1 - F.col("outcome")).alias("negative")))
    ranks = mean_ranks(counts.select("feature", "value", (F.col("positive") + F.col("negative")).alias("n")), counted=True)
    sums = counts.join(ranks, ["feature", "value"]).groupBy("feature").agg(
        F.sum("positive").alias("positive_rows"), F.sum("negative").alias("negative_rows"),
        F.sum(F.col("rank") * F.col("positive")).alias("ranks"))
    every = rows.sparkSession.createDataFrame([(name,) for name in features], "feature string")
    positive, negative = (F.coalesce(F.col(c), F.lit(0)) for c in ("positive_rows", "negative_rows"))
    above = F.col("ranks") - positive * (positive + 1) / 2
    return every.join(sums, "feature", "left").select(
        "feature", positive.alias("positive_rows"), negative.alias("negative_rows"),
        F.when((positive > 0) & (negative > 0), above / positive / negative).alias("auc"))


def churn_feature_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which trend features tell subscriptions that left from those that
    stayed, over all labelled snapshots."""
    rows = churn_labelled_snapshots(spark, tables_dir)
    features = [c for c in rows.columns if c.startswith(("velo_", "accel_"))]
    return separation(rows, features, "churned").toDF("feature", "churned_rows", "stayed_rows", "auc")


def trend_settings(history: int = HISTORY) -> list[TrendSpec]:
    """Every window size and stride that fits at least two windows into ``history`` months."""
    return [TrendSpec("monthly", history, W, S) for W in range(2, history) for S in range(1, history - W + 1)]


def trend_setting_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every window size and stride, how well velocity and acceleration
    foretell next month's revenue against its recent mean.

    All settings are tried on the same observations: every entity and month with
    revenue in the seven months before, if the table covers those. One lag table
    serves them all."""
    months = dates.col_month_index(F.col("month_id"))
    first, last, newest = read_table(spark, tables_dir, "revenue_monthly").agg(F.min(months), F.max(months), F.max("month_id")).first()
    snapshots = max(1, last - first - HISTORY + 1)
    lags = revenue_lags(spark, tables_dir, TrendSpec("monthly", HISTORY + 1, 2, 0, 0, snapshots), newest, total=True)
    past = [F.col(lag_name(TOTAL, k)) for k in range(1, HISTORY + 1)]
    mean = sum(F.coalesce(c, F.lit(0)) for c in past).cast("double") / HISTORY
    outcome = F.coalesce(F.col(lag_name(TOTAL, 0)), F.lit(0)).cast("double") - mean
    observed = lags.where(F.coalesce(*past).isNotNull() & F.lit(last - first >= HISTORY)).select(
        outcome.alias("outcome"), *[c.alias(lag_name(TOTAL, k)) for k, c in enumerate(past)])
    found, pairs = observed, []
    for spec in trend_settings():
        name = f"{spec.window_size}_{spec.stride_size}"
        cols = TrendColumns(spec, [TOTAL], measure_types(observed, [TOTAL]), prefix=f"{name}_")
        found = cols.with_window_stats(found).select("*", cols.velo_m(TOTAL, 0).alias(f"velocity_{name}"), cols.accel_m(TOTAL).alias(f"acceleration_{name}"))
        pairs += [(f"{kind}_{name}", "outcome") for kind in ("velocity", "acceleration")]
    names = [a for a, _ in pairs]
    rows = saved(found.select("outcome", *names))
    by_name = {r.feature_a: r.rank_correlation for r in rank_correlation(rows, ["outcome", *names], pairs=pairs).collect()}
    count = rows.count()
    return spark.createDataFrame(
        [(s.window_size, s.stride_size, count, *(by_name[f"{kind}_{s.window_size}_{s.stride_size}"] for kind in ("velocity", "acceleration")))
         for s in trend_settings()],
        "window_size int, stride_size int, observations bigint, velocity_correlation double, acceleration_correlation double")
