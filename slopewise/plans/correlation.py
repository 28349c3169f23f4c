"""Rank correlation of trend features, to find redundant ones before a model is fitted."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slopewise.functions.names import col
from slopewise.operators.joins import join_lookup_with_hot_keys
from slopewise.plans.prepare import ENTITY
from slopewise.plans.revenue import DEFAULT, revenue_trend_snapshots
from slopewise.sources.storage import saved
from slopewise.spec import TrendSpec


def mean_ranks(values: DataFrame, counted: bool = False) -> DataFrame:
    """(feature, value, rank) of every distinct value of each feature in
    ``values`` (feature, value); equal values share the mean of their ranks.
    If ``counted``, each value is there once, with its number of rows ``n``.

    Distinct values are sorted across the cluster by range, so no task holds a
    whole feature. The ranks of a range follow from the row counts of the
    ranges before it, one small row per range."""
    counts = values if counted else values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    # Ranges are drawn from a sample, so they are fixed once and then read twice.
    ranges = saved(counts.repartitionByRange("feature", "value").withColumn("range", F.spark_partition_id()))
    earlier = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("feature", "range").agg(F.sum("n").alias("rows")).select(
        "feature", "range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    up_to = F.sum("n").over(Window.partitionBy("feature", "range").orderBy("value"))
    return ranges.join(before, ["feature", "range"]).select(
        "feature", "value", (F.col("before") + up_to - (F.col("n") - 1) / 2).alias("rank"))


def rank_correlation(table: DataFrame, features: list[str], decimals: int = 6,
                     pairs: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Spearman's coefficient of every pair of ``features``, or of ``pairs``,
    over all rows of ``table``: feature_a, feature_b, rank_correlation.

    Values are rounded to ``decimals`` first. A pair with a constant feature has
    no coefficient (NULL), nor has any pair of an empty table."""
    names = sorted(features)
    # Adding zero turns a negative zero into the ordinary one.
    rounded = F.array(*[F.round(col(name), decimals) + F.lit(0.0) for name in names])
    rows = saved(table.select(F.monotonically_increasing_id().alias("row"), rounded.alias("values")))
    long = rows.select("row", F.posexplode("values").alias("feature", "value"))
    ranked = join_lookup_with_hot_keys(long, mean_ranks(long), ["feature", "value"], hot_share=0.001)
    count = rows.count()
    # Ranks are taken from their middle, so a constant feature is exactly zero.
    by_feature = F.array_sort(F.collect_list(F.struct("feature", (F.col("rank") - F.lit((count + 1) / 2)).alias("rank"))))
    # Single ranks are shuffled, not the lists that a task could begin of almost every row.
    vectors = ranked.repartition("row").groupBy("row").agg(array_to_vector(by_feature["rank"]).alias("ranks"))
    found = Correlation.corr(vectors, "ranks").head()[0].toArray() if count > 1 else np.full((len(names),) * 2, np.nan)
    wanted = pairs if pairs is not None else combinations(names, 2)
    place = {name: i for i, name in enumerate(names)}
    coefficients = [(a, b, float(found[place[a], place[b]])) for a, b in wanted]
    return table.sparkSession.createDataFrame(
        [(a, b, None if np.isnan(r) else min(1.0, max(-1.0, r))) for a, b, r in coefficients],
        "feature_a string, feature_b string, rank_correlation double")


def feature_rank_correlation(spark: SparkSession, tables_dir: str, anchor=None, spec: TrendSpec = DEFAULT) -> DataFrame:
    """Rank correlation of every pair of revenue trend features, all snapshots together."""
    features = revenue_trend_snapshots(spark, tables_dir, anchor, spec)
    return rank_correlation(features, [c for c in features.columns if c not in (*ENTITY, "month_id")])
