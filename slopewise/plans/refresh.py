"""Stored revenue trend features, brought up to date after a load.

Beside the features, the summed revenue of every entity and month is stored. A
load changes the sums of few months, so only those months are read from the
raw table again. Features then come from the stored sums: for all entities at
an anchor that is new, elsewhere only for entities with a changed sum in the
anchor's lookback.

Every state of the two tables has a folder of its own, named by the last load
day and the number of rows it was made from, and a marker once it is complete.
A refresh that was stopped starts again from the last complete state."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.operators import lags as L
from slopewise.operators import periods as P
from slopewise.operators.trend import trend_features
from slopewise.plans.prepare import ENTITY, REVENUE_MEASURES, revenue_rows
from slopewise.plans.revenue import DEFAULT, revenue_anchor
from slopewise.sources import sinks
from slopewise.sources.storage import job_folder, saved
from slopewise.sources.tables import SCHEMAS, read_table
from slopewise.spec import TrendSpec

MONTH = "month_start"
FEATURE_KEYS = (*ENTITY, "month_id")


def month_sums(revenue: DataFrame) -> DataFrame:
    """The counted revenue of every entity and month, summed per measure."""
    return revenue_rows(revenue).groupBy(*ENTITY, MONTH).agg(*[F.sum(m).alias(m) for m in REVENUE_MEASURES])


def features_from_sums(fanned: DataFrame, anchors: list[dt.date], spec: TrendSpec) -> DataFrame:
    lags = L.lags_from_fanned(fanned, ENTITY, REVENUE_MEASURES, anchors, spec.feature_range)
    return trend_features(lags, ENTITY, REVENUE_MEASURES, spec)


def matched(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """``left`` semi or anti joined on all columns of ``right``, NULL matching NULL."""
    other = right.toDF(*[f"_{c}" for c in right.columns])
    return left.join(other, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in right.columns], how)


def differences(old: DataFrame, new: DataFrame, keys) -> DataFrame:
    """``keys``, ``old`` and ``new`` where the other columns of two keyed tables
    differ; a side without such a row is NULL."""
    values = F.struct(*[c for c in new.columns if c not in keys])
    sides = old.select(*keys, values.alias("old")).unionByName(new.select(*keys, values.alias("new")), allowMissingColumns=True)
    both = sides.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    return both.where(~F.col("old").eqNullSafe(F.col("new")))


@dataclass(frozen=True)
class FeatureState:
    """The stored sums and features as of some load, in ``folder``."""

    spark: SparkSession
    folder: str
    anchors: list[dt.date]
    spec: TrendSpec

    @staticmethod
    def of(revenue: DataFrame, root: str, spec: TrendSpec) -> "FeatureState":
        """The state for exactly these raw rows, whether it is stored yet or not."""
        month, load, rows = revenue.agg(F.max("month_id"), F.max("ddate"), F.count("*")).first()
        anchors = dates.snapshot_anchors(dates.month_start(month), spec.num_snapshots) if month else []
        return FeatureState(revenue.sparkSession, f"{root.rstrip('/')}/loads-to-{load}-{rows}", anchors, spec)

    def complete(self) -> bool:
        return sinks.is_complete(self.spark, self.folder, repr(self.spec))

    def store(self, sums: DataFrame, features: DataFrame) -> None:
        sinks.write_partitions(sums, f"{self.folder}/sums", [MONTH], gather=True)
        sinks.write_partitions(features, f"{self.folder}/features", ["month_id"], gather=True)
        sinks.mark_complete(self.spark, self.folder, repr(self.spec))

    def _read(self, part: str, like: DataFrame) -> DataFrame:
        path = f"{self.folder}/{part}"
        return sinks.read_partitioned(self.spark, path, like.schema, like.columns) if self.anchors else like

    def sums(self) -> DataFrame:
        return self._read("sums", month_sums(self.spark.createDataFrame([], SCHEMAS["revenue_monthly"])))

    def features(self) -> DataFrame:
        day = [dt.date(2000, 1, 1)]
        none = L.fan_out(month_sums(self.spark.createDataFrame([], SCHEMAS["revenue_monthly"])), MONTH, day, 1, "monthly")
        return self._read("features", features_from_sums(none, day, self.spec))


def build(state: FeatureState, revenue: DataFrame) -> None:
    """Store a state from nothing but the raw rows."""
    if state.anchors:
        R = state.spec.feature_range
        sums = saved(month_sums(P.restrict_to_range(revenue, "month_id", state.anchors, R, "monthly")))
        state.store(sums, features_from_sums(L.fan_out(sums, MONTH, state.anchors, R, "monthly"), state.anchors, state.spec))


def apply_load(before: FeatureState, after: FeatureState, revenue: DataFrame, load: DataFrame) -> DataFrame:
    """Store the state ``after`` a load, and return what the load changed.

    ``revenue`` holds all rows, those of the ``load`` included. The result has
    the keys, ``change`` (insert, update or delete) and the new features."""
    anchors, R = after.anchors, after.spec.feature_range
    month = dates.col_month_start(F.col("month_id"))
    # At most one value per month of the lookback.
    loaded = [r[0] for r in P.restrict_to_range(load, "month_id", anchors, R, "monthly").select(month).distinct().collect()]
    near = P.restrict_to_range(revenue, "month_id", loaded, 1, "monthly") if loaded else load.limit(0)
    fresh = saved(month_sums(near))
    old_sums = before.sums()
    sums = old_sums.where(~F.col(MONTH).isin(loaded) & (F.col(MONTH) >= dates.add_months(anchors[-1], 1 - R))).unionByName(fresh)

    stored = [i for i, a in enumerate(anchors) if a in before.anchors]
    changed = differences(old_sums.where(F.col(MONTH).isin(loaded)), fresh, [*ENTITY, MONTH]).select(*ENTITY, MONTH)
    touched = P.assign_snapshots(changed, MONTH, anchors, R, "monthly").where(F.col("snapshot").isin(stored))
    touched = saved(touched.select(*ENTITY, "snapshot").distinct())
    fanned = L.fan_out(sums, MONTH, anchors, R, "monthly")
    again = matched(fanned.where(F.col("snapshot").isin(stored)), touched, "left_semi")
    new = saved(features_from_sums(fanned.where(~F.col("snapshot").isin(stored)).unionByName(again), anchors, after.spec))

    places = touched.select(*ENTITY, P.snapshot_tag(anchors).alias("month_id"))
    earlier = before.features().where(F.col("month_id").isin([anchors[i].isoformat() for i in stored]))
    after.store(sums, matched(earlier, places, "left_anti").unionByName(new))
    report = differences(matched(earlier, places, "left_semi"), new, FEATURE_KEYS)
    kind = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return report.select(*FEATURE_KEYS, kind.alias("change"), "new.*")


def revenue_feature_refresh(spark: SparkSession, tables_dir: str, since=None, folder: str | None = None,
                            spec: TrendSpec = DEFAULT) -> DataFrame:
    """Bring the stored revenue trend features up to date with the rows loaded
    after ``since``, and report every feature row that this changes.

    ``since`` defaults to the 7th of the latest month, when the month before
    has been loaded. If the features as of that day are not stored yet, they are
    built first. Anchors that the latest month leaves behind are not reported."""
    revenue = read_table(spark, tables_dir, "revenue_monthly")
    day = dates.as_date(since) if since else revenue_anchor(revenue).replace(day=7)
    root = folder or job_folder(spark, "revenue_features", tables_dir)
    earlier = revenue.where(F.col("ddate") <= F.lit(day))
    before, after = FeatureState.of(earlier, root, spec), FeatureState.of(revenue, root, spec)
    if not before.complete():
        build(before, earlier)
    return apply_load(before, after, revenue, revenue.where(F.col("ddate") > F.lit(day)))
