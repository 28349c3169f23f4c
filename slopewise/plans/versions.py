"""Jobs over the dated history of subscriptions: labelled snapshots for a churn
model, and what a change of plan does to revenue.

A subscription's state on a day is its version with the greatest ``valid_from``
not after that day, unless that version has ended by then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.operators import lags as L
from slopewise.operators import periods as P
from slopewise.operators.joins import join_lookup_with_hot_keys
from slopewise.operators.trend import trend_features
from slopewise.plans.prepare import ENTITY, REVENUE_MEASURES, revenue_rows
from slopewise.plans.revenue import DEFAULT, revenue_anchor
from slopewise.sources.tables import read_table
from slopewise.spec import TrendSpec

CHURN_MONTHS = 3
SCORING_DAY_OF_MONTH = 7


def state_on(day: dt.date) -> Column:
    """Aggregate over a subscription's versions: its state on ``day``, or NULL."""
    version = F.struct("valid_from", "valid_to", "register_status", "segment", "plan_code")
    newest = F.max(F.when(F.col("valid_from") <= F.lit(day), version))
    ended = F.coalesce(newest["valid_to"] <= F.lit(day), F.lit(False))
    return F.when(~ended, newest)


def _status(state: Column) -> Column:
    return F.upper(F.trim(state["register_status"]))


def revenue_lags_as_known(revenue: DataFrame, anchors: list[dt.date], cutoffs: list[dt.date],
                          spec: TrendSpec) -> DataFrame:
    """Revenue lag snapshots in which each anchor knows only the loads up to its cutoff.

    One shuffle on (subscription, month) finds when each load was replaced; a
    row then goes to just those snapshots in which it is the latest load."""
    raw = P.restrict_to_range(revenue, "month_id", anchors, spec.feature_range, "monthly")
    rows = raw.where((F.col("ddate") <= F.lit(max(cutoffs)))).select(
        *ENTITY, "crm_subscription_id", "month_id", "ddate", *REVENUE_MEASURES,
        dates.col_month_start(F.col("month_id")).alias("month_start")).dropDuplicates()
    later = Window.partitionBy("crm_subscription_id", "month_start").orderBy(F.unix_date("ddate")).rangeBetween(
        1, Window.unboundedFollowing)
    fanned = L.fan_out(rows.withColumn("replaced", F.min("ddate").over(later)), "month_start", anchors,
                       spec.feature_range, "monthly")
    cutoff = F.element_at(F.array(*map(F.lit, cutoffs)), F.col("snapshot") + 1)
    known = fanned.where((F.col("ddate") <= cutoff) & F.coalesce(F.col("replaced") > cutoff, F.lit(True)))
    return L.lags_from_fanned(known, ENTITY, REVENUE_MEASURES, anchors, spec.feature_range)


def churn_labelled_snapshots(spark: SparkSession, tables_dir: str, anchor=None, spec: TrendSpec = DEFAULT) -> DataFrame:
    """Training rows for a churn model: each subscription active on a past
    scoring day, its entity's revenue trends as known that day, and whether it
    was terminated three months after the anchor.

    The newest anchor lies three months before the latest month, so that every
    label is known. The scoring day is the 7th after an anchor's month; later
    loads and versions have no influence on the features."""
    revenue = read_table(spark, tables_dir, "revenue_monthly")
    newest = dates.add_months(revenue_anchor(revenue, anchor), -CHURN_MONTHS)
    anchors = dates.snapshot_anchors(newest, spec.num_snapshots)
    scoring = [dates.add_months(a, 1).replace(day=SCORING_DAY_OF_MONTH) for a in anchors]
    outcome = [dates.add_months(a, CHURN_MONTHS + 1) - dt.timedelta(days=1) for a in anchors]
    features = trend_features(revenue_lags_as_known(revenue, anchors, scoring, spec), ENTITY, REVENUE_MEASURES, spec)

    versions = read_table(spark, tables_dir, "subscription_versions")
    days = {f"{kind}{i}": day for kind, of in (("then", scoring), ("after", outcome)) for i, day in enumerate(of)}
    states = versions.groupBy("crm_subscription_id").agg(*[state_on(day).alias(name) for name, day in days.items()])
    snapshots = F.array(*[
        F.struct(F.lit(a.isoformat()).alias("month_id"), F.col(f"then{i}").alias("then"),
                 F.coalesce(_status(F.col(f"after{i}")) == "TERMINATED", F.lit(False)).alias("churned"))
        for i, a in enumerate(anchors)])
    active = states.select("crm_subscription_id", F.inline(snapshots)).where(_status(F.col("then")) == "ACTIVE")
    population = read_table(spark, tables_dir, "subscriptions").select("crm_subscription_id", *ENTITY).join(
        active, "crm_subscription_id").select("crm_subscription_id", *ENTITY, "month_id", "then.segment",
                                              "then.plan_code", "churned")
    rows = join_lookup_with_hot_keys(population, features, [*ENTITY, "month_id"], null_safe=ENTITY)
    names = [c for c in features.columns if c not in (*ENTITY, "month_id")]
    return rows.select("crm_subscription_id", *ENTITY, "month_id", "segment", "plan_code", *names, "churned")


def plan_changes(versions: DataFrame) -> DataFrame:
    """Each change of plan: subscription, ``old_plan``, ``new_plan`` and the month it began.

    No plan is a plan of its own, and a first version changes nothing."""
    history = Window.partitionBy("crm_subscription_id").orderBy("valid_from")
    once = versions.select("crm_subscription_id", "valid_from", "plan_code").dropDuplicates(
        ["crm_subscription_id", "valid_from"])
    before = once.withColumn("before", F.lag(F.struct("plan_code")).over(history))
    return before.where(F.col("before").isNotNull() & ~F.col("before.plan_code").eqNullSafe(F.col("plan_code"))).select(
        "crm_subscription_id", F.col("before.plan_code").alias("old_plan"), F.col("plan_code").alias("new_plan"),
        dates.col_month_start(F.col("valid_from")).alias("changed"))


def plan_change_revenue_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean monthly revenue and its slope in the three months before and after
    a change of plan, by old and new plan.

    The month of the change itself counts for neither side, and changes too
    near the ends of the revenue table are left out. Both figures are linear in
    the monthly totals, so the totals are summed exactly and divided once."""
    revenue = read_table(spark, tables_dir, "revenue_monthly")
    month = dates.col_month_start(F.col("month_id"))
    total = sum(F.coalesce(F.col(m), F.lit(0)) for m in REVENUE_MEASURES)
    totals = revenue_rows(revenue).groupBy("crm_subscription_id", F.col("month_start").alias("month")).agg(
        F.sum(total).alias("total"))
    first, last = revenue.select(F.min(month)).scalar(), revenue.select(F.max(month)).scalar()
    counted = plan_changes(read_table(spark, tables_dir, "subscription_versions")).where(
        (F.add_months("changed", -3) >= first) & (F.add_months("changed", 3) <= last))
    steps = F.explode(F.array(*[F.lit(k) for k in (-3, -2, -1, 1, 2, 3)])).alias("step")
    months = counted.select("*", steps).withColumn("month", F.add_months("changed", F.col("step")))
    rows = months.join(totals, ["crm_subscription_id", "month"], "left").withColumn(
        "total", F.coalesce("total", F.lit(0)))

    def summed(*which: int) -> Column:
        return F.sum(F.when(F.col("step").isin(*which), F.col("total")).otherwise(0))

    changes = F.count(F.when(F.col("step") == 1, 1))
    return rows.groupBy("old_plan", "new_plan").agg(
        changes.alias("changes"),
        (summed(-3, -2, -1).cast("double") / (3 * changes)).alias("revenue_before"),
        (summed(1, 2, 3).cast("double") / (3 * changes)).alias("revenue_after"),
        ((summed(-1) - summed(-3)).cast("double") / (2 * changes)).alias("velocity_before"),
        ((summed(3) - summed(1)).cast("double") / (2 * changes)).alias("velocity_after"),
    )


def subscription_survival_by_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of subscriptions still alive after each month, by the plan they started on.

    A subscription that has not ended counts as at risk up to the table's last
    version and never as ended, so young plans are not made to look safe."""
    versions = read_table(spark, tables_dir, "subscription_versions")
    latest = versions.select(F.max("valid_from")).scalar()
    ended = F.min(F.when(F.upper(F.trim("register_status")) == "TERMINATED", F.col("valid_from")))
    lives = versions.groupBy("crm_subscription_id").agg(
        F.min(F.struct("valid_from", "plan_code")).alias("start"), ended.alias("ended"))
    month = dates.col_month_index
    tenures = lives.select(
        "start.plan_code", (month(F.coalesce("ended", latest)) - month(F.col("start.valid_from"))).alias("month"),
        F.lit(1).alias("lives"), F.col("ended").isNotNull().cast("int").alias("ended"))
    # From here on a few rows per plan and month.
    counts = tenures.groupBy("plan_code", "month").agg(F.sum("lives").alias("lives"), F.sum("ended").alias("ended"))
    every = counts.groupBy("plan_code").agg(F.max("month").alias("longest")).select(
        "plan_code", F.explode(F.sequence(F.lit(0), "longest")).alias("month"), F.lit(0).alias("lives"), F.lit(0).alias("ended"))
    filled = counts.unionByName(every).groupBy("plan_code", "month").agg(F.sum("lives").alias("lives"), F.sum("ended").alias("ended"))
    by_month = Window.partitionBy("plan_code").orderBy("month")
    left = filled.withColumn("at_risk", F.sum("lives").over(by_month.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return left.select("plan_code", F.col("month").cast("int"), "at_risk", "ended", survival.alias("survival"))
