"""One feature row per entity combining monthly revenue and monthly usage trends.

Each source builds its own monthly lag table (its own clean-up and one
aggregation), and the two feature tables, one row per entity each, are
joined. Stacking both sources into a single aggregation would save that join
but make every usage row, the largest table, evaluate the revenue lag sums
too, and would widen the aggregation beyond what Spark compiles into one
generated function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.operators.trend import TrendColumns, measure_types
from slopewise.plans import revenue as rev
from slopewise.plans import usage as use
from slopewise.plans.prepare import ENTITY, REVENUE_MEASURES, USAGE_MEASURES


def _array_features(lags: DataFrame, measures, spec) -> DataFrame:
    cols = TrendColumns(spec, measures, measure_types(lags, measures))
    return cols.with_window_stats(lags).select(*ENTITY, "month_id", *cols.velocity_arrays("velo_m"), *cols.velocity_arrays("velo_b"),
                       *cols.family("accel_m"), *cols.family("accel_b"))


def combined_trend_features(spark: SparkSession, tables_dir: str, anchor=None) -> DataFrame:
    """Full outer join of revenue and usage monthly trend features at each
    source's latest month, velocities as arrays by window. A NULL
    ``register_date`` matches NULL. Both sides hold one row per entity, so
    no key can be hot in this join."""
    r = _array_features(rev.revenue_lags(spark, tables_dir, rev.LATEST_ONLY, anchor), REVENUE_MEASURES,
                        rev.LATEST_ONLY)
    u = _array_features(use.usage_month_lags(spark, tables_dir, use.MONTHLY, anchor), USAGE_MEASURES, use.MONTHLY)
    u = u.select(*[F.col(c).alias(f"_u_{c}") if c in (*ENTITY, "month_id") else F.col(c) for c in u.columns])
    cond = ((r["analytic_id"] == u["_u_analytic_id"]) & r["register_date"].eqNullSafe(u["_u_register_date"])
            & (r["month_id"] == u["_u_month_id"]))
    joined = r.join(u, cond, "full_outer")
    keys = [F.coalesce(r[k], u[f"_u_{k}"]).alias(k) for k in (*ENTITY, "month_id")]
    rest = [c for c in r.columns if c not in (*ENTITY, "month_id")]
    rest += [c for c in u.columns if not c.startswith("_u_")]
    return joined.select(*keys, *rest)
