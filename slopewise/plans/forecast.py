"""Forecast of each entity's revenue from its trend features, tried on a month held out."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.operators.lags import lag_name
from slopewise.operators.trend import TrendColumns, measure_types
from slopewise.plans.prepare import ENTITY
from slopewise.plans.revenue import TOTAL, revenue_anchor, revenue_lags
from slopewise.sources.storage import checkpoint_root
from slopewise.sources.tables import read_table
from slopewise.spec import TrendSpec

WINDOWS = TrendSpec("monthly", 7, 3, 2)


def months_with_history(spark: SparkSession, tables_dir: str, newest, months: int) -> tuple[DataFrame, list[str]]:
    """For ``newest`` and the months before it: each entity's total revenue of
    the month (``actual``), and the features known before it.

    The features are the totals of the seven months before, and their velocities
    and acceleration. Entities without a row in those seven months are left out."""
    R = WINDOWS.feature_range
    lags = revenue_lags(spark, tables_dir, TrendSpec("monthly", R + 1, 2, 0, 0, months), newest, total=True)
    seen = F.coalesce(*[F.col(lag_name(TOTAL, k)) for k in range(1, R + 1)]).isNotNull()
    history = lags.where(seen).select(
        *ENTITY, "month_id", F.coalesce(F.col(lag_name(TOTAL, 0)).cast("double"), F.lit(0.0)).alias("actual"),
        *[F.col(lag_name(TOTAL, k)).alias(lag_name(TOTAL, k - 1)) for k in range(1, R + 1)])
    cols = TrendColumns(WINDOWS, [TOTAL], measure_types(history, [TOTAL]))
    features = {f"back{k + 1}": F.expr(cols.y_double(TOTAL, k)) for k in range(R)}
    features |= {f"velocity{j}": cols.velo_m(TOTAL, j) for j in range(WINDOWS.num_windows)}
    features["acceleration"] = cols.accel_m(TOTAL)
    rows = cols.with_window_stats(history).select(*ENTITY, "month_id", "actual",
                                                  *[c.alias(name) for name, c in features.items()])
    return rows, list(features)


def fit_least_deviation(rows: DataFrame, features: list[str], start: Column, turns: int = 5) -> Column:
    """A linear forecast of ``actual`` with a small mean absolute error, as an expression.

    Repeated weighted least squares: each turn weighs a row by the inverse of
    its last error, beginning with the errors of the forecast ``start``. So a
    few very large accounts do not decide the fit. Each turn is one distributed
    aggregation over ``rows``."""
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(rows)
    # Velocities are sums of the months, so a trace of regularisation settles the fit.
    line = LinearRegression(labelCol="actual", weightCol="weight", regParam=1e-6, solver="normal")
    forecast = start
    for _ in range(turns):
        error = F.greatest(F.abs(F.col("actual") - forecast), F.lit(0.01))
        model = line.fit(assembled.withColumn("weight", 1 / error))
        terms = [F.col(name) * F.lit(float(c)) for name, c in zip(features, model.coefficients, strict=True)]
        forecast = sum(terms, F.lit(float(model.intercept)))
    return forecast


def revenue_forecast_holdout(spark: SparkSession, tables_dir: str, anchor=None, training_months: int = 6) -> DataFrame:
    """Each entity's total revenue of the latest month, its forecast, and the month before for comparison.

    The model is fitted on the ``training_months`` before the latest month, and
    sees nothing of the latest month itself. Without any earlier history the
    forecast is the month before."""
    newest = revenue_anchor(read_table(spark, tables_dir, "revenue_monthly"), anchor)
    checkpoint_root(spark)
    earlier, features = months_with_history(spark, tables_dir, dates.add_months(newest, -1), training_months)
    earlier = earlier.checkpoint()
    previous = F.col("back1")
    forecast = previous if earlier.isEmpty() else fit_least_deviation(earlier, features, previous)
    latest, _ = months_with_history(spark, tables_dir, newest, 1)
    return latest.select(*ENTITY, "month_id", "actual", previous.alias("previous"), forecast.alias("predicted"))
