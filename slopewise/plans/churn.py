"""A churn model over the trend features, tried on a past scoring day before it scores today."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.plans.prepare import ENTITY
from slopewise.plans.revenue import DEFAULT, revenue_anchor
from slopewise.plans.versions import CHURN_MONTHS, SCORING_DAY_OF_MONTH, churn_labelled_snapshots
from slopewise.sources import sinks
from slopewise.sources.storage import job_folder, saved
from slopewise.sources.tables import read_table

KINDS = ("segment", "plan_code")
SCORES = ("crm_subscription_id", *ENTITY, "month_id", "score", "churned")


def model_inputs(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Labelled rows with the model's columns, and the names of the numeric ones.

    Trends enter by sign and logarithm, so a few very large accounts do not
    decide the fit. No plan and no segment are kinds of their own."""
    trends = [c for c in rows.columns if c.startswith(("velo_", "accel_"))]
    scoring_day = F.date_add(F.add_months(F.to_date("month_id"), 1), SCORING_DAY_OF_MONTH - 1)
    numbers = {c: F.signum(c) * F.log1p(F.abs(c)) for c in trends}
    numbers["age"] = F.coalesce(F.log1p(F.greatest(F.datediff(scoring_day, "register_date"), F.lit(0))), F.lit(0.0))
    numbers["undated"] = F.col("register_date").isNull().cast("double")
    ready = rows.select("crm_subscription_id", *ENTITY, "month_id", F.col("churned").cast("double").alias("churned"),
                        *[F.coalesce(F.concat(F.lit("is "), k), F.lit("none")).alias(k) for k in KINDS], *[c.alias(name) for name, c in numbers.items()])
    return ready, list(numbers)


def fit_churn(rows: DataFrame):
    """A function that adds ``score``, the chance of churn, to rows like ``rows``.

    Without both outcomes to learn from, the score is their smoothed share."""
    ready, numbers = model_inputs(rows)
    ready = saved(ready)
    count, churned = ready.agg(F.count("*"), F.coalesce(F.sum("churned"), F.lit(0.0))).first()
    if not 0 < churned < count:
        share = F.lit((churned + 1) / (count + 2))
        return lambda new: model_inputs(new)[0].withColumn("score", share)
    codes, flags = [f"{k}_code" for k in KINDS], [f"{k}_flags" for k in KINDS]
    model = Pipeline(stages=[
        StringIndexer(inputCols=list(KINDS), outputCols=codes, handleInvalid="keep"),
        OneHotEncoder(inputCols=codes, outputCols=flags, handleInvalid="keep"),
        VectorAssembler(inputCols=[*numbers, *flags], outputCol="inputs"),
        LogisticRegression(featuresCol="inputs", labelCol="churned", regParam=0.01, maxIter=50),
    ]).fit(ready)
    chance: Column = vector_to_array("probability")[1]
    return lambda new: model.transform(model_inputs(new)[0]).withColumn("score", chance)


def churn_model_scores(spark: SparkSession, tables_dir: str, anchor=None, folder: str | None = None) -> DataFrame:
    """Chance that each active subscription is terminated within three months:
    for a past scoring day, with what came of it, and for the latest one.

    Each of the two models learns only from snapshots whose outcome was known on
    its scoring day. The scores are written partitioned by ``month_id``."""
    latest = revenue_anchor(read_table(spark, tables_dir, "revenue_monthly"), anchor)
    scored = []
    for scoring in (dates.add_months(latest, -CHURN_MONTHS), latest):
        score = fit_churn(churn_labelled_snapshots(spark, tables_dir, scoring))
        active = churn_labelled_snapshots(spark, tables_dir, dates.add_months(scoring, CHURN_MONTHS), DEFAULT.with_snapshots(1))
        outcome = F.lit(None).cast("boolean") if scoring == latest else F.col("churned").cast("boolean")
        scored.append(score(active).withColumn("churned", outcome).select(*SCORES))
    scores = scored[0].unionByName(scored[1])
    folder = folder or job_folder(spark, "churn_scores", tables_dir)
    sinks.write_partitions(scores, folder, ["month_id"], gather=True)
    months = [day.isoformat() for day in (dates.add_months(latest, -CHURN_MONTHS), latest)]
    return sinks.read_partitioned(spark, folder, scores.schema, SCORES).where(F.col("month_id").isin(months))
