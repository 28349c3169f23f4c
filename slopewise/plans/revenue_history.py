"""Jobs over the whole revenue history: changes of course, and quantiles of any period."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.operators.change_points import SHORTEST, line, piece_starts
from slopewise.plans.prepare import ENTITY, REVENUE_MEASURES, revenue_rows
from slopewise.plans.revenue import TOTAL
from slopewise.sources import sinks
from slopewise.sources.storage import job_folder
from slopewise.sources.tables import read_table

PERCENTS = (10, 25, 50, 75, 90, 99)


def month_totals(revenue: DataFrame) -> DataFrame:
    """Total revenue of every entity and month with a counted row; missing parts are zero."""
    total = sum(F.coalesce(F.col(m), F.lit(0)) for m in REVENUE_MEASURES)
    return revenue_rows(revenue).groupBy(*ENTITY, "month_start").agg(F.sum(total).alias(TOTAL))


def pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Straight pieces of each series: its row in the batch's keys, and the piece's months and line.

    ``months`` and ``cents`` list the months with revenue, counted from the first; others are zero."""
    for batch in batches:
        lengths = batch.column("length").to_numpy()
        for n in np.unique(lengths):
            some = batch.filter(pa.array(lengths == n))
            series = np.zeros((len(some), n))
            owner = np.repeat(np.arange(len(some)), some.column("months").value_lengths().to_numpy())
            series[owner, some.column("months").flatten().to_numpy()] = some.column("cents").flatten().to_numpy()
            row, first = np.nonzero(piece_starts(series))
            end = np.where(np.append(row[1:], -1) == row, np.append(first[1:], n), n)
            slope, middle = np.zeros(len(row)), np.zeros(len(row))
            for size in np.unique(end - first):
                own = np.flatnonzero(end - first == size)
                slope[own], middle[own], _ = line(series[row[own, None], first[own, None] + np.arange(size)])
            half = slope * (end - first - 1) / 2
            keys = some.select(["analytic_id", "register_date", "begin"]).take(pa.array(row))
            number = np.arange(len(row)) - np.searchsorted(row, row) + 1
            found = [number.astype(np.int32), first.astype(np.int32), end.astype(np.int32) - 1, slope / 100, (middle - half) / 100, (middle + half) / 100]
            yield pa.RecordBatch.from_arrays([*keys.columns, *map(pa.array, found)],
                                             [*keys.schema.names, "piece", "first", "last", "slope", "first_value", "last_value"])


def revenue_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity's months split into straight pieces, with the line of each.

    A series runs from an entity's first month with revenue to the latest month
    of the table; months without rows are zero. Series under three months are
    left out. See :func:`piece_starts` for the split that counts."""
    revenue = read_table(spark, tables_dir, "revenue_monthly")
    last = revenue.select(F.max(dates.col_month_index(F.col("month_id")))).scalar()
    months = month_totals(revenue).withColumn("month", dates.col_month_index(F.col("month_start")))
    series = months.groupBy(*ENTITY).agg(
        F.min("month_start").alias("begin"), F.min("month").alias("start"),
        F.collect_list(F.struct("month", (F.col(TOTAL) * 100).cast("double").alias("cents"))).alias("points"))
    ready = series.select(
        *ENTITY, "begin", (last - F.col("start") + 1).cast("int").alias("length"),
        F.transform("points.month", lambda m: m - F.col("start")).alias("months"), F.col("points.cents").alias("cents"))
    found = ready.where(F.col("length") >= SHORTEST).mapInArrow(
        pieces_of, "analytic_id string, register_date date, begin date, piece int, first int, last int, slope double, first_value double, last_value double")
    return found.select(*ENTITY, "piece", F.add_months("begin", F.col("first")).alias("first_month"),
                        F.add_months("begin", F.col("last")).alias("last_month"), "slope", "first_value", "last_value")


def store_month_summaries(revenue: DataFrame, folder: str, accuracy: int = 1000) -> None:
    """One quantile sketch of the entities' totals per month, replacing those of the months in ``revenue``.

    With ``accuracy`` 1000 a rank is off by about 0.3 % of the values."""
    sketch = F.kll_sketch_agg_double(F.col(TOTAL).cast("double"), accuracy)
    sinks.write_partitions(month_totals(revenue).groupBy("month_start").agg(F.count("*").alias("n_values"), sketch.alias("sketch")), folder, ["month_start"], gather=True)


def quantiles_from_summaries(summaries: DataFrame, percents=PERCENTS) -> DataFrame:
    """Quantiles of every month, every year and all time, from the months' sketches alone."""
    names = F.array(F.date_format("month_start", "yyyy-MM"), F.date_format("month_start", "yyyy"), F.lit("all"))
    merged = summaries.select("sketch", "n_values", F.explode(names).alias("period")).groupBy("period").agg(
        F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("sketch").alias("sketch"))
    answers = [F.struct(F.lit(p).alias("percent"), F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias("value")) for p in percents]
    return merged.select("period", "n_values", F.inline(F.array(*answers))).select("period", "percent", "n_values", "value")


def revenue_quantile_periods(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Quantiles of the entities' monthly revenue totals per month, year and all time.

    Only one small sketch per month is stored; longer periods, or any other set
    of months, are answered from the sketches without reading revenue again."""
    folder = folder or job_folder(spark, "revenue_quantiles", tables_dir)
    revenue = read_table(spark, tables_dir, "revenue_monthly")
    store_month_summaries(revenue, folder)
    months = [r[0] for r in revenue.where("month_id IS NOT NULL").select(dates.col_month_start(F.col("month_id"))).distinct().collect()]
    stored = spark.read.schema("n_values bigint, sketch binary, month_start date").parquet(folder)
    return quantiles_from_summaries(stored.where(F.col("month_start").isin(months)))
