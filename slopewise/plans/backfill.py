"""Backfill of monthly revenue trend features over the table's history.

One snapshot per month, from the earliest month plus ``R-1`` months (the
first anchor with a full lookback) to the latest month. The months that open
anchors look back on are cleaned and gathered once, as one stored series per
entity. Anchors are then computed in chunks of consecutive months, cut from
the series without another shuffle
and written as one partition per anchor. Once a chunk's write has
committed, each of its anchors gets a completion marker. A stopped backfill
resumes by skipping marked anchors only: a partition folder without a marker
may be a half-copied commit (object stores move partitions file by file) and
is written again. The marker names the state of the months that the anchor
looks back on, so a load that restates a month has exactly the anchors that
see it computed again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.operators import lags as L
from slopewise.operators import periods as P
from slopewise.operators.trend import trend_features
from slopewise.plans.prepare import ENTITY, REVENUE_MEASURES, revenue_rows
from slopewise.plans.revenue import DEFAULT, revenue_trend_snapshots
from slopewise.sources import sinks
from slopewise.sources.storage import job_folder, saved
from slopewise.sources.tables import read_table
from slopewise.spec import TrendSpec


def history_anchors(first: dt.date, last: dt.date, feature_range: int) -> list[dt.date]:
    """Month starts from ``first`` plus ``feature_range-1`` months to ``last``."""
    start = dates.add_months(dates.month_start(first), feature_range - 1)
    end = dates.month_start(last)
    out = []
    while start <= end:
        out.append(start)
        start = dates.add_months(start, 1)
    return out


def consecutive_runs(anchors: list[dt.date], size: int) -> list[list[dt.date]]:
    """Split anchors, newest first, into runs of consecutive months of at most ``size``."""
    runs: list[list[dt.date]] = []
    for a in sorted(anchors, reverse=True):
        if runs and len(runs[-1]) < size and dates.add_months(a, 1) == runs[-1][-1]:
            runs[-1].append(a)
        else:
            runs.append([a])
    return runs


def backfill(spark: SparkSession, tables_dir: str, output: str, spec: TrendSpec = DEFAULT,
             chunk_months: int = 12) -> list[dt.date]:
    """Write the features of every anchor that is missing or whose months have
    changed since; returns the anchors computed in this call."""
    revenue = read_table(spark, tables_dir, "revenue_monthly")
    bounds = revenue.agg(F.min("month_id").alias("lo"), F.max("month_id").alias("hi")).first()
    if bounds["hi"] is None:
        raise ValueError("revenue table has no month to anchor on")
    wanted = history_anchors(bounds["lo"], bounds["hi"], spec.feature_range)
    month = dates.col_month_start(F.col("month_id"))
    months = {r["month"]: f"{r['rows']}:{r['hashes']}" for r in
              revenue.where("month_id is not null").groupBy(month.alias("month")).agg(*sinks.content_state(revenue)).collect()}
    seen = {a: repr((spec, [months.get(dates.add_months(a, -k)) for k in range(spec.feature_range)])) for a in wanted}
    todo = [a for a in wanted if not sinks.is_complete(spark, _anchor_folder(output, a.isoformat()), seen[a])]
    if not todo:
        return todo
    rows = revenue_rows(P.restrict_to_range(revenue, "month_id", todo, spec.feature_range, "monthly"))
    series = saved(L.lag_series(rows, ENTITY, "month_start", REVENUE_MEASURES, "monthly"))
    for run in consecutive_runs(todo, chunk_months):
        lags = L.lags_from_series(series, ENTITY, REVENUE_MEASURES, run, spec.feature_range, "monthly")
        feats = trend_features(lags, ENTITY, REVENUE_MEASURES, spec.with_snapshots(len(run)))
        sinks.write_partitions(feats, output, ["month_id"])
        for a in run:
            sinks.mark_complete(spark, _anchor_folder(output, a.isoformat()), seen[a])
    return todo


def _anchor_folder(output: str, anchor: str) -> str:
    return f"{output.rstrip('/')}/month_id={anchor}"


def revenue_trend_backfill(spark: SparkSession, tables_dir: str, output: str | None = None,
                           chunk_months: int = 12) -> DataFrame:
    """Backfill (or resume) revenue trend features for every monthly anchor
    and return the whole feature table."""
    out = output or job_folder(spark, "revenue_trend_backfill", tables_dir)
    backfill(spark, tables_dir, out, DEFAULT, chunk_months)
    shape = revenue_trend_snapshots(spark, tables_dir, anchor=dt.date(2000, 1, 1), spec=DEFAULT.with_snapshots(1))
    return sinks.read_partitioned(spark, out, shape.schema, shape.columns)
