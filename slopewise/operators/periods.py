"""Scoring dates, lookbacks and snapshot assignment.

An anchor is the inclusive end of a lookback. A job may score several anchors
one calendar month apart (snapshots); every fact row is copied to each
snapshot whose lookback holds it, tagged with the snapshot number and the
row's lag (periods back from that snapshot's anchor). Anchors are fixed while
the plan is built, so every bound is a literal that Spark can push into the
Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.functions import dates


def latest_date(df: DataFrame, column: str) -> dt.date:
    """Greatest non-null date of ``column`` (the date part of a timestamp).

    This is one small job that reads a single column; pass an explicit anchor
    to skip it. Raises ``ValueError`` when there is no date at all.
    """
    c = F.col(column)
    value = df.select(F.max(F.to_date(c)).alias("d")).first()["d"]
    if value is None:
        raise ValueError(f"no non-null {column!r} to anchor on")
    return value


def latest_day_text(df: DataFrame, column: str) -> DataFrame:
    """One row, ``scoring_day``: the greatest non-null date as ``yyyy-MM-dd``.

    Stays a lazy DataFrame; an empty input fails when the row is read, through
    ``assert_true``, instead of producing a NULL row.
    """
    latest = F.max(F.to_date(F.col(column)))
    checked = F.when(latest.isNull(), F.raise_error(F.lit(f"no non-null {column} to anchor on")))
    return df.agg(F.coalesce(dates.col_iso(latest), checked.cast("string")).alias("scoring_day"))


def lookback(df: DataFrame, column: str, anchor: dt.date, periods: int, mode: str) -> DataFrame:
    """Rows with ``anchor - periods < date <= anchor`` (days or calendar months).

    Month arithmetic clamps the day to the end of the month. Rows with a NULL
    date never pass.
    """
    lower = dates.shift(anchor, -periods, mode)
    d = F.to_date(F.col(column))
    return df.where((d > F.lit(lower)) & (d <= F.lit(anchor)))


def period_column(column: str, mode: str) -> Column:
    """The period a date falls in: the day itself, or the first of its month."""
    d = F.to_date(F.col(column))
    return d if mode == "daily" else F.trunc(d, "MM")


def lookback_intervals(anchors: Sequence[dt.date], periods: int, mode: str) -> list[tuple[dt.date, dt.date]]:
    """Inclusive day ranges covered by the snapshots' lags 0..periods-1,
    overlapping ranges merged. Monthly ranges span whole calendar months."""
    if mode not in ("daily", "monthly"):
        raise ValueError(f"mode must be 'monthly' or 'daily', not {mode!r}")
    spans = []
    for a in anchors:
        if mode == "daily":
            spans.append((a - dt.timedelta(days=periods - 1), a))
        else:
            first = dates.month_start(dates.add_months(a, -(periods - 1)))
            spans.append((first, dates.add_months(dates.month_start(a), 1) - dt.timedelta(days=1)))
    return merged_intervals(spans)


def merged_intervals(spans) -> list[tuple[dt.date, dt.date]]:
    """Inclusive day ranges in order, those that overlap or touch as one."""
    merged: list[tuple[dt.date, dt.date]] = []
    for lo, hi in sorted(spans):
        if merged and lo <= merged[-1][1] + dt.timedelta(days=1):
            merged[-1] = (merged[-1][0], max(merged[-1][1], hi))
        else:
            merged.append((lo, hi))
    return merged


def restrict_to_range(df: DataFrame, column: str, anchors, periods: int, mode: str) -> DataFrame:
    """Keep rows whose date lies in some snapshot's lookback, with literal
    bounds on the raw date column so the scan skips everything else.

    Snapshots a month apart with short daily lookbacks leave gaps between
    them; the filter is the union of the lookbacks (one range per group of
    overlapping ones), so those gaps are never read.
    """
    return within_intervals(df, column, lookback_intervals(anchors, periods, mode))


def within_intervals(df: DataFrame, column: str, spans: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Keep rows whose date lies in one of the inclusive day ranges ``spans``."""
    d = F.to_date(F.col(column))
    ranges = [(d >= F.lit(lo)) & (d <= F.lit(hi)) for lo, hi in spans]
    cond = ranges[0]
    for r in ranges[1:]:
        cond = cond | r
    return df.where(cond)


def assign_snapshots(
    df: DataFrame, period: str, anchors: Sequence[dt.date], periods: int, mode: str
) -> DataFrame:
    """Copy each row to every snapshot whose lags 0..periods-1 hold its period.

    Adds ``snapshot`` (index into ``anchors``) and ``lag``. Monthly anchors are
    consecutive calendar months, so the matching snapshots form one run that
    ``sequence`` generates exactly; daily anchors are a month apart in
    calendar terms, so each candidate is tested.
    """
    n = len(anchors)
    if mode not in ("daily", "monthly"):
        raise ValueError(f"mode must be 'monthly' or 'daily', not {mode!r}")
    if mode == "monthly":
        base = dates.month_index(anchors[0])
        if any(dates.month_index(a) != base - i for i, a in enumerate(anchors)):
            raise ValueError("monthly anchors must be consecutive calendar months")
        back = F.lit(base) - dates.col_month_index(F.col(period))
        lo = F.greatest(F.lit(0), back - F.lit(periods - 1))
        hi = F.least(F.lit(n - 1), back)
        fanned = df.where((back >= 0) & (back <= n - 1 + periods - 1)).withColumn(
            "snapshot", F.explode(F.sequence(lo, hi))
        )
        return fanned.withColumn("lag", (back - F.col("snapshot")).cast("int"))
    candidates = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(a).alias("a")) for i, a in enumerate(anchors)])
    fanned = df.withColumn("_cand", F.explode(candidates))
    lag = F.datediff(F.col("_cand.a"), F.to_date(F.col(period)))
    return (
        fanned.withColumn("lag", lag)
        .where((F.col("lag") >= 0) & (F.col("lag") < periods))
        .withColumn("snapshot", F.col("_cand.i"))
        .drop("_cand")
    )


def snapshot_tag(anchors: Sequence[dt.date]) -> Column:
    """``yyyy-MM-dd`` text of the anchor of each row's ``snapshot``."""
    tags = F.array(*[F.lit(a.isoformat()) for a in anchors])
    return F.element_at(tags, F.col("snapshot") + 1)
