"""What counts in each subscriber feed.

* Revenue: per subscription and calendar month, only the rows of the latest
  load (greatest ``ddate``) count, exact copies once.
* Usage: per subscription and day, only the rows with the greatest
  ``ingest_ts`` count, exact copies once; NaN is NULL.
* Top-ups: each ``event_id`` once, status exactly ``ok``; the day is the UTC
  date of ``event_ts``; a day's amount is the sum and its count the number of
  events.

Callers narrow the raw table to the periods they need *before* these steps,
so the date filter reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.functions import dates
from slopewise.operators.dedup import latest_row, latest_version, nan_to_null

ENTITY = ("analytic_id", "register_date")
REVENUE_MEASURES = ("rev_voice", "rev_sms", "rev_data", "rev_vas", "rev_roaming")
USAGE_MEASURES = ("data_mb", "voice_min", "sms_cnt")
TOPUP_KEYS = ("analytic_id", "crm_subscription_id")
TOPUP_MEASURES = ("topup_amount", "topup_count")


def revenue_rows(revenue: DataFrame) -> DataFrame:
    """Counted revenue rows with ``month_start``; NULL months are set aside."""
    rows = revenue.where(F.col("month_id").isNotNull()).select(
        *ENTITY, "crm_subscription_id", "month_id", "ddate", *REVENUE_MEASURES,
        dates.col_month_start(F.col("month_id")).alias("month_start"),
    )
    return latest_version(rows, ["crm_subscription_id", "month_start"], "ddate")


def usage_rows(usage: DataFrame) -> DataFrame:
    """Counted usage rows: latest ingest per subscription and day, NaN as NULL.

    Rows of one subscription, day and ingest time are copies, so the current
    version is a single row, picked with map-side combining.
    """
    rows = usage.where(F.col("day_id").isNotNull()).select(
        *ENTITY, "crm_subscription_id", "day_id", "ingest_ts", *USAGE_MEASURES)
    return latest_row(nan_to_null(rows, ["data_mb", "voice_min"]), ["crm_subscription_id", "day_id"], "ingest_ts")


def with_event_day(topups: DataFrame) -> DataFrame:
    """Recharges with their UTC ``event_day``."""
    return topups.withColumn("event_day", dates.col_utc_date(F.col("event_ts")))


def ok_topups(topups: DataFrame) -> DataFrame:
    """Successful recharges with their UTC ``event_day``; status must be exactly ``ok``."""
    return with_event_day(topups.where(F.col("status") == "ok"))


def topup_rows(topups: DataFrame) -> DataFrame:
    """One row per distinct successful event: keys, ``event_day`` and the
    measures ``topup_amount`` (its amount) and ``topup_count`` (1).

    Redelivered copies are identical, so one copy per ``event_id`` is kept;
    the shuffle is on the event id, which spreads any busy subscription.
    """
    events = ok_topups(topups).dropDuplicates(["event_id"])
    return events.select(
        *TOPUP_KEYS,
        "event_day",
        "event_ts",
        F.col("amount").alias("topup_amount"),
        F.lit(1).alias("topup_count"),
    )


def restrict_instants(df: DataFrame, column: str, spans) -> DataFrame:
    """Keep instants whose UTC date lies in one of the inclusive day ranges
    ``spans``, with literal UTC bounds that reach the scan."""
    cond = None
    for first_day, last_day in spans:
        lo = dates.utc_instant(dt.datetime.combine(first_day, dt.time()))
        hi = dates.utc_instant(dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time()))
        r = (F.col(column) >= lo) & (F.col(column) < hi)
        cond = r if cond is None else cond | r
    return df.where(cond)


