"""Curated tables: revenue with one row per subscription and month, usage with
one row per subscription and day, the latest load winning.

They are partitioned by month or day, and a merge rewrites only the partitions
its input touches. Rows without a date are set aside in a rejects folder, one
subfolder for each set of such rows, so a later load never replaces the
rejects of an earlier one and a repeated load adds nothing.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slopewise.functions import dates
from slopewise.operators.dedup import nan_to_null
from slopewise.sources import sinks
from slopewise.sources.storage import job_folder
from slopewise.sources.tables import SCHEMAS, read_table

CURATED_KEYS = ("crm_subscription_id", "month_start")
CURATED_COLUMNS = ("crm_subscription_id", "month_start", "analytic_id", "register_date", "rev_voice", "rev_sms",
                   "rev_data", "rev_vas", "rev_roaming", "ddate", "register_status_date")
# A newer load (ddate) wins; between equal loads, the later month stamp wins.
LOAD_ORDER = ("ddate", "month_id")


def curated_schema() -> T.StructType:
    fields = {f.name: f for f in SCHEMAS["revenue_monthly"].fields}
    fields["month_start"] = T.StructField("month_start", T.DateType())
    return T.StructType([fields[c] for c in CURATED_COLUMNS] + [fields["month_id"]])


def revenue_updates(revenue: DataFrame) -> DataFrame:
    """Loads ready to merge: rows with a month, stamped with ``month_start``."""
    rows = revenue.where(F.col("month_id").isNotNull())
    return rows.withColumn("month_start", dates.col_month_start(F.col("month_id"))).select(
        *CURATED_COLUMNS, "month_id")


def rejected_revenue(revenue: DataFrame) -> DataFrame:
    return revenue.where(F.col("month_id").isNull())


def merge_revenue(spark: SparkSession, table: str, revenue: DataFrame, rejects: str | None = None) -> None:
    """Upsert raw revenue loads into the curated table at ``table``."""
    if rejects:
        set_aside(rejected_revenue(revenue), rejects)
    sinks.upsert(spark, table, revenue_updates(revenue), CURATED_KEYS, [F.col(c) for c in LOAD_ORDER],
                 "month_start")


def read_curated(spark: SparkSession, table: str) -> DataFrame:
    return sinks.read_upserted(spark, table, curated_schema(), "month_start").select(*CURATED_COLUMNS)


def set_aside(rejected: DataFrame, folder: str) -> None:
    """Keep ``rejected`` in a subfolder of ``folder`` named by its contents."""
    state = repr(rejected.agg(*sinks.content_state(rejected)).first())
    rejected.write.mode("overwrite").parquet(
        os.path.join(folder, "rows=" + hashlib.sha1(state.encode()).hexdigest()[:16]))


def revenue_restatement_merge(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge the revenue table into its curated table and return the table.

    Running it again on the same input, or with an older load after a newer
    one, leaves the table as it is.
    """
    folder = table or job_folder(spark, "revenue_curated", tables_dir)
    merge_revenue(spark, os.path.join(folder, "table"), read_table(spark, tables_dir, "revenue_monthly"),
                  rejects=os.path.join(folder, "rejects"))
    return read_curated(spark, os.path.join(folder, "table"))


def merge_usage(spark: SparkSession, table: str, usage: DataFrame, rejects: str) -> None:
    """Upsert raw usage rows into the clean table at ``table``: the latest
    ``ingest_ts`` per subscription and day, NaN in ``data_mb`` as NULL."""
    set_aside(usage.where(F.col("day_id").isNull()), rejects)
    rows = nan_to_null(usage.where(F.col("day_id").isNotNull()), ["data_mb"])
    sinks.upsert(spark, table, rows, ["crm_subscription_id", "day_id"], [F.col("ingest_ts")], "day_id")


def read_clean_usage(spark: SparkSession, table: str) -> DataFrame:
    schema = SCHEMAS["usage_daily"]
    return sinks.read_upserted(spark, table, schema, "day_id").select(*schema.fieldNames())


def usage_clean_table(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Merge the usage feed into its clean table, partitioned by day, and
    return the table; running it again changes nothing."""
    folder = folder or job_folder(spark, "usage_clean", tables_dir)
    table = os.path.join(folder, "table")
    merge_usage(spark, table, read_table(spark, tables_dir, "usage_daily"), os.path.join(folder, "rejects"))
    return read_clean_usage(spark, table)
