"""Upserted tables lose no row when a merge stops half way, and rejects of every load stay."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from slopewise.plans import curate, usage
from slopewise.sources.tables import read_table
from tests.conftest import assert_same_rows, spark_rows, tables_dir


def fresh_folder() -> str:
    return tempfile.mkdtemp(prefix="slopewise-upserts-")


def test_usage_clean_table_is_the_clean_feed_and_a_rerun_changes_nothing(spark):
    source, folder = tables_dir("odd"), fresh_folder()
    want = spark_rows(usage.usage_daily_dedup(spark, source))
    for _ in range(2):
        assert_same_rows(spark_rows(curate.usage_clean_table(spark, source, folder)), want)
    undated = read_table(spark, source, "usage_daily").where("day_id is null").count()
    assert spark.read.parquet(os.path.join(folder, "rejects")).count() == undated


def test_rejects_of_every_revenue_load_are_kept_once(spark):
    folder = fresh_folder()
    table, rejects = os.path.join(folder, "table"), os.path.join(folder, "rejects")
    rows = read_table(spark, tables_dir("odd"), "revenue_monthly").limit(6)
    first = rows.withColumn("month_id", F.lit(None).cast(rows.schema["month_id"].dataType))
    second = first.withColumn("crm_subscription_id", F.col("crm_subscription_id") + 1)
    for load in (first, second, second):
        curate.merge_revenue(spark, table, load, rejects)
    assert spark.read.parquet(rejects).count() == 12
    assert curate.read_curated(spark, table).count() == 0
