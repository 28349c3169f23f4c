"""Readers for the subscriber fact tables, each with its declared schema.

Reading with a declared schema (instead of inferring it from files) keeps the
job's types stable when a load writes a slightly different physical type, and
lets Spark skip schema discovery over many files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_D = T.DateType()
_S = T.StringType()
_L = T.LongType()

SCHEMAS: dict[str, T.StructType] = {
    "subscriptions": T.StructType([
        T.StructField("crm_subscription_id", _L),
        T.StructField("analytic_id", _S),
        T.StructField("register_date", _D),
        T.StructField("register_status", _S),
        T.StructField("register_status_date", _D),
        T.StructField("segment", _S),
        T.StructField("plan_code", _S),
        T.StructField("region", _S),
    ]),
    "subscription_versions": T.StructType([
        T.StructField("crm_subscription_id", _L),
        T.StructField("valid_from", _D),
        T.StructField("valid_to", _D),
        T.StructField("register_status", _S),
        T.StructField("segment", _S),
        T.StructField("plan_code", _S),
    ]),
    "plans": T.StructType([
        T.StructField("plan_code", _S),
        T.StructField("plan_name", _S),
        T.StructField("plan_type", _S),
        T.StructField("monthly_fee", T.DecimalType(10, 2)),
    ]),
    "revenue_monthly": T.StructType([
        T.StructField("analytic_id", _S),
        T.StructField("register_date", _D),
        T.StructField("crm_subscription_id", _L),
        T.StructField("month_id", _D),
        T.StructField("rev_voice", T.DecimalType(12, 2)),
        T.StructField("rev_sms", T.DecimalType(12, 2)),
        T.StructField("rev_data", T.DecimalType(12, 2)),
        T.StructField("rev_vas", T.DecimalType(12, 2)),
        T.StructField("rev_roaming", T.DecimalType(12, 2)),
        T.StructField("ddate", _D),
        T.StructField("register_status_date", _D),
    ]),
    "usage_daily": T.StructType([
        T.StructField("analytic_id", _S),
        T.StructField("register_date", _D),
        T.StructField("crm_subscription_id", _L),
        T.StructField("day_id", _D),
        T.StructField("data_mb", T.DoubleType()),
        T.StructField("voice_min", T.DoubleType()),
        T.StructField("sms_cnt", T.IntegerType()),
        T.StructField("rat", _S),
        T.StructField("device_model", _S),
        T.StructField("ingest_ts", T.TimestampType()),
    ]),
    "topup_events": T.StructType([
        T.StructField("event_id", _L),
        T.StructField("crm_subscription_id", _L),
        T.StructField("analytic_id", _S),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("amount", T.DecimalType(10, 2)),
        T.StructField("channel", _S),
        T.StructField("status", _S),
    ]),
    "feature_runs": T.StructType([
        T.StructField("run_id", _L),
        T.StructField("source_table", _S),
        T.StructField("date_column", _S),
        T.StructField("key_columns", T.ArrayType(_S)),
        T.StructField("mode", _S),
        T.StructField("feature_range", T.IntegerType()),
        T.StructField("window_size", T.IntegerType()),
        T.StructField("stride_size", T.IntegerType()),
        T.StructField("start_period", T.IntegerType()),
        T.StructField("num_snapshots", T.IntegerType()),
        T.StructField("scoring_day", _S),
        T.StructField("requested_at", T.TimestampType()),
    ]),
}

# Fact tables a requested feature run may name.
FEATURE_SOURCES = ("revenue_monthly", "usage_daily", "topup_events")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


CATALOG = "catalog:"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema.

    ``tables_dir`` is a folder holding ``<name>.parquet``, or
    ``catalog:<database>`` to read the catalog table ``<database>.<name>``
    (any format the catalog knows), cast to the declared column types.
    """
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}")
    if tables_dir.startswith(CATALOG):
        database = tables_dir[len(CATALOG):]
        table = spark.table(f"{database}.{name}" if database else name)
        return table.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Any table of ``tables_dir`` with the columns it has where it is stored, whatever is declared here."""
    if tables_dir.startswith(CATALOG):
        database = tables_dir[len(CATALOG):]
        return spark.table(f"{database}.{name}" if database else name)
    return spark.read.parquet(table_path(tables_dir, name))


def read_stream(spark: SparkSession, tables_dir: str, name: str, files_per_trigger: int | None = None):
    """The same table as a streaming source: new files are new micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A glob path lets the stream watch a single-file table as well as a folder.
    return reader.parquet(os.path.join(tables_dir, f"{name}[.]parquet"))
