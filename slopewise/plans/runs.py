"""Requested trend-feature runs: validation, anchor resolution and the batch
entry point that runs every valid request.

A request (one ``feature_runs`` row) names a source table, its date column,
the entity key columns and the trend parameters. Validation is a pure column
expression over the request table, so no feature job starts for an invalid
run.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slopewise.functions import dates
from slopewise.functions.names import col
from slopewise.operators import lags as L
from slopewise.operators import periods as P
from slopewise.operators.trend import trend_features
from slopewise.plans.prepare import (
    REVENUE_MEASURES,
    TOPUP_MEASURES,
    USAGE_MEASURES,
    restrict_instants,
    revenue_rows,
    topup_rows,
    usage_rows,
)
from slopewise.sources import sinks
from slopewise.sources.storage import job_folder, saved
from slopewise.sources.tables import FEATURE_SOURCES, read_stored, read_table
from slopewise.spec import TrendSpec

ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def validation_reason() -> Column:
    """First failing rule of a request, or NULL when it may run."""
    mode, R, W, S = F.col("mode"), F.col("feature_range"), F.col("window_size"), F.col("stride_size")
    day = F.col("scoring_day")
    good_day = day.rlike(ISO_DAY) & F.try_to_date(day, "yyyy-MM-dd").isNotNull()
    return (
        F.when(~F.coalesce(mode.isin("monthly", "daily"), F.lit(False)), "bad_mode")
        .when(R < 2, "range_too_small")
        .when(S < 0, "negative_stride")
        .when(W < 2, "window_too_small")
        .when(W > R, "window_exceeds_range")
        .when(F.col("num_snapshots") < 1, "no_snapshots")
        .when(day.isNotNull() & ~F.coalesce(good_day, F.lit(False)), "bad_scoring_day")
        .when(~F.coalesce(F.col("source_table").isin(*FEATURE_SOURCES), F.lit(False)), "unknown_table")
    )


def validate_runs(runs: DataFrame) -> DataFrame:
    """Requests with ``valid``, ``reason`` and ``num_windows`` (valid runs only)."""
    reason = validation_reason()
    windows = F.when(F.col("stride_size") == 0, F.lit(1)).otherwise(
        F.floor((F.col("feature_range") - F.col("window_size")) / F.col("stride_size")).cast("int") + 1)
    return runs.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).withColumn(
        "num_windows", F.when(F.col("valid"), windows.cast("int")))


def feature_run_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every requested run with whether it may run and, if not, why."""
    runs = validate_runs(read_table(spark, tables_dir, "feature_runs"))
    return runs.select("run_id", "valid", "reason", "num_windows")


def _date_of(df: DataFrame, column: str) -> Column:
    """Date part of a column; instants are taken in UTC."""
    if isinstance(df.schema[column].dataType, T.TimestampType):
        return dates.col_utc_date(F.col(column))
    return F.to_date(F.col(column))


def latest_dates(spark: SparkSession, tables_dir: str, pairs) -> DataFrame:
    """One row per (source_table, date_column) with its latest non-null date.

    ``pairs`` is the small set of distinct pairs named by requests; each
    maximum is a one-column aggregate and they are unioned into one frame.
    """
    frames = []
    for table, column in pairs:
        df = read_table(spark, tables_dir, table)
        latest = F.max(_date_of(df, column)) if column in df.columns else F.lit(None).cast("date")
        frames.append(df.agg(latest.alias("latest")).select(
            F.lit(table).alias("source_table"), F.lit(column).alias("date_column"), "latest"))
    if not frames:
        schema = "source_table string, date_column string, latest date"
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, frames)


def requested_snapshots(spark: SparkSession, tables_dir: str, runs: DataFrame) -> DataFrame:
    """Valid requests, all columns, with one row per snapshot: ``snapshot`` and its ``anchor``."""
    valid = validate_runs(runs).where("valid")
    pairs = [(r["source_table"], r["date_column"]) for r in
             valid.where(F.col("scoring_day").isNull()).select("source_table", "date_column").distinct().collect()]
    latest = latest_dates(spark, tables_dir, sorted(pairs))
    base = F.coalesce(F.to_date(F.col("scoring_day"), "yyyy-MM-dd"), F.col("latest"))
    with_base = valid.join(latest, ["source_table", "date_column"], "left").withColumn("_base", base)
    snaps = with_base.where(F.col("_base").isNotNull()).withColumn(
        "snapshot", F.explode(F.sequence(F.lit(0), F.col("num_snapshots") - 1)))
    return snaps.withColumn("anchor", F.add_months(F.col("_base"), -F.col("snapshot")))


def resolve_anchors(spark: SparkSession, tables_dir: str, runs: DataFrame) -> DataFrame:
    """Valid requests with one row per snapshot: ``run_id``, ``snapshot``,
    ``anchor`` and the exclusive ``lookback_start``."""
    start = F.when(F.col("mode") == "daily", F.date_sub("anchor", F.col("feature_range"))).otherwise(
        F.add_months("anchor", -F.col("feature_range")))
    return requested_snapshots(spark, tables_dir, runs).select(
        "run_id", F.col("snapshot").cast("int"), "anchor", start.alias("lookback_start"))


def feature_run_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot anchors and lookback starts of every valid requested run."""
    return resolve_anchors(spark, tables_dir, read_table(spark, tables_dir, "feature_runs"))


def rows_per_day(spark: SparkSession, tables_dir: str, pairs) -> DataFrame:
    """(source_table, date_column, day, rows) for every pair of a table and its date column."""
    frames = [spark.createDataFrame([], "source_table string, date_column string, day date, rows bigint")]
    for table, column in pairs:
        df = read_table(spark, tables_dir, table)
        if column in df.columns:
            days = df.groupBy(_date_of(df, column).alias("day")).agg(F.count(F.lit(1)).alias("rows"))
            frames.append(days.select(F.lit(table).alias("source_table"), F.lit(column).alias("date_column"), "day", "rows"))
    return reduce(DataFrame.unionByName, frames)


def feature_run_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested run and snapshot, how many source rows its lookback holds
    and which of its days or months have none.

    Each source is counted once per day, whatever the number of runs over it;
    rows after an anchor do not count for it."""
    runs = read_table(spark, tables_dir, "feature_runs")
    pairs = sorted((r["source_table"], r["date_column"]) for r in
                   validate_runs(runs).where("valid").select("source_table", "date_column").distinct().collect())
    daily, back = F.col("mode") == "daily", F.col("feature_range") - 1
    first = F.when(daily, F.date_sub("anchor", back)).otherwise(F.trunc(F.add_months("anchor", -back), "MM"))
    snapshots = requested_snapshots(spark, tables_dir, runs).select(
        "run_id", F.col("snapshot").cast("int"), "anchor", "source_table", "date_column", "mode", first.alias("first"))
    days = snapshots.withColumn("day", F.explode(F.sequence("first", "anchor")))
    counted = days.join(rows_per_day(spark, tables_dir, pairs), ["source_table", "date_column", "day"], "left")
    periods = counted.groupBy("run_id", "snapshot", "anchor",
                              F.when(daily, F.col("day")).otherwise(F.trunc("day", "MM")).alias("period")).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"))
    present = F.col("rows") > 0
    missing = F.array_sort(F.collect_list(F.when(~present, F.col("period"))))
    return periods.groupBy("run_id", "snapshot", "anchor").agg(
        F.sum("rows").alias("source_rows"), F.count(F.when(present, 1)).cast("int").alias("periods_present"),
        missing.alias("missing_periods"), F.every(present).alias("complete"))


# ---- running requests ----------------------------------------------------------


SOURCE_MEASURES = {"revenue_monthly": REVENUE_MEASURES, "usage_daily": USAGE_MEASURES, "topup_events": TOPUP_MEASURES}

# Date columns and modes whose lookbacks never part the versions of one fact.
# Rows are then the same whether a lookback is cut before or after the clean-up,
# so one clean table serves all such requests.
SHARED_CLEANUPS = {
    ("revenue_monthly", "month_id", "monthly"),
    ("usage_daily", "day_id", "monthly"),
    ("usage_daily", "day_id", "daily"),
    ("topup_events", "event_ts", "monthly"),
    ("topup_events", "event_ts", "daily"),
}


def clean_rows(df: DataFrame, source: str, date_column: str, spans) -> DataFrame:
    """Counted rows of ``source`` in the inclusive day ranges ``spans``, with their day as ``_day``."""
    if source == "topup_events":
        return topup_rows(restrict_instants(df, date_column, spans)).withColumn("_day", F.col("event_day"))
    near = P.within_intervals(df, date_column, spans)
    rows = revenue_rows(near) if source == "revenue_monthly" else usage_rows(near)
    return rows.withColumn("_day", F.to_date(F.col(date_column)))


def ends_at_anchor(source: str, mode: str) -> bool:
    """Whether the newest month of a snapshot ends at the anchor's day. Revenue comes as whole months."""
    return mode == "monthly" and source != "revenue_monthly"


def run_features(spark: SparkSession, tables_dir: str, source: str, date_column: str, keys, spec: TrendSpec,
                 scoring_day=None, clean: DataFrame | None = None, series: DataFrame | None = None) -> DataFrame:
    """Trend features of one request: keys, ``month_id`` and the features of
    the source's measures, with the source's own clean-up.

    ``clean`` holds rows of :func:`clean_rows` that cover the request's
    lookbacks, ``series`` the series of its entities over these rows, if they
    exist already."""
    df = read_table(spark, tables_dir, source)
    base = dates.as_date(scoring_day) if scoring_day else P.latest_date(
        df.select(_date_of(df, date_column).alias("d")), "d")
    anchors = dates.snapshot_anchors(base, spec.num_snapshots)
    measures = SOURCE_MEASURES[source]
    if series is not None:
        lags = L.lags_from_series(series, keys, measures, anchors, spec.feature_range, spec.mode)
        return trend_features(lags, keys, measures, spec)
    spans = P.lookback_intervals(anchors, spec.feature_range, spec.mode)
    rows = clean_rows(df, source, date_column, spans) if clean is None else P.within_intervals(clean, "_day", spans)
    period = P.period_column("_day", spec.mode)
    rows = rows.withColumn("_period", period)
    last_days = anchors if ends_at_anchor(source, spec.mode) else None
    lags = L.lag_table(rows, list(keys), "_period", list(measures), anchors, spec.feature_range, spec.mode,
                       last_days=last_days, day="_day")
    return trend_features(lags, keys, measures, spec)


def request_spec(request) -> TrendSpec:
    return TrendSpec(request["mode"], request["feature_range"], request["window_size"], request["stride_size"],
                     request["start_period"], request["num_snapshots"])


def request_folder(request, out: str, scoring_day, source_state: str) -> tuple[str, str]:
    """The folder of a request, and what its features are made from: the request, its anchor and its source's state."""
    return os.path.join(out, f"run_id={request['run_id']}"), repr((request, str(scoring_day or request["scoring_day"]), source_state))


def run_request(spark: SparkSession, tables_dir: str, request, out: str, scoring_day=None,
                source_state: str = "", clean: DataFrame | None = None,
                series: DataFrame | None = None) -> tuple[int, str, str]:
    """Write one valid request's features unless a finished write of the same
    request over the same anchor and source rows exists. ``scoring_day``
    overrides the request's own (for a resolved latest date); for ``clean`` and
    ``series`` see :func:`run_features`.

    Every state of the request has a folder of its own, so features of another
    anchor or load never mix with it, and a load that is taken back finds the
    features from before it."""
    run, made_from = request_folder(request, out, scoring_day, source_state)
    path = os.path.join(run, f"made={sinks.state_name(made_from)}")
    if not sinks.is_complete(spark, run, made_from):
        feats = run_features(spark, tables_dir, request["source_table"], request["date_column"],
                             list(request["key_columns"]), request_spec(request), scoring_day or request["scoring_day"], clean, series)
        sinks.write_partitions(feats, path, ["month_id"])
        sinks.mark_complete(spark, run, made_from)
    return request["run_id"], request["source_table"], path


def series_name(request) -> tuple:
    """What requests have in common that can read the same series."""
    return request["source_table"], request["date_column"], request["mode"], tuple(request["key_columns"])


def shared_sources(spark: SparkSession, tables_dir: str, requests) -> tuple[dict[tuple[str, str], DataFrame], dict[tuple, DataFrame]]:
    """Tables that several requests can read: clean rows by (source, date
    column), and series of entities by :func:`series_name`.

    ``requests`` are (request, scoring day) pairs. Each table covers the
    lookbacks of all its requests. A request over a series moves no row: it
    cuts its snapshots where the entity lies. Clean rows are only stored where
    more than one series or request reads them, sorted by day, so that a request
    skips what it does not need."""
    wanted: dict[tuple[str, str], list] = {}
    for request, day in requests:
        if day and (request["source_table"], request["date_column"], request["mode"]) in SHARED_CLEANUPS:
            anchors = dates.snapshot_anchors(dates.as_date(day), request["num_snapshots"])
            spans = P.lookback_intervals(anchors, request["feature_range"], request["mode"])
            wanted.setdefault((request["source_table"], request["date_column"]), []).append((series_name(request), spans))
    clean, series = {}, {}
    for (source, column), asked in wanted.items():
        if len(asked) < 2:
            continue
        rows = clean_rows(read_table(spark, tables_dir, source), source, column, P.merged_intervals(sum((s for _, s in asked), [])))
        times = Counter(name for name, _ in asked if not ends_at_anchor(source, name[2]))
        several = [name for name, n in times.items() if n > 1]
        if len(several) + sum(name not in several for name, _ in asked) > 1:
            rows = clean[source, column] = saved(rows.sortWithinPartitions("_day"))
        for name in several:
            dated = rows.withColumn("_period", P.period_column("_day", name[2]))
            series[name] = saved(L.lag_series(dated, name[3], "_period", SOURCE_MEASURES[source], name[2]))
    return clean, series


def feature_runs_batch(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       parallel: int = 4) -> DataFrame:
    """Run every valid request and write its feature table in a folder under
    ``<output>/run_id=<id>/``, partitioned by ``month_id``.

    Each source is cleaned once for all requests over it, and gathered once per
    entity for all that only differ in their days and windows. Requests are then
    independent Spark jobs, so up to ``parallel`` of them are
    submitted at once and share the cluster. A finished write leaves a
    marker that names the request, its anchor and the state of its source;
    runs for which nothing changed are skipped when the batch is started
    again, so a batch stopped half way resumes where it left off, and new
    data is taken in. Returns one row
    per valid run with its output folder and row count.
    """
    out = output_dir or job_folder(spark, "feature_runs_batch", tables_dir)
    runs = validate_runs(read_table(spark, tables_dir, "feature_runs")).where("valid")
    requests = runs.select("run_id", "source_table", "date_column", "key_columns", "mode", "feature_range",
                           "window_size", "stride_size", "start_period", "num_snapshots", "scoring_day").collect()
    requests = sorted(requests, key=lambda r: r["run_id"])
    # Requests without a scoring day share their source's latest date: one
    # small job for all of them instead of one full-column scan per request.
    pairs = sorted({(r["source_table"], r["date_column"]) for r in requests if r["scoring_day"] is None})
    latest = {(r["source_table"], r["date_column"]): r["latest"]
              for r in latest_dates(spark, tables_dir, pairs).collect()}

    states = {}
    for source in {r["source_table"] for r in requests}:
        states[source] = sinks.source_state(read_table(spark, tables_dir, source))

    days = [r["scoring_day"] or latest.get((r["source_table"], r["date_column"])) for r in requests]
    open_requests = [(r, day) for r, day in zip(requests, days, strict=True)
                     if not sinks.is_complete(spark, *request_folder(r, out, day, states[r["source_table"]]))]
    shared, series = shared_sources(spark, tables_dir, open_requests)

    def one(r, day):
        shares = (r["source_table"], r["date_column"], r["mode"]) in SHARED_CLEANUPS
        clean = shared.get((r["source_table"], r["date_column"])) if shares else None
        return run_request(spark, tables_dir, r, out, day, states[r["source_table"]], clean, series.get(series_name(r)))

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        done = list(pool.map(one, requests, days))
    frames = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(run_id).cast("long").alias("run_id"), F.lit(src).alias("source_table"),
            F.lit(path).alias("output_path"), "rows")
        for run_id, src, path in done
    ]
    if not frames:
        return spark.createDataFrame([], "run_id bigint, source_table string, output_path string, rows bigint")
    return reduce(DataFrame.unionByName, frames)


# ---- measures -------------------------------------------------------------------

# Identifier and date columns that are never measures, even when numeric.
NOT_MEASURES = ("day_id", "month_id", "analytic_id", "register_date", "crm_subscription_id", "ddate",
                "register_status_date")


def infer_measures(schema: T.StructType, exclude=NOT_MEASURES) -> list[tuple[str, str, int]]:
    """Numeric columns outside ``exclude``: (name, simple type, 1-based position)."""
    return [(f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(schema.fields)
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def measure_columns(spark: SparkSession, tables_dir: str, tables=("revenue_monthly", "usage_daily")) -> DataFrame:
    """The measure columns of each fact table as it is stored, new columns included."""
    rows = [(t, n, dtype, pos) for t in tables for n, dtype, pos in
            infer_measures(read_stored(spark, tables_dir, t).schema)]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, position int")


# ---- any table ------------------------------------------------------------------


def trend_features_of(rows: DataFrame, date_column: str, keys: Sequence[str], spec: TrendSpec = TrendSpec(),
                      anchor=None, measures: Sequence[str] | None = None, exclude: Sequence[str] = ()) -> DataFrame:
    """Trend features of any dated rows: ``keys``, ``month_id`` and the features.

    Every row counts, so clean the rows first where copies or corrections may
    occur. The measures default to the numeric columns (:func:`infer_measures`)
    that are neither keys, the date nor in ``exclude``, the anchor to the latest date. Instants
    are dated in UTC, and rows after an anchor's day never count for it."""
    if measures is None:
        measures = [name for name, _, _ in infer_measures(rows.schema, (*NOT_MEASURES, *keys, date_column, *exclude))]
    if not measures:
        raise ValueError("no numeric column to compute features of")
    day = _date_of(rows, date_column)
    base = dates.as_date(anchor) if anchor else P.latest_date(rows.select(day.alias("d")), "d")
    anchors = dates.snapshot_anchors(base, spec.num_snapshots)
    if isinstance(rows.schema[date_column].dataType, T.TimestampType):
        spans = P.lookback_intervals(anchors, spec.feature_range, spec.mode)
        near = restrict_instants(rows, date_column, spans)
    else:
        near = P.restrict_to_range(rows, date_column, anchors, spec.feature_range, spec.mode)
    dated = near.select(*[col(c) for c in (*keys, *measures)], day.alias("_day")).withColumn(
        "_period", P.period_column("_day", spec.mode))
    lags = L.lag_table(dated, list(keys), "_period", list(measures), anchors, spec.feature_range, spec.mode,
                       last_days=anchors if spec.mode == "monthly" else None, day="_day")
    return trend_features(lags, keys, measures, spec)


def table_trend_features(spark: SparkSession, tables_dir: str, table: str, date_column: str, keys: Sequence[str],
                         anchor=None, spec: TrendSpec = TrendSpec(),
                         measures: Sequence[str] | None = None, exclude: Sequence[str] = ()) -> DataFrame:
    """:func:`trend_features_of` the stored table called ``table``."""
    return trend_features_of(read_stored(spark, tables_dir, table), date_column, keys, spec, anchor, measures, exclude)
