"""The backfill resumes after a stop without recomputing finished anchors and
ends with the same table as an uninterrupted run."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from slopewise.functions import dates
from slopewise.plans import backfill
from slopewise.plans.revenue import revenue_trend_snapshots
from slopewise.sources.tables import SCHEMAS
from tests.conftest import assert_same_rows, spark_rows, tables_dir


def test_history_anchors_and_runs():
    got = backfill.history_anchors(dt.date(2022, 1, 31), dt.date(2022, 9, 1), 7)
    assert got == [dt.date(2022, 7, 1), dt.date(2022, 8, 1), dt.date(2022, 9, 1)]
    runs = backfill.consecutive_runs([dt.date(2022, m, 1) for m in (1, 2, 3, 5, 6)], 2)
    assert runs == [[dt.date(2022, 6, 1), dt.date(2022, 5, 1)], [dt.date(2022, 3, 1), dt.date(2022, 2, 1)],
                    [dt.date(2022, 1, 1)]]


def test_backfill_resumes_to_the_uninterrupted_result(spark, monkeypatch):
    where = tables_dir("sf0.001")
    full_dir = tempfile.mkdtemp(prefix="slopewise-bf-")
    full = backfill.revenue_trend_backfill(spark, where, full_dir, chunk_months=6)

    stopped = tempfile.mkdtemp(prefix="slopewise-bf-")
    real_write = backfill.sinks.write_partitions
    calls = []

    def stop_after_first(df, path, cols):
        if calls:
            raise RuntimeError("stopped")
        calls.append(path)
        real_write(df, path, cols)

    monkeypatch.setattr(backfill.sinks, "write_partitions", stop_after_first)
    with pytest.raises(RuntimeError):
        backfill.backfill(spark, where, stopped, chunk_months=6)
    monkeypatch.setattr(backfill.sinks, "write_partitions", real_write)
    finished = {a for a in backfill.sinks.partition_values(spark, stopped, "month_id")
                if backfill.sinks.markers(spark, os.path.join(stopped, f"month_id={a}"), backfill.sinks.COMPLETE)}
    assert len(finished) == 6
    # A partition folder without a marker, as a commit cut off while copying
    # files would leave; its made-up content must be replaced, not kept.
    partial = [a for a in backfill.sinks.partition_values(spark, full_dir, "month_id") if a not in finished][0]
    spark.read.parquet(os.path.join(full_dir, f"month_id={partial}")).limit(1).write.parquet(
        os.path.join(stopped, f"month_id={partial}"))
    assert partial in set(backfill.sinks.partition_values(spark, stopped, "month_id"))
    computed = backfill.backfill(spark, where, stopped, chunk_months=6)
    assert not finished & {a.isoformat() for a in computed}
    assert partial in {a.isoformat() for a in computed}
    resumed = backfill.revenue_trend_backfill(spark, where, stopped, chunk_months=6)
    assert_same_rows(spark_rows(resumed), spark_rows(full))


def test_backfill_anchor_matches_a_single_snapshot_run(spark):
    where = tables_dir("sf0.001")
    table = backfill.revenue_trend_backfill(spark, where, tempfile.mkdtemp(prefix="slopewise-bf-"))
    one = revenue_trend_snapshots(spark, where, anchor=dt.date(2023, 3, 1),
                                  spec=backfill.DEFAULT.with_snapshots(1))
    assert_same_rows(spark_rows(table.where("month_id = '2023-03-01'")), spark_rows(one))


def test_chunks_move_no_rows(spark, monkeypatch, tmp_path):
    """Months are gathered once for all chunks, which then write features where the entities lie."""
    month = dt.date(2024, 6, 1)
    rows = [("A", None, 1, dates.add_months(month, -k), *[Decimal(k * i) for i in range(5)], month, None) for k in range(10)]
    spark.createDataFrame(rows, SCHEMAS["revenue_monthly"]).write.parquet(str(tmp_path / "revenue_monthly.parquet"))
    written, write = [], DataFrameWriter.parquet

    def parquet(self, path, *args, **options):
        if path == str(tmp_path / "out"):
            written.append(self._df._jdf.queryExecution().executedPlan().toString())
        write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    assert backfill.revenue_trend_backfill(spark, str(tmp_path), str(tmp_path / "out"), chunk_months=2).count() == 4
    assert len(written) == 2 and not any("Exchange" in plan or "Rebalance" in plan for plan in written)
