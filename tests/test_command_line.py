"""Jobs started by name with their anchor and window options, and features of any table."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from slopewise.__main__ import main
from slopewise.plans import revenue
from slopewise.spec import TrendSpec
from tests.conftest import assert_same_rows, spark_rows, tables_dir


def fresh_folder() -> str:
    return tempfile.mkdtemp(prefix="slopewise-command-")


def test_a_run_replaces_only_its_own_snapshots(spark):
    source, out = tables_dir("sf0.001"), os.path.join(fresh_folder(), "features")

    def stored():
        return spark.read.parquet(out).withColumn("month_id", F.col("month_id").cast("string"))

    def run(*options):
        main(["revenue_trend_snapshots", "--tables", source, "--out", out, *options])

    run("--anchor", "2024-05-01", "--num-snapshots", "2")
    run("--anchor", "2024-06-01", "--num-snapshots", "1")
    run("--anchor", "2024-06-01", "--num-snapshots", "1")
    want = revenue.revenue_trend_snapshots(spark, source, "2024-06-01", TrendSpec("monthly", 7, 3, 2, 0, 3))
    assert want.select("month_id").distinct().count() == 3
    assert_same_rows(spark_rows(stored().select(want.columns)), spark_rows(want))


@pytest.mark.parametrize("job, options", [
    ("revenue_trend_snapshots", ["--window-size", "9"]),
    ("revenue_trend_snapshots", ["--anchor", "2024-13-01"]),
    ("revenue_trend_snapshots", ["--mode", "daily"]),
    ("revenue_trend_snapshots", ["--keys", "analytic_id"]),
    ("latest_revenue_month", ["--feature-range", "7"]),
    ("table_trend_features", ["--table", "sales"]),
    ("no_such_job", []),
])
def test_options_that_cannot_work_are_refused_before_any_read(job, options):
    with pytest.raises(SystemExit):
        main([job, "--tables", "/no/such/folder", "--out", "/no/such/folder/out", *options])


@pytest.mark.parametrize("stamp", ["date", "timestamp", "string"])
def test_features_of_a_table_the_library_does_not_know(spark, stamp):
    folder = fresh_folder()
    # Made-up sales: 10 more each month, in two rows; the last row is after the anchor.
    rows = [("a", f"2024-0{m}-0{d}", 5 * m, 1.5, "x") for m in (1, 2, 3) for d in (1, 2)] + [("a", "2024-03-09", 1000, 0.0, "x")]
    sales = spark.createDataFrame(rows, "shop string, sold_on string, pieces int, weight double, note string")
    sales.withColumn("sold_on", F.col("sold_on").cast(stamp)).write.parquet(os.path.join(folder, "sales.parquet"))
    main(["table_trend_features", "--tables", folder, "--out", os.path.join(folder, "out"), "--table", "sales",
          "--date-column", "sold_on", "--keys", "shop", "--anchor", "2024-03-05", "--feature-range", "3", "--stride-size", "0"])
    got = spark.read.parquet(os.path.join(folder, "out")).collect()
    assert len(got) == 1 and str(got[0].month_id) == "2024-03-05"
    slopes = {c: v for c, v in got[0].asDict().items() if "velo_m" in c}
    assert sorted(slopes.values()) == pytest.approx([0.0, 10.0]) and len(slopes) == 2
    assert any("pieces" in c for c in slopes) and any("weight" in c for c in slopes)
