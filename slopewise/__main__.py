"""Run a named job over a folder of tables and write its result.

    python -m slopewise revenue_trend_snapshots --tables /data/subscriber --out /data/features/revenue \\
        --anchor 2024-06-01 --num-snapshots 1

    python -m slopewise table_trend_features --tables /data/shop --out /data/features/sales \\
        --table sales --date-column sold_on --keys shop,item --mode daily --feature-range 28 --window-size 7

A result with a ``month_id`` column is written partitioned by it, replacing
only the snapshots it holds; other results replace the output folder.
Parameters that cannot work are refused before Spark starts.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import SparkSession

from slopewise.functions import dates
from slopewise.jobs import find
from slopewise.sources.sinks import write_partitions

WINDOW_OPTIONS = ("mode", "feature_range", "window_size", "stride_size", "start_period", "num_snapshots")


def job_arguments(job: Callable, given: dict) -> dict:
    """Arguments for ``job`` from the options ``given``; window options change
    the job's own defaults. Raises ValueError for what the job cannot take."""
    accepted = inspect.signature(job).parameters
    if "anchor" in given:
        given = given | {"anchor": dates.as_date(given["anchor"])}
    if "mode" in given and "table" not in accepted:
        raise ValueError("the mode of this job is fixed")
    windows = {k: v for k, v in given.items() if k in WINDOW_OPTIONS}
    if windows and "spec" in accepted:
        given = {k: v for k, v in given.items() if k not in windows}
        given["spec"] = replace(accepted["spec"].default, **windows)
    if unknown := sorted(given.keys() - accepted.keys()):
        raise ValueError(f"this job does not take {', '.join(unknown)}")
    needed = [name for name, p in list(accepted.items())[2:] if p.default is p.empty and name not in given]
    if needed:
        raise ValueError(f"this job needs {', '.join(needed)}")
    return given


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="slopewise")
    parser.add_argument("job", help="job name, e.g. revenue_trend_snapshots")
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", required=True, help="output folder")
    options = parser.add_argument_group("options of the job")
    options.add_argument("--anchor", help="scoring day, yyyy-MM-dd; the latest date if not given")
    options.add_argument("--mode", choices=("monthly", "daily"))
    for name in WINDOW_OPTIONS[1:]:
        options.add_argument("--" + name.replace("_", "-"), type=int)
    options.add_argument("--table", help="for table_trend_features: the table to read")
    options.add_argument("--date-column")
    options.add_argument("--keys", type=lambda text: text.split(","), help="comma-separated columns")
    options.add_argument("--measures", type=lambda text: text.split(","), help="comma-separated columns")
    options.add_argument("--exclude", type=lambda text: text.split(","), help="numeric columns that are no measures")
    args = {k: v for k, v in vars(parser.parse_args(argv)).items() if v is not None}
    name, tables, out = (args.pop(k) for k in ("job", "tables", "out"))
    try:
        job = find(name)
        arguments = job_arguments(job, args)
    except (KeyError, ValueError) as problem:
        parser.error(str(problem))
    spark = SparkSession.builder.appName(f"slopewise-{name}").getOrCreate()
    result = job(spark, tables, **arguments)
    if "month_id" in result.columns:
        write_partitions(result, out, ["month_id"], gather=True)
    else:
        result.write.mode("overwrite").parquet(out)


if __name__ == "__main__":
    main()
