"""Every query that has reference SQL returns the same rows as that SQL run
by DuckDB over the same tables, on the small scale and on the table copy
with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import importlib

import pytest

from slopewise.plans.reference_sql import reference_sql
from tests.conftest import assert_same_rows, duck, spark_rows, tables_dir

MODULES = ["slopewise.plans.revenue", "slopewise.plans.usage", "slopewise.plans.topup", "slopewise.plans.runs",
           "slopewise.plans.curate", "slopewise.plans.backfill", "slopewise.plans.combined",
           "slopewise.streaming.feeds", "slopewise.streaming.usage_features"]


def job(name):
    for mod in MODULES:
        fn = getattr(importlib.import_module(mod), name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, name, folder):
    where = tables_dir(folder)
    got = job(name)(spark, where)
    want = duck(where).execute(SQL[name])
    assert [c for c in got.columns] == [d[0] for d in want.description]
    assert_same_rows(spark_rows(got), want.fetchall())
