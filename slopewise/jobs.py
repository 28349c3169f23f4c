"""Catalogue of the named jobs, for the command line."""

from __future__ import annotations

from slopewise.plans import (
    backfill,
    churn,
    combined,
    correlation,
    curate,
    feature_choice,
    forecast,
    refresh,
    revenue,
    revenue_history,
    runs,
    sales,
    topup,
    training_rows,
    usage,
    usage_history,
    versions,
)
from slopewise.streaming import feeds, usage_asof, usage_features

_MODULES = (revenue, usage, topup, runs, curate, backfill, combined, feeds, usage_features, usage_asof,
            versions, correlation, forecast, sales, revenue_history, usage_history, refresh, training_rows,
            feature_choice, churn)


def find(name: str):
    """The job function called ``name``; every job takes (spark, tables_dir)."""
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise KeyError(f"no job named {name!r}")
