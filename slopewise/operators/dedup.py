"""Keeping the current version of keyed rows.

Feeds deliver copies and corrections: a row may arrive twice, or be replaced
by a later load. These operators pick what counts. Each shuffles once, on a
fine-grained key (a subscription and period, or an event), so that no entity,
however large, lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Rows holding the greatest ``version`` of their key, exact copies once.

    Distinct rows that tie on the greatest version all stay. Exact copies
    are removed first with map-side combining, so even a key whose copies
    make up a large share of the input reaches the window as a few distinct
    rows; the window then runs on a hash partitioning of ``keys``.
    """
    w = Window.partitionBy(*keys)
    distinct = df.dropDuplicates()
    top = distinct.withColumn("_latest", F.max(version).over(w)).where(F.col(version) == F.col("_latest"))
    return top.drop("_latest")


def latest_row(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """One row per key: a row with the greatest ``version``.

    For feeds where rows that share a key and version are copies of each
    other, this is the current version. As a grouped ``max_by`` it combines
    copies and older versions map-side, before the one shuffle on ``keys``.
    """
    return one_per_key(df, keys, [F.col(version)])


def one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the greatest by ``order`` (compared left to right).

    Built as a grouped ``max_by``, which sorts on both sides of the shuffle:
    a key with any number of copies sends one row per map task, where a window
    would gather them all in one task.
    """
    others = [c for c in df.columns if c not in keys]
    winner = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*order)).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col("_w")[c].alias(c) for c in others])


def nan_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN by NULL so that NaN never reaches a sum."""
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in columns})
