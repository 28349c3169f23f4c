"""Joins that stay balanced when one key owns a large share of the rows.

A lookup table with one row per key (features per entity) joined to a large
table where a few keys are very frequent (a pooled corporate account with a
large share of all subscriptions) would send every row of such a key to one
task. Keys holding at least ``hot_share`` of the rows are therefore split
off: there are at most ``1 / hot_share`` of them, so their lookup rows form a
table of proven small size that is broadcast, and their many rows are joined
where they already are. All other keys take the ordinary shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _match(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: Sequence[str]) -> Column:
    conds = [left[k].eqNullSafe(right[k]) if k in null_safe else left[k] == right[k] for k in keys]
    return reduce(lambda a, b: a & b, conds)


def join_lookup_with_hot_keys(
    big: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    null_safe: Sequence[str] = (),
    hot_share: float = 0.01,
) -> DataFrame:
    """Inner join of ``big`` with ``lookup`` (at most one row per key) on
    ``keys``; keys in ``null_safe`` match NULL to NULL. Output: ``big``'s
    columns, then ``lookup``'s non-key columns.

    One extra pass counts rows per key of ``big`` (with map-side combining)
    to find the hot keys; their number is bounded by ``1 / hot_share``. The
    row total is a scalar subquery, so building the join starts no job.
    """
    if not 0 < hot_share <= 1:
        raise ValueError("hot_share must be in (0, 1]")
    total = big.select(F.count(F.lit(1))).scalar()
    counts = big.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    hot = counts.where(F.col("_rows") >= F.greatest(F.lit(1.0), total * F.lit(hot_share))).select(*keys)
    hot_b = F.broadcast(hot)
    extra = [c for c in lookup.columns if c not in keys]

    cold_big = big.join(hot_b, _match(big, hot_b, keys, null_safe), "left_anti")
    hot_big = big.join(hot_b, _match(big, hot_b, keys, null_safe), "left_semi")
    hot_lookup = F.broadcast(lookup.join(hot_b, _match(lookup, hot_b, keys, null_safe), "left_semi"))

    def joined(left: DataFrame, right: DataFrame) -> DataFrame:
        r = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *extra)
        cond = reduce(lambda a, b: a & b, [
            left[k].eqNullSafe(r[f"_k_{k}"]) if k in null_safe else left[k] == r[f"_k_{k}"] for k in keys])
        return left.join(r, cond, "inner").select(*big.columns, *extra)

    return joined(cold_big, lookup).unionByName(joined(hot_big, hot_lookup))
