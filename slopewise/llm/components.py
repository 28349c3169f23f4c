"""Connected components of a link table, by randomised contraction in Spark."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.sources.storage import saved


def forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of a task by links from each node to one root."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        top = node
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while parent[node] != top:
            parent[node], node = top, parent[node]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = [node for node in parent if root(node) != node]
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([root(n) for n in nodes], pa.int64())], ["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): for every node with a link, the smallest node it can reach.

    `links` has two columns of whole numbers. In each round every node joins
    the neighbour (or itself) that comes first in a fresh random order, and
    links between joined nodes vanish; a constant share of the nodes goes
    each time, whatever the shape of the graph. Hubs are no problem: their
    links are combined before the shuffle."""
    a, b = links.columns
    links = saved(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").mapInArrow(forests, "a bigint, b bigint"))
    found, turn = None, 0
    while not links.isEmpty():
        turn += 1
        order = F.xxhash64(F.col("b"), F.lit(turn))
        closed = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = F.min(F.struct(order.alias("order"), "b"))
        itself = F.struct(F.xxhash64(F.col("a"), F.lit(turn)).alias("order"), F.col("a").alias("b"))
        joins = saved(closed.groupBy("a").agg(nearest.alias("near")).select("a", F.least("near", itself)["b"].alias("root")))
        left, right = joins.toDF("a", "left"), joins.toDF("b", "right")
        links = saved(links.join(left, "a").join(right, "b").where("left != right").select("left", "right").distinct().toDF("a", "b"))
        if found is None:
            found = joins.toDF("node", "root")
        else:
            step = joins.toDF("root", "next")
            found = saved(found.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root")))
    if found is None:
        return links.toDF("node", "component")
    smallest = found.groupBy("root").agg(F.min("node").alias("component"))
    return found.join(smallest, "root").select("node", "component")
