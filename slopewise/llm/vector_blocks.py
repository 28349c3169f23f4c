"""Vectors in Spark: which rows count, and comparing queries with rows block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.llm.components import saved


def usable_vectors(table: DataFrame, *columns: str) -> DataFrame:
    """vec_id, embedding and `columns` of the rows that can be compared, stored once.

    Left out are rows without vec_id or vector, with a null or non-finite
    component, and vectors whose length is not the most common one. Rows that
    share a vec_id count once, as the smallest of them."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select("vec_id", "embedding", *columns).where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    rows = saved(rows.groupBy("vec_id").agg(F.min(F.struct("embedding", *columns)).alias("row")).select("vec_id", "row.*"))
    return rows.where(F.size("embedding") == (rows.agg(F.mode(F.size("embedding"), True)).first()[0] or 0))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix in double precision."""
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def block_rows(rows: DataFrame, most_values: int = 1 << 22) -> int:
    """How many vectors a block holds: enough blocks for all cores, none above `most_values` numbers."""
    total, length = rows.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return max(1, min(most_values // (length or 1), max(2048, total // (2 * rows.sparkSession.sparkContext.defaultParallelism))))


def in_blocks(rows: DataFrame, queries: DataFrame, size: int, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """`compare` every query with every row of its `cell`, at most about `size` of each at a time.

    Both tables have `cell` and `vec_id`. Large cells are cut on both sides,
    so one that holds most of the table spreads over many tasks."""
    counts = rows.groupBy("cell").agg(F.ceil(F.count("*") / size).alias("row_blocks"))
    blocks = saved(counts.join(queries.groupBy("cell").agg(F.ceil(F.count("*") / size).alias("query_blocks")), "cell"))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), own).alias(own)
        every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)).alias(other)
        # Fresh names: both sides may come from one table, which a cogroup cannot tell apart.
        return side.join(blocks, "cell").select(*side.columns, block, every).toDF(*side.columns, own, other)

    keys = ["cell", "row_blocks", "query_blocks"]
    left, right = dealt(rows, "row_blocks", "query_blocks"), dealt(queries, "query_blocks", "row_blocks")
    return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(compare, schema)
