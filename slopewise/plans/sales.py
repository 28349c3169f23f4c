"""Trend features of order lines, a table without clean-up rules of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slopewise.plans.revenue import DEFAULT
from slopewise.plans.runs import table_trend_features
from slopewise.spec import TrendSpec

NOT_SUMMED = ("l_orderkey", "l_partkey", "l_linenumber", "l_discount", "l_tax")


def supplier_trend_snapshots(spark: SparkSession, tables_dir: str, anchor="2001-10-20",
                             spec: TrendSpec = DEFAULT) -> DataFrame:
    """Monthly sales trends per supplier as of a scoring day. Numbers of orders,
    parts and lines and the rates of discount and tax are not measures; every
    other numeric column is."""
    return table_trend_features(spark, tables_dir, "lineitem", "l_shipdate", ["l_suppkey"], anchor, spec,
                                exclude=NOT_SUMMED)
