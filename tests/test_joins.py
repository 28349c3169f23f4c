"""The hot-key join gives the same rows as a plain join, and joins a key
that owns a third of the rows by broadcast instead of shuffle."""

from __future__ import annotations

from slopewise.operators.joins import join_lookup_with_hot_keys
from tests.conftest import assert_same_rows, spark_rows


def test_hot_key_join_equals_plain_join(spark):
    big_rows = [(i, "HOT", None) for i in range(300)] + [(1000 + i, f"K{i % 50}", i % 3) for i in range(600)]
    big_rows += [(5000, None, 1), (5001, "K1", None)]
    big = spark.createDataFrame(big_rows, "sub bigint, a string, r int")
    lookup = spark.createDataFrame(
        [("HOT", None, 1.5), ("K1", None, 2.5)] + [(f"K{i}", i % 3, float(i)) for i in range(50)] + [("ZZ", 0, 9.0)],
        "a string, r int, feature double")
    sc = spark.sparkContext
    sc.setJobGroup("hot-key-join-build", "building the join only")
    try:
        got = join_lookup_with_hot_keys(big, lookup, ["a", "r"], null_safe=["r"], hot_share=0.1)
        assert list(sc.statusTracker().getJobIdsForGroup("hot-key-join-build")) == []
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    plain = big.alias("b").join(lookup.alias("l"), (big["a"] == lookup["a"]) & big["r"].eqNullSafe(lookup["r"])) \
        .select("b.sub", "b.a", "b.r", "l.feature")
    assert got.columns == ["sub", "a", "r", "feature"]
    assert_same_rows(spark_rows(got), spark_rows(plain))
    assert got.where("a = 'HOT'").count() == 300
    text = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text
