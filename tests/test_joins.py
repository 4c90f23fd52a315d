from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from gatehouse.operators.joins import lookup_join


def test_a_large_lookup_in_a_small_file_is_not_broadcast(spark, scratch):
    spark.range(1000).selectExpr("id AS k", "id * 2 AS v").write.parquet(f"{scratch}/lookup")
    facts = spark.range(3000).selectExpr("id % 1500 AS k", "id AS fact")
    joined = lookup_join(facts, spark.read.parquet(f"{scratch}/lookup"), "k", max_broadcast_rows=100, salt_buckets=8, salt_columns=["fact"])
    assert sorted((r.k, r.fact, r.v) for r in joined.collect()) == sorted((i % 1500, i, i % 1500 * 2 if i % 1500 < 1000 else None) for i in range(3000))
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_only_keys_that_may_be_hot_are_copied(spark):
    facts = spark.createDataFrame([(k, n) for n, k in enumerate(["a"] * 50 + ["b", "b c", None])], "k string, fact int")
    lookup = spark.createDataFrame([("a", 1), ("b c", 2), ("c d", 3)], "k string, v int")

    def joined(rows, how):
        return lookup_join(rows, lookup, "k", how, max_broadcast_rows=1, salt_buckets=8, salt_columns=["fact"],
                           may_be_hot=~F.col("k").contains(" "))

    assert sorted((r.fact, r.v) for r in joined(facts, "left").collect()) == [(n, 1) for n in range(50)] + [(50, None), (51, 2), (52, None)]
    # Without facts, a right join gives back the lookup as it is joined.
    assert Counter(r.k for r in joined(facts.limit(0), "right").collect()) == {"a": 8, "b c": 1, "c d": 1}
