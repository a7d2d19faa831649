"""Joins with a hot key: every pair is formed once, and by many tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logweave.operators.relational import salted_join


@pytest.fixture()
def shuffled(spark):
    """Joins shuffle both sides and keep their partitions, as they do on large tables."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    left = spark.createDataFrame([(1, f"a{i}") for i in range(300)] + [(2, "b"), (3, "c"), (None, "d")], "k int, lv string")
    right = spark.createDataFrame([(1, f"x{i}") for i in range(40)] + [(2, "y"), (2, "z"), (4, "w"), (None, "v")], "k int, rv string")
    plain = sorted(map(tuple, left.join(right, "k").select("k", "lv", "rv").collect()))
    for pairs in (1000, 100, 10**6):
        assert sorted(map(tuple, salted_join(left, right, "k", pairs_per_task=pairs).select("k", "lv", "rv").collect())) == plain


@pytest.mark.parametrize("rows", [(1, 100_000), (100_000, 1), (400, 250)])
def test_a_hot_key_is_formed_by_many_tasks(spark, shuffled, rows):
    left, right = (spark.range(n).select(F.lit(7).alias("k"), F.col("id").alias(name)) for n, name in zip(rows, ("a", "b")))
    joined = salted_join(left, right, "k", pairs_per_task=5000)
    sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == rows[0] * rows[1] and len(sizes) >= 4 and max(sizes) < 0.6 * sum(sizes)
