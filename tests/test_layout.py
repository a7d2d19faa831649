"""Layouts keep every row and give the promised placement."""

from __future__ import annotations

from pyspark.sql import functions as F

from logweave.operators import layout
from logweave.plans import logs


def test_domain_rows_share_one_partition(spark, sf001):
    df = logs.partition_log_by_domain(spark, sf001, partitions=6)
    placed = df.withColumn("pid", F.spark_partition_id())
    per_domain = placed.groupBy("domain").agg(F.count_distinct("pid").alias("n"))
    assert per_domain.where("n > 1").count() == 0
    assert df.rdd.getNumPartitions() == 6


def test_range_partitions_are_disjoint_and_ordered(spark, sf001):
    df = logs.range_partition_log(spark, sf001, partitions=5)
    placed = df.withColumn("pid", F.spark_partition_id())
    bounds = sorted((r.pid, r.lo, r.hi) for r in placed.groupBy("pid").agg(F.min("event_ts").alias("lo"), F.max("event_ts").alias("hi")).collect())
    assert len(bounds) == 5
    for (_, _, hi), (_, lo, _) in zip(bounds, bounds[1:]):
        assert hi < lo


def test_rebalance_spreads_evenly_and_keeps_every_row(spark, sf001):
    df = logs.rebalance_log(spark, sf001, partitions=7)
    sizes = [r.n for r in df.groupBy(F.spark_partition_id().alias("pid")).agg(F.count(F.lit(1)).alias("n")).collect()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 1
    assert sum(sizes) == spark.read.parquet(f"{sf001}/access_log.parquet").count()


def test_stored_log_is_grouped_and_joined_without_a_shuffle(spark, sf001, scratch):
    clean = logs.clean_access_log_table(spark, sf001)
    stored = layout.store_by_key(clean, "clean_log_by_domain", f"{scratch}/log", ["domain"], 4)
    other = layout.store_by_key(clean.select("domain").distinct(), "domains_by_domain", f"{scratch}/domains", ["domain"], 4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df in (stored.groupBy("domain").agg(F.sum("traffic").alias("t")), stored.join(other, "domain")):
            assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
            assert df.count() in (clean.count(), other.count())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("DROP TABLE clean_log_by_domain")
        spark.sql("DROP TABLE domains_by_domain")
