"""Data layout: hash, range and round-robin partitioning, and per-partition work.

These set the physical placement of rows for downstream per-key or per-range work. Partition
numbers are an implementation detail; callers rely only on the invariants (all rows of a key in
one partition, disjoint ordered ranges, near-equal sizes).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _partitions(spark: SparkSession, n: int | None) -> int:
    return n or int(spark.conf.get("spark.sql.shuffle.partitions"))


def partition_by_key(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Hash-partition on ``keys``: all rows of one key land in the same partition."""
    return df.repartition(_partitions(df.sparkSession, partitions), *keys)


def partition_by_range(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Range-partition on ``keys``: partitions hold disjoint, ordered ranges; rows are not sorted inside.

    Spark samples the keys to choose the boundaries, so one job pass is added to find them.
    """
    return df.repartitionByRange(_partitions(df.sparkSession, partitions), *keys)


def rebalance(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Round-robin the rows over ``partitions`` tasks of near-equal size."""
    return df.repartition(_partitions(df.sparkSession, partitions))


def store_by_key(df: DataFrame, table: str, path: str, keys: Sequence[str], buckets: int) -> DataFrame:
    """Store the rows under ``path`` as the catalog table ``table``, with equal keys in one bucket.

    Later jobs that group the table by ``keys``, or join it with one stored in the same way, find the
    rows where they need them and shuffle nothing.
    """
    placed = df.repartition(buckets, *keys)
    placed.write.bucketBy(buckets, *keys).sortBy(*keys).option("path", path).mode("overwrite").saveAsTable(table)
    return df.sparkSession.table(table)
