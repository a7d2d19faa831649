"""Running maxima over a global order without a single-partition window.

A running "largest value seen so far" over all rows in arrival order is a prefix scan. A window
with no partition key would put every row in one task, so the scan is split over a hierarchy of
time buckets instead: rows are scanned inside fine buckets, bucket maxima inside coarser buckets,
and only the coarsest level (a handful of rows per hour of data) is scanned as a whole. Each level
is an ordinary partitioned window plus an equi-join on the bucket, so every task sees a bounded
slice and the work spreads over the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.config import shared_dir

# Bucket units from finest to coarsest. Rows are scanned inside the finest bucket.
DEFAULT_LEVELS = ("millisecond", "second", "hour")


def _max2(a: Column, b: Column) -> Column:
    """Larger of two nullable values (null only when both are null)."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.greatest(a, b))


def max_before(
    df: DataFrame,
    time_col: str,
    tie_cols: Sequence[str],
    value_col: str,
    out_col: str,
    levels: Sequence[str] = DEFAULT_LEVELS,
) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` over rows strictly before each row.

    Rows are ordered by ``time_col`` then ``tie_cols`` (a total order). The first row gets null.
    """
    order_cols = [time_col, *tie_cols]
    bucket_cols = [f"_b{i}" for i in range(len(levels))]
    shared_dir(df.sparkSession)
    # The rows feed every level and the final scan; they are materialized once in the shared
    # checkpoint folder instead of being recomputed from the source for each branch.
    rows = df.select("*", *[F.date_trunc(u, F.col(time_col)).alias(b) for u, b in zip(levels, bucket_cols)]).checkpoint()

    # Maxima of every bucket at every level, then the prefix (strictly earlier buckets) of each
    # level within the next coarser bucket; the coarsest level is scanned over all its rows.
    finest = bucket_cols[0]
    bucket_max = rows.groupBy(*bucket_cols).agg(F.max(value_col).alias("_m0")).checkpoint()
    prefix_tables = []
    current = bucket_max
    for i in range(len(levels)):
        here = bucket_cols[i]
        coarser = bucket_cols[i + 1 :]
        level = current.groupBy(here, *coarser).agg(F.max(f"_m{i}").alias("_m"))
        w = Window.orderBy(here).rowsBetween(Window.unboundedPreceding, -1)
        if coarser:
            w = Window.partitionBy(coarser[0]).orderBy(here).rowsBetween(Window.unboundedPreceding, -1)
        prefix_tables.append(level.select(here, *coarser, F.max("_m").over(w).alias(f"_p{i}")))
        if coarser:
            current = level.groupBy(*coarser).agg(F.max("_m").alias(f"_m{i + 1}"))

    # Combine from the coarsest level down: the prefix of a bucket at level i is the larger of
    # its prefix within its parent and the parent's own prefix.
    combined = prefix_tables[-1].select(bucket_cols[-1], F.col(f"_p{len(levels) - 1}").alias("_p"))
    for i in range(len(levels) - 2, -1, -1):
        parent = bucket_cols[i + 1]
        t = prefix_tables[i].join(combined, parent, "left")
        combined = t.select(bucket_cols[i], _max2(F.col(f"_p{i}"), F.col("_p")).alias("_p"))

    within = Window.partitionBy(finest).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    scanned = rows.withColumn("_r", F.max(value_col).over(within))
    out = scanned.join(combined, finest, "left").withColumn(out_col, _max2(F.col("_r"), F.col("_p")))
    return out.drop(*bucket_cols, "_r", "_p")
