"""Joins, co-groups and per-group limits built from Spark's relational operators.

Design rules followed here:

* Aggregate each side before joining, so a key's rows are never multiplied (co-groups).
* Per-group top-N uses ``row_number`` over a partitioned window; Spark plans it as a
  ``WindowGroupLimit`` on both sides of the shuffle, so at most N rows per group and task move.
* A side is broadcast only after a bounded check of its size, with a shuffle join beyond it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if it holds at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap on a large input, which then
    falls back to a shuffle join that Catalyst and adaptive execution plan.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def hot_key_grid(left: DataFrame, right: DataFrame, key: str, pairs_per_task: int, max_hot_keys: int, max_parts: int) -> DataFrame:
    """For each key with more than ``pairs_per_task`` pairs: into how many parts to cut its rows on each side.

    The parts of one side meet all parts of the other, so a key with ``l`` and ``r`` parts is spread
    over ``l * r`` cells. The longer side gets more parts, down to one for a side of a single row.
    Key counts come from partial aggregates, and at most ``max_hot_keys`` keys are listed.
    """
    lc = left.groupBy(key).agg(F.count(F.lit(1)).alias("_l"))
    rc = right.groupBy(key).agg(F.count(F.lit(1)).alias("_r"))
    pairs = F.col("_l").cast("double") * F.col("_r")
    cells = F.least(F.ceil(pairs / pairs_per_task), F.lit(max_parts))
    left_parts = F.greatest(F.lit(1), F.least(F.round(F.sqrt(cells * F.col("_l") / F.col("_r"))), cells, F.col("_l")))
    hot = lc.join(rc, key).where(pairs > pairs_per_task).orderBy(pairs.desc()).limit(max_hot_keys)
    return hot.select(key, left_parts.cast("int").alias("_lparts"), F.ceil(cells / left_parts).cast("int").alias("_rparts"))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    pairs_per_task: int = 20_000_000,
    max_hot_keys: int = 10_000,
    max_parts: int = 1024,
) -> DataFrame:
    """Inner equi-join on ``key`` that spreads the output of very large keys over many tasks.

    The rows of a key with more than ``pairs_per_task`` pairs are cut into parts on both sides (by a
    hash of the row, so a retried task makes the same cut), and each part is repeated for every part
    of the other side (see :func:`hot_key_grid`). Every pair is formed once, in one cell of that grid,
    and no task holds all rows of either side. Other keys are joined as usual. Inputs must not repeat
    identical rows (take ``distinct`` first) so that the hash spreads a key's rows.
    """
    hot = F.broadcast(hot_key_grid(left, right, key, pairs_per_task, max_hot_keys, max_parts))
    count = lambda side: F.coalesce(F.col(f"_{side}parts"), F.lit(1))

    def placed(df: DataFrame, own: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64(*df.columns), count(own)).cast("int").alias(f"_{own}")
        return df.join(hot, key, "left").select(*df.columns, part, F.explode(F.sequence(F.lit(0), count(other) - 1)).alias(f"_{other}"))

    return placed(left, "l", "r").join(placed(right, "r", "l"), [key, "_l", "_r"]).drop("_l", "_r")


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str | Column],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group under ``order`` (a total order: add tie-breakers)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_n_overall(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of the whole input, numbered 1..n.

    ``orderBy().limit()`` becomes a per-task top-N merged once (``TakeOrderedAndProject``); the
    numbering then runs over at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def cogroup_first_last(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_value: str,
    right_value: str,
    placeholder: str = "_",
) -> DataFrame:
    """Per key of ``left``: the smallest left value and the largest right value.

    Right-only keys give no row. ``has_right`` tells whether the key has any right row; a key
    without one gets ``placeholder`` as its right value, while a key whose right values are all
    null keeps null. Both sides are aggregated before the join, so the join sees one row per key
    on each side and both aggregations combine partially before their shuffle.
    """
    lo = left.groupBy(key).agg(F.min(left_value).alias(left_value))
    hi = right.groupBy(key).agg(F.max(right_value).alias(right_value), F.lit(True).alias("has_right"))
    joined = lo.join(hi, key, "left")
    has_right = F.coalesce(F.col("has_right"), F.lit(False))
    return joined.select(
        key,
        left_value,
        F.when(has_right, F.col(right_value)).otherwise(F.lit(placeholder)).alias(right_value),
        has_right.alias("has_right"),
    )


def cogroup_extremes(df: DataFrame, key: str, value: str, label_col: str = "which") -> DataFrame:
    """Two rows per key: ``min`` and ``max`` of ``value`` (null when every value is null)."""
    agg = df.groupBy(key).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    pair = F.array(
        F.struct(F.lit("min").alias(label_col), F.col("_lo").alias(value)),
        F.struct(F.lit("max").alias(label_col), F.col("_hi").alias(value)),
    )
    return agg.select(key, F.inline(pair))


def cogroup_counts(left: DataFrame, right: DataFrame, key: str, left_name: str, right_name: str) -> DataFrame:
    """Rows per key on each side, for every key seen on either side (0 for a missing side)."""
    lc = left.groupBy(key).agg(F.count(F.lit(1)).alias(left_name))
    rc = right.groupBy(key).agg(F.count(F.lit(1)).alias(right_name))
    return lc.join(rc, key, "full").select(
        key,
        F.coalesce(F.col(left_name), F.lit(0)).cast("bigint").alias(left_name),
        F.coalesce(F.col(right_name), F.lit(0)).cast("bigint").alias(right_name),
    )
