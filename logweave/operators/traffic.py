"""Aggregations of clean access-log rows: per minute, per hour, sliding and enriched.

Each function takes clean rows (see :func:`logweave.operators.logs.clean_access_log`) and works on
batch and streaming inputs. Aggregations combine partially before their shuffle, so a domain that
carries a large share of the traffic is summed inside each task first and never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.parse import hour_of

MINUTE_FORMAT = "yyyy-MM-dd HH:mm"


def total(column: str = "traffic") -> Column:
    """The sum of 64-bit numbers, null if it does not fit in 64 bits itself.

    Summing as decimals keeps one damaged or hostile value from stopping the whole job.
    """
    return F.sum(F.col(column).cast("decimal(28,0)")).try_cast("bigint")


def traffic_per_minute(clean: DataFrame, window: str = "1 minute") -> DataFrame:
    """``(window_minute, domain, traffic)``: summed traffic per epoch-aligned event-time minute."""
    agg = clean.groupBy(F.window("event_ts", window).alias("w"), "domain").agg(total().alias("traffic"))
    return agg.select(F.date_format(F.col("w.start"), MINUTE_FORMAT).alias("window_minute"), "domain", "traffic")


def traffic_per_hour(clean: DataFrame, by: str = "domain") -> DataFrame:
    """``(hour, <by>, traffic, messages)`` per event hour."""
    return clean.groupBy(hour_of("event_ts").alias("hour"), by).agg(
        total().alias("traffic"),
        F.count(F.lit(1)).alias("messages"),
    )


def sliding_traffic(clean: DataFrame, length: str = "5 minutes", every: str = "1 minute") -> DataFrame:
    """``(window_start, window_end, domain, traffic)`` over sliding event-time windows.

    Rows are summed per step first, so only those few sums are copied into the windows they lie in.
    ``length`` is a multiple of ``every``.
    """
    step_total = F.sum(F.col("traffic").cast("decimal(28,0)")).alias("traffic")
    steps = clean.groupBy(F.window("event_ts", every).alias("step"), "domain").agg(step_total)
    agg = steps.groupBy(F.window(F.col("step.start"), length, every).alias("w"), "domain").agg(
        F.sum("traffic").try_cast("bigint").alias("traffic")
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "domain",
        "traffic",
    )


def with_owner(df: DataFrame, owners: DataFrame, columns: tuple[str, ...] = ("owner", "plan", "region")) -> DataFrame:
    """Left-join lookup columns on the exact domain string; unmatched rows keep nulls."""
    return df.join(owners.select("domain", *columns), "domain", "left")
