"""Batch reads of the access-log topic capture from chosen start positions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from logweave.config import use_utc
from logweave.sources.tables import ACCESS_LOG, read_table
from logweave.sources.topic import (
    TOPIC_COLUMNS,
    fraction_starts,
    from_offsets,
    from_timestamp,
    offsets_table,
    unique_messages,
)

DEFAULT_START = datetime(2026, 3, 2, 3, 0, 0, tzinfo=timezone.utc)


def _capture(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, ACCESS_LOG, TOPIC_COLUMNS)


def log_topic_from_offsets(
    spark: SparkSession, data_dir: str, offsets: Mapping[int, int] | None = None
) -> DataFrame:
    """Messages from given per-partition start offsets, each once.

    Without ``offsets``, every partition starts a third of the way in (floor of its distinct
    offset count divided by three), computed on the cluster.
    """
    topic = _capture(spark, data_dir)
    starts = offsets_table(spark, offsets) if offsets is not None else fraction_starts(topic)
    return unique_messages(from_offsets(topic, starts))


def log_topic_from_timestamp(spark: SparkSession, data_dir: str, start: datetime = DEFAULT_START) -> DataFrame:
    """Messages from each partition's first message whose broker time is at or after ``start``."""
    return unique_messages(from_timestamp(_capture(spark, data_dir), start))
